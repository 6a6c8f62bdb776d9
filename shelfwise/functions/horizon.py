"""The time horizon of a purchase log.

Every window in the recommender is counted back from the latest purchase day.
The horizon is three dates, computed once from one pass over the day column,
and then used as literals so that Catalyst can push ``t_dat`` ranges into the
Parquet scan (and prune day partitions of a partitioned log).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Horizon:
    """``max_date`` is the latest day; training rows are on or before
    ``train_end``; ``as_of`` is the latest training day."""

    max_date: dt.date
    train_end: dt.date
    as_of: dt.date | None

    def is_train(self, col: str = "t_dat") -> Column:
        return F.col(col) <= F.lit(self.train_end)

    def is_validation(self, col: str = "t_dat") -> Column:
        return F.col(col) > F.lit(self.train_end)

    def age_days(self, col: str = "t_dat") -> Column:
        """Days from ``col`` to ``as_of``."""
        return F.datediff(F.lit(self.as_of), F.col(col))

    def since(self, days: int, col: str = "t_dat") -> Column:
        """Training rows at most ``days`` days before ``as_of`` (age <= days)."""
        return (F.col(col) >= F.lit(self.as_of - dt.timedelta(days=days))) & self.is_train(col)


def validation_days(val_weeks: int = 1) -> int:
    """Length of the validation period: ``7 * val_weeks + 1`` calendar days."""
    return 7 * val_weeks + 1


def horizon(purchases: DataFrame, val_weeks: int = 1) -> Horizon:
    """Compute the horizon of ``purchases``.

    ``train_end = max(t_dat) - (7 * val_weeks + 1)`` days, so with one
    validation week the validation period spans eight calendar days.
    """
    days = validation_days(val_weeks)
    # One pass: at most ``days`` distinct days lie after train_end, so the
    # ``days + 1`` latest distinct days hold both the latest day and the
    # latest training day. Distinct days aggregate partially per task.
    latest = [
        r[0]
        for r in purchases.select("t_dat").where(F.col("t_dat").isNotNull()).distinct()
        .orderBy(F.col("t_dat").desc()).limit(days + 1).collect()
    ]
    if not latest:
        raise ValueError("the purchase log is empty")
    max_date = latest[0]
    train_end = max_date - dt.timedelta(days=days)
    as_of = next((d for d in latest if d <= train_end), None)
    return Horizon(max_date=max_date, train_end=train_end, as_of=as_of)


def training_rows(purchases: DataFrame, h: Horizon) -> DataFrame:
    return purchases.where(h.is_train())


def validation_rows(purchases: DataFrame, h: Horizon) -> DataFrame:
    return purchases.where(h.is_validation())
