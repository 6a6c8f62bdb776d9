"""Shared state of a job over one data folder: the tables and the horizon."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.horizon import Horizon, horizon
from shelfwise.functions.ids import named_keys, numbered_keys
from shelfwise.sources.stages import write_stage
from shelfwise.sources.tables import Tables


class JobContext:
    """Tables of ``data_dir`` plus the purchase log's horizon and splits.

    The horizon is computed on first use (one pass over the day column) and
    then reused as literals by every operator of the job.
    """

    def __init__(self, spark: SparkSession, data_dir: str, val_weeks: int = 1):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.val_weeks = val_weeks

    @property
    def purchases(self) -> DataFrame:
        return self.tables.purchases

    @property
    def customers(self) -> DataFrame:
        return self.tables.customers

    @property
    def articles(self) -> DataFrame:
        return self.tables.articles

    @property
    def images(self) -> DataFrame:
        return self.tables.images

    @property
    def model_scores(self) -> DataFrame:
        return self.tables.model_scores

    @cached_property
    def horizon(self) -> Horizon:
        return horizon(self.purchases, self.val_weeks)

    @property
    def train(self) -> DataFrame:
        return self.purchases.where(self.horizon.is_train())

    @property
    def validation(self) -> DataFrame:
        return self.purchases.where(self.horizon.is_validation())

    @cached_property
    def numbered_purchases(self) -> DataFrame:
        """Day, customer and article of every purchase, with customers as numbers in
        the order of their ids. Stored once for jobs that pass over the log often."""
        log = self.purchases.select("customer_id", "t_dat", "article_id")
        return write_stage(numbered_keys(log, "customer_id"), self.spark, "numbered_purchases")

    def named_customers(self, df: DataFrame) -> DataFrame:
        """``df`` with the customer numbers of ``numbered_purchases`` turned back into ids."""
        return named_keys(df, self.numbered_purchases, "customer_id")
