"""Shared column helpers used by every operator module."""

from shelfwise.functions.horizon import Horizon, horizon, training_rows, validation_rows
from shelfwise.functions.ranking import score_order, top_k, top_k_global

__all__ = [
    "Horizon",
    "horizon",
    "score_order",
    "top_k",
    "top_k_global",
    "training_rows",
    "validation_rows",
]
