"""Declared schemas, typed table loads, stage tables and report sinks."""

from shelfwise.sources.tables import (
    ARTICLES_SCHEMA,
    CUSTOMERS_SCHEMA,
    IMAGES_SCHEMA,
    MODEL_SCORES_SCHEMA,
    PURCHASES_SCHEMA,
    Tables,
    read_table,
)

__all__ = [
    "ARTICLES_SCHEMA",
    "CUSTOMERS_SCHEMA",
    "IMAGES_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "PURCHASES_SCHEMA",
    "Tables",
    "read_table",
]
