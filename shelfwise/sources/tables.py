"""Declared schemas and lazy access to the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Scans are lazy: nothing is read until an action runs, and Catalyst prunes the
columns and pushes the filters of each query into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("t_dat", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("price", T.FloatType()),
        T.StructField("sales_channel_id", T.ByteType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fn", T.FloatType()),
        T.StructField("active", T.FloatType()),
        T.StructField("club_member_status", T.StringType()),
        T.StructField("fashion_news_frequency", T.StringType()),
        T.StructField("age", T.FloatType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

# Catalog codes of an article, in catalog order.
ARTICLE_CODE_COLUMNS = [
    "product_code",
    "product_type_no",
    "graphical_appearance_no",
    "colour_group_code",
    "perceived_colour_value_id",
    "perceived_colour_master_id",
    "department_no",
    "index_group_no",
    "section_no",
    "garment_group_no",
]

ARTICLES_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("product_code", T.IntegerType()),
        T.StructField("prod_name", T.StringType()),
        T.StructField("product_type_no", T.IntegerType()),
        T.StructField("product_type_name", T.StringType()),
        T.StructField("product_group_name", T.StringType()),
        T.StructField("graphical_appearance_no", T.IntegerType()),
        T.StructField("graphical_appearance_name", T.StringType()),
        T.StructField("colour_group_code", T.IntegerType()),
        T.StructField("colour_group_name", T.StringType()),
        T.StructField("perceived_colour_value_id", T.IntegerType()),
        T.StructField("perceived_colour_value_name", T.StringType()),
        T.StructField("perceived_colour_master_id", T.IntegerType()),
        T.StructField("perceived_colour_master_name", T.StringType()),
        T.StructField("department_no", T.IntegerType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("index_code", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("index_group_no", T.IntegerType()),
        T.StructField("index_group_name", T.StringType()),
        T.StructField("section_no", T.IntegerType()),
        T.StructField("section_name", T.StringType()),
        T.StructField("garment_group_no", T.IntegerType()),
        T.StructField("garment_group_name", T.StringType()),
        T.StructField("detail_desc", T.StringType()),
    ]
)

IMAGES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("article_id", T.LongType()),
        T.StructField("pred_score", T.DoubleType()),
    ]
)

SCHEMAS = {
    "purchases": PURCHASES_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "images": IMAGES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}

# Columns a table cannot do without; a load fails when one is absent.
#: A table must have every declared column but those that say when a row or file came.
REQUIRED_COLUMNS = {name: [c for c in schema.fieldNames() if c not in ("loaded_at", "modification_time", "length")] for name, schema in SCHEMAS.items()}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _compatible(actual: T.DataType, expected: T.DataType) -> bool:
    """Equal types; a timestamp with or without time zone stands for either."""
    if isinstance(actual, _TIMESTAMPS) and isinstance(expected, _TIMESTAMPS):
        return True
    return actual == expected


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    The declared schema spares a footer-inference pass over every file and
    pins the types the operators rely on. A missing required column or one of
    another type raises here rather than deep inside a later job.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected = SCHEMAS.get(name)
    if expected is None:
        return df
    actual = {f.name: f.dataType for f in df.schema.fields}
    for col in REQUIRED_COLUMNS.get(name, []):
        if col not in actual:
            raise ValueError(f"table {name!r} lacks required column {col!r}")
    for field in expected.fields:
        if field.name in actual and not _compatible(actual[field.name], field.dataType):
            raise TypeError(
                f"table {name!r} column {field.name!r} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.select([c for c in df.columns])


class Tables:
    """Lazy handles on the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def articles(self) -> DataFrame:
        return self.read("articles")

    @cached_property
    def images(self) -> DataFrame:
        return self.read("images")

    @cached_property
    def model_scores(self) -> DataFrame:
        return self.read("model_scores")
