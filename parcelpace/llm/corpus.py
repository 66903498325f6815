"""Helpers for reading corpus tables and identifying rows with null or duplicate IDs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite join key from a document's ID and text hash."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def get_consistent_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return one ``id`` and 0/1 ``label`` per document, dropping null and conflicting labels."""
    label = F.col(label_column).cast("int")
    grouped = labels.filter(label.isin(0, 1)).groupBy(F.col(id_column).alias("id"))
    label_bounds = grouped.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_bounds.filter("id IS NOT NULL AND label = highest").drop("highest")
