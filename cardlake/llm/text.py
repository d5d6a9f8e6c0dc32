"""Words, tables and small column helpers that the corpus jobs share.

A word is a run of characters other than ASCII white space. Every job splits
text by this one rule, so their counts agree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def pack(docs: DataFrame) -> Column:
    """The whole input row as one struct, so that added columns can't clash with the caller's."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])
