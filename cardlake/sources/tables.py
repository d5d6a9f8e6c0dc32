"""Reading the stored tables of the card-transaction system.

Tables are Parquet datasets ``<root>/<name>.parquet``. Readers only name the
table; column pruning and filter pushdown reach the scan because every
operator downstream uses built-in expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS = "card_txns"
JOB_LOG = "job_log"
SCHEMA_SPECS = "schema_specs"
VALUE_POOLS = "value_pools"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def card_txns(spark: SparkSession, root: str) -> DataFrame:
    """Landed transactions: job_id, source_file, landed_at and 14 text fields."""
    return read_table(spark, root, CARD_TXNS)


def job_log(spark: SparkSession, root: str) -> DataFrame:
    """Change log of the batch-job status table."""
    return read_table(spark, root, JOB_LOG)


def schema_specs(spark: SparkSession, root: str) -> DataFrame:
    """Field specs: one row per (spec_id, field_pos)."""
    return read_table(spark, root, SCHEMA_SPECS)


def value_pools(spark: SparkSession, root: str) -> DataFrame:
    """Value lists used to fabricate batches: one row per (pool, line_no)."""
    return read_table(spark, root, VALUE_POOLS)
