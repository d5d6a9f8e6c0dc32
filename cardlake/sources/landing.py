"""Landed batch folders of headered CSV files.

Layout: ``<root>/job_id=<id>/part-*.csv``, one folder per batch, each file
with a header row and the 14 landing fields in spec order. Reading declares
every field (and ``job_id``) as text: no type inference, so ``01234`` and
``12e34`` stay batch ids and card numbers keep their leading zeros.

The options make the round trip exact: values are written as they are (no
trimming of padding), quotes are doubled, fields with commas, quotes or line
breaks are quoted, NULL is an empty field and the empty string is ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.labels import LANDED_FIELDS

MAX_ROWS_PER_FILE = 200_000

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On reading, an unquoted empty field is NULL and a quoted one ("") the
# empty string: the parser reports the former as ``nullValue``, so that is
# set to a character that never occurs in landed text.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "encoding": "UTF-8",
}


def landed_schema(fields: Sequence[str] = LANDED_FIELDS) -> T.StructType:
    """All-text schema of a landed file, plus the batch folder's ``job_id``."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField("job_id", T.StringType())])


def write_landing(
    df: DataFrame,
    root: str,
    fields: Sequence[str] = LANDED_FIELDS,
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write rows as batch folders under ``root``, replacing only the batches written.

    ``df`` needs ``job_id`` and the fields. Rows are clustered by batch
    (adaptive execution still splits a large batch over several tasks) and
    no file exceeds ``max_rows_per_file`` data rows.
    """
    (
        df.select(*fields, "job_id")
        .hint("rebalance", "job_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .options(**CSV_OPTIONS)
        .partitionBy("job_id")
        .csv(root)
    )


def read_landing(spark: SparkSession, root: str, fields: Sequence[str] = LANDED_FIELDS) -> DataFrame:
    """Read every batch folder under ``root``: ``job_id`` then the fields, all text."""
    df = spark.read.schema(landed_schema(fields)).options(**READ_OPTIONS).csv(root)
    return df.select("job_id", *fields)


def read_batch(spark: SparkSession, root: str, job_id: str, fields: Sequence[str] = LANDED_FIELDS) -> DataFrame:
    """Read one batch folder; the batch id comes from the folder name."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{root}/job_id={job_id}")
    return df.select(F.lit(job_id).alias("job_id"), *fields)


def read_landing_with_files(spark: SparkSession, root: str, fields: Sequence[str] = LANDED_FIELDS) -> DataFrame:
    """As ``read_landing``, with each row's file path and modification time."""
    df = spark.read.schema(landed_schema(fields)).options(**READ_OPTIONS).csv(root)
    return df.select(
        "job_id",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *fields,
    )


LANDED_LINES_SQL = f"""SELECT job_id, {", ".join(LANDED_FIELDS)} FROM card_txns"""
