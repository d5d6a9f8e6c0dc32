"""Job status questions over the stored status change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators import joblog
from cardlake.session import work_path
from cardlake.sources.tables import card_txns, job_log


def write_status_snapshot(snapshot: DataFrame, path: str) -> DataFrame:
    """Store ``snapshot`` as the newest version of the status table at ``path``; return it.

    Each version is its own ``version=<n>`` partition and readers take the
    newest (``current_status_table``), so a new snapshot replaces the earlier
    one for every reader without deleting anything in place.
    """
    spark = snapshot.sparkSession
    version = _next_version(spark, path)
    snapshot.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(path)
    return current_status_table(spark, path)


def _next_version(spark: SparkSession, path: str) -> int:
    try:
        last = spark.read.parquet(path).agg(F.max("version")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        last = None
    return (last or 0) + 1


def current_status_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the status table at ``path``."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).select(*joblog.STATUS_COLUMNS)


def latest_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the change log into the status table, stored under the shared folder."""
    snapshot = joblog.latest_job_status(job_log(spark, tables_dir))
    return write_status_snapshot(snapshot, work_path(spark, "job_status", fresh=True))


def ready_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose current status is EXTRACTED, with their landing folder."""
    return joblog.ready_batches(job_log(spark, tables_dir))


def job_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone times, attempts, failures and current status of every job."""
    return joblog.job_lifecycle(job_log(spark, tables_dir))


def stalled_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs left in RUNNING or CREATED with no change for ``idle_hours`` or more."""
    return joblog.stalled_jobs(job_log(spark, tables_dir))


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files against job statuses: unregistered, missing rows, stale output."""
    return joblog.batch_reconciliation(job_log(spark, tables_dir), card_txns(spark, tables_dir))
