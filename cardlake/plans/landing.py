"""Landing batches as CSV folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.session import work_path
from cardlake.sources import landing
from cardlake.sources.tables import card_txns

LANDING_PREFIX = "raw/credit_card"


def land_transactions(landed: DataFrame, root: str) -> None:
    """Write landed rows as ``<root>/job_id=<id>/`` CSV folders (at most 200,000 rows per file)."""
    landing.write_landing(landed.select("job_id", *LANDED_FIELDS), root)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the stored transactions as CSV batch folders and read the files back."""
    root = f"{work_path(spark, 'landing', fresh=True)}/{LANDING_PREFIX}"
    land_transactions(card_txns(spark, tables_dir), root)
    return landing.read_landing(spark, root)
