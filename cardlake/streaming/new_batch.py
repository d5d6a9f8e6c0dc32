"""One batch from its field spec to its reports: fabricate, land, and report as its files arrive."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans import batches
from cardlake.sources import landing
from cardlake.streaming import jobs

BATCH_ROWS = 1_000_000


def new_batch_reports(
    spark: SparkSession, pools: DataFrame, spec_path: str, root: str, job_id: str, n: int = BATCH_ROWS, seed: int = 0
) -> DataFrame:
    """Fabricate batch ``job_id`` under the JSON spec, land it, and return the row counts of its ten reports.

    Under ``root`` lie the landed files (``raw/credit_card``), the saved reports
    (``processed/credit_card``) and the status log (``status_log``), which gets every
    state of the job, FAILED with the error text included. The same seed gives the
    same counts.
    """
    raw, processed, log_path = f"{root}/raw/credit_card", f"{root}/processed/credit_card", f"{root}/status_log"
    landed = batches.extract_batch(spark, pools, raw, log_path, job_id, n=n, seed=seed, spec_path=spec_path)
    fields = [c for c in landed.columns if c != "job_id"]
    stream = jobs.landed_csv_stream(spark, raw, fields=fields)
    read = functools.partial(landing.read_landing, fields=fields)
    jobs.incremental_reports(
        stream, raw, processed, f"{root}/checkpoints/{job_id}", read_landed=read, log_path=log_path
    ).awaitTermination()
    return batches.read_manifest(spark, processed).where(F.col("job_id") == job_id)
