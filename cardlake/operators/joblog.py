"""The batch-job status table, kept as an append-only change log.

Each status change is a row (INSERT when a job is registered, UPDATE
afterwards). Changes are ordered by ``(changed_at, change_seq)`` whatever
their arrival order, and re-delivered rows (same ``change_seq``) are one
change. Folding the log per job gives the status table a row-at-a-time
database would hold:

* ``job_name``, ``raw_path``, ``created_at``: the first change wins;
* ``status``, ``updated_at``: the last change wins;
* ``processed_path``: the last non-NULL value wins (NULL means unchanged);
* ``error_message``: the last change wins even when NULL (an update clears it).

Every fold is a single ``groupBy(job_id)`` with ``min_by``/``max_by`` over
the ordering struct, so the log can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.labels import is_status

STATUS_COLUMNS = [
    "job_id",
    "job_name",
    "status",
    "raw_path",
    "processed_path",
    "created_at",
    "updated_at",
    "error_message",
]


def change_order() -> Column:
    """The ordering of changes: time first, then sequence number."""
    return F.struct("changed_at", "change_seq")


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change: re-delivered copies share ``change_seq`` and are dropped."""
    return log.dropDuplicates(["change_seq"])


def _first(c: str) -> Column:
    return F.min_by(F.col(c), change_order())


def _last(c: str) -> Column:
    return F.max_by(F.col(c), change_order())


def _last_non_null(c: str) -> Column:
    # max_by skips rows whose ordering value is NULL.
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), change_order()))


def latest_job_status(log: DataFrame) -> DataFrame:
    """The current status row of every job in the log."""
    return (
        distinct_changes(log)
        .groupBy("job_id")
        .agg(
            _first("job_name").alias("job_name"),
            _last("status").alias("status"),
            _first("raw_path").alias("raw_path"),
            _last_non_null("processed_path").alias("processed_path"),
            F.min("changed_at").alias("created_at"),
            F.max("changed_at").alias("updated_at"),
            _last("error_message").alias("error_message"),
        )
        .select(*STATUS_COLUMNS)
    )


def ready_batches(log: DataFrame, ready_status: str = "EXTRACTED") -> DataFrame:
    """Jobs whose current status is EXTRACTED, with their landing folder."""
    return (
        distinct_changes(log)
        .groupBy("job_id")
        .agg(
            _first("raw_path").alias("raw_path"),
            _last("status").alias("_status"),
            F.max("changed_at").alias("extracted_at"),
        )
        .where(F.col("_status") == ready_status)
        .select("job_id", "raw_path", "extracted_at")
    )


def job_lifecycle(log: DataFrame) -> DataFrame:
    """Milestone times, attempts, failures and current status of every job."""
    at = F.col("changed_at")
    return (
        distinct_changes(log)
        .groupBy("job_id")
        .agg(
            F.min(F.when(F.col("op") == "INSERT", at)).alias("created_at"),
            F.min(F.when(is_status("EXTRACTED", "status"), at)).alias("extracted_at"),
            F.min(F.when(is_status("TRANDFORMED", "status"), at)).alias("first_transformed_at"),
            F.max(F.when(is_status("TRANDFORMED", "status"), at)).alias("last_transformed_at"),
            F.count_if(is_status("RUNNING", "status")).alias("run_attempts"),
            F.count_if(is_status("FAILED", "status")).alias("failures"),
            _last("status").alias("current_status"),
        )
    )


def stalled_jobs(log: DataFrame, idle_hours: int = 6, states: tuple[str, ...] = ("RUNNING", "CREATED")) -> DataFrame:
    """Jobs left in RUNNING or CREATED with no change for ``idle_hours`` or more.

    Idle time is measured to the newest change in the whole log, which is
    the newest of the per-job last changes: a window over the one-row-per-job
    table, with no join.
    """
    last = distinct_changes(log).groupBy("job_id").agg(
        _last("status").alias("status"), F.max("changed_at").alias("updated_at")
    )
    as_of = F.max("updated_at").over(Window.partitionBy())
    idle_us = F.unix_micros(F.col("_as_of")) - F.unix_micros(F.col("updated_at"))
    return (
        last.withColumn("_as_of", as_of)
        .where(F.col("status").isin(list(states)) & (idle_us >= idle_hours * 3_600_000_000))
        .select("job_id", "status", "updated_at", (idle_us / 3.6e9).alias("idle_hours"))
    )


def batch_reconciliation(log: DataFrame, txns: DataFrame) -> DataFrame:
    """Landed files against job statuses: unregistered, missing rows, stale output.

    Rows are first reduced to one row per landed file, so the comparison
    with the job's last transformation time touches files, not rows.
    """
    status = (
        distinct_changes(log)
        .groupBy("job_id")
        .agg(
            _last("status").alias("current_status"),
            F.max(F.when(is_status("TRANDFORMED", "status"), F.col("changed_at"))).alias("_transformed_at"),
        )
    )
    files = txns.groupBy("job_id", "source_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("landed_at").alias("_landed_at")
    )
    per_file = files.join(status.select("job_id", "_transformed_at"), "job_id", "left")
    landed = per_file.groupBy("job_id").agg(
        F.sum("_rows").alias("landed_rows"),
        F.count(F.lit(1)).alias("landed_files"),
        F.max("_landed_at").alias("last_landed_at"),
        F.count_if(F.col("_landed_at") > F.col("_transformed_at")).alias("files_after_transform"),
    )
    joined = status.join(landed, "job_id", "full_outer")
    rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    after = F.coalesce(F.col("files_after_transform"), F.lit(0)).cast("bigint")
    issue = (
        F.when((rows > 0) & F.col("current_status").isNull(), "unregistered")
        .when(F.col("current_status").isin("EXTRACTED", "RUNNING", "TRANDFORMED") & (rows == 0), "missing_rows")
        .when(after > 0, "stale_output")
    )
    return joined.select(
        "job_id",
        "current_status",
        rows.alias("landed_rows"),
        F.coalesce(F.col("landed_files"), F.lit(0)).cast("bigint").alias("landed_files"),
        "last_landed_at",
        after.alias("files_after_transform"),
        issue.alias("issue"),
    )


# ---------------------------------------------------------------------------
# The same folds stated in SQL (DuckDB dialect).

_CHANGES = """ch AS (SELECT DISTINCT ON (change_seq) * FROM job_log),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY changed_at, change_seq) AS fst,
    row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_seq DESC) AS lst
  FROM ch
)"""

LATEST_JOB_STATUS_SQL = f"""WITH {_CHANGES},
pp AS (
  SELECT job_id, processed_path FROM (
    SELECT job_id, processed_path,
      row_number() OVER (PARTITION BY job_id ORDER BY changed_at DESC, change_seq DESC) AS r
    FROM ch WHERE processed_path IS NOT NULL) WHERE r = 1
)
SELECT f.job_id, f.job_name, l.status, f.raw_path, pp.processed_path, f.changed_at AS created_at,
  l.changed_at AS updated_at, l.error_message
FROM rk f JOIN rk l ON f.job_id = l.job_id AND f.fst = 1 AND l.lst = 1
LEFT JOIN pp ON pp.job_id = f.job_id"""

READY_BATCHES_SQL = f"""WITH {_CHANGES}
SELECT f.job_id, f.raw_path, l.changed_at AS extracted_at
FROM rk f JOIN rk l ON f.job_id = l.job_id AND f.fst = 1 AND l.lst = 1
WHERE l.status = 'EXTRACTED'"""

JOB_LIFECYCLE_SQL = f"""WITH {_CHANGES}
SELECT job_id, min(changed_at) FILTER (WHERE op = 'INSERT') AS created_at,
  min(changed_at) FILTER (WHERE status = 'EXTRACTED') AS extracted_at,
  min(changed_at) FILTER (WHERE status = 'TRANDFORMED') AS first_transformed_at,
  max(changed_at) FILTER (WHERE status = 'TRANDFORMED') AS last_transformed_at,
  count(*) FILTER (WHERE status = 'RUNNING') AS run_attempts,
  count(*) FILTER (WHERE status = 'FAILED') AS failures,
  max(CASE WHEN lst = 1 THEN status END) AS current_status
FROM rk GROUP BY job_id"""

STALLED_JOBS_SQL = f"""WITH {_CHANGES},
a AS (SELECT max(changed_at) AS as_of FROM job_log)
SELECT job_id, status, changed_at AS updated_at,
  CAST(epoch_us(a.as_of) - epoch_us(changed_at) AS DOUBLE) / 3.6e9 AS idle_hours
FROM rk, a
WHERE lst = 1 AND status IN ('RUNNING', 'CREATED') AND a.as_of - changed_at >= INTERVAL 6 HOURS"""

BATCH_RECONCILIATION_SQL = f"""WITH {_CHANGES},
s AS (
  SELECT job_id, max(CASE WHEN lst = 1 THEN status END) AS current_status,
    max(changed_at) FILTER (WHERE status = 'TRANDFORMED') AS t
  FROM rk GROUP BY job_id
),
f AS (SELECT job_id, source_file, count(*) AS n, max(landed_at) AS la FROM card_txns GROUP BY ALL),
l AS (
  SELECT f.job_id, sum(n) AS landed_rows, count(*) AS landed_files, max(la) AS last_landed_at,
    count(*) FILTER (WHERE la > s.t) AS after_t
  FROM f LEFT JOIN s USING (job_id) GROUP BY f.job_id
)
SELECT coalesce(s.job_id, l.job_id) AS job_id, s.current_status,
  CAST(coalesce(l.landed_rows, 0) AS BIGINT) AS landed_rows, coalesce(l.landed_files, 0) AS landed_files,
  l.last_landed_at, coalesce(l.after_t, 0) AS files_after_transform,
  CASE WHEN coalesce(l.landed_rows, 0) > 0 AND s.current_status IS NULL THEN 'unregistered'
       WHEN s.current_status IN ('EXTRACTED', 'RUNNING', 'TRANDFORMED') AND coalesce(l.landed_rows, 0) = 0 THEN 'missing_rows'
       WHEN coalesce(l.after_t, 0) > 0 THEN 'stale_output' END AS issue
FROM s FULL OUTER JOIN l ON s.job_id = l.job_id"""

# Jobs currently EXTRACTED, with their landed row count and output folder.
TRANSFORM_PENDING_BATCHES_SQL = f"""WITH r AS ({READY_BATCHES_SQL})
SELECT r.job_id, (SELECT count(*) FROM card_txns t WHERE t.job_id = r.job_id) AS input_rows,
  'processed/credit_card/job_id=' || r.job_id AS processed_path
FROM r"""
