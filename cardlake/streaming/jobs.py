"""Structured Streaming jobs over landed files.

Landed files are read as a file stream (oldest first). Every job keeps a
checkpoint, and every sink write is idempotent per micro-batch (the file
sink's own log, or ``foreachBatch`` writes that replace the partition of
their epoch), so a restart after a stop neither loses nor repeats output.

Jobs run with ``trigger(availableNow=True)`` by default: each run takes
every file landed since the last one and stops, which suits a schedule; a
``processing_time`` trigger keeps a job running instead.

Where a result depends on more than the newest rows, a job either stores parts
that can be merged when they are read (a card's sessions) or replaces just what
the new rows can change (a batch's reports, the declines around them).
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlake.functions import money
from cardlake.functions import sqlparts as _S
from cardlake.functions.labels import APPROVED, DECLINED, LANDED_FIELDS, is_status
from cardlake.functions.parse import cents, event_date, event_ts, hour_start
from cardlake.operators import conform, events, joblog, quality, reports
from cardlake.plans import batches
from cardlake.sources import landing
from cardlake.sources.spec import Field

# No landed file is too old to be read; the option has no "unlimited".
MAX_FILE_AGE = "36500000d"

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        *[T.StructField(f, T.StringType()) for f in LANDED_FIELDS],
        T.StructField("job_id", T.StringType()),
    ]
)

JOB_LOG_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("change_seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("raw_path", T.StringType()),
        T.StructField("processed_path", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

# ---------------------------------------------------------------------------
# Sources


def landed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files under ``root/job_id=<id>/`` carrying their landing metadata columns."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root).select("job_id", "source_file", "landed_at", *LANDED_FIELDS)


def landed_csv_stream(
    spark: SparkSession,
    root: str,
    base: str | None = None,
    max_files_per_trigger: int | None = None,
    fields: Sequence[str] = LANDED_FIELDS,
) -> DataFrame:
    """Landed CSV batch folders (``root/job_id=<id>/*.csv``) as a stream.

    ``source_file`` is the file's path (relative to ``base`` when given) and
    ``landed_at`` its modification time, both from Spark's file metadata;
    every field is read as text. ``fields`` are the columns of the files.
    """
    schema = landing.landed_schema(fields)
    reader = spark.readStream.schema(schema).options(**landing.READ_OPTIONS).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = F.col("_metadata.file_path")
    if base:
        prefix = base.rstrip("/") + "/"
        path = F.when(path.contains(prefix), F.substring_index(path, prefix, -1)).otherwise(path)
    return reader.csv(root).select(
        "job_id",
        path.alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        *fields,
    )


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Everything landed under ``root`` so far, as a batch read (pruned by ``job_id``)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(root).select("job_id", "source_file", "landed_at", *LANDED_FIELDS)


def change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Status changes as they arrive."""
    return spark.readStream.schema(JOB_LOG_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(root)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Declared, because ids such as 01234 would be read back from folder names as numbers.
DEDUPED_SCHEMA = T.StructType(
    [
        *[T.StructField(f, T.StringType()) for f in LANDED_FIELDS],
        T.StructField("first_landed_at", T.TimestampType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)


def _epoch_write(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's output as its own epoch partition, replacing it on replay."""
    (
        df.withColumn("epoch", F.lit(epoch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "epoch")
        .parquet(path)
    )


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest epoch of a table that a job rewrites whole on every trigger."""
    stored = spark.read.parquet(table)
    newest = stored.agg(F.max("epoch")).first()[0]
    return stored.where(F.col("epoch") == newest).drop("epoch")


# ---------------------------------------------------------------------------
# Stateless


def high_risk_alerts(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append an alert for every large declined travel or dining row as its file lands."""
    alerts = reports.high_risk_txns(stream, by=("job_id", "source_file", "landed_at"))
    return _run(alerts.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, once)


# ---------------------------------------------------------------------------
# Aggregations kept by the state store


def card_company_totals(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running totals per card company; each trigger stores a new snapshot (``latest_snapshot``)."""
    c = cents()
    agg = stream.groupBy("card_company").agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.sum(F.when(is_status(APPROVED), c).otherwise(F.lit(0))).alias("_approved_cents"),
        F.sum(F.when(is_status(DECLINED), c).otherwise(F.lit(0))).alias("_declined_cents"),
        F.count_if(is_status(APPROVED)).alias("_approved"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "card_company",
            "total_txns",
            money.cents_to_double("_approved_cents").alias("approved_amount"),
            money.cents_to_double("_declined_cents").alias("declined_amount"),
            money.rate("_approved", "total_txns").alias("approval_rate_pct"),
        )
        _epoch_write(out, table, epoch)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)


def hourly_volume(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Counts and approved amount per event-time hour, updated when late rows land.

    Each trigger stores a new snapshot of the whole (small) table; read it
    with ``latest_snapshot``.

    No watermark: a row landing weeks late still counts in its hour. The
    state is one entry per hour of event time.
    """
    ts = event_ts()
    approved = is_status(APPROVED)
    agg = (
        stream.where(ts.isNotNull())
        .groupBy(hour_start(ts).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("txn_rows"),
            F.count_if(approved).alias("approved_rows"),
            F.sum(F.when(approved, cents())).alias("_cents"),
        )
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        out = batch.select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "txn_rows",
            "approved_rows",
            money.cents_to_double("_cents").alias("approved_amount"),
        )
        _epoch_write(out, table, epoch)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)


def fraud_alerts(stream: DataFrame, table: str, checkpoint: str, once: bool = True, min_declines: int = 4) -> StreamingQuery:
    """Cards declined ``min_declines`` times or more on one day, across batches.

    The state store counts declines per (card, date); each trigger appends
    the groups that changed and now qualify as alert updates. A group's
    count only grows, so its current alert is its largest update
    (``current_fraud_alerts``).
    """
    counts = (
        stream.where(is_status(DECLINED))
        .groupBy("card_number", event_date().alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("decline_count"))
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        _epoch_write(batch.where(F.col("decline_count") >= min_declines), table, epoch)

    return _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, once)


def current_fraud_alerts(spark: SparkSession, table: str) -> DataFrame:
    schema = "card_number string, txn_date date, decline_count bigint, epoch bigint"
    return (
        spark.read.schema(schema)
        .parquet(table)
        .groupBy("card_number", "txn_date")
        .agg(F.max("decline_count").alias("decline_count"))
    )


def job_status(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """The status table folded from the change feed, a new snapshot each trigger.

    First and last values are taken by ``(changed_at, change_seq)``, so
    out-of-order and re-delivered changes leave the table correct.
    """
    folded = stream.groupBy("job_id").agg(
        F.min_by("job_name", joblog.change_order()).alias("job_name"),
        F.max_by("status", joblog.change_order()).alias("status"),
        F.min_by("raw_path", joblog.change_order()).alias("raw_path"),
        F.max_by("processed_path", F.when(F.col("processed_path").isNotNull(), joblog.change_order())).alias(
            "processed_path"
        ),
        F.min("changed_at").alias("created_at"),
        F.max("changed_at").alias("updated_at"),
        F.max_by("error_message", joblog.change_order()).alias("error_message"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        _epoch_write(batch.select(*joblog.STATUS_COLUMNS), table, epoch)

    return _run(folded.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, once)


# ---------------------------------------------------------------------------
# Keyed recomputation in foreachBatch


def landing_monitor(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Files, rows and landing times per batch, current after every trigger.

    A file is read whole within one micro-batch, so each trigger appends
    one summary row per new file; the monitor is re-aggregated from those
    file rows, never from transaction rows.
    """
    files_log = f"{table}/_files"

    def publish(batch: DataFrame, epoch: int) -> None:
        per_file = batch.groupBy("job_id", "source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("landed_at")
        )
        _epoch_write(per_file, files_log, epoch)
        files = batch.sparkSession.read.schema(
            "job_id string, source_file string, rows bigint, landed_at timestamp, epoch bigint"
        ).parquet(files_log)
        current = files.groupBy("job_id").agg(
            F.countDistinct("source_file").alias("files"),
            F.sum("rows").alias("rows"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.countDistinct(F.when(F.col("source_file").endswith("-resend.csv"), F.col("source_file"))).alias(
                "resend_files"
            ),
        )
        _epoch_write(current, f"{table}/current", epoch)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)


def _once(rows: DataFrame) -> DataFrame:
    """Each line once with its first landing time and its hashes.

    The hashes say which task gets a line, so ``_not_passed_on`` finds it in its place.
    """
    dealt = rows.select(*quality.LINE, "landed_at", *quality.line_hashes()).repartition("_h1", "_h2")
    return dealt.groupBy("_h1", "_h2", *quality.LINE).agg(F.min("landed_at").alias("first_landed_at"))


def _not_passed_on(lines: DataFrame, table: str, epoch: int, received: DataFrame | None = None) -> DataFrame:
    """Without lines that earlier epochs stored in ``table`` for the same batches.

    Stored lines are compared by their hashes, so their text isn't moved again.
    ``received`` are rows that name the batches of the lines at less cost than these.
    """
    jobs = [r.job_id for r in (lines if received is None else received).select("job_id").distinct().collect()]
    hashed = lines if "_h1" in lines.columns else lines.select("*", *quality.line_hashes())
    try:
        stored = lines.sparkSession.read.schema(DEDUPED_SCHEMA).parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return hashed.drop("_h1", "_h2")
    seen = stored.where(F.col("job_id").isin(jobs) & (F.col("epoch") < epoch)).select(*quality.line_hashes())
    return hashed.join(seen, ["_h1", "_h2"], "left_anti").drop("_h1", "_h2")


def dedupe_landing(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Pass each landed line on once, with its first landing time.

    Within a micro-batch, copies collapse to the earliest; across
    micro-batches, lines already passed on for the same batch are removed
    by an anti-join against the earlier epochs of those batches
    (partition-pruned by ``job_id``).
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        _epoch_write(_not_passed_on(_once(batch), table, epoch, batch), table, epoch, ("job_id",))

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)


def validated_load(stream: DataFrame, fields: list[Field], table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Load landed files into a clean and a quarantine table (counts: ``load_balance``).

    Rows that break a rule of the spec ``fields`` go to ``<table>/quarantine`` with the
    failed fields named. Of the others, ``<table>/clean`` gets each line of a batch once.
    ``<table>/received`` has the number of rows of each trigger. Every write replaces
    what the same trigger wrote before, and lines are compared with earlier triggers
    only. So a stop between the writes is made good by the next run.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        bad = conform.breaks_a_rule(fields)
        quarantined = conform.with_failed_fields(batch.where(bad), fields).select(
            "source_file", *LANDED_FIELDS, "failed_fields", "job_id"
        )
        _epoch_write(quarantined, f"{table}/quarantine", epoch, ("job_id",))
        lines = _not_passed_on(_once(batch.where(~bad)), f"{table}/clean", epoch, batch)
        _epoch_write(lines, f"{table}/clean", epoch, ("job_id",))
        received = batch.groupBy("job_id").agg(F.count(F.lit(1)).alias("landed_rows"))
        _epoch_write(received, f"{table}/received", epoch)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)


def load_balance(spark: SparkSession, table: str) -> DataFrame:
    """Per batch, the rows that ``validated_load`` received, quarantined, accepted and dropped as copies."""
    received = spark.read.schema("job_id string, landed_rows bigint, epoch bigint").parquet(f"{table}/received")
    landed = received.groupBy("job_id").agg(F.sum("landed_rows").alias("landed_rows"))
    for name, part in (("quarantined_rows", "quarantine"), ("accepted_rows", "clean")):
        rows = spark.read.schema("job_id string, epoch bigint").parquet(f"{table}/{part}")
        landed = landed.join(rows.groupBy("job_id").agg(F.count(F.lit(1)).alias(name)), "job_id", "left")
    parts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("quarantined_rows", "accepted_rows")]
    counts = landed.select("job_id", "landed_rows", *parts)
    copies = F.col("landed_rows") - F.col("quarantined_rows") - F.col("accepted_rows")
    return counts.withColumn("duplicate_rows", copies)


def decline_velocity(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Cards with more than three declines within any 24 hours (read with ``current_bursts``).

    A declined row can only change the counts of its card on its own day and on
    the day before. So a trigger counts again just the cards and days around its
    new rows and appends each such card's largest count. Counts only grow: a
    card's current result is the largest of all that were appended.
    """
    store, result = f"{table}/_declines", f"{table}/largest"
    day = F.floor(F.col("us") / events.DAY_US)

    def handle(batch: DataFrame, epoch: int) -> None:
        # In order of time, so that a later scan can skip what is far from its new rows.
        _epoch_write(events.declined_times(batch).sortWithinPartitions("us"), store, epoch)
        stored = batch.sparkSession.read.schema("card_number string, us bigint, m bigint, epoch bigint").parquet(store)
        new = stored.where(F.col("epoch") == epoch)
        first, last = new.agg(F.min("us"), F.max("us")).first()
        if first is None:
            return
        around = new.select("card_number", F.explode(F.array(day - 1, day, day + 1)).alias("day")).distinct()
        rows = (
            stored.where(F.col("us").between(first - 2 * events.DAY_US, last + 2 * events.DAY_US))
            .withColumn("day", day)
            .join(around, ["card_number", "day"], "left_semi")
            .groupBy("card_number", "us")
            .agg(F.sum("m").alias("m"))
        )
        _epoch_write(events.busiest(events.burst_counts(rows)), result, epoch)

    return _run(stream.writeStream.foreachBatch(handle), checkpoint, once)


def current_bursts(spark: SparkSession, table: str, min_declines: int = 4) -> DataFrame:
    """Each flagged card's busiest 24 hours so far, from the counts that ``decline_velocity`` has stored."""
    largest = spark.read.schema("card_number string, n bigint, us bigint, epoch bigint").parquet(f"{table}/largest")
    return events.flagged_cards(events.busiest(largest), min_declines)


def card_sessions(stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Each card's activity sessions (read with ``current_sessions``).

    A trigger only joins its own rows into parts of sessions and appends these.
    Reading merges the parts, so a late row reopens or links sessions without
    any earlier row being read again.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        _epoch_write(events.session_parts(batch), table, epoch)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)


def current_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions so far, from the parts that ``card_sessions`` has stored."""
    schema = (
        "card_number string, start bigint, end bigint, txn_rows bigint, declined_rows bigint, cents bigint, epoch bigint"
    )
    return events.merged_sessions(spark.read.schema(schema).parquet(table).drop("epoch"))


def incremental_reports(
    stream: DataFrame,
    landing_root: str,
    processed_root: str,
    checkpoint: str,
    once: bool = True,
    read_landed: Callable[[SparkSession, str], DataFrame] = landing.read_landing,
    log_path: str | None = None,
) -> StreamingQuery:
    """Keep the ten per-batch reports current as batch files land.

    The micro-batch only names the batches that received files; those
    batches are re-read whole from the landing folder and their reports and
    manifest replaced, so a report never covers part of a batch's files and
    other batches' outputs stay as they are. A trigger with no new files
    writes nothing. ``read_landed`` reads the landing folder: CSV files
    (``landed_csv_stream``) unless another reader such as ``landed_rows`` is
    given. Its rows are kept for the ten reports, so that files are parsed once.

    With ``log_path``, the status log gets RUNNING for these batches and then
    TRANDFORMED with the output path, or FAILED with the error text.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        jobs = sorted(r.job_id for r in batch.select("job_id").distinct().collect())
        if not jobs:
            return
        spark = batch.sparkSession

        def record(status: str, **columns: str) -> None:
            if log_path:
                batches.append_changes(spark, log_path, [{"job_id": j, "status": status, **columns} for j in jobs])

        record("RUNNING")
        try:
            whole = read_landed(spark, landing_root).where(F.col("job_id").isin(jobs))
            batches.run_bundle(whole, processed_root, cache_input=True)
        except Exception:
            record("FAILED", error_message=traceback.format_exc())
            raise
        if log_path:
            done = [{"job_id": j, "status": batches.TRANSFORMED, "processed_path": f"{processed_root}/job_id={j}"} for j in jobs]
            batches.append_changes(spark, log_path, done)

    return _run(stream.select("job_id").writeStream.foreachBatch(handle), checkpoint, once)


# ---------------------------------------------------------------------------
# Final results of the jobs once every file has landed, stated in SQL
# (DuckDB dialect) over the stored landed rows.



STREAM_HIGH_RISK_ALERTS_SQL = f"""WITH {_S.TYPED_CTE}
SELECT job_id, source_file, landed_at,
  {", ".join("amt AS txn_amount" if f == "txn_amount" else f for f in LANDED_FIELDS)}
FROM typed WHERE txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND amt >= 50000.50"""

STREAM_FRAUD_ALERTS_SQL = f"""WITH {_S.TYPED_CTE}
SELECT card_number, CAST(ts AS DATE) AS txn_date, count(*) AS decline_count
FROM typed WHERE txn_status = 'Declined' GROUP BY ALL HAVING count(*) > 3"""

STREAM_CARD_COMPANY_TOTALS_SQL = f"""WITH {_S.TYPED_CTE}
SELECT card_company, count(*) AS total_txns,
  {_S.sum2("CASE WHEN txn_status = 'Approved' THEN cents ELSE 0 END")} AS approved_amount,
  {_S.sum2("CASE WHEN txn_status = 'Declined' THEN cents ELSE 0 END")} AS declined_amount,
  {_S.rate3(_S.count_if("txn_status = 'Approved'"), 'count(*)')} AS approval_rate_pct
FROM typed GROUP BY ALL"""

STREAM_DEDUPE_LANDING_SQL = f"""SELECT job_id, {", ".join(LANDED_FIELDS)}, min(landed_at) AS first_landed_at
FROM card_txns GROUP BY ALL"""

STREAM_VALIDATED_LOAD_SQL = f"""WITH bad AS ({conform.VALIDATE_TRANSACTIONS_SQL}),
q AS (SELECT job_id, count(*) AS n FROM bad GROUP BY job_id),
l AS (SELECT job_id, count(*) AS n FROM card_txns GROUP BY job_id),
good AS (
  SELECT job_id, {", ".join(LANDED_FIELDS)} FROM card_txns EXCEPT SELECT job_id, {", ".join(LANDED_FIELDS)} FROM bad
),
a AS (SELECT job_id, count(*) AS n FROM good GROUP BY job_id)
SELECT job_id, l.n AS landed_rows, coalesce(q.n, 0) AS quarantined_rows, coalesce(a.n, 0) AS accepted_rows,
  l.n - coalesce(q.n, 0) - coalesce(a.n, 0) AS duplicate_rows
FROM l LEFT JOIN q USING (job_id) LEFT JOIN a USING (job_id)"""
