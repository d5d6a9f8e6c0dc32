"""Event-time views: hourly volume, landing progress, decline bursts and card sessions.

These are the batch forms of the streaming jobs in ``cardlake.streaming``:
a streaming job keeps its result equal to the batch form over every row
landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.functions import sqlparts as S
from cardlake.functions.labels import APPROVED, DECLINED, is_status
from cardlake.functions.parse import amount_of, cents_of, event_date, event_ts, hour_start

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def hourly_volume(df: DataFrame) -> DataFrame:
    """Rows, approvals and approved amount per one-hour event-time window."""
    ts = event_ts()
    approved = is_status(APPROVED)
    agg = (
        df.where(ts.isNotNull())
        .groupBy(hour_start(ts).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("txn_rows"),
            F.count_if(approved).alias("approved_rows"),
            money.sum2(F.when(approved, cents_of(df))).alias("approved_amount"),
        )
    )
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "txn_rows",
        "approved_rows",
        "approved_amount",
    )


def landing_progress(df: DataFrame) -> DataFrame:
    """Per batch: files and rows landed, first and last landing time, re-sent files."""
    return df.groupBy("job_id").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct(F.when(F.col("source_file").endswith("-resend.csv"), F.col("source_file"))).alias(
            "resend_files"
        ),
    )


def declined_times(df: DataFrame) -> DataFrame:
    """``card_number``, ``us`` (event time in microseconds) and ``m``, the card's declined rows at that time."""
    ts = event_ts()
    return (
        df.where(is_status(DECLINED) & F.col("card_number").isNotNull() & ts.isNotNull())
        .groupBy("card_number", F.unix_micros(ts).alias("us"))
        .agg(F.count(F.lit(1)).alias("m"))
    )


def burst_counts(times: DataFrame, span_us: int = DAY_US, bucket_us: int = HOUR_US) -> DataFrame:
    """``card_number``, ``us`` and ``n``, the card's declined rows in ``[us, us + span_us)``.

    ``times`` has one row per card and time, as ``declined_times`` gives them.
    With hour buckets, a count is three terms:

    1. rows of t's own hour at or after t (a window per card and hour);
    2. the 23 following hours in full (a window over the small table of
       per-card hourly totals);
    3. rows of the 24th hour before t + 24h: each row sends one probe into
       that hour, and a window per card and hour counts the rows before it;
       the probe's count is joined back by (card, time).

    No window partition is larger than one card's hour, so a card with a
    very large share of all declines is spread over its hours.
    """
    if span_us % bucket_us:
        raise ValueError("span_us must be a whole number of buckets")
    span_b = span_us // bucket_us
    d = times.withColumn("b", F.floor(F.col("us") / bucket_us))
    at_or_after = (
        Window.partitionBy("card_number", "b")
        .orderBy(F.col("us").desc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    own = d.select("card_number", "b", "us", F.sum("m").over(at_or_after).alias("t1"))

    hourly = d.groupBy("card_number", "b").agg(F.sum("m").alias("hm"))
    following = Window.partitionBy("card_number").orderBy("b").rangeBetween(1, span_b - 1)
    middle = hourly.select("card_number", "b", F.coalesce(F.sum("hm").over(following), F.lit(0)).alias("t2"))

    reals = d.select("card_number", "b", "us", "m", F.lit(False).alias("probe"))
    probes = d.select(
        "card_number",
        (F.col("b") + span_b).alias("b"),
        (F.col("us") + span_us).alias("us"),
        F.lit(0).cast("bigint").alias("m"),
        F.lit(True).alias("probe"),
    )
    before = Window.partitionBy("card_number", "b").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    last = (
        reals.unionByName(probes)
        .withColumn("t3", F.coalesce(F.sum("m").over(before), F.lit(0)))
        .where("probe")
        .select("card_number", (F.col("us") - span_us).alias("us"), "t3")
    )
    return (
        own.join(middle, ["card_number", "b"])
        .join(last, ["card_number", "us"], "left")
        .select("card_number", "us", (F.col("t1") + F.col("t2") + F.coalesce("t3", F.lit(0))).alias("n"))
    )


def busiest(counts: DataFrame) -> DataFrame:
    """The largest ``n`` per card, with the first time ``us`` that reaches it."""
    first_of_largest = F.min_by("us", F.struct((-F.col("n")).alias("k"), F.col("us").alias("t")))
    return counts.groupBy("card_number").agg(F.max("n").alias("n"), first_of_largest.alias("us"))


def flagged_cards(largest: DataFrame, min_declines: int = 4) -> DataFrame:
    """Cards whose busiest span has ``min_declines`` declines or more."""
    return largest.where(F.col("n") >= min_declines).select(
        "card_number", F.col("n").alias("max_declines_24h"), F.timestamp_micros("us").alias("burst_start")
    )


def decline_bursts(df: DataFrame, min_declines: int = 4, span_us: int = DAY_US) -> DataFrame:
    """Cards with ``min_declines`` or more declines within a 24-hour span of event time.

    For each declined row at time t, its count is the card's declined rows
    in ``[t, t + 24h)``; a card's score is its largest count, reached first
    at ``burst_start``.
    """
    return flagged_cards(busiest(burst_counts(declined_times(df), span_us)), min_declines)


def session_parts(df: DataFrame, gap_minutes: int = 30, bucket_us: int = HOUR_US) -> DataFrame:
    """Runs of a card's rows without a long gap, cut at full hours.

    ``start`` and ``end`` are event times in microseconds. Windows are keyed by
    card *and hour*, so a card with a very large share of all rows is spread
    over its hours; at most a few parts per card and hour remain.
    """
    ts = event_ts()
    rows = df.where(F.col("card_number").isNotNull() & ts.isNotNull()).select(
        "card_number",
        F.unix_micros(ts).alias("us"),
        is_status(DECLINED).alias("_declined"),
        cents_of(df).alias("_cents"),
    ).withColumn("bucket", F.floor(F.col("us") / bucket_us))
    in_bucket = Window.partitionBy("card_number", "bucket").orderBy("us")
    # A value range, not a row count, so rows sharing a time all see a start made at that time.
    so_far = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("us") - F.lag("us").over(in_bucket)
    starts = rows.withColumn("_start", F.when(F.coalesce(gap > gap_minutes * MINUTE_US, F.lit(True)), F.col("us")))
    return (
        starts.withColumn("start", F.max("_start").over(so_far))
        .groupBy("card_number", "bucket", "start")
        .agg(
            F.max("us").alias("end"),
            F.count(F.lit(1)).alias("txn_rows"),
            F.count_if("_declined").alias("declined_rows"),
            F.sum("_cents").alias("cents"),
        )
        .drop("bucket")
    )


def merged_sessions(parts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Whole sessions from parts of them, in any number and order, overlapping or not.

    A part continues the session before it if it starts no more than
    ``gap_minutes`` after the latest end so far. So parts can be made from any
    split of the rows, for example one set for each arrival of files.
    """
    in_order = Window.partitionBy("card_number").orderBy("start", "end")
    latest_end = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start") - latest_end > gap_minutes * MINUTE_US, F.lit(True))
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        parts.withColumn("_new", F.when(starts, F.col("start")))
        .withColumn("_session", F.max("_new").over(so_far))
        .groupBy("card_number", "_session")
        .agg(
            F.max("end").alias("_end"),
            F.sum("txn_rows").alias("txn_rows"),
            F.sum("declined_rows").alias("declined_rows"),
            money.cents_to_double(F.sum("cents")).alias("amount"),
        )
        .select(
            "card_number",
            F.timestamp_micros("_session").alias("session_start"),
            F.timestamp_micros("_end").alias("session_end"),
            "txn_rows",
            "declined_rows",
            "amount",
        )
    )


def card_sessions(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each card's activity sessions, split where more than ``gap_minutes`` pass without a row.

    A session starts at a card's first row and wherever the gap to the
    previous row exceeds the limit (exactly the limit continues it).
    """
    return merged_sessions(session_parts(df, gap_minutes), gap_minutes)


def decline_burst_details(df: DataFrame, min_declines: int = 4, span_us: int = DAY_US) -> DataFrame:
    """Every declined row inside each flagged card's busiest 24-hour span.

    The bursts (one row per flagged card) are joined back to the card's
    declined rows with a time-range condition, so the investigation list
    shows exactly the rows that made the card's count.
    """
    bursts = decline_bursts(df, min_declines, span_us).select(
        F.col("card_number").alias("_card"), "burst_start", "max_declines_24h"
    )
    ts = event_ts()
    declined = df.where(is_status(DECLINED) & F.col("card_number").isNotNull() & ts.isNotNull()).select(
        "job_id", "source_file", "person_name", "card_number", "txn_datetime", "merch_name", "txn_amount",
        ts.alias("txn_ts"),
    )
    start_us = F.unix_micros("burst_start")
    inside = (F.unix_micros("txn_ts") >= start_us) & (F.unix_micros("txn_ts") < start_us + span_us)
    joined = declined.join(bursts, (declined["card_number"] == bursts["_card"]) & inside)
    return joined.select(
        "card_number", "burst_start", "max_declines_24h", "job_id", "source_file", "person_name",
        "txn_datetime", "txn_ts", "merch_name", amount_of(df).alias("txn_amount"),
    )


def merchant_daily_revenue(df: DataFrame, days: int = 28) -> DataFrame:
    """Approved revenue per merchant and event date, with a trailing ``days``-day total.

    Days are aggregated first; the trailing window then runs over one row
    per merchant and day.
    """
    approved = df.where(is_status(APPROVED) & event_ts().isNotNull())
    daily = approved.groupBy("merch_name", event_date().alias("txn_date")).agg(
        F.count(F.lit(1)).alias("approved_rows"), F.sum(cents_of(df)).alias("_cents")
    )
    trailing = Window.partitionBy("merch_name").orderBy(F.unix_date("txn_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "merch_name",
        "txn_date",
        "approved_rows",
        money.cents_to_double("_cents").alias("revenue"),
        money.cents_to_double(F.sum("_cents").over(trailing)).alias("revenue_28d"),
    )


# ---------------------------------------------------------------------------
# The same views stated in SQL (DuckDB dialect), over every landed row.

HOURLY_TXN_VOLUME_SQL = f"""WITH {S.TYPED_CTE}
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS txn_rows, count(*) FILTER (WHERE txn_status = 'Approved') AS approved_rows,
  {S.sum2("CASE WHEN txn_status = 'Approved' THEN cents END")} AS approved_amount
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2"""

LANDING_MONITOR_SQL = """SELECT job_id, count(DISTINCT source_file) AS files, count(*) AS rows,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  count(DISTINCT source_file) FILTER (WHERE source_file LIKE '%-resend.csv') AS resend_files
FROM card_txns GROUP BY job_id"""

CARD_DECLINE_VELOCITY_SQL = f"""WITH {S.TYPED_CTE},
d AS (SELECT card_number, ts FROM typed WHERE txn_status = 'Declined' AND card_number IS NOT NULL AND ts IS NOT NULL),
c AS (
  SELECT card_number, ts, count(*) OVER (PARTITION BY card_number ORDER BY ts
    RANGE BETWEEN CURRENT ROW AND INTERVAL '86399.999999 seconds' FOLLOWING) AS n
  FROM d
)
SELECT card_number, max(n) AS max_declines_24h, arg_min(ts, (-n, ts)) AS burst_start
FROM c GROUP BY card_number HAVING max(n) > 3"""

CARD_SESSIONS_SQL = f"""WITH {S.TYPED_CTE},
r AS (SELECT card_number, ts, txn_status, cents FROM typed WHERE card_number IS NOT NULL AND ts IS NOT NULL),
t AS (SELECT DISTINCT card_number, ts FROM r),
g AS (
  SELECT card_number, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTES
    THEN 1 ELSE 0 END AS new
  FROM t WINDOW w AS (PARTITION BY card_number ORDER BY ts)
),
s AS (SELECT card_number, ts, sum(new) OVER (PARTITION BY card_number ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT r.card_number, min(r.ts) AS session_start, max(r.ts) AS session_end, count(*) AS txn_rows,
  count(*) FILTER (WHERE r.txn_status = 'Declined') AS declined_rows, {S.sum2("r.cents")} AS amount
FROM r JOIN s ON r.card_number = s.card_number AND r.ts = s.ts
GROUP BY r.card_number, s.sid"""

CARD_DECLINE_BURST_DETAILS_SQL = f"""WITH {S.TYPED_CTE},
d AS (SELECT * FROM typed WHERE txn_status = 'Declined' AND card_number IS NOT NULL AND ts IS NOT NULL),
b AS ({CARD_DECLINE_VELOCITY_SQL})
SELECT d.card_number, b.burst_start, b.max_declines_24h, d.job_id, d.source_file, d.person_name,
  d.txn_datetime, d.ts AS txn_ts, d.merch_name, d.amt AS txn_amount
FROM d JOIN b ON d.card_number = b.card_number
  AND d.ts >= b.burst_start AND d.ts < b.burst_start + INTERVAL 24 HOURS"""

MERCHANT_DAILY_REVENUE_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT merch_name, CAST(ts AS DATE) AS txn_date, count(*) AS approved_rows, sum(cents) AS c
  FROM typed WHERE txn_status = 'Approved' AND ts IS NOT NULL GROUP BY ALL
)
SELECT a.merch_name, a.txn_date, a.approved_rows, CAST(a.c AS DOUBLE) / 100 AS revenue,
  CAST(sum(b.c) AS DOUBLE) / 100 AS revenue_28d
FROM g a JOIN g b ON a.merch_name IS NOT DISTINCT FROM b.merch_name AND b.txn_date BETWEEN a.txn_date - 27 AND a.txn_date
GROUP BY a.merch_name, a.txn_date, a.approved_rows, a.c"""
