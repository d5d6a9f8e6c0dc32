"""Data-quality checks on landed transactions.

Repeated lines, re-sent files, label spellings, name variants, merchants
filed under several categories, late rows and files, and outlying amounts.
Every check is an aggregation or a join against an aggregate, so no group
of rows is ever gathered into one task or onto the driver.

A *line* is a batch's ``job_id`` with its 14 landed fields; lines equal in
all of them (NULLs equal) are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import sqlparts as S
from cardlake.functions.labels import DECLINED, LABEL_LISTS, LANDED_FIELDS, is_status, normal_form
from cardlake.functions.parse import amount_of, cents_of, event_date, event_ts
from cardlake.operators import reports

LINE = ["job_id", *LANDED_FIELDS]


def line_hashes() -> tuple[Column, Column]:
    """Two 64-bit hashes that tell lines apart where their text isn't needed."""
    # Hashing skips NULLs, so whether a field is NULL is hashed beside it.
    line = [x for c in LINE for x in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*line).alias("_h1"), F.xxhash64(F.lit(1), *line).alias("_h2")


def dedupe_transactions(df: DataFrame, task_rows: int = 750_000) -> DataFrame:
    """One row per distinct line with its number of copies and first landing time.

    Nearly every line is distinct, so a task that groups lines holds the text of nearly
    all its rows. They are dealt out first, at about ``task_rows`` to a task.
    """
    tasks = df.count() // task_rows + 1
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, *LINE) if tasks > usual else df.repartition(*LINE)
    return dealt.groupBy(*LINE).agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed_at")
    )


def resend_files(df: DataFrame) -> DataFrame:
    """Per landed file: rows, rows already delivered by an earlier file, re-send flag.

    A row was seen before when a copy of its line landed strictly earlier;
    such a copy is necessarily in another file, since a file has one landing
    time. Repeats inside one file therefore never count.

    A line's text is needed only to tell lines apart, so it is replaced by two
    64-bit hashes before anything is shuffled. Rows are then reduced to one
    row per (line, file) with its repeat count, so the window over each line
    sees one row per file that holds it.
    """
    hashed = df.select("job_id", "source_file", "landed_at", *line_hashes())
    per_file = hashed.groupBy("job_id", "source_file", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("landed_at")
    )
    first = F.min("landed_at").over(Window.partitionBy("_h1", "_h2"))
    marked = per_file.select("job_id", "source_file", "landed_at", "_n", (F.col("landed_at") > first).alias("_seen"))
    agg = marked.groupBy("job_id", "source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("_n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_seen"), F.col("_n"))), F.lit(0)).alias("rows_seen_before"),
    )
    return agg.withColumn("is_resend", F.col("rows_seen_before") == F.col("row_count"))


def _unpivot(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "raw_value") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), F.col(c).cast("string").alias("v")) for c in columns])
    return df.select(F.inline(pairs)).toDF(name, value)


def label_profile(df: DataFrame, lists: dict[str, list[str]] = LABEL_LISTS) -> DataFrame:
    """Counts of each raw value of the coded columns, mapped to its listed label.

    The label is the listed one equal to the value after removing surrounding
    white space and ignoring case; otherwise NULL ('Sept', 'Refunded', '').
    The mapping is a constant map literal, so no join is needed.
    """
    counts = _unpivot(df, list(lists)).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))
    lookup = F.create_map(
        *[x for col, labels in lists.items() for label in labels for x in (F.lit(f"{col}\u0000{label.lower()}"), F.lit(label))]
    )
    key = F.concat(F.col("column_name"), F.lit("\u0000"), normal_form("raw_value"))
    return counts.select("column_name", "raw_value", "row_count", F.try_element_at(lookup, key).alias("canonical"))


def name_variants(df: DataFrame, columns: tuple[str, ...] = ("person_name", "merch_name", "city")) -> DataFrame:
    """Names that differ only in case or surrounding white space, per column."""
    per_value = (
        _unpivot(df, list(columns))
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_value.groupBy("column_name", normal_form("raw_value").alias("normal_form")).agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("n").alias("row_count"),
        F.min_by("raw_value", F.struct((-F.col("n")).alias("k"), F.col("raw_value").alias("v"))).alias("main_value"),
    )
    return grouped.where(F.col("variant_count") >= 2)


def merchant_category_consistency(df: DataFrame) -> DataFrame:
    """Merchants filed under two or more categories, with the main one and its share."""
    per_pair = (
        df.where(F.col("merch_name").isNotNull() & F.col("merch_cat").isNotNull())
        .groupBy("merch_name", "merch_cat")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_pair.groupBy("merch_name").agg(
        F.count(F.lit(1)).alias("category_count"),
        F.min_by("merch_cat", F.struct((-F.col("n")).alias("k"), F.col("merch_cat").alias("v"))).alias("main_category"),
        F.max("n").alias("_main"),
        F.sum("n").alias("_all"),
    )
    return agg.where(F.col("category_count") >= 2).select(
        "merch_name", "category_count", "main_category", (F.col("_main") / F.col("_all")).alias("main_share")
    )


def shared_cards(df: DataFrame) -> DataFrame:
    """Cards used under two or more normalised cardholder names."""
    agg = (
        df.where(F.col("card_number").isNotNull() & F.col("person_name").isNotNull())
        .groupBy("card_number")
        .agg(
            F.countDistinct(normal_form("person_name")).alias("person_count"),
            F.count(F.lit(1)).alias("txn_rows"),
            F.count_if(is_status(DECLINED)).alias("declined_rows"),
        )
    )
    return agg.where(F.col("person_count") >= 2)


def amount_outliers(df: DataFrame, sigmas: float = 4.0, min_rows: int = 20) -> DataFrame:
    """Rows whose amount exceeds the cardholder's mean by more than ``sigmas`` deviations.

    The mean and population standard deviation come from exact integer
    sums of hundredths (count, sum, sum of squares, as DECIMAL(38,0)):
    ``std = sqrt(n * S2 - S1^2) / n``, so only the final square root and
    divisions are floating point and nothing is lost to cancellation.

    Per-person statistics are an aggregate joined back to the rows, not a
    window, and a task of the join holds only the statistics. The rows pass by
    unsorted, so a cardholder with a tenth of all rows takes no more memory.
    """
    typed = df.where(F.col("person_name").isNotNull()).select(
        "job_id", "source_file", "person_name", "txn_datetime", "merch_name", amount_of(df).alias("amt"), cents_of(df).alias("_c")
    )
    c = F.col("_c").cast("decimal(38,0)")
    sums = typed.groupBy("person_name").agg(
        F.count("_c").alias("_n"), F.sum(c).alias("_s1"), F.sum(c * c).alias("_s2")
    )
    n = F.col("_n").cast("decimal(38,0)")
    spread = n * F.col("_s2") - F.col("_s1") * F.col("_s1")
    stats = sums.where(F.col("_n") >= min_rows).select(
        "person_name",
        (F.col("_s1").cast("double") / F.col("_n") / 100).alias("person_mean"),
        (F.sqrt(spread.cast("double")) / F.col("_n") / 100).alias("person_std"),
    ).where(F.col("person_std") > 0)
    amt_d = F.col("amt").cast("double")
    joined = typed.join(stats.hint("shuffle_hash"), "person_name")
    return joined.where(amt_d > F.col("person_mean") + F.lit(sigmas) * F.col("person_std")).select(
        "job_id",
        "source_file",
        "person_name",
        "txn_datetime",
        "merch_name",
        "amt",
        "person_mean",
        "person_std",
        ((amt_d - F.col("person_mean")) / F.col("person_std")).alias("z_score"),
    )


def late_data_report(df: DataFrame, late_file_hours: int = 24) -> DataFrame:
    """Per batch: rows older than the previous batch's newest row, untimed rows, late files.

    The previous batch is the last one whose first file landed before this
    one's; of several landed at one moment, that with the least ``job_id``. Two passes: per-batch statistics, then the late counts
    against the previous batch's newest event time.
    """
    ts = event_ts()
    rows = df.select("job_id", "source_file", "landed_at", ts.alias("_ts"))
    stats = rows.groupBy("job_id").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_ts").isNull()).alias("untimed_rows"),
        F.min("_ts").alias("oldest_ts"),
        F.max("_ts").alias("_newest"),
    )
    moments = stats.groupBy("first_landed_at").agg(F.min_by("_newest", "job_id").alias("_newest_then"))
    earlier = F.lag("_newest_then").over(Window.orderBy("first_landed_at")).alias("_prev_newest")
    ordered = stats.join(moments.select("first_landed_at", earlier), "first_landed_at")
    cutoffs = ordered.select("job_id", "first_landed_at", "_prev_newest")
    late = (
        rows.join(F.broadcast(cutoffs), "job_id")
        .groupBy("job_id")
        .agg(
            F.count_if(F.col("_ts") < F.col("_prev_newest")).alias("late_rows"),
            F.countDistinct(
                F.when(
                    F.col("landed_at") > F.col("first_landed_at") + F.expr(f"INTERVAL {late_file_hours} HOURS"),
                    F.col("source_file"),
                )
            ).alias("late_files"),
        )
    )
    return ordered.join(late, "job_id").select(
        "job_id", "first_landed_at", "row_count", "untimed_rows", "late_rows", "oldest_ts", "late_files"
    )


def fraud_alert_details(df: DataFrame) -> DataFrame:
    """Every declined row behind a repeated-decline alert, with the alert's size.

    The alerts (a small aggregate) are joined back to the declined rows on
    NULL-safe keys, since NULL cards and dates form alerts too.
    """
    declined = df.where(is_status(DECLINED)).withColumn("txn_date", event_date())
    alerts = reports.fraud_alerts(df).select(
        F.col("job_id").alias("_j"), F.col("card_number").alias("_c"), F.col("txn_date").alias("_d"), "decline_count"
    )
    cond = (
        (declined["job_id"] == alerts["_j"])
        & declined["card_number"].eqNullSafe(alerts["_c"])
        & declined["txn_date"].eqNullSafe(alerts["_d"])
    )
    return declined.join(alerts, cond).select("job_id", "source_file", *LANDED_FIELDS, "txn_date", "decline_count")


# ---------------------------------------------------------------------------
# The same checks stated in SQL (DuckDB dialect).

_LINE_SQL = ", ".join(LINE)
_NORM = "lower(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'))"

DEDUPE_TRANSACTIONS_SQL = f"""SELECT {_LINE_SQL}, count(*) AS copies, min(landed_at) AS first_landed_at
FROM card_txns GROUP BY ALL"""

RESEND_FILES_SQL = f"""WITH m AS (
  SELECT job_id, source_file, landed_at,
    landed_at > min(landed_at) OVER (PARTITION BY {_LINE_SQL}) AS seen
  FROM card_txns
)
SELECT job_id, source_file, min(landed_at) AS landed_at, count(*) AS row_count,
  count(*) FILTER (WHERE seen) AS rows_seen_before,
  count(*) FILTER (WHERE seen) = count(*) AS is_resend
FROM m GROUP BY job_id, source_file"""

_LABEL_ROWS = ", ".join(f"('{c}', '{label}')" for c, labels in LABEL_LISTS.items() for label in labels)
LABEL_PROFILE_SQL = f"""WITH v AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM card_txns" for c in LABEL_LISTS)}
),
c AS (SELECT column_name, raw_value, count(*) AS row_count FROM v GROUP BY ALL),
l(column_name, label) AS (VALUES {_LABEL_ROWS})
SELECT c.column_name, c.raw_value, c.row_count, l.label AS canonical
FROM c LEFT JOIN l ON l.column_name = c.column_name AND lower(l.label) = {_NORM.format('c.raw_value')}"""

NAME_VARIANTS_SQL = f"""WITH v AS (
  UNPIVOT (SELECT person_name, merch_name, city FROM card_txns) ON person_name, merch_name, city
  INTO NAME column_name VALUE raw_value
),
c AS (SELECT column_name, raw_value, count(*) AS n FROM v GROUP BY ALL)
SELECT column_name, {_NORM.format('raw_value')} AS normal_form, count(*) AS variant_count,
  sum(n)::BIGINT AS row_count, arg_min(raw_value, (-n, raw_value)) AS main_value
FROM c GROUP BY ALL HAVING count(*) >= 2"""

MERCHANT_CATEGORY_CONSISTENCY_SQL = """WITH c AS (
  SELECT merch_name, merch_cat, count(*) AS n FROM card_txns
  WHERE merch_name IS NOT NULL AND merch_cat IS NOT NULL GROUP BY ALL
)
SELECT merch_name, count(*) AS category_count, arg_min(merch_cat, (-n, merch_cat)) AS main_category,
  CAST(max(n) AS DOUBLE) / sum(n) AS main_share
FROM c GROUP BY merch_name HAVING count(*) >= 2"""

SHARED_CARDS_SQL = f"""SELECT card_number, count(DISTINCT {_NORM.format('person_name')}) AS person_count,
  count(*) AS txn_rows, count(*) FILTER (WHERE txn_status = 'Declined') AS declined_rows
FROM card_txns WHERE card_number IS NOT NULL AND person_name IS NOT NULL
GROUP BY card_number HAVING count(DISTINCT {_NORM.format('person_name')}) >= 2"""

AMOUNT_OUTLIERS_SQL = f"""WITH {S.TYPED_CTE},
p AS (
  SELECT person_name, count(cents) AS n, sum(CAST(cents AS HUGEINT)) AS s1,
    sum(CAST(cents AS HUGEINT) * CAST(cents AS HUGEINT)) AS s2
  FROM typed WHERE person_name IS NOT NULL GROUP BY ALL HAVING count(cents) >= 20
),
q AS (
  SELECT person_name, CAST(CAST(s1 AS VARCHAR) AS DOUBLE) / n / 100 AS m, sqrt(CAST(CAST(n * s2 - s1 * s1 AS VARCHAR) AS DOUBLE)) / n / 100 AS s
  FROM p
)
SELECT t.job_id, t.source_file, t.person_name, t.txn_datetime, t.merch_name, t.amt,
  q.m AS person_mean, q.s AS person_std, (CAST(t.amt AS DOUBLE) - q.m) / q.s AS z_score
FROM typed t JOIN q USING (person_name)
WHERE q.s > 0 AND CAST(t.amt AS DOUBLE) > q.m + 4 * q.s"""

LATE_DATA_REPORT_SQL = f"""WITH {S.TYPED_CTE},
b AS (
  SELECT job_id, min(landed_at) AS first_landed_at, count(*) AS row_count,
    count(*) FILTER (WHERE ts IS NULL) AS untimed_rows, min(ts) AS oldest_ts, max(ts) AS newest
  FROM typed GROUP BY job_id
),
m AS (SELECT first_landed_at, first(newest ORDER BY job_id) AS newest FROM b GROUP BY first_landed_at),
p AS (SELECT first_landed_at, lag(newest) OVER (ORDER BY first_landed_at) AS prev_newest FROM m),
o AS (SELECT * FROM b JOIN p USING (first_landed_at))
SELECT o.job_id, o.first_landed_at, o.row_count, o.untimed_rows,
  count(*) FILTER (WHERE t.ts < o.prev_newest) AS late_rows, o.oldest_ts,
  count(DISTINCT t.source_file) FILTER (WHERE t.landed_at > o.first_landed_at + INTERVAL 24 HOURS) AS late_files
FROM o JOIN typed t USING (job_id)
GROUP BY o.job_id, o.first_landed_at, o.row_count, o.untimed_rows, o.oldest_ts"""

FRAUD_ALERT_DETAILS_SQL = f"""WITH {S.TYPED_CTE},
d AS (SELECT *, CAST(ts AS DATE) AS txn_date FROM typed WHERE txn_status = 'Declined'),
a AS (SELECT job_id, card_number, txn_date, count(*) AS decline_count FROM d GROUP BY ALL HAVING count(*) > 3)
SELECT d.job_id, d.source_file, {", ".join("d." + f for f in LANDED_FIELDS)}, d.txn_date, a.decline_count
FROM d JOIN a ON d.job_id = a.job_id AND d.card_number IS NOT DISTINCT FROM a.card_number
  AND d.txn_date IS NOT DISTINCT FROM a.txn_date"""
