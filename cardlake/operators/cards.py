"""What each card did over time: features for fraud models, statements, and places of compromise.

All three read every batch at once and count a line that was landed more than once
only once per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from cardlake.functions import sqlparts as S
from cardlake.functions.labels import APPROVED, DECLINED, LANDED_FIELDS, is_status, normal_form
from cardlake.functions.parse import amount, event_date, event_month, event_ts
from cardlake.operators.events import DAY_US
from cardlake.operators.quality import LINE, line_hashes

MONEY = "decimal(22,2)"
WEEK_US = 7 * DAY_US


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per distinct line of each batch, without the files it came in."""
    return df.select(*LINE).groupBy(*LINE).agg(F.lit(1).alias("_one")).drop("_one")


def card_transactions(df: DataFrame) -> DataFrame:
    """Distinct lines with a card number and a usable event time, which is added as ``ts``."""
    return distinct_lines(df.where(F.col("card_number").isNotNull() & event_ts().isNotNull())).withColumn("ts", event_ts())


def _with_past(rows: DataFrame, bucket_us: int) -> DataFrame:
    """``rows`` by card and ``bucket`` of time, with what a bucket must know of earlier ones.

    The column ``role`` tells a bucket's ``own`` rows from the others: ``past`` rows are
    those of the week before, ``last`` is the time of the card's latest row in any earlier
    bucket, and ``first`` marks the time of the card's first row at a merchant. So no task
    holds more than one card's bucket and the week before it, however busy the card.
    """
    rows = rows.withColumn("bucket", F.floor(F.col("us") / bucket_us))
    own = F.col("later") == 0
    ahead = F.explode(F.sequence(F.lit(0), F.lit(-(-WEEK_US // bucket_us)))).alias("later")
    dealt = rows.select("*", ahead).select(
        "card_number", (F.col("bucket") + F.col("later")).alias("bucket"), "us", "amt", "is_declined", "_h1", "_h2",
        *[F.when(own, F.col(c)).alias(c) for c in ("job_id", "merch_name")],
        F.when(own, F.lit("own")).otherwise(F.lit("past")).alias("role"),
    )
    next_active = F.lead("bucket").over(Window.partitionBy("card_number").orderBy("bucket"))
    last = (
        rows.groupBy("card_number", "bucket").agg(F.max("us").alias("us"))
        .select("card_number", next_active.alias("bucket"), "us", F.lit("last").alias("role"))
        .where(F.col("bucket").isNotNull())
    )
    visits = rows.where(F.col("merch_name").isNotNull()).groupBy("card_number", "merch_name")
    first = visits.agg(F.min("us").alias("us"), F.min("bucket").alias("bucket")).withColumn("role", F.lit("first"))
    every = dealt.unionByName(last, allowMissingColumns=True).unionByName(first, allowMissingColumns=True)
    return every.repartition("card_number", "bucket")


def card_history_features(df: DataFrame, bucket_us: int = WEEK_US) -> DataFrame:
    """Each transaction with what its card had done strictly before it.

    Transactions at the same time don't see each other. ``txns_24h`` and
    ``declines_24h`` look back one day and ``amount_7d`` seven, both ends included;
    amounts that are not numbers add nothing.

    Rows move between tasks once, with two hashes of the line to tell copies by.
    """
    rows = df.where(F.col("card_number").isNotNull() & event_ts().isNotNull()).select(
        "job_id", "card_number", F.unix_micros(event_ts()).alias("us"), "merch_name", amount().alias("amt"),
        F.coalesce(is_status(DECLINED), F.lit(False)).alias("is_declined"), *line_hashes(),
    )
    # All windows read the rows in this one order, so that they are sorted once.
    line = Window.partitionBy("card_number", "bucket", "us", "merch_name", "role", "_h1", "_h2").orderBy("_h1")
    points = _with_past(rows, bucket_us).withColumn("copy", F.row_number().over(line)).where("copy = 1")
    happened = F.col("role").isin("own", "past")
    cents = F.when(happened, (F.col("amt") * 100).cast("bigint"))

    def before(span: int) -> WindowSpec:
        """All that was more than ``span`` earlier. Such a total grows from row to row and is never taken anew."""
        return Window.partitionBy("card_number", "bucket").orderBy("us").rangeBetween(Window.unboundedPreceding, -span - 1)

    def within(span: int, total: Column) -> Column:
        return F.coalesce(total.over(before(0)), F.lit(0)) - F.coalesce(total.over(before(span)), F.lit(0))

    same_visit = Window.partitionBy("card_number", "bucket", "us", "merch_name")
    first_visit = F.count_if(F.col("role") == "first").over(same_visit) > 0
    return (
        points.withColumn("known_merchant", F.col("merch_name").isNotNull() & ~first_visit)
        .select(
            "*",
            within(DAY_US, F.count_if(happened)).alias("txns_24h"),
            within(DAY_US, F.count_if(happened & F.col("is_declined"))).alias("declines_24h"),
            within(WEEK_US, F.sum(cents)).alias("_week_cents"),
            F.max("us").over(before(0)).alias("_last"),
        )
        .where(F.col("role") == "own")
        .select(
            "job_id", "card_number", F.timestamp_micros("us").alias("ts"), "merch_name", "amt", "txns_24h", "declines_24h",
            (F.col("_week_cents").cast("decimal(22,0)") / 100).cast(MONEY).alias("amount_7d"),
            F.expr("(us - _last) div 1000000").alias("seconds_since_last"),
            "known_merchant",
            "is_declined",
        )
    )


CHARGES, CREDITS = ["Purchase", "Withdrawal"], ["Refund", "Deposit"]


def card_statements(df: DataFrame) -> DataFrame:
    """Monthly statement per card; a month opens with the closing balance of the card's last active month.

    Only approved transactions with a usable time and amount count. Sums are taken per
    month first, so the running balance reads one row per card and month.
    """
    counted = is_status(APPROVED) & F.col("txn_type").isin(CHARGES + CREDITS) & amount().isNotNull()
    rows = card_transactions(df.where(counted))

    def total(types: list[str]) -> Column:
        cents = F.when(F.col("txn_type").isin(types), (amount() * 100).cast("bigint")).otherwise(F.lit(0))
        return (F.sum(cents).cast("decimal(22,0)") / 100).cast(MONEY)

    months = rows.groupBy("card_number", event_month().alias("statement_month")).agg(
        total(CHARGES).alias("charges"), total(CREDITS).alias("credits")
    )
    so_far = Window.partitionBy("card_number").orderBy("statement_month").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("charges") - F.col("credits")
    closing = F.sum(change).over(so_far)
    return months.withColumn("_closing", closing).select(
        "card_number",
        "statement_month",
        (F.col("_closing") - change).cast(MONEY).alias("opening_balance"),
        "charges",
        "credits",
        F.col("_closing").cast(MONEY).alias("closing_balance"),
    )


def compromise_points(df: DataFrame, min_declines: int = 4) -> DataFrame:
    """Per merchant, the cards used there on a day before their first repeated-decline alert.

    A card counts once for each merchant, by its first day there. ``lift`` compares a
    merchant's share of such cards with the share among all cards.
    """
    rows = card_transactions(df).select("card_number", "merch_name", "txn_status", event_date().alias("day"))
    declined = rows.where(is_status(DECLINED)).groupBy("card_number", "day").agg(F.count(F.lit(1)).alias("n"))
    alerts = declined.where(F.col("n") >= min_declines).groupBy("card_number").agg(F.min("day").alias("alert_date"))
    merchant = normal_form("merch_name")
    visits = rows.where(merchant != "").groupBy(merchant.alias("merchant"), "card_number").agg(F.min("day").alias("day"))
    exposed = F.count_if(F.col("day") < F.col("alert_date"))
    cards = F.count(F.lit(1))

    def with_alerts(first_days: DataFrame) -> DataFrame:
        return first_days.join(alerts, "card_number", "left")

    all_cards, all_exposed = with_alerts(visits.groupBy("card_number").agg(F.min("day").alias("day"))).agg(cards, exposed).first()
    share = F.col("exposed_cards") / F.col("cards")
    usual = all_exposed / all_cards if all_exposed else None
    return (
        with_alerts(visits)
        .groupBy("merchant")
        .agg(cards.alias("cards"), exposed.alias("exposed_cards"))
        .select("merchant", "cards", "exposed_cards", share.alias("exposed_share"), (share / F.lit(usual).cast("double")).alias("lift"))
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

_LINES = f"lines AS (SELECT DISTINCT job_id, {', '.join(LANDED_FIELDS)} FROM card_txns)"
_CARD_ROWS = f"""{_LINES},
c AS (SELECT * FROM (SELECT *, {S.AMT} AS amt, {S.TS} AS ts FROM lines) WHERE card_number IS NOT NULL AND ts IS NOT NULL)"""

CARD_HISTORY_FEATURES_SQL = f"""WITH {_CARD_ROWS}
SELECT job_id, card_number, ts, merch_name, amt, count(*) OVER day AS txns_24h,
  count(*) FILTER (WHERE txn_status = 'Declined') OVER day AS declines_24h,
  CAST(coalesce(sum(amt) OVER week, 0) AS DECIMAL(22,2)) AS amount_7d,
  date_diff('second', max(ts) OVER past, ts) AS seconds_since_last,
  merch_name IS NOT NULL AND coalesce(min(ts) OVER visits < ts, false) AS known_merchant,
  coalesce(txn_status = 'Declined', false) AS is_declined
FROM c WINDOW
  day AS (PARTITION BY card_number ORDER BY ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  week AS (PARTITION BY card_number ORDER BY ts RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  past AS (PARTITION BY card_number ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  visits AS (PARTITION BY card_number, merch_name)"""

CARD_STATEMENTS_SQL = f"""WITH {_CARD_ROWS},
m AS (
  SELECT card_number, CAST(date_trunc('month', ts) AS DATE) AS statement_month,
    coalesce(sum(amt) FILTER (WHERE txn_type IN ('Purchase', 'Withdrawal')), 0) AS charges,
    coalesce(sum(amt) FILTER (WHERE txn_type IN ('Refund', 'Deposit')), 0) AS credits
  FROM c WHERE amt IS NOT NULL AND txn_status = 'Approved' AND txn_type IN ('Purchase', 'Withdrawal', 'Refund', 'Deposit')
  GROUP BY ALL
)
SELECT card_number, statement_month,
  CAST(coalesce(sum(charges - credits) OVER (PARTITION BY card_number ORDER BY statement_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(22,2)) AS opening_balance,
  CAST(charges AS DECIMAL(22,2)) AS charges, CAST(credits AS DECIMAL(22,2)) AS credits,
  CAST(sum(charges - credits) OVER (PARTITION BY card_number ORDER BY statement_month) AS DECIMAL(22,2)) AS closing_balance
FROM m"""

COMPROMISE_POINTS_SQL = f"""WITH {_CARD_ROWS},
a AS (
  SELECT card_number, min(day) AS alert_date FROM (
    SELECT card_number, CAST(ts AS DATE) AS day FROM c WHERE txn_status = 'Declined' GROUP BY ALL HAVING count(*) > 3
  ) GROUP BY card_number
),
v AS (
  SELECT DISTINCT lower(regexp_replace(merch_name, '^\\s+|\\s+$', '', 'g')) AS merchant, card_number,
    coalesce(CAST(ts AS DATE) < alert_date, false) AS exposed
  FROM c LEFT JOIN a USING (card_number)
),
u AS (SELECT * FROM v WHERE merchant <> ''),
w AS (SELECT count(DISTINCT card_number) FILTER (WHERE exposed) / count(DISTINCT card_number) AS usual FROM u)
SELECT merchant, count(DISTINCT card_number) AS cards, count(DISTINCT card_number) FILTER (WHERE exposed) AS exposed_cards,
  count(DISTINCT card_number) FILTER (WHERE exposed) / count(DISTINCT card_number) AS exposed_share,
  count(DISTINCT card_number) FILTER (WHERE exposed) / count(DISTINCT card_number) / nullif(any_value(usual), 0) AS lift
FROM u, w GROUP BY merchant"""
