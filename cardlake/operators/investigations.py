"""Work for fraud and revenue teams: what became of declined purchases, refunds without
purchases, and one ranked list of suspicious cards.

A line that was landed more than once in a batch counts once. Running values of a card at
a merchant are taken day by day and then over the days, so a card that holds a large share
of all transactions is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import sqlparts as S
from cardlake.functions.labels import APPROVED, DECLINED, LANDED_FIELDS, is_status, normal_form
from cardlake.functions.parse import amount
from cardlake.operators import events, quality, reports
from cardlake.operators.cards import MONEY, card_transactions, distinct_lines
from cardlake.session import ensure_checkpoint_dir

VISITOR = ["card_number", "merchant"]


def _money(cents: Column) -> Column:
    return (F.coalesce(cents, F.lit(0)).cast("decimal(22,0)") / 100).cast(MONEY)


def _at_merchants(df: DataFrame) -> DataFrame:
    """Distinct lines with a card, a usable time and a merchant; adds ``merchant``, ``us``, ``day`` and ``cents``."""
    return (
        card_transactions(df.where(normal_form("merch_name") != ""))
        .withColumn("merchant", normal_form("merch_name"))
        .withColumn("us", F.unix_micros("ts"))
        .withColumn("day", F.floor(F.col("us") / events.DAY_US))
        .withColumn("cents", (amount() * 100).cast("bigint"))
    )


def decline_recovery(df: DataFrame) -> DataFrame:
    """Per payment method, the declined purchases that were retried with success, in vain or not at all.

    The retry is what the same card did at the same merchant at its next later time, if at
    most 24 hours later. That time is on the same day or the next one, so only the first
    time of each day is looked up from the day before.
    """
    rows = _at_merchants(df.where(F.col("txn_type") == "Purchase"))
    moments = rows.groupBy(*VISITOR, "day", "us").agg(F.coalesce(F.bool_or(is_status(APPROVED)), F.lit(False)).alias("approved"))
    moment = F.struct("us", "approved")
    next_day = moments.groupBy(*VISITOR, (F.col("day") - 1).alias("day")).agg(F.min(moment).alias("_tomorrow"))
    same_day = F.lead(moment).over(Window.partitionBy(*VISITOR, "day").orderBy("us"))
    retries = (
        moments.withColumn("_today", same_day)
        .join(next_day, [*VISITOR, "day"], "left")
        .withColumn("retry", F.coalesce("_today", "_tomorrow"))
        .where(F.col("retry.us") <= F.col("us") + events.DAY_US)
        .select(*VISITOR, "day", "us", F.col("retry.approved").alias("recovered"))
    )
    declined = (
        rows.where(is_status(DECLINED))
        .groupBy(*VISITOR, "day", "us", "pay_meth")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("cents"))
    )
    recovered = F.col("recovered")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return (
        declined.join(retries, [*VISITOR, "day", "us"], "left")
        .groupBy("pay_meth")
        .agg(
            F.sum("n").alias("declined_txns"),
            total(recovered).alias("recovered_txns"),
            total(~recovered).alias("retried_txns"),
            total(recovered.isNull()).alias("abandoned_txns"),
            _money(F.sum(F.when(recovered.isNull(), F.col("cents")))).alias("abandoned_amount"),
        )
    )


def refunds_beyond_purchases(df: DataFrame) -> DataFrame:
    """Approved refunds that bring a card's refunds at a merchant above its purchases there so far.

    Purchases and refunds at the refund's own time are included. Batches are taken
    together: a purchase in one covers a refund in another.
    """
    counted = is_status(APPROVED) & F.col("txn_type").isin("Purchase", "Refund") & (amount() > 0)
    rows = _at_merchants(df.where(counted))
    kinds = {"purchased": F.col("txn_type") == "Purchase", "refunded": F.col("txn_type") == "Refund"}
    moments = rows.groupBy(*VISITOR, "day", "us").agg(
        *[F.sum(F.when(which, F.col("cents")).otherwise(0)).alias(kind) for kind, which in kinds.items()]
    )
    earlier = Window.partitionBy(*VISITOR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*VISITOR, "day").agg(*[F.sum(kind).alias(kind) for kind in kinds])
    before = days.select(*VISITOR, "day", *[F.coalesce(F.sum(kind).over(earlier), F.lit(0)).alias(f"{kind}_before") for kind in kinds])
    so_far = Window.partitionBy(*VISITOR, "day").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    beyond = (
        moments.select(*VISITOR, "day", "us", *[F.sum(kind).over(so_far).alias(kind) for kind in kinds])
        .join(before, [*VISITOR, "day"])
        .select(*VISITOR, "day", "us", *[(F.col(kind) + F.col(f"{kind}_before")).alias(kind) for kind in kinds])
        .where(F.col("refunded") > F.col("purchased"))
    )
    return rows.where(kinds["refunded"]).join(beyond, [*VISITOR, "day", "us"]).select(
        "job_id", *VISITOR, "ts", amount().alias("amt"),
        _money(F.col("purchased")).alias("purchased_to_date"), _money(F.col("refunded")).alias("refunded_to_date"),
    )


def _numbered(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """``df`` with its row numbers from 1 in ``order``, which must not tie.

    Rows are sorted into ranges, and each range starts after the rows of those before it.
    The ranges are stored first, so that a lost executor can't draw them anew.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(starts, "_range").withColumn(name, F.col("_start") + F.col("_place"))


def fraud_case_queue(df: DataFrame) -> DataFrame:
    """Every card that any card-level check flags, with all evidence, most urgent first.

    The checks are large declined travel or dining transactions, days with repeated
    declines, bursts of declines within 24 hours, and use under several names. Cards with
    more kinds of evidence come first, then those with more declined money.
    """
    lines = distinct_lines(df.where(F.col("card_number").isNotNull()))
    alerts = reports.fraud_alerts(lines).where(F.col("txn_date").isNotNull()).select("card_number", "txn_date").distinct()
    found = {
        "high_risk_txns": reports.high_risk_txns(lines).groupBy("card_number").agg(F.count(F.lit(1)).alias("n")),
        "alert_days": alerts.groupBy("card_number").agg(F.count(F.lit(1)).alias("n")),
        "max_declines_24h": events.decline_bursts(lines).select("card_number", F.col("max_declines_24h").alias("n")),
        "person_count": quality.shared_cards(lines).select("card_number", F.col("person_count").alias("n")),
    }
    declined = lines.where(is_status(DECLINED)).groupBy("card_number").agg(F.sum((amount() * 100).cast("bigint")).alias("n"))
    evidence = None
    for check, cards in (found | {"declined": declined}).items():
        part = cards.select("card_number", F.lit(check).alias("check"), "n")
        evidence = part if evidence is None else evidence.unionByName(part)

    def value(check: str) -> Column:
        return F.max(F.when(F.col("check") == check, F.col("n")))

    kinds = F.count_if(F.col("check") != "declined")
    cases = (
        evidence.groupBy("card_number")
        .agg(
            kinds.alias("signal_kinds"),
            *[F.coalesce(value(check), F.lit(0)).alias(check) for check in found],
            _money(value("declined")).alias("declined_amount"),
        )
        .where(F.col("signal_kinds") > 0)
    )
    order = [F.col("signal_kinds").desc(), F.col("declined_amount").desc(), F.col("card_number").asc()]
    return _numbered(cases, "priority", order).select("card_number", "priority", "signal_kinds", *found, "declined_amount")


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect).

_LINES = f"lines AS (SELECT DISTINCT job_id, {', '.join(LANDED_FIELDS)} FROM card_txns)"
_VISITS = f"""{_LINES},
v AS (
  SELECT * FROM (
    SELECT *, {S.AMT} AS amt, {S.TS} AS ts, lower(regexp_replace(merch_name, '^\\s+|\\s+$', '', 'g')) AS merchant FROM lines
  ) WHERE card_number IS NOT NULL AND ts IS NOT NULL AND merchant <> ''
)"""

DECLINE_RECOVERY_SQL = f"""WITH {_VISITS},
p AS (SELECT * FROM v WHERE txn_type = 'Purchase'),
d AS (
  SELECT pay_meth, amt, card_number, merchant, ts,
    (SELECT min(q.ts) FROM p q WHERE q.card_number = p.card_number AND q.merchant = p.merchant AND q.ts > p.ts) AS next_ts
  FROM p WHERE txn_status = 'Declined'
),
r AS (
  SELECT d.pay_meth, d.amt, next_ts IS NOT NULL AND next_ts <= d.ts + INTERVAL 24 HOURS AS retried,
    EXISTS (SELECT 1 FROM p q WHERE q.card_number = d.card_number AND q.merchant = d.merchant AND q.ts = d.next_ts
      AND q.txn_status = 'Approved') AS approved
  FROM d
)
SELECT pay_meth, count(*) AS declined_txns, count(*) FILTER (WHERE retried AND approved) AS recovered_txns,
  count(*) FILTER (WHERE retried AND NOT approved) AS retried_txns, count(*) FILTER (WHERE NOT retried) AS abandoned_txns,
  CAST(coalesce(sum(amt) FILTER (WHERE NOT retried), 0) AS DECIMAL(22,2)) AS abandoned_amount
FROM r GROUP BY pay_meth"""

REFUNDS_BEYOND_PURCHASES_SQL = f"""WITH {_VISITS},
t AS (
  SELECT *, coalesce(sum(amt) FILTER (WHERE txn_type = 'Purchase') OVER w, 0) AS purchased_to_date,
    coalesce(sum(amt) FILTER (WHERE txn_type = 'Refund') OVER w, 0) AS refunded_to_date
  FROM v WHERE txn_status = 'Approved' AND txn_type IN ('Purchase', 'Refund') AND amt > 0
  WINDOW w AS (PARTITION BY card_number, merchant ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT job_id, card_number, merchant, ts, amt, CAST(purchased_to_date AS DECIMAL(22,2)) AS purchased_to_date,
  CAST(refunded_to_date AS DECIMAL(22,2)) AS refunded_to_date
FROM t WHERE txn_type = 'Refund' AND refunded_to_date > purchased_to_date"""


def _over_lines(sql: str) -> str:
    return sql.replace("FROM card_txns", "FROM lines")


FRAUD_CASE_QUEUE_SQL = f"""WITH {_LINES},
h AS (SELECT card_number, count(*) AS n FROM ({_over_lines(reports.HIGH_RISK_TXNS_SQL)}) GROUP BY ALL),
a AS (SELECT card_number, count(DISTINCT txn_date) AS n FROM ({_over_lines(reports.FRAUD_ALERTS_SQL)}) GROUP BY ALL),
b AS ({_over_lines(events.CARD_DECLINE_VELOCITY_SQL)}),
s AS ({_over_lines(quality.SHARED_CARDS_SQL)}),
m AS (
  SELECT card_number, coalesce(sum({S.AMT}) FILTER (WHERE txn_status = 'Declined'), 0) AS declined_amount
  FROM lines WHERE card_number IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT m.card_number, coalesce(h.n, 0) AS high_risk_txns, coalesce(a.n, 0) AS alert_days,
    coalesce(b.max_declines_24h, 0) AS max_declines_24h, coalesce(s.person_count, 0) AS person_count,
    CAST(declined_amount AS DECIMAL(22,2)) AS declined_amount
  FROM m LEFT JOIN h USING (card_number) LEFT JOIN a USING (card_number) LEFT JOIN b USING (card_number)
    LEFT JOIN s USING (card_number)
),
k AS (
  SELECT *, CAST(high_risk_txns > 0 AS BIGINT) + CAST(alert_days > 0 AS BIGINT) + CAST(max_declines_24h > 0 AS BIGINT)
    + CAST(person_count > 0 AS BIGINT) AS signal_kinds FROM c
)
SELECT card_number, row_number() OVER (ORDER BY signal_kinds DESC, declined_amount DESC, card_number) AS priority, signal_kinds,
  high_risk_txns, alert_days, max_declines_24h, person_count, declined_amount
FROM k WHERE signal_kinds > 0"""
