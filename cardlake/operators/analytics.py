"""Cross-batch analytics over landed transactions.

These questions look at every batch together (a cardholder's profile, a
day's totals, a merchant's record). All of them are aggregations: partial
aggregation runs before the shuffle, so a cardholder holding a tenth of all
rows costs one pre-aggregated row per task, not a hot reducer. Windows run
only on already aggregated rows, and top-k filters become a
``WindowGroupLimit`` that trims each group before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.functions import sqlparts as S
from cardlake.functions.labels import APPROVED, DECLINED, MERCHANT_CATEGORIES, PENDING, REVERSED, is_status
from cardlake.functions.parse import CENTS, amount_of, event_date, event_hour, event_month, event_ts, with_cents
from cardlake.operators import reports


def merchant_performance_all_time(df: DataFrame) -> DataFrame:
    """Merchant performance over every batch at once (no ``job_id`` key)."""
    return reports.merchant_performance(df, by=())


def reversal_rate_by_merchant(df: DataFrame) -> DataFrame:
    """Per merchant: rows, reversals, reversal rate (3 places) and reversed amount."""
    df = with_cents(df)
    reversed_ = is_status(REVERSED)
    agg = df.groupBy("merch_name").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        money.count_where(reversed_).alias("reversed_rows"),
        money.sum2(F.when(reversed_, F.col(CENTS))).alias("reversed_amount"),
    )
    return agg.select(
        "merch_name",
        "txn_rows",
        "reversed_rows",
        money.rate("reversed_rows", "txn_rows").alias("reversal_rate_pct"),
        "reversed_amount",
    )


def customer_profile(df: DataFrame) -> DataFrame:
    """One row per cardholder: activity, cards, time span, approved spend, band."""
    df = with_cents(df)
    approved_cents = F.sum(F.when(is_status(APPROVED), F.col(CENTS)))
    agg = df.groupBy("person_name").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.countDistinct("card_number").alias("card_count"),
        F.countDistinct("card_company").alias("company_count"),
        F.min(event_ts()).alias("first_ts"),
        F.max(event_ts()).alias("last_ts"),
        approved_cents.alias("_spend"),
        money.count_where(is_status(DECLINED)).alias("decline_rows"),
    )
    return agg.select(
        "person_name",
        "txn_rows",
        "card_count",
        "company_count",
        "first_ts",
        "last_ts",
        money.cents_to_double("_spend").alias("approved_spend"),
        "decline_rows",
        reports.spend_band(F.col("_spend")).alias("segment"),
    )


def monthly_spend_by_person(df: DataFrame) -> DataFrame:
    """Approved spend and count per cardholder and calendar month of the event time."""
    df = with_cents(df)
    return (
        df.where(is_status(APPROVED) & event_ts().isNotNull())
        .groupBy("person_name", event_month().alias("month"))
        .agg(money.sum2(F.col(CENTS)).alias("spend"), F.count(F.lit(1)).alias("txn_count"))
    )


def daily_kpis(df: DataFrame) -> DataFrame:
    """Per event date (NULL for unparseable times): rows, approvals, declines, rate, amount."""
    df = with_cents(df)
    approved = is_status(APPROVED)
    agg = df.groupBy(event_date().alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        money.count_where(approved).alias("approved_rows"),
        money.count_where(is_status(DECLINED)).alias("declined_rows"),
        money.sum2(F.when(approved, F.col(CENTS))).alias("approved_amount"),
    )
    return agg.select(
        "txn_date",
        "txn_rows",
        "approved_rows",
        "declined_rows",
        money.rate("approved_rows", "txn_rows").alias("approval_rate_pct"),
        "approved_amount",
    )


def net_spend_by_person(df: DataFrame) -> DataFrame:
    """Approved purchases, approved refunds and their difference per cardholder."""
    df = with_cents(df)
    c = F.col(CENTS)
    agg = (
        df.where(is_status(APPROVED))
        .groupBy("person_name")
        .agg(
            F.sum(F.when(F.col("txn_type") == "Purchase", c)).alias("_p"),
            F.sum(F.when(F.col("txn_type") == "Refund", c)).alias("_r"),
        )
    )
    net = F.when(
        F.col("_p").isNotNull() | F.col("_r").isNotNull(),
        F.coalesce(F.col("_p"), F.lit(0)) - F.coalesce(F.col("_r"), F.lit(0)),
    )
    return agg.select(
        "person_name",
        money.cents_to_double("_p").alias("purchase_amount"),
        money.cents_to_double("_r").alias("refund_amount"),
        money.cents_to_double(net).alias("net_amount"),
    )


def hour_of_day_profile(df: DataFrame) -> DataFrame:
    """Per hour of the event time (NULL hour for unparseable times): activity and decline rate."""
    df = with_cents(df)
    agg = df.groupBy(event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        money.count_where(is_status(DECLINED)).alias("declined_rows"),
        money.avg2(F.col(CENTS)).alias("avg_amount"),
    )
    return agg.select(
        "hour",
        "txn_rows",
        "declined_rows",
        money.rate("declined_rows", "txn_rows").alias("decline_rate_pct"),
        "avg_amount",
    )


def category_city_rollup(df: DataFrame) -> DataFrame:
    """Approved plus pending revenue by category and city, with subtotals and a total.

    ``grouping_id`` tells a rolled-up NULL from a NULL label, so a NULL
    category or city keeps its own 'city' or 'category' row.
    """
    df = with_cents(df)
    agg = (
        df.where(F.col("txn_status").isin(APPROVED, PENDING))
        .rollup("merch_cat", "city")
        .agg(
            F.grouping_id().alias("_gid"),
            money.sum2(F.col(CENTS)).alias("revenue"),
            F.count(F.lit(1)).alias("txn_volume"),
        )
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "category").otherwise("total")
    return agg.select(level.alias("level"), "merch_cat", "city", "revenue", "txn_volume")


def decline_rate_trend(df: DataFrame, days: int = 7) -> DataFrame:
    """Daily decline rate per card company with a trailing ``days``-day rate."""
    daily = (
        df.where(event_ts().isNotNull())
        .groupBy("card_company", event_date().alias("txn_date"))
        .agg(
            F.count(F.lit(1)).alias("txn_rows"),
            money.count_where(is_status(DECLINED)).alias("declined_rows"),
        )
    )
    trailing = (
        Window.partitionBy("card_company")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return daily.select(
        "card_company",
        "txn_date",
        "txn_rows",
        "declined_rows",
        (F.col("declined_rows") / F.col("txn_rows")).alias("decline_rate"),
        (F.sum("declined_rows").over(trailing) / F.sum("txn_rows").over(trailing)).alias("rate_7d"),
    )


def batch_order(df: DataFrame) -> DataFrame:
    """Each batch with its first landing time and the batch landed just before it.

    One row per batch; the window sorts only that per-batch list.
    """
    firsts = df.groupBy("job_id").agg(F.min("landed_at").alias("first_landed_at"))
    w = Window.orderBy("first_landed_at", "job_id")
    return firsts.select("job_id", "first_landed_at", F.lag("job_id").over(w).alias("prev_job_id"))


def batch_over_batch_card_company(df: DataFrame) -> DataFrame:
    """Each batch's approval rate per card company next to the previous batch's."""
    rates = df.groupBy("job_id", "card_company").agg(
        money.half_up_div(money.count_where(is_status(APPROVED)) * 100_000, F.count(F.lit(1))).alias("_rate")
    )
    order = batch_order(df).select("job_id", "prev_job_id")
    prev = rates.select(
        F.col("job_id").alias("_pj"), F.col("card_company").alias("_pc"), F.col("_rate").alias("_prev")
    )
    cur = rates.join(order, "job_id", "left")
    joined = cur.join(
        prev,
        (cur["prev_job_id"] == prev["_pj"]) & cur["card_company"].eqNullSafe(prev["_pc"]),
        "left",
    )
    return joined.select(
        "job_id",
        "card_company",
        (F.col("_rate") / 1000.0).alias("approval_rate_pct"),
        "prev_job_id",
        (F.col("_prev") / 1000.0).alias("prev_approval_rate_pct"),
        ((F.col("_rate") - F.col("_prev")) / 1000.0).alias("change_pct"),
    )


def top_merchants_per_batch(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest revenue (all statuses) in each batch."""
    agg = (
        df.where(F.col("merch_name").isNotNull())
        .groupBy("job_id", "merch_name")
        .agg(F.sum(amount_of(df)).alias("revenue"), F.count(F.lit(1)).alias("txn_rows"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("job_id").orderBy(F.col("revenue").desc(), F.col("merch_name").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("job_id", F.col("rank").cast("int"), "merch_name", "revenue", "txn_rows")
    )


def top_spenders_per_city(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cardholders with the most approved spend in each city."""
    amt = amount_of(df)
    agg = (
        df.where(is_status(APPROVED) & F.col("person_name").isNotNull() & amt.isNotNull())
        .groupBy("city", "person_name")
        .agg(F.sum(amt).alias("spend"))
    )
    w = Window.partitionBy("city").orderBy(F.col("spend").desc(), F.col("person_name").asc())
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int"), "person_name", "spend")
    )


def merchant_rank_in_category(df: DataFrame, categories: Sequence[str] = MERCHANT_CATEGORIES) -> DataFrame:
    """Merchants ranked within each listed category by approved amount, with their share."""
    agg = (
        df.where(
            is_status(APPROVED) & F.col("merch_cat").isin(list(categories)) & F.col("merch_name").isNotNull()
        )
        .groupBy("merch_cat", "merch_name")
        .agg(F.sum(amount_of(df)).alias("approved_amount"))
        .where(F.col("approved_amount").isNotNull())
    )
    by_amount = Window.partitionBy("merch_cat").orderBy(F.col("approved_amount").desc())
    whole = Window.partitionBy("merch_cat")
    total = F.sum("approved_amount").over(whole).cast("double")
    return agg.select(
        "merch_cat",
        "merch_name",
        "approved_amount",
        F.rank().over(by_amount).cast("int").alias("rank"),
        F.when(total != 0, F.col("approved_amount").cast("double") / total).alias("share"),
    )


def approx_distinct_cards_by_merchant(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL card numbers per merchant (HyperLogLog++)."""
    return df.groupBy("merch_name").agg(F.approx_count_distinct("card_number", rsd).alias("distinct_cards"))


def approx_distinct_cardholders_by_city(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct non-NULL cardholder names per city and event month.

    The sketches stay small for the many small groups. Names are hashed first,
    as a sketch ignores empty text.
    """
    name = F.when(F.col("person_name").isNotNull(), F.xxhash64("person_name"))
    return (
        df.where(event_ts().isNotNull())
        .groupBy("city", event_month().alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, sketch_bits)).alias("distinct_persons"))
    )


def amount_quantiles_by_category(
    df: DataFrame, categories: Sequence[str] = MERCHANT_CATEGORIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per listed category.

    ``percentile_approx`` returns amounts that occur in the group, within
    ``1 / accuracy`` of the requested rank.
    """
    amt = amount_of(df)
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], accuracy)
    agg = (
        df.where(amt.isNotNull() & F.col("merch_cat").isin(list(categories)))
        .groupBy("merch_cat")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "merch_cat",
        "n",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


# ---------------------------------------------------------------------------
# The same questions stated in SQL (DuckDB dialect).

MERCHANT_PERFORMANCE_ALL_TIME_SQL = f"""WITH {S.TYPED_CTE}
SELECT merch_name, merch_cat, count(*) AS total_txns,
  {S.sum2()} AS total_revenue, {S.avg2()} AS avg_txn,
  {S.rate3(S.count_if("txn_status = 'Approved'"), 'count(*)')} AS approval_rate_pct
FROM typed GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, merch_name NULLS LAST, merch_cat NULLS LAST"""

REVERSAL_RATE_BY_MERCHANT_SQL = f"""WITH {S.TYPED_CTE}
SELECT merch_name, count(*) AS txn_rows, {S.count_if("txn_status = 'Reversed'")} AS reversed_rows,
  {S.rate3(S.count_if("txn_status = 'Reversed'"), 'count(*)')} AS reversal_rate_pct,
  {S.sum2("CASE WHEN txn_status = 'Reversed' THEN cents END")} AS reversed_amount
FROM typed GROUP BY ALL"""

CUSTOMER_PROFILE_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT person_name, count(*) AS txn_rows, count(DISTINCT card_number) AS card_count,
    count(DISTINCT card_company) AS company_count, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(cents) FILTER (WHERE txn_status = 'Approved') AS spend,
    {S.count_if("txn_status = 'Declined'")} AS decline_rows
  FROM typed GROUP BY ALL
)
SELECT person_name, txn_rows, card_count, company_count, first_ts, last_ts,
  CAST(spend AS DOUBLE) / 100 AS approved_spend, decline_rows,
  CASE WHEN spend > 50000000 THEN 'Premium' WHEN spend > 10000000 THEN 'Regular' ELSE 'Low-Value' END AS segment
FROM g"""

MONTHLY_SPEND_BY_PERSON_SQL = f"""WITH {S.TYPED_CTE}
SELECT person_name, CAST(date_trunc('month', ts) AS DATE) AS month, {S.sum2()} AS spend, count(*) AS txn_count
FROM typed WHERE txn_status = 'Approved' AND ts IS NOT NULL GROUP BY ALL"""

DAILY_KPIS_SQL = f"""WITH {S.TYPED_CTE}
SELECT CAST(ts AS DATE) AS txn_date, count(*) AS txn_rows,
  {S.count_if("txn_status = 'Approved'")} AS approved_rows,
  {S.count_if("txn_status = 'Declined'")} AS declined_rows,
  {S.rate3(S.count_if("txn_status = 'Approved'"), 'count(*)')} AS approval_rate_pct,
  {S.sum2("CASE WHEN txn_status = 'Approved' THEN cents END")} AS approved_amount
FROM typed GROUP BY ALL"""

NET_SPEND_BY_PERSON_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT person_name, sum(cents) FILTER (WHERE txn_type = 'Purchase') AS p,
    sum(cents) FILTER (WHERE txn_type = 'Refund') AS r
  FROM typed WHERE txn_status = 'Approved' GROUP BY ALL
)
SELECT person_name, CAST(p AS DOUBLE) / 100 AS purchase_amount, CAST(r AS DOUBLE) / 100 AS refund_amount,
  CASE WHEN p IS NOT NULL OR r IS NOT NULL THEN CAST(coalesce(p, 0) - coalesce(r, 0) AS DOUBLE) / 100 END AS net_amount
FROM g"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {S.TYPED_CTE}
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS txn_rows,
  {S.count_if("txn_status = 'Declined'")} AS declined_rows,
  {S.rate3(S.count_if("txn_status = 'Declined'"), 'count(*)')} AS decline_rate_pct,
  {S.avg2()} AS avg_amount
FROM typed GROUP BY ALL"""

CATEGORY_CITY_ROLLUP_SQL = f"""WITH {S.TYPED_CTE},
r AS (SELECT * FROM typed WHERE txn_status IN ('Approved', 'Pending'))
SELECT 'city' AS level, merch_cat, city, {S.sum2()} AS revenue, count(*) AS txn_volume FROM r GROUP BY merch_cat, city
UNION ALL
SELECT 'category', merch_cat, NULL, {S.sum2()}, count(*) FROM r GROUP BY merch_cat
UNION ALL
SELECT 'total', NULL, NULL, {S.sum2()}, count(*) FROM r"""

DECLINE_RATE_TREND_SQL = f"""WITH {S.TYPED_CTE},
d AS (
  SELECT card_company, CAST(ts AS DATE) AS txn_date, count(*) AS txn_rows,
    {S.count_if("txn_status = 'Declined'")} AS declined_rows
  FROM typed WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT a.card_company, a.txn_date, a.txn_rows, a.declined_rows,
  CAST(a.declined_rows AS DOUBLE) / a.txn_rows AS decline_rate,
  CAST(sum(b.declined_rows) AS DOUBLE) / sum(b.txn_rows) AS rate_7d
FROM d a JOIN d b ON a.card_company IS NOT DISTINCT FROM b.card_company
  AND b.txn_date BETWEEN a.txn_date - 6 AND a.txn_date
GROUP BY a.card_company, a.txn_date, a.txn_rows, a.declined_rows"""

BATCH_OVER_BATCH_CARD_COMPANY_SQL = f"""WITH
b AS (SELECT job_id, min(landed_at) AS f FROM card_txns GROUP BY job_id),
o AS (SELECT job_id, lag(job_id) OVER (ORDER BY f, job_id) AS prev_job_id FROM b),
r AS (
  SELECT job_id, card_company, {S.half_up_div("100000 * " + S.count_if("txn_status = 'Approved'"), 'count(*)')} AS rate
  FROM card_txns GROUP BY ALL
)
SELECT r.job_id, r.card_company, CAST(r.rate AS DOUBLE) / 1000 AS approval_rate_pct, o.prev_job_id,
  CAST(p.rate AS DOUBLE) / 1000 AS prev_approval_rate_pct, CAST(r.rate - p.rate AS DOUBLE) / 1000 AS change_pct
FROM r JOIN o USING (job_id)
LEFT JOIN r p ON p.job_id = o.prev_job_id AND p.card_company IS NOT DISTINCT FROM r.card_company"""

TOP_MERCHANTS_PER_BATCH_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT job_id, merch_name, CAST(sum(amt) AS DECIMAL(22,2)) AS revenue, count(*) AS txn_rows
  FROM typed WHERE merch_name IS NOT NULL GROUP BY ALL HAVING sum(amt) IS NOT NULL
),
k AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY revenue DESC, merch_name) AS rk FROM g)
SELECT job_id, CAST(rk AS INTEGER) AS rank, merch_name, revenue, txn_rows FROM k WHERE rk <= 10"""

TOP_SPENDERS_PER_CITY_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT city, person_name, CAST(sum(amt) AS DECIMAL(22,2)) AS spend FROM typed
  WHERE txn_status = 'Approved' AND person_name IS NOT NULL AND amt IS NOT NULL GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY spend DESC, person_name) AS rk FROM g)
SELECT city, CAST(rk AS INTEGER) AS rank, person_name, spend FROM k WHERE rk <= 3"""

MERCHANT_RANK_IN_CATEGORY_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT merch_cat, merch_name, CAST(sum(amt) AS DECIMAL(22,2)) AS approved_amount FROM typed
  WHERE txn_status = 'Approved' AND merch_cat IN ('Grocery', 'Electronics', 'Clothing', 'Dining', 'Travel', 'Health')
    AND merch_name IS NOT NULL
  GROUP BY ALL HAVING sum(amt) IS NOT NULL
)
SELECT merch_cat, merch_name, approved_amount,
  CAST(rank() OVER (PARTITION BY merch_cat ORDER BY approved_amount DESC) AS INTEGER) AS rank,
  CASE WHEN sum(approved_amount) OVER (PARTITION BY merch_cat) <> 0 THEN
    CAST(approved_amount AS DOUBLE) / CAST(sum(approved_amount) OVER (PARTITION BY merch_cat) AS DOUBLE) END AS share
FROM g"""

EXACT_DISTINCT_CARDS_BY_MERCHANT_SQL = """SELECT merch_name, count(DISTINCT card_number) AS distinct_cards
FROM card_txns GROUP BY merch_name"""

EXACT_DISTINCT_CARDHOLDERS_BY_CITY_SQL = f"""WITH {S.TYPED_CTE}
SELECT city, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT person_name) AS distinct_persons
FROM typed WHERE ts IS NOT NULL GROUP BY ALL"""
