"""The ten batch reports.

Every report is a lazy ``DataFrame -> DataFrame`` function over landed rows
(the 14 text fields plus any batch columns). None of them triggers an
action, so a caller can build all ten over one cached input and Catalyst
prunes each scan to the three or four columns the report needs.

``by`` names leading group keys. The default, ``("job_id",)``, keeps
batches apart, so one plan serves every batch at once; ``by=()`` computes
a report over everything it is given.

Money is aggregated as BIGINT hundredths (see ``cardlake.functions.money``),
so sums are exact and means and rates are rounded half-up once. Labels are
compared exactly: ``amex`` and ``American Express`` are two companies, and
NULL keys form their own group. Aggregations are partial-then-final, which
also absorbs skew from a few very large keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.functions import sqlparts as S
from cardlake.functions.labels import APPROVED, DECLINED, LANDED_FIELDS, PENDING, REVERSED, is_status
from cardlake.functions.parse import CENTS, amount_of, event_date, with_cents
from cardlake.session import work_path

BATCH = ("job_id",)

# Bundle names of the reports, in bundle order.
BUNDLE_NAMES = {
    "high_risk_txns": "High_Risk_Txns",
    "merchant_performance": "Merchant_Performance",
    "customer_segments": "Customer_Segments",
    "fraud_alerts": "Fraud_Alerts",
    "category_revenue": "Category_Revenue",
    "reversal_impact": "Reversal_Impact",
    "bill_cycle_anomalies": "Bill_Cycle_Anomaly",
    "payment_method_efficiency": "Payment_Method",
    "geographic_risk": "Geographic_Risk",
    "card_company_performance": "Card_Company_Performance",
}

# Spend bands, in hundredths: above 500,000.00 is Premium, above 100,000.00 Regular.
PREMIUM_ABOVE_CENTS = 50_000_000
REGULAR_ABOVE_CENTS = 10_000_000


def _keys(by: Sequence[str], *more: str) -> list[str]:
    return [*by, *more]


def _order(by: Sequence[str], measure: str, keys: Sequence[str]) -> list[Column]:
    return (
        [F.col(k).asc_nulls_last() for k in by]
        + [F.col(measure).desc_nulls_last()]
        + [F.col(k).asc_nulls_last() for k in keys]
    )


def _sorted(df: DataFrame, ordered: bool, order: list[Column]) -> DataFrame:
    """``df`` in report order, or as is where the order would be lost (saving, counting)."""
    return df.orderBy(*order) if ordered else df


def spend_band(
    total_cents: Column, premium_above: int = PREMIUM_ABOVE_CENTS, regular_above: int = REGULAR_ABOVE_CENTS
) -> Column:
    """Premium above 500,000.00, Regular above 100,000.00, else Low-Value (NULL too).

    Band edges are in hundredths and strict.
    """
    return (
        F.when(total_cents > premium_above, "Premium")
        .when(total_cents > regular_above, "Regular")
        .otherwise("Low-Value")
    )


def high_risk_txns(
    df: DataFrame,
    by: Sequence[str] = BATCH,
    min_amount: str = "50000.50",
    categories: Sequence[str] = ("Travel", "Dining"),
) -> DataFrame:
    """Declined Travel or Dining transactions above 50,000 once rounded to a unit.

    Rounding half-up to a whole unit makes the real cut-off 50,000.50, so
    50,000.49 is left out. Every matching row is returned, repeats included;
    ``txn_amount`` comes back as DECIMAL(12,2).
    """
    amt = amount_of(df)
    cols = [*by] + [amt.alias(f) if f == "txn_amount" else F.col(f) for f in LANDED_FIELDS]
    return df.where(
        is_status(DECLINED)
        & F.col("merch_cat").isin(list(categories))
        & (amt >= F.lit(min_amount).cast("decimal(12,2)"))
    ).select(*cols)


def merchant_performance(df: DataFrame, by: Sequence[str] = BATCH, ordered: bool = True) -> DataFrame:
    """Volume, revenue, mean ticket and approval rate per merchant and category.

    Revenue counts rows of every status (declined and reversed included); a
    NULL amount counts in ``total_txns`` but not in the sum or the mean.
    """
    df = with_cents(df)
    keys = ["merch_name", "merch_cat"]
    agg = df.groupBy(*_keys(by, *keys)).agg(
        F.count(F.lit(1)).alias("total_txns"),
        money.sum2(F.col(CENTS)).alias("total_revenue"),
        money.avg2(F.col(CENTS)).alias("avg_txn"),
        money.count_where(is_status(APPROVED)).alias("_approved"),
    )
    out = agg.select(
        *by,
        *keys,
        "total_txns",
        "total_revenue",
        "avg_txn",
        money.rate("_approved", "total_txns").alias("approval_rate_pct"),
    )
    return _sorted(out, ordered, _order(by, "total_revenue", keys))


def customer_segments(
    df: DataFrame,
    by: Sequence[str] = BATCH,
    premium_above: int = PREMIUM_ABOVE_CENTS,
    regular_above: int = REGULAR_ABOVE_CENTS,
) -> DataFrame:
    """Approved spend per cardholder and card company, banded in three tiers."""
    df = with_cents(df)
    keys = ["person_name", "card_company"]
    agg = (
        df.where(is_status(APPROVED))
        .groupBy(*_keys(by, *keys))
        .agg(
            F.sum(F.col(CENTS)).alias("_spend_cents"),
            F.count(F.lit(1)).alias("txn_count"),
            money.avg2(F.col(CENTS)).alias("avg_ticket_size"),
        )
    )
    return agg.select(
        *by,
        *keys,
        money.cents_to_double("_spend_cents").alias("total_spend"),
        "txn_count",
        "avg_ticket_size",
        spend_band(F.col("_spend_cents"), premium_above, regular_above).alias("customer_segment"),
    )


def fraud_alerts(df: DataFrame, by: Sequence[str] = BATCH, min_declines: int = 4) -> DataFrame:
    """Cards declined at least ``min_declines`` times on one calendar (UTC) day.

    NULL card numbers and unparseable times form groups like any other value.
    """
    return (
        df.where(is_status(DECLINED))
        .groupBy(*by, "card_number", event_date("txn_datetime").alias("txn_date"))
        .agg(F.count(F.lit(1)).alias("decline_count"))
        .where(F.col("decline_count") >= min_declines)
    )


def category_revenue(
    df: DataFrame, by: Sequence[str] = BATCH, ordered: bool = True, statuses: Sequence[str] = (APPROVED, PENDING)
) -> DataFrame:
    """Approved plus pending revenue and volume per merchant category and city."""
    df = with_cents(df)
    keys = ["merch_cat", "city"]
    out = (
        df.where(F.col("txn_status").isin(list(statuses)))
        .groupBy(*_keys(by, *keys))
        .agg(money.sum2(F.col(CENTS)).alias("category_revenue"), F.count(F.lit(1)).alias("txn_volume"))
    )
    return _sorted(out, ordered, _order(by, "category_revenue", keys))


def reversal_impact(df: DataFrame, by: Sequence[str] = BATCH, score_unit_cents: int = 10_000_000) -> DataFrame:
    """Reversed amount, count and a risk score per cardholder and card company.

    The score is the reversed total divided by 100,000, truncated toward
    zero (199,999.99 gives 1).
    """
    df = with_cents(df)
    keys = ["person_name", "card_company"]
    agg = (
        df.where(is_status(REVERSED))
        .groupBy(*_keys(by, *keys))
        .agg(F.sum(F.col(CENTS)).alias("_cents"), F.count(F.lit(1)).alias("reversal_count"))
    )
    return agg.select(
        *by,
        *keys,
        money.cents_to_double("_cents").alias("total_reversed_amount"),
        "reversal_count",
        money.trunc_div("_cents", score_unit_cents).cast("int").alias("reversal_risk_score"),
    )


def bill_cycle_anomalies(df: DataFrame, by: Sequence[str] = BATCH, min_txns: int = 51) -> DataFrame:
    """Cardholders with at least ``min_txns`` rows under one billing-cycle label.

    The label is the month name as landed, unrelated to the event time, and
    compared exactly ('March' and 'march' differ).
    """
    df = with_cents(df)
    keys = ["person_name", "bill_cyc"]
    return (
        df.groupBy(*_keys(by, *keys))
        .agg(
            F.count(F.lit(1)).alias("txns_per_cycle"),
            money.sum2(F.col(CENTS)).alias("spend_per_cycle"),
            money.avg2(F.col(CENTS)).alias("avg_per_txn"),
        )
        .where(F.col("txns_per_cycle") >= min_txns)
    )


def payment_method_efficiency(df: DataFrame, by: Sequence[str] = BATCH, ordered: bool = True) -> DataFrame:
    """Approved count and volume, mean approved ticket and success rate per method.

    ``processed_volume`` sums approved amounts each first rounded half-up to
    a whole unit (1.50 + 2.50 gives 5). Methods without an approval are
    left out. The NULL method keeps its row but has NULL ``total_txns`` and
    ``success_rate``, as a NULL key has no match among all rows.
    """
    df = with_cents(df)
    approved = is_status(APPROVED)
    unit_amount = money.half_up_div(F.col(CENTS), F.lit(100))
    agg = df.groupBy(*_keys(by, "pay_meth")).agg(
        money.count_where(approved).alias("successful_txns"),
        F.sum(F.when(approved, unit_amount)).alias("processed_volume"),
        money.avg2(F.when(approved, F.col(CENTS))).alias("avg_txn_size"),
        F.count(F.lit(1)).alias("_n"),
    )
    known = F.col("pay_meth").isNotNull()
    total = F.when(known, F.col("_n"))
    success = (money.half_up_div(F.col("successful_txns") * 10_000, F.col("_n")).cast("decimal(20,0)") / 100).cast(
        "decimal(5,2)"
    )
    out = (
        agg.where(F.col("successful_txns") > 0)
        .select(
            *by,
            "pay_meth",
            "successful_txns",
            "processed_volume",
            "avg_txn_size",
            total.alias("total_txns"),
            F.when(known, success).alias("success_rate"),
        )
    )
    return _sorted(out, ordered, _order(by, "processed_volume", ["pay_meth"]))


def geographic_risk(df: DataFrame, by: Sequence[str] = BATCH, score_unit: int = 1_000_000) -> DataFrame:
    """Decline count, mean declined amount and a rounded risk score per city.

    ``risk_score`` is count x the already rounded mean / 1,000,000, rounded
    half-up (four declines averaging 166,666.67 give 1).
    """
    df = with_cents(df)
    agg = (
        df.where(is_status(DECLINED))
        .groupBy(*_keys(by, "city"))
        .agg(F.count(F.lit(1)).alias("decline_count"), money.avg2_cents(F.col(CENTS)).alias("_avg_cents"))
    )
    score = money.half_up_div(F.col("decline_count") * F.col("_avg_cents"), F.lit(score_unit * 100))
    return agg.select(
        *by,
        "city",
        "decline_count",
        money.cents_to_double("_avg_cents").alias("avg_declined_amount"),
        score.cast("int").alias("risk_score"),
    )


def card_company_performance(df: DataFrame, by: Sequence[str] = BATCH, ordered: bool = True) -> DataFrame:
    """Total count, approved and declined amounts and approval rate per card company.

    Rows of another status add 0 to an amount, so a company without
    approvals shows 0 rather than NULL.
    """
    df = with_cents(df)
    c = F.col(CENTS)
    agg = df.groupBy(*_keys(by, "card_company")).agg(
        F.count(F.lit(1)).alias("total_txns"),
        money.sum2(F.when(is_status(APPROVED), c).otherwise(F.lit(0))).alias("approved_amount"),
        money.sum2(F.when(is_status(DECLINED), c).otherwise(F.lit(0))).alias("declined_amount"),
        money.count_where(is_status(APPROVED)).alias("_approved"),
    )
    out = agg.select(
        *by,
        "card_company",
        "total_txns",
        "approved_amount",
        "declined_amount",
        money.rate("_approved", "total_txns").alias("approval_rate_pct"),
    )
    return _sorted(out, ordered, _order(by, "approved_amount", ["card_company"]))


REPORTS = {
    "high_risk_txns": high_risk_txns,
    "merchant_performance": merchant_performance,
    "customer_segments": customer_segments,
    "fraud_alerts": fraud_alerts,
    "category_revenue": category_revenue,
    "reversal_impact": reversal_impact,
    "bill_cycle_anomalies": bill_cycle_anomalies,
    "payment_method_efficiency": payment_method_efficiency,
    "geographic_risk": geographic_risk,
    "card_company_performance": card_company_performance,
}


SORTED_REPORTS = {"merchant_performance", "category_revenue", "payment_method_efficiency", "card_company_performance"}


def all_reports(df: DataFrame, by: Sequence[str] = BATCH, ordered: bool = True) -> dict[str, DataFrame]:
    """The ten reports over ``df``, keyed by report name, in bundle order.

    ``ordered=False`` skips the four global sorts, for results that are
    saved to partitioned datasets or counted, where order is not kept.
    """
    return {
        name: fn(df, by=by, ordered=ordered) if name in SORTED_REPORTS else fn(df, by=by)
        for name, fn in REPORTS.items()
    }


# Group keys of each report after ``job_id``; the high-risk list has none.
REPORT_KEYS = {
    "high_risk_txns": None,
    "merchant_performance": ["merch_name", "merch_cat"],
    "customer_segments": ["person_name", "card_company"],
    "fraud_alerts": ["card_number", "txn_date"],
    "category_revenue": ["merch_cat", "city"],
    "reversal_impact": ["person_name", "card_company"],
    "bill_cycle_anomalies": ["person_name", "bill_cyc"],
    "payment_method_efficiency": ["pay_meth"],
    "geographic_risk": ["city"],
    "card_company_performance": ["card_company"],
}


def _compared(report: DataFrame, keys: list[str] | None) -> DataFrame:
    """``job_id``, ``before``, ``after`` and ``changed`` per report row of either version.

    ``report`` holds both versions, told apart by the column ``version``. Rows
    with the same keys are one report row. A report without keys is compared
    as a multiset of whole rows, so its ``before`` and ``after`` can exceed 1.
    """
    columns = [c for c in report.columns if c not in ("job_id", "version")]
    values = F.struct(*[c for c in columns if keys is not None and c not in keys] or [F.lit(0)])
    return report.groupBy("job_id", *(columns if keys is None else keys)).agg(
        F.count_if(F.col("version") == "before").alias("before"),
        F.count_if(F.col("version") == "after").alias("after"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("changed"),
    ).select("job_id", "before", "after", "changed")


def marked_late(df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """The landed fields of each row and whether its file was ``on_time``; rows stay where they are."""
    first = df.groupBy("job_id").agg(F.min("landed_at").alias("_first"))
    on_time = F.col("landed_at") <= F.col("_first") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return df.join(F.broadcast(first), "job_id").select("job_id", *LANDED_FIELDS, on_time.alias("on_time"))


def late_file_impact(df: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """How late files changed each batch's ten reports.

    A file is late when it landed more than ``late_after_hours`` after the
    batch's first file. Per (job_id, report): the report's rows over the
    on-time files only and over all files, and how many report rows the late
    files added, removed or changed (same keys, other values). The report
    without keys (high-risk transactions) is compared as a multiset of rows.

    Late rows are marked once and stored in the shared folder. Each report then
    reads its few columns from there and gives both versions in one aggregation.
    """
    path = work_path(df.sparkSession, "late_files", fresh=True)
    marked = marked_late(df, late_after_hours)
    marked.write.parquet(path)
    versions = F.when(F.col("on_time"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("after")))
    both = df.sparkSession.read.schema(marked.schema).parquet(path).withColumn("version", F.explode(versions))

    rows = None
    for name, report in all_reports(both, by=("job_id", "version"), ordered=False).items():
        compared = _compared(report, REPORT_KEYS[name]).withColumn("report", F.lit(BUNDLE_NAMES[name]))
        rows = compared if rows is None else rows.unionByName(compared)
    before, after = F.col("before"), F.col("after")
    changes = rows.groupBy("job_id", "report").agg(
        F.sum(before).alias("rows_before"),
        F.sum(after).alias("rows_after"),
        F.sum(F.greatest(after - before, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(before - after, F.lit(0))).alias("rows_removed"),
        F.count_if((before > 0) & (after > 0) & F.col("changed")).alias("rows_changed"),
    )
    grid = df.select("job_id").distinct().select("job_id", F.explode(F.array(*[F.lit(n) for n in BUNDLE_NAMES.values()])).alias("report"))
    counts = ["rows_before", "rows_after", "rows_added", "rows_removed", "rows_changed"]
    return grid.join(changes, ["job_id", "report"], "left").select(
        "job_id", "report", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


# ---------------------------------------------------------------------------
# The same reports stated in SQL (DuckDB dialect), per batch.

_FIELDS_AMT = ", ".join("amt AS txn_amount" if f == "txn_amount" else f for f in LANDED_FIELDS)

HIGH_RISK_TXNS_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, {_FIELDS_AMT} FROM typed
WHERE txn_status = 'Declined' AND merch_cat IN ('Travel', 'Dining') AND amt >= 50000.50"""

MERCHANT_PERFORMANCE_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, merch_name, merch_cat, count(*) AS total_txns,
  {S.sum2()} AS total_revenue, {S.avg2()} AS avg_txn,
  {S.rate3(S.count_if("txn_status = 'Approved'"), 'count(*)')} AS approval_rate_pct
FROM typed GROUP BY ALL
ORDER BY job_id, total_revenue DESC NULLS LAST, merch_name NULLS LAST, merch_cat NULLS LAST"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, person_name, card_company, {S.sum2()} AS total_spend, count(*) AS txn_count,
  {S.avg2()} AS avg_ticket_size,
  CASE WHEN sum(cents) > 50000000 THEN 'Premium' WHEN sum(cents) > 10000000 THEN 'Regular'
       ELSE 'Low-Value' END AS customer_segment
FROM typed WHERE txn_status = 'Approved' GROUP BY job_id, person_name, card_company"""

FRAUD_ALERTS_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, card_number, CAST(ts AS DATE) AS txn_date, count(*) AS decline_count
FROM typed WHERE txn_status = 'Declined' GROUP BY ALL HAVING count(*) > 3"""

CATEGORY_REVENUE_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, merch_cat, city, {S.sum2()} AS category_revenue, count(*) AS txn_volume
FROM typed WHERE txn_status IN ('Approved', 'Pending') GROUP BY ALL
ORDER BY job_id, category_revenue DESC NULLS LAST, merch_cat NULLS LAST, city NULLS LAST"""

REVERSAL_IMPACT_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, person_name, card_company, {S.sum2()} AS total_reversed_amount,
  count(*) AS reversal_count,
  CAST(CAST(sign(sum(cents)) AS BIGINT) * (abs(sum(cents)) // 10000000) AS INTEGER) AS reversal_risk_score
FROM typed WHERE txn_status = 'Reversed' GROUP BY ALL"""

BILL_CYCLE_ANOMALIES_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, person_name, bill_cyc, count(*) AS txns_per_cycle, {S.sum2()} AS spend_per_cycle,
  {S.avg2()} AS avg_per_txn
FROM typed GROUP BY ALL HAVING count(*) > 50"""

PAYMENT_METHOD_EFFICIENCY_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT job_id, pay_meth, {S.count_if("txn_status = 'Approved'")} AS ok, count(*) AS n,
    sum(CAST(round(amt, 0) AS BIGINT)) FILTER (WHERE txn_status = 'Approved') AS vol,
    {S.avg2("CASE WHEN txn_status = 'Approved' THEN cents END")} AS avg_ok
  FROM typed GROUP BY ALL
)
SELECT job_id, pay_meth, ok AS successful_txns, vol AS processed_volume, avg_ok AS avg_txn_size,
  CASE WHEN pay_meth IS NOT NULL THEN n END AS total_txns,
  CASE WHEN pay_meth IS NOT NULL THEN CAST(CAST({S.half_up_div('10000 * ok', 'n')} AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) END
    AS success_rate
FROM g WHERE ok > 0
ORDER BY job_id, processed_volume DESC NULLS LAST, pay_meth NULLS LAST"""

GEOGRAPHIC_RISK_SQL = f"""WITH {S.TYPED_CTE},
g AS (
  SELECT job_id, city, count(*) AS n, {S.half_up_div('sum(cents)', 'count(cents)')} AS avg_c
  FROM typed WHERE txn_status = 'Declined' GROUP BY ALL
)
SELECT job_id, city, n AS decline_count, CAST(avg_c AS DOUBLE) / 100 AS avg_declined_amount,
  CAST({S.half_up_div('n * avg_c', '100000000')} AS INTEGER) AS risk_score
FROM g"""

CARD_COMPANY_PERFORMANCE_SQL = f"""WITH {S.TYPED_CTE}
SELECT job_id, card_company, count(*) AS total_txns,
  {S.sum2("CASE WHEN txn_status = 'Approved' THEN cents ELSE 0 END")} AS approved_amount,
  {S.sum2("CASE WHEN txn_status = 'Declined' THEN cents ELSE 0 END")} AS declined_amount,
  {S.rate3(S.count_if("txn_status = 'Approved'"), 'count(*)')} AS approval_rate_pct
FROM typed GROUP BY ALL
ORDER BY job_id, approved_amount DESC NULLS LAST, card_company NULLS LAST"""

_BUNDLE_SQL = {
    "High_Risk_Txns": HIGH_RISK_TXNS_SQL,
    "Merchant_Performance": MERCHANT_PERFORMANCE_SQL,
    "Customer_Segments": CUSTOMER_SEGMENTS_SQL,
    "Fraud_Alerts": FRAUD_ALERTS_SQL,
    "Category_Revenue": CATEGORY_REVENUE_SQL,
    "Reversal_Impact": REVERSAL_IMPACT_SQL,
    "Bill_Cycle_Anomaly": BILL_CYCLE_ANOMALIES_SQL,
    "Payment_Method": PAYMENT_METHOD_EFFICIENCY_SQL,
    "Geographic_Risk": GEOGRAPHIC_RISK_SQL,
    "Card_Company_Performance": CARD_COMPANY_PERFORMANCE_SQL,
}

_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT job_id, 'Input' AS report, count(*) AS n FROM card_txns GROUP BY job_id"]
    + [f"SELECT job_id, '{name}', count(*) FROM ({sql}) GROUP BY job_id" for name, sql in _BUNDLE_SQL.items()]
)

_NAMES_SQL = ", ".join(f"('{n}')" for n in ["Input", *_BUNDLE_SQL])

# Rows per batch of the input and of each report, 0 where a report gives none.
REPORT_BUNDLE_SQL = f"""WITH c AS ({_COUNTS_SQL}),
names(report) AS (VALUES {_NAMES_SQL}),
jobs AS (SELECT DISTINCT job_id FROM card_txns)
SELECT jobs.job_id, names.report, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM jobs CROSS JOIN names LEFT JOIN c ON c.job_id = jobs.job_id AND c.report = names.report"""

# The same counts per (report, job_id) for the ten reports only.
REPORT_EXPORT_SQL = f"""SELECT report, job_id, row_count FROM ({REPORT_BUNDLE_SQL}) WHERE report <> 'Input'"""

# The manifest of the batch with the smallest id.
TRANSFORM_BATCH_SQL = f"""SELECT * FROM ({REPORT_BUNDLE_SQL}) WHERE job_id = (SELECT min(job_id) FROM card_txns)"""


# Report columns after job_id and the keys, for comparing two results in SQL.
_REPORT_COLUMNS = {
    "merchant_performance": ["total_txns", "total_revenue", "avg_txn", "approval_rate_pct"],
    "customer_segments": ["total_spend", "txn_count", "avg_ticket_size", "customer_segment"],
    "fraud_alerts": ["decline_count"],
    "category_revenue": ["category_revenue", "txn_volume"],
    "reversal_impact": ["total_reversed_amount", "reversal_count", "reversal_risk_score"],
    "bill_cycle_anomalies": ["txns_per_cycle", "spend_per_cycle", "avg_per_txn"],
    "payment_method_efficiency": ["successful_txns", "processed_volume", "avg_txn_size", "total_txns", "success_rate"],
    "geographic_risk": ["decline_count", "avg_declined_amount", "risk_score"],
    "card_company_performance": ["total_txns", "approved_amount", "declined_amount", "approval_rate_pct"],
}


def _changes_sql(name: str, sql: str) -> str:
    before, after = sql.replace("FROM card_txns", "FROM on_time"), sql
    keys = REPORT_KEYS[name]
    label = BUNDLE_NAMES[name]
    if keys is None:
        cols = ", ".join(["job_id", *LANDED_FIELDS])
        return f"""SELECT coalesce(b.job_id, a.job_id) AS job_id, '{label}' AS report,
  sum(coalesce(b.n, 0)) AS rows_before, sum(coalesce(a.n, 0)) AS rows_after,
  sum(greatest(coalesce(a.n, 0) - coalesce(b.n, 0), 0)) AS rows_added,
  sum(greatest(coalesce(b.n, 0) - coalesce(a.n, 0), 0)) AS rows_removed, 0 AS rows_changed
FROM (SELECT {cols}, count(*) AS n FROM ({before}) GROUP BY ALL) b
FULL OUTER JOIN (SELECT {cols}, count(*) AS n FROM ({after}) GROUP BY ALL) a
  ON {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in ["job_id", *LANDED_FIELDS])}
GROUP BY 1"""
    on = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in ["job_id", *keys])
    differs = " OR ".join(f"b.{m} IS DISTINCT FROM a.{m}" for m in _REPORT_COLUMNS[name])
    return f"""SELECT coalesce(b.job_id, a.job_id) AS job_id, '{label}' AS report,
  count(b.job_id) AS rows_before, count(a.job_id) AS rows_after,
  count(*) FILTER (WHERE b.job_id IS NULL) AS rows_added, count(*) FILTER (WHERE a.job_id IS NULL) AS rows_removed,
  count(*) FILTER (WHERE b.job_id IS NOT NULL AND a.job_id IS NOT NULL AND ({differs})) AS rows_changed
FROM ({before}) b FULL OUTER JOIN ({after}) a ON {on}
GROUP BY 1"""


# How late files (landed more than 24 hours after a batch's first file) changed each report.
LATE_FILE_IMPACT_SQL = f"""WITH on_time AS (
  SELECT c.* FROM card_txns c JOIN (SELECT job_id, min(landed_at) AS f FROM card_txns GROUP BY job_id) USING (job_id)
  WHERE c.landed_at <= f + INTERVAL 24 HOURS
),
names(report) AS (VALUES {", ".join(f"('{n}')" for n in BUNDLE_NAMES.values())}),
jobs AS (SELECT DISTINCT job_id FROM card_txns),
c AS ({" UNION ALL ".join(_changes_sql(n, q) for n, q in [
    ("high_risk_txns", HIGH_RISK_TXNS_SQL),
    ("merchant_performance", MERCHANT_PERFORMANCE_SQL),
    ("customer_segments", CUSTOMER_SEGMENTS_SQL),
    ("fraud_alerts", FRAUD_ALERTS_SQL),
    ("category_revenue", CATEGORY_REVENUE_SQL),
    ("reversal_impact", REVERSAL_IMPACT_SQL),
    ("bill_cycle_anomalies", BILL_CYCLE_ANOMALIES_SQL),
    ("payment_method_efficiency", PAYMENT_METHOD_EFFICIENCY_SQL),
    ("geographic_risk", GEOGRAPHIC_RISK_SQL),
    ("card_company_performance", CARD_COMPANY_PERFORMANCE_SQL),
])})
SELECT jobs.job_id, names.report, {", ".join(f"CAST(coalesce(c.{k}, 0) AS BIGINT) AS {k}" for k in ["rows_before", "rows_after", "rows_added", "rows_removed", "rows_changed"])}
FROM jobs CROSS JOIN names LEFT JOIN c ON c.job_id = jobs.job_id AND c.report = names.report"""
