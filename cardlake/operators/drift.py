"""Does a new batch look like the ones before it? Distance between its labels and theirs.

Rows are read once, into counts per batch and label. A batch's history is a running
sum over those counts, so it costs no further read of earlier batches' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMNS = ["card_company", "merch_cat", "currency", "pay_meth", "txn_type", "txn_status"]


def batch_label_drift(df: DataFrame) -> DataFrame:
    """Per batch and label column: distance of its mix from all earlier batches', and its new values.

    ``drift`` is half the sum of the differences between the shares of each value: 0
    for the same mix, 1 for nothing in common. NULL counts as a value. Batches are in
    the order of their first landing; one without earlier batches has NULLs.
    """
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in LABEL_COLUMNS])
    counts = (
        df.select("job_id", "landed_at", F.inline(labels))
        .groupBy("job_id", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
    )
    batches = counts.where(F.col("column_name") == LABEL_COLUMNS[0]).groupBy("job_id").agg(
        F.sum("n").alias("size"), F.unix_micros(F.min("landed_at")).alias("us")
    )
    # One row per batch, in one order.
    before = Window.orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    batches = batches.withColumn("past_size", F.sum("size").over(before))
    same_value = Window.partitionBy("column_name", "value").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    known = counts.drop("landed_at").join(batches, "job_id").withColumn("past", F.coalesce(F.sum("n").over(same_value), F.lit(0)))

    def whole(name: str):
        return F.col(name).cast("decimal(19,0)")

    # Shares as whole numbers over size * past_size, so that the order of adding doesn't matter.
    apart = F.sum(F.abs(whole("n") * whole("past_size") - whole("past") * whole("size")))
    gone = (whole("past_size") - F.sum("past")) * whole("size")
    total = F.col("size").cast("double") * F.col("past_size").cast("double")
    has_past = F.col("past_size").isNotNull()
    new = F.col("past") == 0
    return known.groupBy("job_id", "column_name", "size", "past_size").agg(
        ((apart + gone).cast("double") / (total * 2)).alias("drift"),
        F.when(has_past, F.count_if(new)).alias("new_values"),
        F.when(has_past, F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0))).alias("new_value_rows"),
    ).select("job_id", "column_name", "drift", "new_values", "new_value_rows")


# The same result stated in SQL (DuckDB dialect).
BATCH_LABEL_DRIFT_SQL = f"""WITH
l AS ({" UNION ALL ".join(f"SELECT job_id, '{c}' AS column_name, {c} AS value FROM card_txns" for c in LABEL_COLUMNS)}),
b AS (SELECT job_id, min(landed_at) AS first_at, count(*) AS size FROM card_txns GROUP BY job_id),
n AS (SELECT job_id, column_name, value, count(*) AS n FROM l GROUP BY ALL),
past AS (SELECT x.job_id, sum(y.size) AS past_size FROM b x JOIN b y ON y.first_at < x.first_at GROUP BY x.job_id),
h AS (
  SELECT x.job_id, n.column_name, n.value, sum(n.n) AS n FROM b x JOIN b y ON y.first_at < x.first_at JOIN n ON n.job_id = y.job_id
  GROUP BY ALL
),
v AS (
  SELECT coalesce(n.job_id, h.job_id) AS job_id, coalesce(n.column_name, h.column_name) AS column_name, n.n AS own, h.n AS earlier
  FROM n FULL JOIN h ON n.job_id = h.job_id AND n.column_name = h.column_name AND n.value IS NOT DISTINCT FROM h.value
)
SELECT job_id, column_name,
  CASE WHEN any_value(past_size) IS NOT NULL
    THEN CAST(sum(abs(coalesce(own, 0) * past_size - coalesce(earlier, 0) * size)) AS DOUBLE)
      / any_value(2 * CAST(size AS DOUBLE) * CAST(past_size AS DOUBLE)) END AS drift,
  CASE WHEN any_value(past_size) IS NOT NULL THEN count(*) FILTER (WHERE earlier IS NULL) END AS new_values,
  CASE WHEN any_value(past_size) IS NOT NULL THEN CAST(coalesce(sum(own) FILTER (WHERE earlier IS NULL), 0) AS BIGINT) END AS new_value_rows
FROM v JOIN b USING (job_id) LEFT JOIN past USING (job_id) GROUP BY job_id, column_name"""
