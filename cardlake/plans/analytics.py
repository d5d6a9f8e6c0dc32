"""Cross-batch analytics over the stored landed-transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import analytics
from cardlake.sources.tables import card_txns


def merchant_performance_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant performance over every batch at once (no ``job_id`` key)."""
    return analytics.merchant_performance_all_time(card_txns(spark, tables_dir))


def reversal_rate_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant: rows, reversals, reversal rate (3 places) and reversed amount."""
    return analytics.reversal_rate_by_merchant(card_txns(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cardholder: activity, cards, time span, approved spend, band."""
    return analytics.customer_profile(card_txns(spark, tables_dir))


def monthly_spend_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved spend and count per cardholder and calendar month of the event time."""
    return analytics.monthly_spend_by_person(card_txns(spark, tables_dir))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date (NULL for unparseable times): rows, approvals, declines, rate, amount."""
    return analytics.daily_kpis(card_txns(spark, tables_dir))


def net_spend_by_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved purchases, approved refunds and their difference per cardholder."""
    return analytics.net_spend_by_person(card_txns(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of the event time (NULL hour for unparseable times): activity and decline rate."""
    return analytics.hour_of_day_profile(card_txns(spark, tables_dir))


def category_city_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved plus pending revenue by category and city, with subtotals and a total."""
    return analytics.category_city_rollup(card_txns(spark, tables_dir))


def decline_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily decline rate per card company with a trailing ``days``-day rate."""
    return analytics.decline_rate_trend(card_txns(spark, tables_dir))


def batch_over_batch_card_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each batch's approval rate per card company next to the previous batch's."""
    return analytics.batch_over_batch_card_company(card_txns(spark, tables_dir))


def top_merchants_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` merchants with the highest revenue (all statuses) in each batch."""
    return analytics.top_merchants_per_batch(card_txns(spark, tables_dir))


def top_spenders_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` cardholders with the most approved spend in each city."""
    return analytics.top_spenders_per_city(card_txns(spark, tables_dir))


def merchant_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants ranked within each listed category by approved amount, with their share."""
    return analytics.merchant_rank_in_category(card_txns(spark, tables_dir))


def approx_distinct_cards_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL card numbers per merchant (HyperLogLog++)."""
    return analytics.approx_distinct_cards_by_merchant(card_txns(spark, tables_dir))


def approx_distinct_cardholders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL cardholder names per city and event month."""
    return analytics.approx_distinct_cardholders_by_city(card_txns(spark, tables_dir))


def amount_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per listed category."""
    return analytics.amount_quantiles_by_category(card_txns(spark, tables_dir))


def customer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholder segments by k-means; one row per cardholder with its cluster and features."""
    from cardlake.operators import learn

    return learn.customer_clusters(card_txns(spark, tables_dir))


def decline_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the newest batches' transactions with a model trained on the earlier ones."""
    from cardlake.operators import learn

    return learn.decline_propensity(card_txns(spark, tables_dir))
