"""The ten batch reports over the stored landed-transaction table.

Each function takes a session and the folder holding the tables and
returns the report over every batch at once (grouped by ``job_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import reports
from cardlake.sources.tables import card_txns


def high_risk_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declined Travel or Dining transactions above 50,000 once rounded to a unit."""
    return reports.high_risk_txns(card_txns(spark, tables_dir))


def merchant_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, revenue, mean ticket and approval rate per merchant and category."""
    return reports.merchant_performance(card_txns(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved spend per cardholder and card company, banded in three tiers."""
    return reports.customer_segments(card_txns(spark, tables_dir))


def fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards declined at least ``min_declines`` times on one calendar (UTC) day."""
    return reports.fraud_alerts(card_txns(spark, tables_dir))


def category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved plus pending revenue and volume per merchant category and city."""
    return reports.category_revenue(card_txns(spark, tables_dir))


def reversal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed amount, count and a risk score per cardholder and card company."""
    return reports.reversal_impact(card_txns(spark, tables_dir))


def bill_cycle_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cardholders with at least ``min_txns`` rows under one billing-cycle label."""
    return reports.bill_cycle_anomalies(card_txns(spark, tables_dir))


def payment_method_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved count and volume, mean approved ticket and success rate per method."""
    return reports.payment_method_efficiency(card_txns(spark, tables_dir))


def geographic_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decline count, mean declined amount and a rounded risk score per city."""
    return reports.geographic_risk(card_txns(spark, tables_dir))


def card_company_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total count, approved and declined amounts and approval rate per card company."""
    return reports.card_company_performance(card_txns(spark, tables_dir))


def late_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late files changed each batch's ten reports."""
    return reports.late_file_impact(card_txns(spark, tables_dir))
