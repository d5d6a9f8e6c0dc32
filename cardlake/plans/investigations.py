"""Fraud and revenue work lists over the stored landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import investigations
from cardlake.sources.tables import card_txns


def decline_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment method, what became of declined purchases and the revenue given up."""
    return investigations.decline_recovery(card_txns(spark, tables_dir))


def refunds_beyond_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds that bring a card's refunds at a merchant above its purchases there."""
    return investigations.refunds_beyond_purchases(card_txns(spark, tables_dir))


def fraud_case_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ranked list of suspicious cards with the evidence of all card-level checks."""
    return investigations.fraud_case_queue(card_txns(spark, tables_dir))
