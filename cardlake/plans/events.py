"""Event-time views over every stored landed row (the batch forms of the streaming jobs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import events
from cardlake.sources.tables import card_txns


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, approvals and approved amount per one-hour event-time window."""
    return events.hourly_volume(card_txns(spark, tables_dir))


def landing_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: files and rows landed, first and last landing time, re-sent files."""
    return events.landing_progress(card_txns(spark, tables_dir))


def decline_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with ``min_declines`` or more declines within a 24-hour span of event time."""
    return events.decline_bursts(card_txns(spark, tables_dir))


def card_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's activity sessions, split where more than ``gap_minutes`` pass without a row."""
    return events.card_sessions(card_txns(spark, tables_dir))


def card_decline_burst_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declined row inside each flagged card's busiest 24-hour span."""
    return events.decline_burst_details(card_txns(spark, tables_dir))


def merchant_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved revenue per merchant and event date, with a trailing ``days``-day total."""
    return events.merchant_daily_revenue(card_txns(spark, tables_dir))
