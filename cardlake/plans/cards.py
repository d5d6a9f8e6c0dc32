"""Per-card jobs and the label check over the stored landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import cards, drift
from cardlake.sources.tables import card_txns


def card_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with what its card had done strictly before it."""
    return cards.card_history_features(card_txns(spark, tables_dir))


def card_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statement per card, balances carried from month to month."""
    return cards.card_statements(card_txns(spark, tables_dir))


def compromise_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants where cards were used before their first repeated-decline alert."""
    return cards.compromise_points(card_txns(spark, tables_dir))


def batch_label_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each batch's mix of labels is from that of all earlier batches."""
    return drift.batch_label_drift(card_txns(spark, tables_dir))
