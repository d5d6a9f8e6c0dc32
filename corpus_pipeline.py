"""From raw documents to a training mix: the corpus jobs in the order they run.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import benchmark_leaks, lines, mixing, near_duplicates, quality
from cardlake.llm.text import read_table
from cardlake.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that the quality rules reject."""
    return quality.keep_good(docs)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that many sources share."""
    return lines.clean_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark passage."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, sources mixed by weight."""
    return mixing.training_order(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("line dedup", unshared_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", unleaked_documents),
    ("source mixing", training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; their results lie in a new folder of the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_path(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
