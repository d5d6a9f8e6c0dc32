"""Removal of lines that many sites share, such as licence notes and navigation.

A line's spread is the number of distinct sources it occurs in. One small
HyperLogLog sketch per line hash estimates it; sketches merge in the
aggregation, so a line on every page is no burden for any one task. Lines whose
estimate is near the threshold get an exact count. The document with the
smallest id keeps the line, so no content is lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.text import pack, read_table
from cardlake.session import ensure_checkpoint_dir

MIN_SITES = 5
SKETCH_BITS = 10
# Three standard errors of a sketch of 2 ** 10 registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    """Hash of a line without its outer white space; null for blank lines, which only space a text out."""
    trimmed = F.trim(line, F.lit(" \t\r\f\x0b"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``site`` and ``line`` (hash) of each document's distinct lines. No source counts as a site."""
    hashes = F.transform(F.split("text", "\n"), line_hash)
    return docs.select(
        "doc_id",
        F.coalesce(F.col("source"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.array_compact(hashes))).alias("line"),
    )


def shared_lines(docs: DataFrame) -> DataFrame:
    """``line`` and ``keeper`` of lines on at least MIN_SITES sites; the keeper is the smallest doc_id."""
    lines = lines_of(docs)
    spread = (
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min("doc_id").alias("keeper"),
        )
        .where(F.col("sites") >= MIN_SITES * (1 - MARGIN))
        .checkpoint()
    )
    near = spread.where(F.col("sites") <= MIN_SITES * (1 + MARGIN)).select("line", "keeper")
    counted = (
        lines.join(near, "line")
        .select("line", "keeper", "site")
        .distinct()
        .groupBy("line", "keeper")
        .count()
        .where(F.col("count") >= MIN_SITES)
    )
    sure = spread.where(F.col("sites") > MIN_SITES * (1 + MARGIN))
    return sure.select("line", "keeper").unionByName(counted.select("line", "keeper"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), the new ``text`` and ``n_removed``, the number of lines taken out.

    Every input row stays, even if no text is left. Null texts stay null. All
    copies of a shared line go from a document that isn't its keeper.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    dropped = (
        lines_of(docs)
        .join(shared_lines(docs), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )
    rows = docs.select(pack(docs).alias("row"), "doc_id").join(dropped, "doc_id", "left")
    before = F.split("row.text", "\n")
    after = F.filter(before, lambda x: ~F.coalesce(F.array_contains("lines", line_hash(x)), F.lit(False)))
    return (
        rows.withColumn("kept", F.when(F.col("lines").isNotNull(), after))
        .withColumn("n_removed", F.when(F.col("lines").isNotNull(), F.size(before) - F.size("kept")).otherwise(0))
        .withColumn("text", F.coalesce(F.array_join("kept", "\n"), F.col("row.text")))
        .select("row", "text", "n_removed")
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """The input rows with shared lines taken out of ``text``, and ``n_chars`` to match."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    out = without_shared_lines(docs)
    return out.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_shared_lines(docs).select("row.doc_id", "text", "n_removed")
