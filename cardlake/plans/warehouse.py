"""A star schema of the landed transactions for dashboards.

Four dimensions (cardholder, card, merchant, city) hold one row per name, ignoring case
and surrounding white space, and a key that never changes. The fact table has one row
per distinct line of a batch, partitioned by batch.

A load adds the names it has not seen and replaces the facts of its batches, so loading
a batch again, also after a stop between the tables, leaves no second copy. Only one
load may run at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import sqlparts as S
from cardlake.functions.labels import LANDED_FIELDS, normal_form
from cardlake.functions.parse import AMOUNT_TYPE, amount, event_date
from cardlake.operators.quality import line_hashes
from cardlake.plans.curated import write_partitioned
from cardlake.session import work_path
from cardlake.sources.tables import card_txns

DIMENSIONS = {"cardholder": "person_name", "card": "card_number", "merchant": "merch_name", "city": "city"}
LABELS = ["merch_cat", "pay_meth", "txn_status"]


def name_of(field: str) -> Column:
    """The normal form of a field; NULL for an empty one."""
    return F.nullif(normal_form(field), F.lit(""))


def read_dimension(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """``<dimension>_key`` and ``<dimension>``, one row per name; no rows before the first load."""
    schema = f"{dimension}_key bigint, {dimension} string"
    try:
        return spark.read.schema(schema).parquet(f"{root}/dim_{dimension}")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _add_names(landed: DataFrame, root: str, dimension: str, field: str) -> None:
    """Append the names that the dimension lacks, with keys above all that it has."""
    stored = read_dimension(landed.sparkSession, root, dimension)
    key = f"{dimension}_key"
    last = stored.agg(F.max(key)).first()[0]
    names = landed.select(name_of(field).alias("name")).distinct()
    new = names.join(stored, F.col("name").eqNullSafe(F.col(dimension)), "left_anti")
    # Ids count up within a partition and leave gaps between partitions, so no task waits for another.
    number = F.monotonically_increasing_id() + (0 if last is None else last + 1)
    new.select(number.alias(key), F.col("name").alias(dimension)).write.mode("append").parquet(f"{root}/dim_{dimension}")


def fact_rows(landed: DataFrame) -> DataFrame:
    """One row per distinct line of a batch, with the names that its keys stand for.

    Copies are told by a line's hashes, so only what the fact table needs is moved.
    """
    facts = landed.select(
        *line_hashes(),
        "job_id",
        *[name_of(field).alias(dimension) for dimension, field in DIMENSIONS.items()],
        *[name_of(label).alias(label) for label in LABELS],
        event_date().alias("txn_date"),
        amount().alias("txn_amount"),
    )
    return facts.distinct().drop("_h1", "_h2")


def load_star_schema(landed: DataFrame, root: str) -> None:
    """Load all batches in ``landed``, each with every line it has, into the star schema at ``root``."""
    for dimension, field in DIMENSIONS.items():
        _add_names(landed, root, dimension, field)
    facts = fact_rows(landed)
    for dimension in DIMENSIONS:
        names = read_dimension(landed.sparkSession, root, dimension).withColumnRenamed(dimension, "_name")
        facts = facts.join(names, F.col(dimension).eqNullSafe(F.col("_name"))).drop(dimension, "_name")
    write_partitioned(facts, f"{root}/fact_transactions", ["job_id"])


def read_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The facts with the names of their keys, one row per transaction."""
    keys = [f"{dimension}_key" for dimension in DIMENSIONS]
    schema = ", ".join([*[f"{k} bigint" for k in keys], *[f"{c} string" for c in LABELS]])
    facts = spark.read.schema(f"{schema}, txn_date date, txn_amount {AMOUNT_TYPE}, job_id string").parquet(f"{root}/fact_transactions")
    for dimension, key in zip(DIMENSIONS, keys, strict=True):
        facts = facts.join(read_dimension(spark, root, dimension), key)
    return facts.select("job_id", *[c for d in DIMENSIONS for c in (f"{d}_key", d)], *LABELS, "txn_date", "txn_amount")


def transaction_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every batch into a new star schema and read the facts through their dimensions."""
    root = work_path(spark, "star_schema", fresh=True)
    load_star_schema(card_txns(spark, tables_dir), root)
    return read_star_schema(spark, root)


def _name_sql(field: str) -> str:
    return f"nullif(lower(regexp_replace({field}, '^\\s+|\\s+$', '', 'g')), '')"


# The result without its keys, whose values are free, stated in SQL (DuckDB dialect).
STAR_SCHEMA_NAMES_SQL = f"""WITH lines AS (SELECT DISTINCT job_id, {", ".join(LANDED_FIELDS)} FROM card_txns)
SELECT job_id, {", ".join(f"{_name_sql(f)} AS {d}" for d, f in DIMENSIONS.items())},
  {", ".join(f"{_name_sql(c)} AS {c}" for c in LABELS)}, CAST({S.TS} AS DATE) AS txn_date, {S.AMT} AS txn_amount
FROM lines"""
