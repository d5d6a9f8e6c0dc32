"""CSV landing round trip, file size bound, and seeded generation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.session import local_path, work_path
from cardlake.sources import landing


def test_round_trip_keeps_awkward_values(spark):
    # Made-up rows with awkward text: commas, quotes, line breaks, padding, empty and NULL.
    odd = ["a,b", 'say "hi"', "two\nlines", "  padded  ", "", None, "Velvet’s & Co", "0012", "\\back"]
    rows = []
    for i, v in enumerate(odd):
        values = {f: v if f in ("person_name", "merch_name", "city") else f"{f}{i}" for f in LANDED_FIELDS}
        rows.append(("01234" if i % 2 else "12e34", *[values[f] for f in LANDED_FIELDS]))
    df = spark.createDataFrame(rows, "job_id string, " + ", ".join(f"{f} string" for f in LANDED_FIELDS))
    root = work_path(spark, "test_landing", fresh=True)
    landing.write_landing(df, root)
    back = landing.read_landing(spark, root)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_rewrite_replaces_only_its_batch(spark):
    schema = "job_id string, " + ", ".join(f"{f} string" for f in LANDED_FIELDS)
    def row(j, v):
        return (j, *[v] * len(LANDED_FIELDS))

    root = work_path(spark, "test_landing", fresh=True)
    landing.write_landing(spark.createDataFrame([row("a", "1"), row("b", "1")], schema), root)
    landing.write_landing(spark.createDataFrame([row("a", "2")], schema), root)
    got = sorted((r.job_id, r.person_name) for r in landing.read_landing(spark, root).collect())
    assert got == [("a", "2"), ("b", "1")]


def test_file_row_bound(spark):
    schema = "job_id string, " + ", ".join(f"{f} string" for f in LANDED_FIELDS)
    df = spark.range(2500).select(F.lit("j").alias("job_id"), *[F.col("id").cast("string").alias(f) for f in LANDED_FIELDS])
    root = work_path(spark, "test_landing", fresh=True)
    landing.write_landing(df, root, max_rows_per_file=1000)
    folder = local_path(f"{root}/job_id=j")
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    counts = [sum(1 for _ in open(os.path.join(folder, f), encoding="utf-8")) - 1 for f in files]
    assert max(counts) <= 1000 and sum(counts) == 2500
