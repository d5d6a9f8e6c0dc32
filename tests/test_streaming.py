"""Streaming jobs on made-up landed files: restarts, re-sent files and late files."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.operators import events, quality, reports
from cardlake.session import work_path
from cardlake.streaming import jobs
from support import data_dir


def _row(job, file, day, i, status="Approved", amount="100.00", cat="Grocery"):
    values = {f: f"{f}-{i}" for f in LANDED_FIELDS}
    values.update(
        txn_status=status, txn_amount=amount, merch_cat=cat, txn_datetime=f"2026-03-0{1 + i % 3} 10:00:00",
        card_number=f"c{i % 2}", person_name=f"p{i % 4}",
    )
    return (file, dt.datetime(2026, 3, day, 12), *[values[f] for f in LANDED_FIELDS], job)


@pytest.fixture()
def landed(spark):
    """Made-up files: batch A in two files plus a re-send, and a late file; batch B in one file."""
    waves = [
        [_row("A", "a1.csv", 1, i) for i in range(6)] + [_row("A", "a1.csv", 1, 0)],
        [_row("A", "a2.csv", 2, i, "Declined", "60000.00", "Travel") for i in range(6, 10)]
        + [_row("B", "b1.csv", 2, i) for i in range(3)],
        [_row("A", "a1-resend.csv", 4, i) for i in range(6)],
        [_row("A", "a3.csv", 9, i, "Declined", "70000.00", "Dining") for i in range(10, 12)],
    ]
    root = work_path(spark, "test_stream", fresh=True)
    return root, waves


def _land(spark, root, rows):
    spark.createDataFrame(rows, jobs.LANDED_SCHEMA).repartition(1).write.mode("append").partitionBy("job_id").parquet(
        f"{root}/landing"
    )


def _replay(spark, root, waves, start):
    for wave in [*waves, []]:
        if wave:
            _land(spark, root, wave)
        start(jobs.landed_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/ckpt").awaitTermination()


def _all_rows(spark, root):
    return jobs.landed_rows(spark, f"{root}/landing")


def test_dedupe_passes_each_line_once(spark, landed):
    root, waves = landed
    _replay(spark, root, waves, jobs.dedupe_landing)
    got = spark.read.parquet(f"{root}/out").select(*quality.LINE, "first_landed_at")
    want = quality.dedupe_transactions(_all_rows(spark, root)).drop("copies")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_alerts_are_not_repeated_after_restarts(spark, landed):
    root, waves = landed
    _replay(spark, root, waves, jobs.high_risk_alerts)
    got = spark.read.parquet(f"{root}/out")
    assert got.count() == 6
    assert got.select("source_file").distinct().count() == 2


def test_fraud_alerts_grow_with_late_rows(spark, landed):
    root, waves = landed
    _replay(spark, root, waves, jobs.fraud_alerts)
    got = {(r.card_number, r.txn_date): r.decline_count for r in jobs.current_fraud_alerts(spark, f"{root}/out").collect()}
    want = {
        (r.card_number, r.txn_date): r.decline_count
        for r in reports.fraud_alerts(_all_rows(spark, root), by=()).collect()
    }
    assert got == want


def test_csv_landing_stream(spark):
    from support import data_dir

    from cardlake.sources import landing
    from cardlake.sources.tables import card_txns

    rows = card_txns(spark, data_dir("sf0.001"))
    root = work_path(spark, "test_csv_stream", fresh=True)
    landing.write_landing(rows.select("job_id", *LANDED_FIELDS), f"{root}/raw/credit_card")
    stream = jobs.landed_csv_stream(spark, f"{root}/raw/credit_card", base=root)
    jobs.high_risk_alerts(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{root}/out")
    want = reports.high_risk_txns(rows)
    assert got.count() == want.count()
    assert got.where(~F.col("source_file").startswith("raw/credit_card/job_id=")).count() == 0
    key = ["job_id", "acct_num", "txn_datetime", "txn_amount"]
    assert sorted(map(tuple, got.select(*key).collect()), key=repr) == sorted(
        map(tuple, want.select(*key).collect()), key=repr
    )


def test_card_company_totals(spark, landed):
    root, waves = landed
    _replay(spark, root, waves, jobs.card_company_totals)
    got = {r[0]: tuple(r)[1:] for r in jobs.latest_snapshot(spark, f"{root}/out").collect()}
    # Row 0 landed four times: twice in one file, once in batch B and once more in the re-sent file.
    assert got["card_company-0"] == (4, 400.0, 0.0, 100.0)
    assert got["card_company-6"] == (1, 0.0, 60000.0, 0.0)
    assert len(got) == 12


def test_hourly_volume(spark, landed):
    root, waves = landed
    _replay(spark, root, waves, jobs.hourly_volume)
    got = sorted(jobs.latest_snapshot(spark, f"{root}/out").collect())
    assert [(r.window_start.day, r.window_start.hour, r.window_end.hour) for r in got] == [(d, 10, 11) for d in (1, 2, 3)]
    assert [tuple(r)[2:] for r in got] == [(8, 6, 600.0), (7, 5, 500.0), (7, 5, 500.0)]


def test_job_status_with_late_and_repeated_changes(spark):
    at = [dt.datetime(2026, 3, 1, 9, m) for m in range(4)]
    # Made-up changes: the failure arrives before the registration, and one change arrives twice.
    failed = ("j1", 12, at[1], "UPDATE", None, "FAILED", None, None, "no such folder")
    waves = [
        [failed],
        [("j1", 11, at[0], "INSERT", "cards", "CREATED", "raw/j1", None, None), failed],
        [("j1", 13, at[2], "UPDATE", None, "EXTRACTED", None, "out/j1", None), ("j2", 14, at[3], "INSERT", "x", "CREATED", "raw/j2", None, None)],
    ]
    root = work_path(spark, "test_status_stream", fresh=True)
    seen = []
    for wave in waves:
        spark.createDataFrame(wave, jobs.JOB_LOG_SCHEMA).write.mode("append").parquet(f"{root}/feed")
        jobs.job_status(jobs.change_stream(spark, f"{root}/feed"), f"{root}/out", f"{root}/ckpt").awaitTermination()
        seen.append({r.job_id: (r.status, r.error_message) for r in jobs.latest_snapshot(spark, f"{root}/out").collect()})
    assert seen == [
        {"j1": ("FAILED", "no such folder")}, {"j1": ("FAILED", "no such folder")}, {"j1": ("EXTRACTED", None), "j2": ("CREATED", None)}
    ]
    row = jobs.latest_snapshot(spark, f"{root}/out").where("job_id = 'j1'").first()
    assert (row.job_name, row.raw_path, row.processed_path, row.created_at, row.updated_at) == ("cards", "raw/j1", "out/j1", at[0], at[2])


@pytest.fixture()
def activity(spark):
    """Made-up card activity over ten days, with ties and gaps near the limits, landing in random order."""
    rng = random.Random(8)
    rows, t = [], dt.datetime(2026, 3, 1, 23)
    for i in range(400):
        t += rng.choice([dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1), dt.timedelta(hours=2)])
        values = {f: "x" for f in LANDED_FIELDS}
        values |= {"card_number": f"c{i % 3 % 2}", "txn_datetime": f"{t}", "txn_status": rng.choice(["Declined", "Approved"]), "txn_amount": f"{i}.25"}
        rows.append((f"f{i % 4}", dt.datetime(2026, 4, 1 + i % 4), *[values[f] for f in LANDED_FIELDS], "A"))
    late, rest = rows[200:201], rows[:200] + rows[201:]
    rng.shuffle(rest)
    return work_path(spark, "test_activity", fresh=True), [rest[:150], rest[150:], late]


def test_sessions_join_across_arrivals(spark, activity):
    root, waves = activity
    _replay(spark, root, waves, jobs.card_sessions)
    want = events.card_sessions(_all_rows(spark, root))
    got = jobs.current_sessions(spark, f"{root}/out")
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_late_decline_counts_only_its_own_card_again(spark, activity):
    root, waves = activity
    status = LANDED_FIELDS.index("txn_status") + 2
    late = [(*r[:status], "Declined", *r[status + 1 :]) for r in waves[2]]
    _replay(spark, root, [*waves[:2], late], jobs.decline_velocity)
    counted = spark.read.parquet(f"{root}/out/largest").groupBy("epoch").count().orderBy("epoch").collect()
    assert [r["count"] for r in counted] == [2, 2, 1]
    want = events.decline_bursts(_all_rows(spark, root))
    assert want.count() == 2
    assert sorted(map(tuple, jobs.current_bursts(spark, f"{root}/out").collect())) == sorted(map(tuple, want.collect()))


SPEC = """[{"field_name": "channel", "datatype": "STRING", "maxLength": 15},
 {"field_name": "txn_datetime", "datatype": "TIMESTAMP", "dateFormat": "dd/MM/yyyy HH:mm"},
 %s]"""
