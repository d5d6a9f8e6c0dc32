"""Job-log and data-quality results worked out by hand on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.operators import joblog, quality, reports

START = dt.datetime(2026, 3, 1)
LANDED = f"job_id string, source_file string, landed_at timestamp, {', '.join(f'{f} string' for f in LANDED_FIELDS)}"
LOG = (
    "job_id string, change_seq bigint, changed_at timestamp, op string, job_name string, status string, "
    "raw_path string, processed_path string, error_message string"
)


def at(hours=0.0):
    return START + dt.timedelta(hours=hours)


def landed(spark, rows):
    """A table from (job, file, hour it landed, fields that differ from 'x')."""
    data = [(job, file, at(hours), *[fields.get(f, "x") for f in LANDED_FIELDS]) for job, file, hours, fields in rows]
    return spark.createDataFrame(data, LANDED)


@pytest.fixture(scope="module")
def log(spark):
    failed = ("j1", 14, at(2), "UPDATE", None, "FAILED", None, None, "disk full")
    rows = [
        failed,
        ("j1", 16, at(8), "UPDATE", None, "TRANDFORMED", None, None, None),
        ("j1", 11, at(0), "INSERT", "cards", "CREATED", "raw/j1", None, None),
        # Two changes at one moment: the larger number is the later one.
        ("j1", 13, at(1), "UPDATE", None, "RUNNING", None, None, None),
        ("j1", 12, at(1), "UPDATE", None, "EXTRACTED", None, "out/j1", None),
        ("j1", 15, at(3), "UPDATE", None, "RUNNING", None, None, None),
        failed,
        ("j2", 21, at(0), "INSERT", "cards", "CREATED", "raw/j2", None, None),
        ("j2", 22, at(1), "UPDATE", None, "EXTRACTED", None, None, None),
        ("j3", 31, at(2), "UPDATE", None, "RUNNING", None, None, None),
        ("j4", 41, at(2.001), "INSERT", "cards", "CREATED", "raw/j4", None, None),
    ]
    return spark.createDataFrame(rows, LOG)


def test_latest_status(log):
    got = {r.job_id: tuple(r)[1:] for r in joblog.latest_job_status(log).collect()}
    assert got["j1"] == ("cards", "TRANDFORMED", "raw/j1", "out/j1", at(0), at(8), None)
    assert got["j3"] == (None, "RUNNING", None, None, at(2), at(2), None)
    assert len(got) == 4


def test_only_extracted_jobs_are_ready(log):
    assert [tuple(r) for r in joblog.ready_batches(log).collect()] == [("j2", "raw/j2", at(1))]


def test_lifecycle_counts_repeated_changes_once(log):
    got = {r.job_id: tuple(r)[1:] for r in joblog.job_lifecycle(log).collect()}
    assert got["j1"] == (at(0), at(1), at(8), at(8), 2, 1, "TRANDFORMED")
    assert got["j3"] == (None, None, None, None, 1, 0, "RUNNING")


def test_jobs_stall_after_exactly_six_hours(log):
    assert [tuple(r) for r in joblog.stalled_jobs(log).collect()] == [("j3", "RUNNING", at(2), 6.0)]


def test_reconciliation(spark, log):
    txns = landed(spark, [("j1", "a", 1, {}), ("j1", "a", 1, {}), ("j1", "b", 9, {}), ("j9", "c", 1, {})])
    got = {r.job_id: (r.landed_rows, r.landed_files, r.files_after_transform, r.issue) for r in joblog.batch_reconciliation(log, txns).collect()}
    assert got == {
        "j1": (3, 2, 1, "stale_output"), "j2": (0, 0, 0, "missing_rows"), "j3": (0, 0, 0, "missing_rows"),
        "j4": (0, 0, 0, None), "j9": (1, 1, 0, "unregistered"),
    }


def test_resent_files(spark):
    one, two, three = {"city": "1"}, {"city": "2"}, {"city": "3"}
    rows = [
        *[("A", "first", 0, line) for line in (one, one, two, {"city": None}, {"city": None, "txn_type": "y"})],
        *[("A", "again", 1, line) for line in (two, one, one)],
        *[("A", "partly", 2, line) for line in (one, three)],
        # NULL, an empty text and a value one column further along are all different lines.
        *[("A", "other", 3, line) for line in ({"city": ""}, {"city": "y", "txn_type": None})],
        ("B", "elsewhere", 4, one),
    ]
    got = {r.source_file: (r.landed_at, r.row_count, r.rows_seen_before, r.is_resend) for r in quality.resend_files(landed(spark, rows)).collect()}
    assert got == {
        "first": (at(0), 5, 0, False), "again": (at(1), 3, 3, True), "partly": (at(2), 2, 1, False),
        "other": (at(3), 2, 0, False), "elsewhere": (at(4), 1, 0, False),
    }


def test_late_rows_and_files(spark):
    def time(text):
        return {"txn_datetime": text}

    rows = [
        ("A", "a1", 0, time("2026-01-01 00:00:00")), ("A", "a1", 0, time("2026-01-05 00:00:00")),
        ("B", "b1", 5, time("2026-01-04 23:59:59")), ("B", "b1", 5, time("2026-01-05 00:00:00")),
        ("B", "b2", 29, time("soon")), ("B", "b3", 29.001, time("2026-02-01 10:00:00")),
    ]
    got = sorted(tuple(r) for r in quality.late_data_report(landed(spark, rows)).collect())
    assert got == [
        ("A", at(0), 2, 0, 0, dt.datetime(2026, 1, 1), 0),
        ("B", at(5), 4, 1, 1, dt.datetime(2026, 1, 4, 23, 59, 59), 1),
    ]


def test_labels_and_names(spark):
    rows = [
        ("A", "f", 0, {"txn_status": status, "city": city})
        for status, city in [("Approved", "Pune"), ("Approved", "Pune"), (" approved ", "pune "), ("Refunded", "PUNE"), (None, None)]
    ]
    table = landed(spark, rows)
    labels = {tuple(r)[1:] for r in quality.label_profile(table).where("column_name = 'txn_status'").collect()}
    assert labels == {("Approved", 2, "Approved"), (" approved ", 1, "Approved"), ("Refunded", 1, None), (None, 1, None)}
    assert [tuple(r) for r in quality.name_variants(table).collect()] == [("city", "pune", 3, 4, "Pune")]


def test_cards_and_merchants_with_two_faces(spark):
    rows = [
        ("A", "f", 0, {"card_number": card, "person_name": person, "merch_name": merchant, "merch_cat": category, "txn_status": status})
        for card, person, merchant, category, status in [
            ("1", "Ann", "M", "Grocery", "Declined"), ("1", "ann ", "M", "Grocery", "Approved"), ("1", None, "M", "Dining", "Approved"),
            ("2", "Ann", "N", "Travel", "Declined"), ("2", "Bob", "N", "Health", "Approved"), ("3", "Eve", "O", "Health", "Approved"),
        ]
    ]
    table = landed(spark, rows)
    assert [tuple(r) for r in quality.shared_cards(table).collect()] == [("2", 2, 2, 1)]
    got = {tuple(r) for r in quality.merchant_category_consistency(table).collect()}
    assert got == {("M", 2, "Grocery", 2 / 3), ("N", 2, "Health", 0.5)}


def test_copies_of_a_line(spark):
    table = landed(spark, [("A", "f", 3, {}), ("A", "g", 1, {}), ("B", "h", 0, {}), ("A", "f", 3, {"city": None})])
    got = Counter((r.job_id, r.city, r.copies, r.first_landed_at) for r in quality.dedupe_transactions(table).collect())
    assert got == Counter([("A", "x", 2, at(1)), ("B", "x", 1, at(0)), ("A", None, 1, at(3))])


def test_what_a_late_file_changes(spark):
    declined = {"txn_status": "Declined", "merch_cat": "Travel", "txn_amount": "60000.00", "txn_datetime": "2026-01-01 10:00:00"}
    rows = [("A", "f", 0, declined)] * 4 + [("A", "late", 25, declined), ("A", "late", 25, declined | {"city": "new"})]
    got = {r.report: tuple(r)[2:] for r in reports.late_file_impact(landed(spark, rows)).collect()}
    assert got["High_Risk_Txns"] == (4, 6, 2, 0, 0)
    assert got["Fraud_Alerts"] == (1, 1, 0, 0, 1)
    assert got["Geographic_Risk"] == (1, 2, 1, 0, 1)
    assert got["Customer_Segments"] == got["Bill_Cycle_Anomaly"] == (0, 0, 0, 0, 0)
    assert len(got) == 10
