"""Per-card jobs, label drift and the reports on late data on rows worked out by hand."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.operators import cards, drift, quality

SCHEMA = "job_id string, source_file string, landed_at timestamp, " + ", ".join(f"{f} string" for f in LANDED_FIELDS)


def line(job="a", card="c1", at="2026-03-01 10:00:00", day=1, **fields):
    """A made-up landed row."""
    usual = dict(card_number=card, txn_datetime=at, merch_name="Shop", txn_amount="10.00", txn_status="Approved", txn_type="Purchase")
    values = usual | fields
    return (job, f"{job}.csv", dt.datetime(2026, 4, day), *[values.get(f) for f in LANDED_FIELDS])


@pytest.mark.parametrize("bucket_us", [3_600_000_000, 86_400_000_000])
def test_history_holds_only_what_came_before(spark, bucket_us):
    rows = [
        line(at="2026-03-01 10:00:00", txn_amount="5.00"),
        line(at="2026-03-01 10:00:00", txn_amount="5.00"),  # the same line again
        line(job="b", at="2026-03-01 10:00:00", txn_status="Declined", merch_name="Other"),
        line(at="2026-03-02 10:00:00", txn_amount="x"),  # 24 hours later to the second
        line(at="2026-03-02 10:00:01", txn_amount="1.00"),
        line(at="2026-03-08 10:00:00", merch_name=None),
        line(at="junk"),
        line(card=None),
        line(card="c2", at="2026-03-08 10:00:00"),
    ]
    got = cards.card_history_features(spark.createDataFrame(rows, SCHEMA), bucket_us)
    found = sorted((tuple(r)[1:3] + tuple(r)[3:] for r in got.collect()), key=str)
    day = dt.datetime(2026, 3, 1, 10)
    second, amount = dt.timedelta(seconds=1), Decimal
    assert found == sorted(
        [
            ("c1", day, "Shop", amount("5.00"), 0, 0, amount("0.00"), None, False, False),
            ("c1", day, "Other", amount("10.00"), 0, 0, amount("0.00"), None, False, True),
            ("c1", day + 86_400 * second, "Shop", None, 2, 1, amount("15.00"), 86_400, True, False),
            ("c1", day + 86_401 * second, "Shop", amount("1.00"), 1, 0, amount("15.00"), 1, True, False),
            ("c1", day + 7 * 86_400 * second, None, amount("10.00"), 0, 0, amount("16.00"), 6 * 86_400 - 1, False, False),
            ("c2", day + 7 * 86_400 * second, "Shop", amount("10.00"), 0, 0, amount("0.00"), None, False, False),
        ],
        key=str,
    )


def test_statements_carry_balances_over_months(spark):
    rows = [
        line(at="2026-01-31 23:59:59", txn_amount="100.00"),
        line(at="2026-01-31 23:59:59", txn_amount="100.00", day=3),  # sent again
        line(at="2026-01-05", txn_type="Refund", txn_amount="30.50"),
        line(at="2026-04-01", txn_type="Deposit", txn_amount="100.00"),
        line(at="2026-03-01", txn_status="Declined"),
        line(at="2026-03-01", txn_type="Wire"),
        line(at="2026-03-01", txn_amount="₹5"),
    ]
    got = [tuple(r) for r in cards.card_statements(spark.createDataFrame(rows, SCHEMA)).orderBy("statement_month").collect()]
    money = [[Decimal(x) for x in row] for row in (["0.00", "100.00", "30.50", "69.50"], ["69.50", "0.00", "100.00", "-30.50"])]
    assert got == [("c1", dt.date(2026, 1, 1), *money[0]), ("c1", dt.date(2026, 4, 1), *money[1])]


def test_merchants_before_an_alert(spark):
    alert = [line(card=c, at=f"2026-03-05 1{i}:00:00", merch_name="Last", txn_status="Declined") for c in ("c1", "c2") for i in range(4)]
    rows = alert + [
        line(at="2026-03-04", merch_name=" Leak "),
        line(at="2026-03-03", merch_name="leak"),
        line(card="c2", at="2026-03-05 09:00:00", merch_name="LEAK"),  # the day of the alert is too late
        line(card="c3", at="2026-03-01", merch_name="leak"),
        line(card="c4", at="2026-03-01", merch_name=" "),
    ]
    got = {r.merchant: tuple(r)[1:] for r in cards.compromise_points(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"leak": (3, 1, pytest.approx(1 / 3), pytest.approx(1.0)), "last": (2, 0, 0.0, 0.0)}
    calm = cards.compromise_points(spark.createDataFrame(rows[-2:], SCHEMA)).collect()
    assert [tuple(r) for r in calm] == [("leak", 1, 0, 0.0, None)]


def test_drift_compares_with_all_earlier_batches(spark):
    def batch(job, day, labels):
        return [line(job=job, day=day, pay_meth=x) for x in labels]

    rows = batch("a", 1, ["UPI", "UPI"]) + batch("b", 2, ["UPI", None]) + batch("c", 2, ["NEFT"]) + batch("d", 3, ["UPI", "upi"])
    random.Random(1).shuffle(rows)
    got = drift.batch_label_drift(spark.createDataFrame(rows, SCHEMA)).where("column_name = 'pay_meth'")
    # Before d there are three UPI, one NULL and one NEFT.
    assert {r.job_id: tuple(r)[2:] for r in got.collect()} == {
        "a": (None, None, None), "b": (0.5, 1, 1), "c": (1.0, 1, 1), "d": (pytest.approx(0.5), 1, 1)
    }


def test_batches_landed_at_one_moment_are_not_before_each_other(spark):
    rows = [
        line(job="a", day=1, at="2026-03-01"), line(job="b", day=2, at="2026-03-10"),
        line(job="c", day=2, at="2026-03-20"), line(job="d", day=3, at="2026-03-15"),
    ]
    got = quality.late_data_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.job_id: r.late_rows for r in got} == {"a": 0, "b": 0, "c": 0, "d": 0}
    rows[1], rows[2] = line(job="b", day=2, at="2026-03-20"), line(job="c", day=2, at="2026-03-10")
    assert {r.job_id: r.late_rows for r in quality.late_data_report(spark.createDataFrame(rows, SCHEMA)).collect()}["d"] == 1
