"""The ten reports on a small table with known answers (cut-offs, NULLs, rounding)."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.operators import reports

# Made-up rows for the test: (person, company, card, time, merchant, category, amount, method, city, status).
EDGE = [
    ("ann", "VISA", "0001", "2025-03-01 00:00:00", "m1", "Travel", "50000.49", "UPI", "Pune", "Declined"),
    ("ann", "VISA", "0001", "2025-03-01 08:00:00", "m1", "Travel", "50000.50", "UPI", "Pune", "Declined"),
    ("ann", "VISA", "0001", "2025-03-01 12:00:00", "m1", "Grocery", "399999.01", "UPI", "Pune", "Declined"),
    ("ann", "VISA", "0001", "2025-03-01 23:59:59", "m1", "Dining", None, "NEFT", "Pune", "Declined"),
    ("ann", "VISA", "0001", "2025-03-02 00:00:00", "m1", "Dining", "10.00", "NEFT", "Agra", "Declined"),
    ("bob", "amex", "0002", "2025-03-02 09:00:00", "m2", "Health", "100000.00", "UPI", "Agra", "Approved"),
    ("cy", "amex", "0003", "2025-03-02 10:00:00", "m2", "Health", "250000.50", "UPI", "Agra", "Approved"),
    ("cy", "amex", "0003", "2025-03-02 11:00:00", "m2", "Health", "249999.51", "UPI", "Agra", "Approved"),
    ("dee", "VISA", "0004", "2025-03-03 10:00:00", "m2", "Health", "500000.00", None, "Agra", "Approved"),
    ("dee", "VISA", "0004", "2025-03-03 11:00:00", "m2", "Health", "199999.99", "RTGS", "Agra", "Reversed"),
    ("dee", "VISA", "0004", "junk", "m2", "Health", "5.00", "RTGS", "Agra", "Pending"),
    ("eve", "rupay", "0005", "2025-03-04 10:00:00", "m1", "Travel", "60000.00", "UPI", "Pune", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for p, co, card, t, m, cat, amt, pay, city, st in EDGE:
        values = dict(
            person_name=p, acct_num="AC1", card_company=co, card_number=card, txn_datetime=t, merch_name=m,
            merch_cat=cat, txn_amount=amt, currency="INR", pay_meth=pay, city=city, txn_type="Purchase",
            bill_cyc="March", txn_status=st,
        )
        rows.append(("b1", "f1.csv", dt.datetime(2025, 3, 5), *[values[f] for f in LANDED_FIELDS]))
    schema = "job_id string, source_file string, landed_at timestamp, " + ", ".join(f"{f} string" for f in LANDED_FIELDS)
    return spark.createDataFrame(rows, schema)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_high_risk_cutoff(edge):
    got = reports.high_risk_txns(edge).collect()
    assert [(r.txn_datetime, r.txn_amount) for r in got] == [("2025-03-01 08:00:00", Decimal("50000.50"))]


def test_merchant_performance(edge):
    got = rows(reports.merchant_performance(edge), "merch_name", "merch_cat", "total_txns", "total_revenue", "avg_txn", "approval_rate_pct")
    assert got == sorted([
        ("m2", "Health", 6, 1300005.00, 216667.50, 66.667),
        ("m1", "Grocery", 1, 399999.01, 399999.01, 0.0),
        ("m1", "Travel", 3, 160000.99, 53333.66, 0.0),
        ("m1", "Dining", 2, 10.00, 10.00, 0.0),
    ])


def test_customer_segments_band_edges(edge):
    got = rows(reports.customer_segments(edge), "person_name", "card_company", "total_spend", "txn_count", "avg_ticket_size", "customer_segment")
    assert got == [
        ("bob", "amex", 100000.0, 1, 100000.0, "Low-Value"),
        ("cy", "amex", 500000.01, 2, 250000.01, "Premium"),
        ("dee", "VISA", 500000.0, 1, 500000.0, "Regular"),
    ]


def test_fraud_alerts_midnight(edge):
    got = rows(reports.fraud_alerts(edge), "card_number", "txn_date", "decline_count")
    assert got == [("0001", dt.date(2025, 3, 1), 4)]


def test_category_revenue_includes_pending(edge):
    got = rows(reports.category_revenue(edge), "merch_cat", "city", "category_revenue", "txn_volume")
    assert got == [("Health", "Agra", 1100005.01, 5)]


def test_reversal_truncates(edge):
    got = rows(reports.reversal_impact(edge), "person_name", "card_company", "total_reversed_amount", "reversal_count", "reversal_risk_score")
    assert got == [("dee", "VISA", 199999.99, 1, 1)]


def test_bill_cycle_empty(edge):
    assert reports.bill_cycle_anomalies(edge).count() == 0


def test_payment_method_rounding_and_null_method(edge):
    got = {r.pay_meth: tuple(r)[2:] for r in reports.payment_method_efficiency(edge).collect()}
    assert got["UPI"] == (3, 600001, 200000.0, 7, Decimal("42.86"))
    assert got[None] == (1, 500000, 500000.0, None, None)
    assert set(got) == {"UPI", None}


def test_geographic_risk_rounds(edge):
    got = rows(reports.geographic_risk(edge), "city", "decline_count", "avg_declined_amount", "risk_score")
    assert got == [("Agra", 1, 10.0, 0), ("Pune", 4, 166666.67, 1)]


def test_card_company_zero_not_null(edge):
    got = rows(reports.card_company_performance(edge), "card_company", "total_txns", "approved_amount", "declined_amount", "approval_rate_pct")
    assert got == [("VISA", 8, 500000.0, 500010.0, 12.5), ("amex", 3, 600000.01, 0.0, 100.0), ("rupay", 1, 0.0, 0.0, 0.0)]


def test_thresholds_exactly(spark):
    def table(n_rows, status):
        return spark.createDataFrame(
            [("b1", "p", "c1", "2025-01-01 10:00:00", "10.00", "March", status)] * n_rows,
            "job_id string, person_name string, card_number string, txn_datetime string, txn_amount string, bill_cyc string, txn_status string",
        )

    assert reports.bill_cycle_anomalies(table(50, "Approved")).count() == 0
    assert reports.bill_cycle_anomalies(table(51, "Approved")).collect()[0].txns_per_cycle == 51
    assert reports.fraud_alerts(table(3, "Declined")).count() == 0
    assert reports.fraud_alerts(table(4, "Declined")).count() == 1


def test_sorted_output(spark, edge):
    got = [r.total_revenue for r in reports.merchant_performance(edge).collect()]
    assert got == sorted(got, reverse=True)
