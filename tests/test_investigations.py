"""Declined purchases, refunds and the fraud work list on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from cardlake.operators import investigations

from test_cards import SCHEMA, line


def declined(at, **fields):
    return line(at=at, txn_status="Declined", **fields)


def test_what_became_of_declined_purchases(spark):
    rows = [
        declined("2026-03-01 23:00:00", pay_meth="UPI"),
        declined("2026-03-01 23:00:00", pay_meth="UPI", day=3),  # the same line sent again
        line(at="2026-03-02 23:00:00", pay_meth="NEFT", merch_name=" SHOP "),  # 24 hours later to the second
        declined("2026-03-05 10:00:00", pay_meth="UPI"),
        declined("2026-03-05 10:00:01", pay_meth="UPI", txn_amount="x"),  # a vain retry, then given up
        line(at="2026-03-06 10:00:02"),  # one second too late
        declined("2026-03-10 10:00:00", pay_meth=None, txn_amount="7.50"),
        line(at="2026-03-10 10:00:00"),  # at the same time, so no retry
        line(at="2026-03-10 11:00:00", merch_name="Other"),
        line(at="2026-03-10 11:00:00", txn_type="Refund"),
        declined("2026-03-10 10:00:00", card=None),
    ]
    got = investigations.decline_recovery(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.pay_meth: tuple(r)[1:] for r in got} == {
        "UPI": (3, 1, 1, 1, Decimal("0.00")),
        None: (1, 0, 0, 1, Decimal("7.50")),
    }


def test_refunds_above_what_was_bought(spark):
    rows = [
        line(job="late", at="2026-03-01 10:00:00", txn_amount="10.00", day=9),
        line(at="2026-03-01 12:00:00", txn_type="Refund", txn_amount="10.00"),  # covered by the other batch
        line(at="2026-03-03 12:00:00", txn_type="Refund", txn_amount="5.00"),
        line(at="2026-03-03 12:00:00", txn_type="Refund", txn_amount="1.00", merch_name="shop"),
        line(at="2026-03-04", txn_amount="6.00"),
        line(at="2026-03-05", txn_type="Refund", txn_amount="-1.00"),
        line(card="c2", at="2026-03-05", txn_type="Refund", txn_amount="2.00"),
    ]
    got = investigations.refunds_beyond_purchases(spark.createDataFrame(rows, SCHEMA)).collect()
    money = Decimal
    assert sorted((r.card_number, r.ts, r.amt, r.purchased_to_date, r.refunded_to_date) for r in got) == [
        ("c1", dt.datetime(2026, 3, 3, 12), money("1.00"), money("10.00"), money("16.00")),
        ("c1", dt.datetime(2026, 3, 3, 12), money("5.00"), money("10.00"), money("16.00")),
        ("c2", dt.datetime(2026, 3, 5), money("2.00"), money("0.00"), money("2.00")),
    ]


def test_cards_are_ranked_by_evidence(spark):
    burst = [declined(f"2026-03-01 1{i}:00:00", card="burst", txn_amount="1.00") for i in range(4)]
    large = [declined("2026-03-01", card=c, merch_cat="Travel", txn_amount=a) for c, a in [("big", "60000"), ("bigger", "70000"), ("also", "60000")]]
    resent = [declined("2026-03-01 10:00:00", card="resent", day=d) for d in range(1, 6)]  # one decline, sent five times
    shared = [line(card="shared", person_name=p) for p in ("ann", "bob ", "BOB")]
    table = spark.createDataFrame(burst + large + resent + shared, SCHEMA)
    got = investigations.fraud_case_queue(table).orderBy("priority").collect()
    assert [tuple(r) for r in got] == [
        ("burst", 1, 2, 0, 1, 4, 0, Decimal("4.00")),
        ("bigger", 2, 1, 1, 0, 0, 0, Decimal("70000.00")),
        ("also", 3, 1, 1, 0, 0, 0, Decimal("60000.00")),
        ("big", 4, 1, 1, 0, 0, 0, Decimal("60000.00")),
        ("shared", 5, 1, 0, 0, 0, 2, Decimal("0.00")),
    ]
    assert investigations.fraud_case_queue(table.limit(0)).count() == 0
