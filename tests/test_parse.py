"""The amount and event-time parsers against plain-Python versions on generated text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from cardlake.functions.parse import amount, event_date, event_ts

PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")
LAYOUT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]))?")


def py_amount(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not PLAIN.fullmatch(t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1e10") else None


def py_ts(s):
    if s is None:
        return None
    m = LAYOUT.fullmatch(s.strip(" "))
    if not m:
        return None
    parts = [int(p) if p else 0 for p in m.groups()]
    try:
        return dt.datetime(*parts)
    except ValueError:
        return None


amounts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,12}[.]?[0-9]{0,4} ?\Z"),
    st.sampled_from(["x", "NaN", "12,345.67", "₹450.00", "1e5", "", " ", ".", "-", "+.5", "5.", "9999999999.995"]),
)
times = st.one_of(
    st.none(),
    st.builds(
        lambda y, mo, d, h, mi, se, sep, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 24), st.integers(0, 60),
        st.integers(0, 60), st.sampled_from([" ", "T", "  "]), st.sampled_from(["", " "]),
    ),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.sampled_from(["junk", "N/A", "31/12/2026 23:10", "2026-05-04 10:00", "", "2026-02-29", "2024-02-29 12:00:00"]),
)


@settings(max_examples=5, deadline=None)
@given(values=st.lists(st.tuples(amounts, times), min_size=1, max_size=300))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame(values, "txn_amount string, txn_datetime string")
    got = df.select("txn_amount", "txn_datetime", amount().alias("a"), event_ts().alias("t"), event_date().alias("d")).collect()
    for r in got:
        assert r.a == py_amount(r.txn_amount), r
        want = py_ts(r.txn_datetime)
        assert r.t == want, r
        assert r.d == (want.date() if want else None), r
