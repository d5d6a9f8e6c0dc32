"""Sessions and decline bursts against brute-force Python on made-up event times."""

import datetime as dt
import random

from cardlake.functions.labels import LANDED_FIELDS
from cardlake.operators import events


def _table(spark, events_by_card):
    rows = []
    for card, stamps in events_by_card.items():
        for t, status in stamps:
            values = {f: "x" for f in LANDED_FIELDS}
            values.update(card_number=card, txn_datetime=t.strftime("%Y-%m-%d %H:%M:%S"), txn_status=status, txn_amount="1.00")
            rows.append(("j", *[values[f] for f in LANDED_FIELDS]))
    return spark.createDataFrame(rows, "job_id string, " + ", ".join(f"{f} string" for f in LANDED_FIELDS))


def _made_up(seed):
    # Made-up event times: bursts of activity with gaps near 30 minutes, ties, and runs across midnight.
    rnd = random.Random(seed)
    out = {}
    for card in ("c1", "c2", "c3"):
        t = dt.datetime(2026, 1, 1, 22, 0)
        stamps = []
        for _ in range(150):
            t += rnd.choice([dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=30, seconds=1),
                             dt.timedelta(minutes=5), dt.timedelta(hours=3), dt.timedelta(hours=23, minutes=59)])
            stamps.append((t, rnd.choice(["Declined", "Declined", "Approved"])))
        rnd.shuffle(stamps)
        out[card] = stamps
    return out


def _sessions(stamps):
    times = sorted(t for t, _ in stamps)
    out, start, prev, n = [], None, None, 0
    for t in times:
        if prev is None or t - prev > dt.timedelta(minutes=30):
            if start is not None:
                out.append((start, prev, n))
            start, n = t, 0
        n += 1
        prev = t
    out.append((start, prev, n))
    return out


def _bursts(stamps):
    declined = sorted(t for t, s in stamps if s == "Declined")
    best = None
    for t in declined:
        n = sum(1 for u in declined if t <= u < t + dt.timedelta(hours=24))
        if best is None or n > best[0]:
            best = (n, t)
    return best


def test_sessions_match_brute_force(spark):
    data = _made_up(3)
    got = {}
    for r in events.card_sessions(_table(spark, data)).collect():
        got.setdefault(r.card_number, []).append((r.session_start, r.session_end, r.txn_rows))
    for card, stamps in data.items():
        assert sorted(got[card]) == _sessions(stamps)


def test_bursts_match_brute_force(spark):
    data = _made_up(5)
    got = {r.card_number: (r.max_declines_24h, r.burst_start) for r in events.decline_bursts(_table(spark, data)).collect()}
    for card, stamps in data.items():
        n, start = _bursts(stamps)
        if n > 3:
            assert got[card] == (n, start)
        else:
            assert card not in got


def test_hourly_windows_ignore_session_time_zone(spark):
    from pyspark.sql import functions as F

    data = _made_up(7)
    df = _table(spark, data)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        got = {}
        for tz in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = events.hourly_volume(df).select(F.unix_micros("window_start").alias("w"), "txn_rows").collect()
            got[tz] = sorted(map(tuple, rows))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["UTC"] == got["Asia/Kolkata"]
    assert all(w % 3_600_000_000 == 0 for w, _ in got["UTC"])
