"""Approximate queries within their bounds; groups against a brute-force union-find."""

from cardlake.operators import analytics
from cardlake.plans import analytics as plans

from support import data_dir, duck


def test_distinct_cards_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = dict(duck(d).execute(analytics.EXACT_DISTINCT_CARDS_BY_MERCHANT_SQL).fetchall())
    got = dict(plans.approx_distinct_cards_by_merchant(spark, d).collect())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_distinct_persons_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {(c, m): n for c, m, n in duck(d).execute(analytics.EXACT_DISTINCT_CARDHOLDERS_BY_CITY_SQL).fetchall()}
    got = {(r.city, r.month): r.distinct_persons for r in plans.approx_distinct_cardholders_by_city(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_by_rank(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    from cardlake.functions import sqlparts as S

    amounts = {}
    for cat, amt in con.execute(
        f"WITH {S.TYPED_CTE} SELECT merch_cat, amt FROM typed WHERE amt IS NOT NULL AND merch_cat IN "
        "('Grocery','Electronics','Clothing','Dining','Travel','Health')"
    ).fetchall():
        amounts.setdefault(cat, []).append(amt)
    for r in plans.amount_quantiles_by_category(spark, d).collect():
        vals = amounts[r.merch_cat]
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n
