"""Plan shape of the reports: one scan each, no join in the payment-method report,
no Python evaluation, and the sorted reports come back in order."""

import pytest

from cardlake.operators import reports
from cardlake.sources.tables import card_txns

from support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def rows(spark):
    return card_txns(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", list(reports.REPORTS))
def test_one_scan_and_no_python(rows, name):
    plan = _plan(reports.REPORTS[name](rows))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_payment_method_has_no_join(rows):
    assert "Join" not in _plan(reports.payment_method_efficiency(rows))


def test_filters_reach_the_scan(rows):
    plan = _plan(reports.high_risk_txns(rows))
    assert "EqualTo(txn_status,Declined)" in plan and "In(merch_cat" in plan


@pytest.mark.parametrize(
    "name,measure",
    [
        ("merchant_performance", "total_revenue"),
        ("category_revenue", "category_revenue"),
        ("payment_method_efficiency", "processed_volume"),
        ("card_company_performance", "approved_amount"),
    ],
)
def test_sorted_by_batch_then_measure(rows, name, measure):
    got = [(r.job_id, r[measure]) for r in reports.REPORTS[name](rows).collect()]
    jobs = [j for j, _ in got]
    assert jobs == sorted(jobs)
    for job in set(jobs):
        values = [v for j, v in got if j == job]
        present = [v for v in values if v is not None]
        assert present == sorted(present, reverse=True)
        assert values[: len(present)] == present
