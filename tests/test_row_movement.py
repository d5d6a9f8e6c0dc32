"""Steps over all landed rows move no more of them between tasks than they need."""

import re

import pytest

from cardlake.operators import cards, quality, reports
from cardlake.plans import warehouse
from cardlake.session import work_path
from cardlake.streaming import jobs

from test_cards import SCHEMA, line


@pytest.fixture
def large(spark):
    """Plans as for tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_stay_where_they_are_when_late_files_are_marked(spark, large):
    assert "SortMergeJoin" not in plan(reports.marked_late(spark.createDataFrame([line()], SCHEMA)))


def test_facts_are_told_apart_without_moving_whole_lines(spark):
    lines = [line(acct_num="1"), line(acct_num="2"), line(acct_num="2"), line(acct_num=None), line(acct_num="")]
    facts = warehouse.fact_rows(spark.createDataFrame(lines, SCHEMA))
    moved = re.findall(r"Exchange hashpartitioning.*", plan(facts))
    assert moved and not any("acct_num" in m for m in moved)
    assert facts.count() == 4


def test_stored_lines_are_compared_by_their_hashes(spark, large):
    path = work_path(spark, "test_passed_on", fresh=True)
    lines = quality.dedupe_transactions(spark.createDataFrame([line(city=None), line(city="")], SCHEMA)).drop("copies")
    jobs._epoch_write(lines.where("city is null"), path, 0, ("job_id",))
    left = jobs._not_passed_on(lines, path, 1)
    assert re.search(r"SortMergeJoin \[_h1#\w+, _h2#\w+\]", plan(left))
    assert [r.city for r in left.collect()] == [""]


def test_rows_are_not_sorted_to_meet_their_cardholders_usual_amount(spark, large):
    found = plan(quality.amount_outliers(spark.createDataFrame([line()], SCHEMA)))
    assert "ShuffledHashJoin" in found and "Sort " not in found


def test_more_lines_are_told_apart_by_more_tasks(spark):
    lines = spark.createDataFrame([line(acct_num=str(i % 50)) for i in range(100)], SCHEMA)
    found = quality.dedupe_transactions(lines, task_rows=5)
    assert "HashAggregate" not in plan(found).split("Exchange", 1)[1]
    assert found.rdd.getNumPartitions() == 21
    assert [r.copies for r in found.collect()] == [2] * 50


def test_card_histories_move_rows_once(spark, large):
    """Whole lines stay where they are, and histories are not joined to rows."""
    found = plan(cards.card_history_features(spark.createDataFrame([line()], SCHEMA)))
    assert "Join" not in found
    moved = [m for m in re.findall(r"Exchange hashpartitioning\((.*?)\)", found)]
    assert moved and not any("acct_num" in m for m in moved)


def test_new_lines_move_once_to_be_compared_with_stored_ones(spark, large):
    path = work_path(spark, "test_moved_once", fresh=True)
    rows = spark.createDataFrame([line(city="a"), line(city="b"), line(city="b", day=2)], SCHEMA)
    jobs._epoch_write(jobs._not_passed_on(jobs._once(rows.where("city = 'a'")), path, 0), path, 0, ("job_id",))
    left = jobs._not_passed_on(jobs._once(rows), path, 1, rows)
    assert len(re.findall(r"Exchange hashpartitioning", plan(left))) == 2  # the new lines, and the hashes of the stored ones
    assert [(r.city, r.first_landed_at.day) for r in left.collect()] == [("b", 1)]
