"""Tables that are loaded again and again: star schema, curated and quarantine tables, masking."""

import pytest
from pyspark.sql import functions as F

from cardlake.operators import reports
from cardlake.operators.masking import PERSONAL_FIELDS, mask_personal_fields
from cardlake.plans import warehouse
from cardlake.session import work_path
from cardlake.sources.tables import card_txns
from support import assert_same, data_dir, duck

from test_cards import SCHEMA, line


def test_keys_stay_and_copies_do_not_pile_up(spark):
    root = work_path(spark, "test_star", fresh=True)
    first = spark.createDataFrame([line(person_name="Ann", city=None), line(person_name=" ANN", city=" ")], SCHEMA)
    warehouse.load_star_schema(first, root)
    before = warehouse.read_star_schema(spark, root).collect()
    assert len(before) == 2 and len({r.cardholder_key for r in before}) == len({r.city_key for r in before}) == 1
    assert None not in {k for r in before for k in (r.cardholder_key, r.card_key, r.merchant_key, r.city_key)}
    second = spark.createDataFrame([line(job="b", person_name="ann"), line(job="b", person_name="Bo", card="c9")], SCHEMA)
    for more in (second, first, second):
        warehouse.load_star_schema(more, root)
    after = warehouse.read_star_schema(spark, root).collect()
    assert sorted(r for r in after if r.job_id == "a") == sorted(before) and len(after) == 4
    assert len({r.cardholder_key for r in after}) == len({r.cardholder for r in after}) == 2
    for name in warehouse.DIMENSIONS:
        rows = warehouse.read_dimension(spark, root, name)
        assert rows.count() == rows.select(f"{name}_key").distinct().count() == rows.select(name).distinct().count()


def test_star_schema_agrees_with_sql(spark):
    keys = [f"{d}_key" for d in warehouse.DIMENSIONS]
    path = data_dir("sf0.001")
    assert_same(warehouse.transaction_star_schema(spark, path).drop(*keys), duck(path), warehouse.STAR_SCHEMA_NAMES_SQL)


def test_masked_rows_give_the_same_reports(spark):
    landed = card_txns(spark, data_dir("sf0.001"))
    # A made-up secret for the test.
    masked = mask_personal_fields(landed, b"0123456789abcdef").checkpoint()
    assert masked.columns == landed.columns and masked.count() == landed.count()
    for name, report in reports.REPORTS.items():
        plain, hidden = report(landed), report(masked)
        rest = [c for c in plain.columns if c not in PERSONAL_FIELDS]
        assert plain.select(rest).exceptAll(hidden.select(rest)).isEmpty(), name
        assert hidden.count() == plain.count(), name


def test_tokens_hide_values_and_keep_equality(spark):
    rows = spark.createDataFrame([line(card=c, person_name=c, acct_num="x") for c in ("1", "1 ", "1", None, "")], SCHEMA)
    secret = b"0123456789abcdef"  # made up for the test
    tokens = [r.card_number for r in mask_personal_fields(rows, secret).collect()]
    assert tokens[0] == tokens[2] and tokens[3] is None and len(set(tokens)) == 4 and not {"1", "1 ", ""} & set(tokens)
    assert [r.card_number for r in mask_personal_fields(rows.repartition(3), secret).orderBy("card_number").collect()] == sorted(tokens, key=lambda t: t or "")
    assert mask_personal_fields(rows, secret[::-1]).first().card_number != tokens[0]
    plan = mask_personal_fields(rows, secret)._jdf.queryExecution().toString()
    assert "0123456789abcdef" not in plan and secret.hex() not in plan
    assert mask_personal_fields(rows, secret).where(F.col("person_name") == F.col("card_number")).isEmpty()
    for missing in (None, b"", b"short"):
        with pytest.raises(ValueError, match="secret"):
            mask_personal_fields(rows, missing)
