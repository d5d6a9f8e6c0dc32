"""The typing and money rules written as plain SQL (DuckDB dialect).

Each query module states what its query returns a second time as a
``*_SQL`` constant over the stored tables (registered as views under their
table names). The tests run those statements on DuckDB and compare them
with the Spark results, so both engines must apply the same rules; these
fragments are those rules.
"""

from __future__ import annotations

# txn_amount as DECIMAL(12,2), NULL when not a plain signed decimal number.
AMT = (
    "CASE WHEN regexp_full_match(trim(txn_amount), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
    "THEN TRY_CAST(trim(txn_amount) AS DECIMAL(12,2)) END"
)

# txn_datetime as a timestamp, NULL unless one of the three accepted layouts.
TS = (
    "CASE WHEN regexp_full_match(trim(txn_datetime), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN TRY_CAST(replace(trim(txn_datetime), 'T', ' ') AS TIMESTAMP) END"
)

# card_txns with amt, cents (BIGINT hundredths) and ts added.
TYPED_CTE = f"""typed AS (
  SELECT *, CAST(amt * 100 AS BIGINT) AS cents
  FROM (SELECT *, {AMT} AS amt, {TS} AS ts FROM card_txns)
)"""


def half_up_div(a: str, b: str) -> str:
    """``a / b`` rounded half-up (away from zero) to a whole number."""
    return (
        f"(CASE WHEN ({b}) <> 0 THEN CAST(sign({a}) AS BIGINT) * "
        f"((2 * abs(CAST({a} AS HUGEINT)) + ({b})) // (2 * ({b}))) END)"
    )


def sum2(cents: str = "cents") -> str:
    return f"CAST(sum({cents}) AS DOUBLE) / 100"


def avg2(cents: str = "cents") -> str:
    return f"CAST({half_up_div(f'sum({cents})', f'count({cents})')} AS DOUBLE) / 100"


def rate3(num: str, den: str) -> str:
    return f"CAST({half_up_div(f'100000 * ({num})', den)} AS DOUBLE) / 1000"


def count_if(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"
