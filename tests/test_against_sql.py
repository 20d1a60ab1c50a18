"""Library results against DuckDB statements of the same results over the sf0.001 tables."""

import math

import duckdb
import pytest

from itemsim.plans import  statistics

TABLES = ["movie_lines", "rating_lines", "movie_store", "rating_store", "anchor_sets"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def test_approx_rater_count_is_close(spark, tables, duck):
    exact = dict(duck.execute(statistics.EXACT_ITEM_RATER_COUNT_SQL).fetchall())
    rows = statistics.approx_item_rater_count(spark, tables).collect()
    assert {r.item_id for r in rows} == set(exact)
    within = sum(1 for r in rows if abs(r.approx_raters - exact[r.item_id]) <= max(2, 0.05 * exact[r.item_id]))
    assert within >= 0.99 * len(rows) and all(r.approx_raters >= 1 for r in rows)
