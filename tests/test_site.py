"""Overlapping audiences, charts, repairs and publishing, on small rating logs made up for the tests."""

import datetime
import random
import re
from itertools import combinations

import pytest

from itemsim.operators import charts, overlap
from itemsim.plans.ingest import current_ratings_from_lines
from itemsim.sources import tables
from itemsim.sources.text_logs import parse_rating_lines, parse_rating_stamps
from tests.conftest import lines_df


def _exact(sets):
    return {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]}


def test_overlap_candidates_keep_their_error_bounds(spark):
    rnd, sets = random.Random(6), {}
    for group in range(60):
        base = [f"g{group}u{i}" for i in range(rnd.choice([2, 5, 30, 300]))]
        for i in range(6):
            kept = [u for u in base if rnd.random() < rnd.choice([0.6, 0.8, 0.95])] or base[:1]
            sets[f"{group:03d}-{i}"] = {*kept, *(f"x{rnd.randrange(10**6)}" for _ in range(rnd.choice([0, 0, len(kept) // 3])))}
    exact = _exact(sets)
    rows = [(item, user) for item, users in sets.items() for user in users]
    found = overlap.overlap_candidates(spark.createDataFrame(rows + rows[:500], "item_id string, user_id string")).collect()
    got = {(r.item_a, r.item_b): r.approx_jaccard for r in found}
    assert len(got) == len(found)
    wanted = [p for p, j in exact.items() if j >= 0.5]
    assert len(wanted) > 200 and sum(p in got for p in wanted) >= 0.95 * len(wanted)
    assert sum(exact.get(p, 0) < 0.3 for p in got) <= 0.05 * len(got)
    assert sum(abs(exact.get(p, 0) - j) <= 0.1 for p, j in got.items()) >= 0.95 * len(got)


def test_items_with_one_and_the_same_rater(spark):
    rows = [(f"{i:04d}", "u") for i in range(1000)] + [("other", "v")]
    found = overlap.overlap_candidates(spark.createDataFrame(rows, "item_id string, user_id string"))
    assert found.where("item_a < item_b and approx_jaccard = 1").distinct().count() == found.count() == 499_500
    assert not overlap.overlap_candidates(spark.createDataFrame([], "item_id string, user_id string")).count()


def test_best_by_genre(spark):
    ratings = spark.createDataFrame([("u", "1", 10), ("v", "1", 10), ("u", "2", 4), ("u", "3", 0)], "user_id string, item_id string, rating int")
    catalog = spark.createDataFrame([("1", "One", " A |B||A"), ("2", None, "A"), ("3", "Three", "a"), ("4", "Four", "A")], "item_id string, title string, genres string")
    got = {tuple(r) for r in charts.best_by_genre(ratings, catalog, count=1, mean_weight=2).collect()}
    assert got == {("A", 1, "1", "One", 2, 8.0), ("B", 1, "1", "One", 2, 8.0), ("a", 1, "3", "Three", 1, 4.0)}


def test_trending_months_are_those_of_utc(spark):
    stamps = {"a": [1577836799, 1577836800, 1577836800], "b": [1580515199]}  # the last second of 2019, the first of 2020, the last of January
    lines = [f"u{n}::{item}::5::{s}" for item, some in stamps.items() for n, s in enumerate(some)]
    lines += ["u0::a::5::1577836800", "u9::a::5::15x", "u9::a::x::1577836800", "u9::a::5", "u9::a::5::99999999999"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        catalog = spark.createDataFrame([("a", "A")], "item_id string, title string")
        got = {tuple(r) for r in charts.trending_items(parse_rating_stamps(lines_df(spark, lines)), catalog).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    december, january = datetime.date(2019, 12, 1), datetime.date(2020, 1, 1)
    assert got == {(december, 1, "a", "A", 1, 0), (january, 1, "a", "A", 3, 1), (january, 2, "b", None, 1, 0)}


def test_grouping_a_log_takes_more_tasks_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr(tables, "PART_ROWS", 50)
    lines = lines_df(spark, [f"u{n}::{n % 7}::5::1577836800" for n in range(1000)])
    catalog = spark.createDataFrame([("1", "One")], "item_id string, title string")
    grouped = {
        "month": charts.trending_items(parse_rating_stamps(lines), catalog, rows=1000),
        "user_id": current_ratings_from_lines(lines, 1000),
        "share": overlap.rater_sets(parse_rating_lines(lines).select("item_id", "user_id"), 1000),
    }
    for key, found in grouped.items():
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\([^)]*\b{key}#[^)]*, 20\), REPARTITION_BY_NUM", plan), plan
    assert grouped["user_id"].count() == 1000 and grouped["month"].count() == 7
    assert {r.k for r in grouped["share"].collect()} == {142, 143}


def test_popular_items_are_summed_up_in_shares(spark, monkeypatch):
    raters = spark.createDataFrame([(f"{n % 3 // 2}", f"u{n}") for n in range(300)] * 2, "item_id string, user_id string")
    whole = sorted(map(tuple, overlap.rater_sets(raters).collect()))
    monkeypatch.setattr(overlap, "SHARE_RATERS", 30)
    assert sorted(map(tuple, overlap.rater_sets(raters, 600).collect())) == whole
    assert [row[1] for row in whole] == [200, 100]
