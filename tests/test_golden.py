"""A small hand-made catalog and rating log that reach every scoring branch.

All rows here are made up for the test.  The last rating line replaces the
first one for the same user and item even though its fourth field is smaller.
"""

import pytest
from pyspark.sql import functions as F

from itemsim.operators import layouts, similarity as sim, stats
from itemsim.operators.pairs import corating_pairs, pair_moments
from itemsim.plans.ingest import catalog_from_lines, current_ratings_from_lines
from itemsim.sources.sinks import mean_rating_lines
from tests.conftest import lines_df

RATING_LINES = [
    "1::0372784::3::100",
    "1::0000001::2::101",
    "1::0458339::6::102",
    "1::1300854::7::103",
    "2::0000001::5::104",
    "2::0372784::6::105",
    "2::0458339::5::106",
    "2::1300854::7::107",
    "3::0458339::9::108",
    "3::0372784::10::109",
    "3::3000000::0::110",
    "4::0372784::4",
    "4::3000000::0",
    "5::1300854::9::111",
    "5::2000000::4::112",
    "1::0372784::8::50",
]

MOVIE_LINES = [
    "0000001::Old Title::Drama",
    "0372784::Alpha (2005)::Action|Crime",
    '0458339::Beta, "The" (2011)::',
    "1300854::Gamma: Part 3 (2013)",
    "3000000::Delta::Extra::Comedy",
    "9999999::Épsilon (2014)::Drama::",
    "0000001::Zeta (1894)::Short",
]

# (item_a, item_b): n, sx, sy, sxx, syy, sxy, pearson, cosine, jaccard, n_a, n_b
EXPECTED = {
    ("0000001", "0372784"): (2, 7, 14, 29, 100, 46, -1.0, 0.8542, 0.5, 2, 4),
    ("0000001", "0458339"): (2, 7, 11, 29, 61, 37, -1.0, 0.8797, 0.6667, 2, 3),
    ("0000001", "1300854"): (2, 7, 14, 29, 98, 49, 0.0, 0.9191, 0.6667, 2, 3),
    ("0372784", "0458339"): (3, 24, 20, 200, 142, 168, 0.9608, 0.9969, 0.75, 4, 3),
    ("0372784", "1300854"): (2, 14, 14, 100, 98, 98, 0.0, 0.9899, 0.4, 4, 3),
    ("0372784", "3000000"): (2, 14, 0, 116, 0, 0, 0.0, None, 0.5, 4, 2),
    ("0458339", "1300854"): (2, 11, 14, 61, 98, 77, 0.0, 0.9959, 0.5, 3, 3),
    ("0458339", "3000000"): (1, 9, 0, 81, 0, 0, 0.0, -1.0, 0.25, 3, 2),
    ("1300854", "2000000"): (1, 9, 4, 81, 16, 36, 0.0, -1.0, 0.3333, 3, 1),
}

ANCHORS = ["0458339", "0848228", "0372784", "1300854"]


@pytest.fixture()
def ratings(spark):
    return current_ratings_from_lines(lines_df(spark, RATING_LINES))


def test_ratings_keep_last_line(ratings):
    rows = {(r.user_id, r.item_id): r.rating for r in ratings.collect()}
    assert len(rows) == 15
    assert rows[("1", "0372784")] == 8


def test_catalog_after_count_upsert(spark, ratings):
    catalog = catalog_from_lines(lines_df(spark, MOVIE_LINES)).withColumn("rating_count", F.lit(None).cast("bigint"))
    merged = {r.item_id: r for r in stats.upsert_item_counts(catalog, stats.item_rating_count(ratings)).collect()}
    means = {r.item_id: r.mean_rating for r in stats.item_mean_rating(ratings).collect()}
    assert (merged["0000001"].title, merged["0000001"].genres, merged["0000001"].rating_count) == ("Zeta (1894)", "Short", 2)
    assert merged["0458339"].genres == "N/A" and merged["1300854"].genres == "N/A"
    assert (merged["3000000"].title, merged["3000000"].genres) == ("Delta", "N/A")
    assert (merged["2000000"].title, merged["2000000"].rating_count) == (None, 1)
    assert (merged["9999999"].genres, merged["9999999"].rating_count) == ("Drama", None)
    assert means["0372784"] == 7.0 and means["3000000"] == 0.0
    assert means["0458339"] == 20 / 3 and "9999999" not in means


def test_pair_rows_and_moments(ratings):
    assert corating_pairs(ratings).count() == 17
    got = {(r.item_a, r.item_b): (r.n, r.sx, r.sy, r.sxx, r.syy, r.sxy) for r in pair_moments(corating_pairs(ratings)).collect()}
    assert got == {k: v[:6] for k, v in EXPECTED.items()}


def _close(a, b):
    if b is None:
        return a is None
    return a is not None and abs(a - b) < 5e-5


def test_all_scores(ratings):
    rows = sim.all_pairs_similarity(ratings).collect()
    assert len(rows) == 9
    for r in rows:
        e = EXPECTED[(r.item_a, r.item_b)]
        assert _close(r.pearson, e[6]) and _close(r.cosine, e[7]) and _close(r.jaccard, e[8])
        assert (r.n, r.n_a, r.n_b) == (e[0], e[9], e[10])


def test_anchor_side_and_support(spark, ratings):
    first = sim.item_similarity_full(ratings, sim.anchor_ids(ANCHORS), apply_support=False)
    assert first.count() == 6
    literal = sim.anchor_ids(ANCHORS, {"1300854": 2})
    kept = {(r.item_a, r.item_b) for r in sim.item_similarity_full(ratings, literal).collect()}
    assert len(kept) == 5 and ("1300854", "2000000") not in kept and ("0458339", "3000000") in kept
    either = sim.item_similarity_full(ratings, sim.anchor_ids(ANCHORS), side="either", apply_support=False)
    assert either.count() == 12
    assert sim.item_similarity_full(ratings, literal, side="either").count() == 11
    swapped = {(r.item_a, r.item_b): r for r in either.collect()}[("0458339", "0372784")]
    assert (swapped.n_a, swapped.n_b) == (3, 4)


def test_text_layouts(ratings):
    full = sim.all_pairs_similarity(ratings).where((F.col("item_a") == "0372784") & (F.col("item_b") == "0458339"))
    basic = sim.item_similarity_basic(ratings).where((F.col("item_a") == "0372784") & (F.col("item_b") == "0458339"))
    assert layouts.basic_records(basic).first().line == "0372784\t0458339\t0.9968965928828368:0.960768922830523:0.0-----3"
    assert layouts.basic_reports(basic).first().line == (
        "movie 1 id = 0372784 movie 2 id = 0458339 rating  = 0.9968965928828368:0.960768922830523:0.0-----3"
    )
    assert layouts.full_records(full).first().line == "0372784\t0458339\t0.9608:0.9969:0.7500:3:4:3"
    assert layouts.full_reports(full).first().line == (
        "movie 1 id = 0372784 movie 2 id = 0458339,  correlation = 0.9608  cosine = 0.9969"
        " jaccard = 0.7500 rating_count = 3 ran = 4 rbn = 3"
    )
    null_cos = sim.all_pairs_similarity(ratings).where(F.col("item_b") == "3000000").where(F.col("n") == 2)
    assert layouts.full_records(null_cos).first().line.split("\t")[2].split(":")[1] == "NaN"


def test_mean_export_lines(ratings):
    lines = {r.item_id: r.line for r in mean_rating_lines(stats.item_mean_rating(ratings)).collect()}
    assert lines["0000001"] == "1\t3.5" and lines["0372784"] == "372784\t7.0"
