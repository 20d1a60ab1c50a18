"""Pair rows, moments and scores against a brute-force pass in Python.

The ratings are made up for the test and include one very busy user, so
that the per-user grid split is exercised with a small cell size.
"""

import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from itemsim.operators import similarity as sim
from itemsim.operators.pairs import all_pair_moments, corating_pairs, item_codes, pair_join, pair_moments


def _ratings(seed=3):
    rnd = random.Random(seed)
    rows = {}
    users = [str(u) for u in range(30)] + ["0", "guest-1", "a-b"]
    for u in users:
        for _ in range(rnd.randint(1, 12)):
            rows[(u, f"{rnd.randint(1, 40):07d}")] = rnd.randint(-2, 10)
    for i in range(1, 41):
        rows[("heavy", f"{i:07d}")] = rnd.randint(0, 10)
    rows[("zero", "0000001")] = 0
    rows[("zero", "0000002")] = 0
    rows[("zero2", "0000001")] = 0
    rows[("zero2", "0000002")] = 3
    return [(u, i, r) for (u, i), r in rows.items()]


def _brute_moments(rows):
    by_user = {}
    for u, i, r in rows:
        by_user.setdefault(u, {})[i] = r
    m = {}
    for items in by_user.values():
        for a, b in itertools.combinations(sorted(items), 2):
            x, y = items[a], items[b]
            s = m.setdefault((a, b), [0, 0, 0, 0, 0, 0])
            for k, v in enumerate((1, x, y, x * x, y * y, x * y)):
                s[k] += v
    return {k: tuple(v) for k, v in m.items()}, by_user


@pytest.fixture()
def ratings(spark):
    return spark.createDataFrame(_ratings(), "user_id string, item_id string, rating int")


@pytest.mark.parametrize("cell_rows", [2, 5, 2048])
def test_grid_split_gives_exact_moments(spark, ratings, cell_rows):
    want, by_user = _brute_moments(_ratings())
    pairs = corating_pairs(ratings, cell_rows=cell_rows)
    assert pairs.count() == sum(len(v) * (len(v) - 1) // 2 for v in by_user.values())
    got = {(r.item_a, r.item_b): (r.n, r.sx, r.sy, r.sxx, r.syy, r.sxy) for r in pair_moments(pairs).collect()}
    assert got == want


def test_scores_follow_the_formulas(spark, ratings):
    want, by_user = _brute_moments(_ratings())
    counts = {}
    for u, items in by_user.items():
        for i in items:
            counts[i] = counts.get(i, 0) + 1
    for r in sim.all_pairs_similarity(ratings, cell_rows=4).collect():
        n, sx, sy, sxx, syy, sxy = want[(r.item_a, r.item_b)]
        den = math.sqrt(n * sxx - sx * sx) * math.sqrt(n * syy - sy * sy)
        pear = 0.0 if den == 0 else (n * sxy - sx * sy) / den
        cden = math.sqrt(sxx) * math.sqrt(syy)
        cos = -1.0 if n == 1 else (None if cden == 0 else sxy / cden)
        assert r.pearson == pytest.approx(pear, abs=1e-12)
        assert (r.cosine is None) == (cos is None)
        if cos is not None:
            assert r.cosine == pytest.approx(cos, abs=1e-12)
        assert (r.n_a, r.n_b) == (counts[r.item_a], counts[r.item_b])
        assert 0 < r.jaccard <= 1 and r.n <= min(r.n_a, r.n_b)
        assert abs(r.pearson) <= 1 + 1e-12


def test_edge_values(spark, ratings):
    rows = {(r.item_a, r.item_b): r for r in sim.all_pairs_similarity(ratings).collect()}
    assert all(r.cosine == -1.0 and r.pearson == 0.0 for r in rows.values() if r.n == 1)


def test_results_do_not_depend_on_partitioning(spark, ratings):
    a = sim.all_pairs_similarity(ratings.repartition(1)).collect()
    b = sim.all_pairs_similarity(ratings.repartition(7), cell_rows=3).collect()
    assert sorted(a) == sorted(b)


def test_either_side_with_grid(spark, ratings):
    anchors = sim.anchor_ids(["0000003", "0000017", "0000040", "9999999"])
    first = sim.item_similarity_full(ratings, anchors, apply_support=False).collect()
    either = sim.item_similarity_full(ratings, anchors, side="either", apply_support=False, cell_rows=3).collect()
    assert all(r.item_a < r.item_b for r in first)
    assert {r.item_a for r in either} <= {"0000003", "0000017", "0000040"}
    allp = {(r.item_a, r.item_b): r for r in sim.all_pairs_similarity(ratings).collect()}
    for r in either:
        key = (r.item_a, r.item_b) if r.item_a < r.item_b else (r.item_b, r.item_a)
        ref = allp[key]
        assert r.n == ref.n and r.pearson == pytest.approx(ref.pearson) and r.jaccard == pytest.approx(ref.jaccard)
    expected = sum(1 for k in allp if k[0] in ("0000003", "0000017", "0000040")) + sum(
        1 for k in allp if k[1] in ("0000003", "0000017", "0000040")
    )
    assert len(either) == expected


def test_min_support_per_anchor(spark, ratings):
    anchors = sim.anchor_ids(["0000003", "0000017"], {"0000017": 3})
    rows = sim.item_similarity_full(ratings, anchors).collect()
    assert all(r.n >= 3 for r in rows if r.item_a == "0000017")
    assert any(r.n < 3 for r in rows if r.item_a == "0000003")


def test_plan_has_no_cartesian_or_python(spark, ratings):
    df = sim.item_similarity_full(ratings, sim.anchor_ids(["0000003"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_anchor_filter_sits_below_the_self_join(spark, ratings):
    df = sim.item_similarity_basic(ratings, sim.anchor_ids(["0000003"]))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # The anchor join feeding the lead side appears inside the pair join's subtree.
    assert plan.count("Join Inner") >= 2 and join_at < plan.rindex("Join Inner")


def test_pair_join_rejects_unknown_side(spark, ratings):
    with pytest.raises(ValueError):
        pair_join(ratings, side="both")
    assert F is not None


def test_no_shuffle_join_is_keyed_on_the_anchor_column(spark, ratings):
    # With automatic broadcasts off, a join on item_a would become a shuffle
    # join whose few anchor keys put every pair row into a handful of tasks.
    # Only the size-checked broadcast of the anchor lists may use that key.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = sim.item_similarity_full(ratings, sim.anchor_ids(["0000003", "0000017"]))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan
    assert not re.search(r"(SortMergeJoin|ShuffledHashJoin) \[item_a#", plan)


def test_anchor_in_two_lists_is_paired_once(spark, ratings):
    anchors = spark.createDataFrame(
        [("x", "0000003", 1), ("y", "0000003", 3), ("y", "0000017", 1)],
        "set_name string, item_id string, min_support bigint",
    )
    cols = sim.SIMILARITY_COLUMNS
    by_list = {}
    for r in sim.anchored_similarity(ratings, anchors).collect():
        by_list.setdefault(r.set_name, {})[(r.item_a, r.item_b)] = tuple(r[c] for c in cols)
    both = sim.item_similarity_full(ratings, sim.anchor_ids(["0000003", "0000017"])).collect()
    single = {(r.item_a, r.item_b): tuple(r[c] for c in cols) for r in both}
    n_at = cols.index("n")
    assert by_list["x"] == {k: v for k, v in single.items() if k[0] == "0000003"}
    assert by_list["y"] == {k: v for k, v in single.items() if k[0] == "0000017" or v[n_at] >= 3}
    moments = sim.anchored_moments(ratings, anchors)
    assert moments.count() == moments.select("item_a", "item_b").distinct().count()


def test_stored_counts_with_gaps(spark, ratings):
    anchors = sim.anchor_ids(["0000003", "0000017"])
    fresh = {r.item_id: r.rating_count for r in sim.fresh_item_counts(ratings).collect()}
    # Stored counts: anchor 0000017 and item 0000005 have none, the rest are doubled.
    stored = spark.createDataFrame(
        [(i, 2 * c) for i, c in fresh.items() if i not in ("0000017", "0000005")],
        "item_id string, rating_count bigint",
    )
    rows = sim.item_similarity_full(ratings, anchors, item_counts=stored).collect()
    assert rows
    for r in rows:
        missing = ("0000017", "0000005")
        want_a = None if r.item_a in missing else 2 * fresh[r.item_a]
        want_b = None if r.item_b in missing else 2 * fresh[r.item_b]
        assert (r.n_a, r.n_b) == (want_a, want_b)
        if want_a is None or want_b is None:
            assert r.jaccard is None
        else:
            assert r.jaccard == pytest.approx(r.n / (want_a + want_b - r.n))


def test_item_codes_follow_binary_id_order(spark):
    ids = ["0000042", "42", "", "a", "B", "b", "é", "日本", "😀", "0000001", "00000010", "9", " 7", "Ω"]
    ids += [f"{i:07d}" for i in range(200)]
    ratings = spark.createDataFrame([("u", i, 1) for i in ids], "user_id string, item_id string, rating int")
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        codes = {r.item_id: r.code for r in item_codes(ratings).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old[1])
    assert set(codes) == set(ids)
    by_bytes = sorted(set(ids), key=lambda s: s.encode("utf-8"))
    assert [codes[i] for i in by_bytes] == sorted(codes.values())
    assert len(set(codes.values())) == len(codes)


def test_coded_moments_equal_text_keyed_moments(spark, ratings):
    text = pair_moments(corating_pairs(ratings)).collect()
    coded = all_pair_moments(ratings, cell_rows=5).collect()
    assert sorted(tuple(r) for r in coded) == sorted(tuple(r) for r in text)


@pytest.mark.parametrize("max_dictionary_rows", [0, 1_000_000])
def test_both_key_paths_give_the_same_scores(spark, ratings, max_dictionary_rows):
    counts = sim.fresh_item_counts(ratings)
    got = all_pair_moments(ratings, counts, cell_rows=5, max_dictionary_rows=max_dictionary_rows)
    want, _ = _brute_moments(_ratings())
    fresh = {r.item_id: r.rating_count for r in counts.collect()}
    rows = got.collect()
    assert {(r.item_a, r.item_b): (r.n, r.sx, r.sy, r.sxx, r.syy, r.sxy) for r in rows} == want
    assert all((r.n_a, r.n_b) == (fresh[r.item_a], fresh[r.item_b]) for r in rows)


@pytest.mark.parametrize("side", ["first", "either"])
def test_filters_on_existing_pair_tables(spark, ratings, side):
    anchors = sim.anchor_ids(["0000003", "0000017"], {"0000017": 3})
    cols = sim.SIMILARITY_COLUMNS
    every = sim.all_pairs_similarity(ratings)
    filtered = sim.filter_min_support(sim.filter_anchor_items(every, anchors, side=side), anchors)
    formed = sim.item_similarity_full(ratings, anchors, side=side)
    key = lambda r: tuple(r[c] for c in cols[:2]) + tuple(r[c] for c in cols[5:])
    assert sorted(map(key, filtered.collect())) == sorted(map(key, formed.collect()))
    got = {(r.item_a, r.item_b): r for r in filtered.collect()}
    for r in formed.collect():
        g = got[(r.item_a, r.item_b)]
        assert g.pearson == pytest.approx(r.pearson) and g.jaccard == pytest.approx(r.jaccard)


def test_single_score_operators(spark, ratings):
    full = {(r.item_a, r.item_b): r for r in sim.all_pairs_similarity(ratings).collect()}
    for r in sim.pearson_similarity(ratings).collect():
        assert (r.pearson, r.n) == (full[(r.item_a, r.item_b)].pearson, full[(r.item_a, r.item_b)].n)
    assert sim.cosine_similarity(ratings).count() == len(full)
    assert sim.jaccard_similarity(ratings).columns == ["item_a", "item_b", "jaccard", "n", "n_a", "n_b"]


def test_session_broadcast_limit(spark, ratings):
    from itemsim.operators.joins import BROADCAST_ROWS_KEY, broadcast_if_small

    small = spark.range(5)
    spark.conf.set(BROADCAST_ROWS_KEY, "3")
    try:
        assert "broadcast" not in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString().lower()
        # Past the limit the all-pairs job keys pairs by ids; the moments are unchanged.
        text = sorted(tuple(r) for r in pair_moments(corating_pairs(ratings)).collect())
        assert sorted(tuple(r) for r in all_pair_moments(ratings).collect()) == text
    finally:
        spark.conf.unset(BROADCAST_ROWS_KEY)
    assert "broadcast" in broadcast_if_small(small)._jdf.queryExecution().analyzed().toString().lower()


def test_coded_pairs_are_decoded_without_a_shuffle(spark, ratings):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sim.all_pairs_similarity(ratings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Ratings are shuffled by user and then, as lists, to the tiles that form and
    # sum the pairs: nothing is joined or shuffled after that.
    assert plan.count("SortMergeJoin") == 0
    assert len(re.findall(r"Exchange (?:hashpartitioning|SinglePartition)", plan)) == 2
    tiles = plan.index("MapInArrow")
    assert not re.search("Exchange|Join", plan[:tiles])
