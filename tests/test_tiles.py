"""Pairs formed and summed in tiles, with tiles, blocks and slices small enough that all of them matter."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from itemsim.operators import similarity, tiles
from itemsim.operators.pairs import all_pair_moments


def _ratings(seed: int = 3) -> list[tuple]:
    rnd = random.Random(seed)
    return [(f"u{u}", f"{i:03d}", rnd.randint(-3, 10)) for u in range(40) for i in rnd.sample(range(60), rnd.randint(1, 30))]


def _moments(rows: list[tuple]) -> dict[tuple[str, str], list[int]]:
    by_user, sums = defaultdict(list), defaultdict(lambda: [0] * 6)
    for user, item, rating in rows:
        by_user[user].append((item, rating))
    for rated in by_user.values():
        for (a, x), (b, y) in combinations(sorted(rated), 2):
            if a != b:
                sums[a, b] = [s + v for s, v in zip(sums[a, b], (1, x, y, x * x, y * y, x * y), strict=True)]
    return sums


def _frame(spark, rows):
    return spark.createDataFrame(rows, "user_id string, item_id string, rating int")


@pytest.mark.parametrize("slice_pairs", [1, 7, 100])
def test_slices_of_one_item_add_up(slice_pairs, monkeypatch):
    import numpy as np

    monkeypatch.setattr(tiles, "SLICE_PAIRS", slice_pairs)
    rows = sorted(_ratings())
    users = sorted({u for u, _, _ in rows})
    sizes = np.array([sum(u == v for v, _, _ in rows) for u in users])
    items, ratings = np.array([int(i) for _, i, _ in rows]), np.array([r for _, _, r in rows])
    got = {}
    for some in tiles._tile_pairs(sizes, np.r_[0, np.cumsum(sizes)], items, ratings, 60, True):
        for a, b, sums in zip(some.a.tolist(), some.b.tolist(), some.sums.T.tolist(), strict=True):
            assert (f"{a:03d}", f"{b:03d}") not in got
            got[f"{a:03d}", f"{b:03d}"] = sums
    assert got == _moments(rows)


def test_repeated_and_incomplete_ratings(spark):
    rows = [*_ratings()[:150], ("u1", "005", 4), ("u1", "005", 6), ("u2", None, 3), (None, "005", 3), (None, "006", 3)]
    got = {(r.item_a, r.item_b): list(r)[2:] for r in all_pair_moments(_frame(spark, rows), cell_rows=4).collect()}
    assert got == _moments([r for r in rows if None not in r])


@pytest.mark.parametrize("score", ["all_pairs_similarity", "cosine_similarity", "pearson_similarity", "jaccard_similarity"])
def test_scored_pairs_are_not_shuffled(spark, score):
    plan = getattr(similarity, score)(_frame(spark, _ratings()))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("MapInArrow")]


def test_only_the_pairs_asked_for_are_scored(spark):
    ratings = _frame(spark, _ratings())
    every = {(r.item_a, r.item_b): r for r in similarity.all_pairs_similarity(ratings).collect()}
    asked = [*list(every)[::50], ("000", "unknown")]
    some = similarity.all_pairs_similarity(ratings, cell_rows=9, wanted=spark.createDataFrame(asked * 2, "item_a string, item_b string")).collect()
    assert sorted(some) == sorted(every[pair] for pair in asked[:-1])


def test_frequent_pairs_are_summed_without_sorting_their_rows(monkeypatch):
    import numpy as np

    monkeypatch.delattr(tiles, "_summed")
    users, items = 50, np.arange(6)
    pairs = tiles._tile_pairs(np.full(users, 6), np.arange(users + 1) * 6, np.tile(items, users), np.tile(items + 1, users), 6, True)
    got = {(a, b): sums for some in pairs for a, b, sums in zip(some.a.tolist(), some.b.tolist(), some.sums.T.tolist(), strict=True)}
    want = {(a, b): (1, a + 1, b + 1, (a + 1) ** 2, (b + 1) ** 2, (a + 1) * (b + 1)) for a, b in combinations(range(6), 2)}
    assert got == {pair: [users * v for v in values] for pair, values in want.items()}


def test_a_rating_takes_two_bytes_or_so_in_each_tile():
    import numpy as np
    import pyarrow as pa

    rnd, users, rated, blocks = np.random.default_rng(1), 4000, 50, 10
    codes = np.concatenate([rnd.choice(20_000, rated, replace=False) for _ in range(users)])
    lists = [pa.ListArray.from_arrays(pa.array(np.arange(users + 1) * rated, pa.int32()), pa.array(v, pa.int32())) for v in (codes, rnd.integers(1, 11, len(codes)))]
    dealt = list(tiles._deal(blocks)(iter([pa.RecordBatch.from_arrays(lists, ["codes", "ratings"])])))
    assert sum(len(packed.as_py()) for batch in dealt for packed in batch["lists"]) < 2.5 * len(codes) * blocks
