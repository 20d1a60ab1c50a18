"""Field splitting, validation and quarantine of raw lines (rows made up for the test)."""

import pytest

from itemsim.operators.latest import latest_by_key
from itemsim.sources.text_logs import (
    MalformedLinesError,
    classify_movie_lines,
    classify_rating_lines,
    parse_rating_lines,
    rating_quarantine,
)
from tests.conftest import lines_df


def test_movie_fields(spark):
    values = ["1::T::G", "1::T::", "1::::G", "1::", "", "1::T::G::X", "1::a::b (x)::", "2::T:::", "3", "4::  ::G "]
    rows = {r.line_no: r for r in classify_movie_lines(lines_df(spark, values)).collect()}
    assert (rows[1].title, rows[1].genres, rows[1].valid) == ("T", "G", True)
    assert (rows[2].genres, rows[2].valid) == ("N/A", True)
    assert (rows[3].title, rows[3].genres) == ("", "G")
    assert not rows[4].valid and not rows[5].valid and not rows[9].valid
    assert rows[6].genres == "N/A"
    assert rows[8].genres == ":"
    assert (rows[10].title, rows[10].genres) == ("  ", "G ")


def test_rating_validation(spark):
    values = [
        "0::7::5", "a-b::1::-3", "u::i::+7", "u::i:: 7", "u::i::7\r", "u::i::7 ", "u::i::7.5",
        "u::i::NaN", "u::i::2147483647", "u::i::2147483648", "u::i::-2147483648", "u::i", "", "u::i::",
        "guest-7::0000042::10::1600000000::tag", "u::i::007",
    ]
    rows = {r.line_no: r for r in classify_rating_lines(lines_df(spark, values)).collect()}
    ok = {i for i, r in rows.items() if r.reason is None}
    assert ok == {1, 2, 3, 9, 11, 15, 16}
    assert rows[2].rating == -3 and rows[3].rating == 7 and rows[16].rating == 7
    assert rows[15].user_id == "guest-7" and rows[15].item_id == "0000042"
    assert {rows[i].reason for i in (12, 13, 14)} == {"too_few_fields"}
    assert {rows[i].reason for i in (4, 5, 6, 7, 8, 10)} == {"bad_rating"}


def test_quarantine_and_valid_lines_cover_every_line(spark):
    values = ["1::2::3", "1::2", "1::2::x", "1::2::3", "", "1::2::3"]
    df = lines_df(spark, values)
    q = rating_quarantine(df).collect()
    v = parse_rating_lines(df).collect()
    assert sorted([r.line_no for r in q] + [r.line_no for r in v]) == list(range(1, 7))


def test_fail_on_invalid(spark):
    with pytest.raises(MalformedLinesError):
        parse_rating_lines(lines_df(spark, ["1::2::3", "1::2"]), on_error="fail")
    assert parse_rating_lines(lines_df(spark, ["1::2::3"]), on_error="fail").count() == 1


def test_ids_are_exact_text(spark):
    df = parse_rating_lines(lines_df(spark, ["1::007::5", "1::7::6", "1::007::4"]))
    latest = {(r.item_id): (r.rating, r.line_no) for r in latest_by_key(df, ["user_id", "item_id"], "line_no", ["rating"]).collect()}
    assert latest == {"007": (4, 3), "7": (6, 2)}


def test_latest_wins_by_line_number_not_partitioning(spark):
    values = [f"u{i % 7}::m{i % 11}::{i % 10}" for i in range(500)]
    df = parse_rating_lines(lines_df(spark, values))
    a = latest_by_key(df.repartition(1), ["user_id", "item_id"], "line_no", ["rating"])
    b = latest_by_key(df.repartition(13), ["user_id", "item_id"], "line_no", ["rating"])
    assert sorted(a.collect()) == sorted(b.collect())
    expected = {}
    for i, v in enumerate(values):
        u, m, r = v.split("::")
        expected[(u, m)] = int(r)
    assert {(r.user_id, r.item_id): r.rating for r in a.collect()} == expected
