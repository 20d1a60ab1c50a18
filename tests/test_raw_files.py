"""Raw logs read from text files: line order across files and splits (lines made up for the test)."""

import gzip
import os

import pytest

from itemsim.plans.ingest import current_ratings_from_lines
from itemsim.sources.raw_files import load_items, load_ratings, read_raw_lines
from tests.conftest import lines_df

RATING_FILES = {
    "part-a.dat": ["1::0000001::5::1600000000", "2::0000001::3", "1::0000002::4", "bad line", "1::0000001::7"],
    "part-b.dat": ["guest-1::0000002::9::1500000000::src", "2::0000001::8", "3::0000003::7.5", "0::0000002::0"],
    "part-c.dat": [f"{u}::{i:07d}::{(u * i) % 11}" for u in range(20) for i in range(1, 9)] + ["1::0000002::-2"],
}


def _write(folder, files):
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) if name.endswith("b.dat") else "\n".join(lines))
            fh.write("\n")


@pytest.mark.parametrize("split_bytes", [None, 97])
def test_lines_numbered_in_file_order(spark, scratch, split_bytes):
    _write(scratch, RATING_FILES)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    if split_bytes:
        # Several splits per file, and several files' splits in one task.
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_raw_lines(spark, scratch).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    got = [r.value for r in sorted(rows, key=lambda r: r.line_no)]
    want = [line for name in sorted(RATING_FILES) for line in RATING_FILES[name]]
    assert got == want
    assert len({r.line_no for r in rows}) == len(rows)


def test_text_load_equals_table_load(spark, scratch):
    _write(scratch, RATING_FILES)
    want_lines = [line for name in sorted(RATING_FILES) for line in RATING_FILES[name]]
    table = current_ratings_from_lines(lines_df(spark, want_lines))
    from_text = current_ratings_from_lines(read_raw_lines(spark, scratch))
    assert sorted(from_text.collect()) == sorted(table.collect())
    parsed = load_ratings(spark, scratch).collect()
    assert len(parsed) == len(want_lines) - 2  # "bad line" and the decimal rating


def test_load_items_from_text(spark, scratch):
    with open(os.path.join(scratch, "movies.dat"), "w", encoding="utf-8") as fh:
        fh.write("0000001::Toy Story::Animation|Comedy\n0000002::A::B::C\n0000003::Title::\n0000004::\n")
    rows = {r.item_id: (r.title, r.genres) for r in load_items(spark, scratch).collect()}
    assert rows == {
        "0000001": ("Toy Story", "Animation|Comedy"),
        "0000002": ("A", "N/A"),
        "0000003": ("Title", "N/A"),
    }


def test_compressed_and_plain_files_together(spark, scratch):
    with gzip.open(os.path.join(scratch, "a.dat.gz"), "wt", encoding="utf-8") as fh:
        fh.write("1::0000001::4\n1::0000001::6\n")
    with open(os.path.join(scratch, "b.dat"), "w", encoding="utf-8") as fh:
        fh.write("1::0000001::9\n2::0000002::3\n")
    rows = sorted(read_raw_lines(spark, scratch).collect(), key=lambda r: r.line_no)
    assert [r.value for r in rows] == ["1::0000001::4", "1::0000001::6", "1::0000001::9", "2::0000002::3"]
    current = {(r.user_id, r.item_id): r.rating for r in current_ratings_from_lines(read_raw_lines(spark, scratch)).collect()}
    assert current == {("1", "0000001"): 9, ("2", "0000002"): 3}


def test_lines_survive_other_splits_at_run_time(spark, scratch):
    lines = [f"{i}::0000001::5" for i in range(3000)]
    _write(scratch, {"a.dat": lines[:1000], "c.dat": lines[1000:]})
    keys = "spark.sql.files.minPartitionNum", "spark.sql.files.openCostInBytes"
    old = [spark.conf.get(k, None) for k in keys]
    try:
        spark.conf.set(keys[0], "4")
        spark.conf.set(keys[1], "0")
        frame = read_raw_lines(spark, scratch)
        spark.conf.set(keys[0], "9")
        rows = frame.select("*").collect()
    finally:
        for k, v in zip(keys, old, strict=True):
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert [r.value for r in sorted(rows, key=lambda r: r.line_no)] == lines
