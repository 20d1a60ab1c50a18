"""Saving tables once, sorted typed files and sorted text exports (rows made up for the test)."""

import glob
import os
from pathlib import Path

from pyspark.sql import functions as F

from itemsim.operators import similarity as sim
from itemsim.plans import similarity
from itemsim.plans.ingest import materialize
from itemsim.sources.sinks import (
    export_mean_ratings,
    export_similarity_text,
    save_table_if_absent,
    write_sorted_parquet,
)
from itemsim.sources.tables import job_folder


def test_save_table_if_absent(spark, scratch):
    first = spark.createDataFrame([("1", "a", 3)], "user_id string, item_id string, rating int")
    second = spark.createDataFrame([("2", "b", 4), ("3", "c", 5)], "user_id string, item_id string, rating int")
    name = f"ratings_{os.path.basename(scratch).replace('-', '_')}"
    assert save_table_if_absent(first, name, f"{scratch}/t") is True
    assert save_table_if_absent(second, name, f"{scratch}/t") is False
    assert [tuple(r) for r in spark.table(name).collect()] == [("1", "a", 3)]


def test_mean_export_in_integer_order(spark, scratch):
    means = spark.createDataFrame(
        [("0000042", 7.0), ("42", 6.5), ("9", 0.5), ("100", 1e-4), ("00x1", 3.0), ("12345678901234567890123", -2.0)],
        "item_id string, mean_rating double",
    )
    lines = export_mean_ratings(means, f"{scratch}/means")
    assert lines.count() == 5
    text = []
    for part in sorted(glob.glob(f"{scratch}/means/part-*")):
        with open(part, encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    assert text == ["9\t0.5", "42\t7.0", "42\t6.5", "100\t1.0E-4", "12345678901234567890123\t-2.0"]


def test_sorted_similarities_round_trip(spark, scratch):
    ratings = spark.createDataFrame(
        [(str(u), f"{i:07d}", (u * i) % 11) for u in range(40) for i in range(1, 30) if (u + i) % 3],
        "user_id string, item_id string, rating int",
    )
    rows = sim.all_pairs_similarity(ratings)
    back = write_sorted_parquet(rows, f"{scratch}/sim", ["item_a", "item_b"])
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in rows.schema]
    assert sorted(back.collect()) == sorted(rows.collect())
    ordered = []
    for part in sorted(glob.glob(f"{scratch}/sim/part-*.parquet")):
        ordered.extend((r.item_a, r.item_b) for r in spark.read.parquet(part).collect())
    assert ordered == sorted(ordered)
    assert back.where(F.isnan("cosine")).count() == 0


def test_similarity_text_files_in_pair_order(spark, scratch):
    ratings = spark.createDataFrame(
        [(str(u), f"{i:07d}", (u * i) % 11) for u in range(30) for i in range(1, 25) if (u + i) % 4],
        "user_id string, item_id string, rating int",
    )
    rows = sim.all_pairs_similarity(ratings).repartition(7)
    lines = export_similarity_text(rows, "full_record", f"{scratch}/records")
    text = []
    for part in sorted(glob.glob(f"{scratch}/records/part-*")):
        with open(part, encoding="utf-8") as fh:
            text.extend(fh.read().splitlines())
    assert text == [r.line for r in lines.orderBy("item_a", "item_b").collect()]
    keys = [tuple(t.split("\t")[:2]) for t in text]
    assert keys == sorted(keys) and len(keys) == rows.count()


def test_results_share_ratings_of_a_job_folder(spark):
    ratings = spark.createDataFrame([("u", "a", 3), ("u", "b", 4), ("v", "a", 5)], "user_id string, item_id string, rating int")
    with job_folder(spark, "reports") as folder:
        stored = materialize(ratings, f"{folder}/ratings")
        # The folder of tables does not exist: both results come from the stored ratings alone.
        assert [tuple(r) for r in similarity.pair_moments(spark, "/none", stored).collect()] == [("a", "b", 1, 3, 4, 9, 16, 12)]
        assert similarity.jaccard_similarity(spark, "/none", stored).first().jaccard == 0.5
        files = Path(folder.removeprefix("file:"))
        assert (files / "ratings").is_dir()
    assert files.parent.is_dir() and not files.exists()
