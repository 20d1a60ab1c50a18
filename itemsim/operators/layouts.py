"""Text layouts of similarity rows.

Records are prefixed with ``item_a<TAB>item_b<TAB>``.  Basic rows print
scores in the shortest round-trip double layout with the cosine first and a
constant ``0.0`` third field; full rows print four-decimal scores.  NULL
scores are written ``NaN``.  The double blanks in the reports are part of
the layout.

    basic record  {cosine}:{pearson}:0.0-----{n}
    basic report  movie 1 id = {A} movie 2 id = {B} rating  = {basic record}
    full record   {pearson}:{cosine}:{jaccard}:{n}:{n_a}:{n_b}
    full report   movie 1 id = {A} movie 2 id = {B},  correlation = {P}  cosine = {C} jaccard = {J} rating_count = {N} ran = {NA} rbn = {NB}
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.text import fixed4_text, with_shortest_double_text

LAYOUTS = ("basic_record", "basic_report", "full_record", "full_report")


def _int_text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NaN"))


def _basic_body(df: DataFrame) -> DataFrame:
    df = with_shortest_double_text(df, "cosine", "_cos_t")
    df = with_shortest_double_text(df, "pearson", "_pea_t")
    return df.withColumn(
        "_body", F.concat(F.col("_cos_t"), F.lit(":"), F.col("_pea_t"), F.lit(":0.0-----"), _int_text("n"))
    )


def basic_records(rows: DataFrame) -> DataFrame:
    """``(item_a, item_b, line)`` in the basic record layout."""
    df = _basic_body(rows)
    return df.select(
        "item_a", "item_b", F.concat_ws("\t", "item_a", "item_b", "_body").alias("line")
    )


def basic_reports(rows: DataFrame) -> DataFrame:
    """``(item_a, item_b, line)`` in the basic report layout."""
    df = _basic_body(rows)
    line = F.concat(
        F.lit("movie 1 id = "), F.col("item_a"), F.lit(" movie 2 id = "), F.col("item_b"),
        F.lit(" rating  = "), F.col("_body"),
    )
    return df.select("item_a", "item_b", line.alias("line"))


def full_records(rows: DataFrame) -> DataFrame:
    """``(item_a, item_b, line)`` in the full record layout."""
    body = F.concat_ws(
        ":", fixed4_text("pearson"), fixed4_text("cosine"), fixed4_text("jaccard"),
        _int_text("n"), _int_text("n_a"), _int_text("n_b"),
    )
    return rows.select("item_a", "item_b", F.concat_ws("\t", "item_a", "item_b", body).alias("line"))


def full_reports(rows: DataFrame) -> DataFrame:
    """``(item_a, item_b, line)`` in the full report layout."""
    line = F.concat(
        F.lit("movie 1 id = "), F.col("item_a"), F.lit(" movie 2 id = "), F.col("item_b"),
        F.lit(",  correlation = "), fixed4_text("pearson"),
        F.lit("  cosine = "), fixed4_text("cosine"),
        F.lit(" jaccard = "), fixed4_text("jaccard"),
        F.lit(" rating_count = "), _int_text("n"),
        F.lit(" ran = "), _int_text("n_a"),
        F.lit(" rbn = "), _int_text("n_b"),
    )
    return rows.select("item_a", "item_b", line.alias("line"))


def render(rows: DataFrame, layout: str) -> DataFrame:
    """Rows in one of :data:`LAYOUTS`."""
    fns = {
        "basic_record": basic_records,
        "basic_report": basic_reports,
        "full_record": full_records,
        "full_report": full_reports,
    }
    if layout not in fns:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
    return fns[layout](rows)
