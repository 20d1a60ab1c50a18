"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.columns import WORD, bind, whole_text
from itemsim.llm.storage import stored

# Most labelled documents a model learns from.
SAMPLE_DOCS = 20_000

# Words in the runs by which near copies are recognised.
RUN_WORDS = 5


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part (by the CRC-32 of its id as text) that is kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> DataFrame:
    """``(doc_id, text, label)`` for at most ``most`` of the rows of ``labels (doc_id, label)``, spread by hash.

    Rows without an id or a label are left out.  The result is written to the
    shared folder once, so that learning can read it again and again.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    # At most `most` narrow rows, so this side may be sent to every task.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")


def without_copies(sample: DataFrame) -> DataFrame:
    """``sample`` with most near copies of a text under the same label left out.

    What only a copied text says would otherwise look as if many texts said it.
    Copies have their least hash over runs of words in common, unrelated texts have not;
    the one with the smallest id stays.
    """

    def least(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - RUN_WORDS + 1, F.lit(1)))
        return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, RUN_WORDS))))

    words = F.regexp_extract_all(whole_text(F.col("text")), F.lit(WORD), F.lit(0))
    keyed = sample.withColumn("copy_key", bind(F.transform(words, lambda w: F.xxhash64(w)), least))
    first = F.min(F.struct(F.col("doc_id"), F.xxhash64("text"), F.col("text"))).alias("first")
    return keyed.groupBy("copy_key", "label").agg(first).select("first.doc_id", "first.text", "label")
