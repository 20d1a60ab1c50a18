"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, runs its operator over the whole
table it names and returns one row per document (or per piece or match).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.llm import (
    code_search,
    mixing,
    packing,
    phrases,
    pii,
    quality_model,
    quality_rules,
    repeated_text,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from itemsim.llm.columns import whole_text, word_count
from itemsim.llm.labelled import held_out, labelled_sample, without_copies
from itemsim.sources.tables import new_run_dir, read_table

# The parts of the labelled documents (number of parts, part) that are kept for testing.
TOXICITY_TEST = (5, 0)
QUALITY_TEST = (4, 2)

# Tokens that a model reads at once; longer documents are marked.
TOKEN_LIMIT = 4096

# Ends a document in token files.
END_OF_DOCUMENT = 2


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document, with counts of the base kinds and a digest of their spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "pii")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count_of(kind) for kind in pii.BASE_KINDS]
    base = F.filter("pii", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("pii")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mixing.mix_sources(sized, F.col("words")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text measures and whether it passes the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", whole_text(F.col("text")).alias("text"))
    text = F.col("text")
    measured = docs.select(
        "doc_id",
        word_count(text).alias("n_words"),
        quality_rules.word_chars(text).alias("word_chars"),
        quality_rules.symbol_count(text).alias("n_symbols"),
        quality_rules.repeated_line_count(text).alias("n_dup_lines"),
        quality_rules.repeated_word_count(text).alias("n_repeat_words"),
        "text",
    )
    order = [r.name for r in quality_rules.order_rules(docs, quality_rules.standard_rules(text))]
    known = [F.col(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words")]
    rules = sorted(quality_rules.standard_rules(text, *known), key=lambda r: order.index(r.name))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(quality_rules.passes(rules)))
        .drop("text")
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of equal length."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, as read back from the files written for them."""
    folder = new_run_dir(spark, "token-ids")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model from the rows of ``labels (doc_id, toxic)`` that are not kept for testing."""
    known = labels.where(~held_out(F.col("doc_id"), *TOXICITY_TEST)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(without_copies(labelled_sample(docs, known)))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labelled documents outside a held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), *TOXICITY_TEST).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, learned from labelled documents outside a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    test = held_out(F.col("doc_id"), *QUALITY_TEST)
    labels = read_table(spark, tables_dir, "labels").where(~test).select("doc_id", F.col("quality").alias("label"))
    model = quality_model.fit_quality(labelled_sample(docs, labels))
    return quality_model.score_quality(docs, model).select(
        "doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors nearest, by the signs of their components, to every vector whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    points = vectors.select(F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(points, points.where("id % 100 = 0"))


def repeated_text_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once in the table."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents"))


def top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.find_phrases(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is too long for a model to read at once."""
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
