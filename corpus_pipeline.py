"""A training corpus from a table of documents, in stages.

Each stage takes what the one before it kept and calls one operator of
:mod:`itemsim.llm`: toxic documents go, one document of each group of near
duplicates stays, personal data is masked, the sources are mixed to their
target weights, and the mix is packed into sequences of token ids.  Each
stage's result is written as Parquet and read again, so that a lost executor
costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.llm.mixing import take_mix
from itemsim.llm.packing import pack_documents
from itemsim.llm.pii import mask_personal_data
from itemsim.llm.queries import learn_toxicity, tokenizer_path
from itemsim.llm.simhash import keep_one_per_group
from itemsim.llm.toxicity import below_toxicity
from itemsim.sources.tables import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    return below_toxicity(docs, learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return keep_one_per_group(docs)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in sequences of equal length."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("source_mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
