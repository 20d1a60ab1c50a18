"""The jobs over a folder of tables, on small tables with odd rows, against plain Python."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from itemsim.llm import queries
from tests.llm.rows import SCHEMA, odd_docs, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents and their labels; "vilefoo" stands for an insult."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = odd_docs() + [(100 + i, prose(700 + i, 60) + " vilefoo" * (i % 3 == 0), "en", "s1", 1) for i in range(150)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 2), int(i >= 100 and (i - 100) % 3 == 0)) for i, *_ in docs if i < 220]
    spark.createDataFrame([*labels, (9999, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {i: t or "" for i, t, *_ in docs}


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_jobs(spark, tables):
    folder, texts = tables
    model = SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in queries.document_tokens(spark, folder).collect()}
    assert counts == {i: (len(t.encode()), n := len(model.encode(t)), n > 4096) for i, t in texts.items()}

    tokenizer, start, expected = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json")), 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
        expected[i], start = (start, len(ids), _crc(ids)), start + len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_id_files(spark, folder).collect()} == expected


def test_toxic_documents_are_told_apart(spark, tables):
    folder, texts = tables
    found = {r.doc_id: r for r in queries.toxicity_scores(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert {i for i, r in found.items() if r.predicted} == {i for i, t in texts.items() if "vilefoo" in t}


def test_pipeline(spark, tables):
    folder, texts = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and not any("vilefoo" in texts[r.doc_id] for r in pieces)
    sequences = defaultdict(list)
    for r in pieces:
        assert r.length == len(r.ids) and r.ids_crc32 == _crc(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    # Of the copies among the odd rows at most one is left.
    assert len({r.doc_id for r in pieces if texts[r.doc_id] == texts[20]}) <= 1
