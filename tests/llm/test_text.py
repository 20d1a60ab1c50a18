"""Repeated text, SimHash groups, token files, packing, code search and the learned models against brute force."""

import hashlib
import os
import pickle
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from itemsim.llm import block_max, code_search, packing, quality_model, repeated_text, simhash, token_files, toxicity
from itemsim.llm.encoder import WordEncoder
from tests.llm.rows import empty, odd_docs, odd_frame, prose


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _without_repeats(texts):
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        out.append((len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("most_segments", [repeated_text.MOST_SEGMENTS, 2])
def test_repeated_text(spark, monkeypatch, most_segments):
    monkeypatch.setattr(repeated_text.find_repeats, "__defaults__", (repeated_text.ANCHORS, most_segments))
    rnd, passage = random.Random(3), prose(77, 400)
    texts = [t or "" for _, t, *_ in odd_docs()] + ["a" * 199, "a" * 200, "b" * 201, "xyz" * 70, passage, passage[:199]]
    for i in range(40):
        cut = rnd.randrange(1500)
        texts.append(prose(1000 + i, rnd.randint(0, 60)) + passage[cut : cut + rnd.randint(150, 500)] + prose(2000 + i, 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r[0]: tuple(r)[1:] for r in repeated_text.remove_repeats(docs).collect()}
    assert got == dict(enumerate(_without_repeats([t.encode() for t in texts])))


def test_repeated_text_of_no_rows(spark):
    assert not repeated_text.remove_repeats(empty(spark)).count()


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(points, radius):
    root = {i: i for i in points}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in points:
        for j in points:
            if i < j and (points[i] ^ points[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in points}


def test_simhash_groups(spark):
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(odd_frame(spark)).collect()}
    points = {d: _fingerprint(t) for d, t, *_ in odd_docs()}
    assert {d: r.fp % (1 << 64) for d, r in got.items()} == points
    assert {d: r.component_id for d, r in got.items()} == _groups(points, simhash.RADIUS)


@pytest.mark.parametrize("part", [simhash.PART, 7])
def test_links_connect_what_is_near(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rnd = random.Random(1)
    codes = {rnd.getrandbits(64) for _ in range(20)}
    for _ in range(200):
        codes.add(rnd.choice(sorted(codes)) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.near_links(spark.createDataFrame([(c,) for c in signed], "fp bigint"), 2).collect()
    wanted = _groups({c: c % (1 << 64) for c in signed}, 2)
    root = {c: c for c in signed}
    for a, b in links:
        assert ((a ^ b) % (1 << 64)).bit_count() <= 64
        root = {c: min(root[a], root[b]) if r in (root[a], root[b]) else r for c, r in root.items()}
    assert root == wanted


def test_one_document_of_each_group_stays(spark):
    docs = odd_frame(spark, repeated=True, nameless=True)
    kept = simhash.keep_one_per_group(docs)
    groups = simhash.near_duplicate_groups(docs).select("component_id").distinct().count()
    assert kept.count() == groups and kept.columns == docs.columns
    assert not simhash.keep_one_per_group(empty(spark)).count()


def test_unrelated_texts_under_one_id_stay(spark):
    a, b = prose(301, 80), prose(302, 80)
    for ids in ([5, 5, 5, 5], [None] * 4, [5, 5, 5, None]):
        docs = spark.createDataFrame(list(zip(ids, [a, a, b, b], strict=True)), "doc_id bigint, text string")
        assert sorted(r.text for r in simhash.keep_one_per_group(docs).collect()) == sorted([a, b])
    rows = [(5, a), (5, a), (5, b)]
    assert simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).count() == 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_the_whole_text(name):
    encoder = WordEncoder(_tokenizer(name))
    texts = [t or "" for _, t, *_ in odd_docs()] + ["it's  'll we'll <|endoftext|> now", "<|ENDOFTEXT|>", "A\x1cB", "ΑΣ. İ", "é é", "1234 5 6.7!?", "a\n\nb"]
    plain = Tokenizer.from_file(_tokenizer(name))
    assert [i.tolist() for i in encoder.encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_round_trip(spark, scratch):
    docs, file = odd_frame(spark, nameless=True), _tokenizer("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/ids", file, 2, segment_ids=500)
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids", with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None] + [d for d, *_ in odd_docs()]
    tokenizer, at = Tokenizer.from_file(file), 0
    for row, text in zip(rows, [prose(99, 50)] + [t for _, t, *_ in odd_docs()], strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_segments_of_many_tasks_are_put_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 300)) for i in range(600)], "doc_id bigint, text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "211")
    try:
        token_files.write_token_files(docs, f"{scratch}/ids", _tokenizer("word_bpe_49k.json"), 2, segment_ids=200)
        rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r.doc_id for r in rows] == list(range(600))
    ends = np.cumsum([r.n_tokens for r in rows]).tolist()
    assert [r.start for r in rows] == [0, *ends[:-1]]


def test_header_numbers_are_read_by_sql(spark):
    numbers = [0, 194, 255, 256, 0xC2A9, 0xF09F9880, 1 << 40]
    rows = [(token_files.HEADER.pack(token_files.MAGIC, 1, 2, 3, n, 5),) for n in numbers]
    content = spark.createDataFrame(rows, "content binary")
    assert [r[0] for r in content.select(token_files._header_number(F.col("content"), 3)).collect()] == numbers


@pytest.mark.parametrize("most", [1, 300, 49000, 2**32])
def test_blocks_round_trip(most):
    ids = np.random.default_rng(most).integers(0, most, 5000, dtype=np.uint32)
    ids[::90] = 2**32 - 1
    *_, docs = token_files.read_segment(token_files.write_segment(0, 0, [1, None], [ids[:3], ids[3:]]))
    assert (np.concatenate(docs) == ids).all()


def test_packing_places_each_id_once(spark):
    docs, file = odd_frame(spark), _tokenizer("byte_bpe_50k.json")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, file, with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    tokenizer = Tokenizer.from_file(file)
    for doc, text, *_ in odd_docs():
        ids = [i for r in sorted(pieces[doc], key=lambda r: r.start) for i in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in pieces[doc]} == {len(ids)}
    for rows in sequences.values():
        ends = np.cumsum([0] + [r.length for r in sorted(rows, key=lambda r: r.offset)])
        assert sorted(r.offset for r in rows) == ends[:-1].tolist() and ends[-1] <= packing.WINDOW
    assert not packing.pack_documents(empty(spark), file).count()


def test_best_fit_takes_the_tightest_window():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    rnd = np.random.default_rng(0)
    lengths = rnd.integers(1, 1024, 3000)
    sequences = packing.best_fit(lengths)
    assert sorted(i for s in sequences for i in s) == list(range(3000))
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        rooms.remove(min(fitting)) if fitting else None
        rooms.append(min(fitting, default=1024) - length)
    assert sorted(1024 - lengths[s].sum() for s in sequences) == sorted(rooms)


def test_nearest_codes_are_exact(spark):
    rnd = random.Random(2)
    vectors = [[rnd.gauss(0, 1) for _ in range(64)] for _ in range(150)]
    vectors = vectors + vectors[:1] * 30 + [None, []] + [[x + rnd.gauss(0, 0.3) for x in vectors[5]] for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(vectors)), "id bigint, v array<double>")
    points = frame.select("id", code_search.sign_code(F.col("v")).alias("code")).persist()
    codes = {i: sum(1 << b for b, x in enumerate(v) if x > 0) for i, v in enumerate(vectors) if v}
    got = defaultdict(list)
    for r in code_search.nearest_codes(points, points.where("id % 20 = 0"), k=5).collect():
        got[r.query_id].append((r.rank, r.distance, r.neighbour_id))
    for q in (i for i in codes if i % 20 == 0):
        near = sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:5]
        assert sorted(got[q]) == [(n + 1, d, i) for n, (d, i) in enumerate(near)]
    few = code_search.nearest_codes(points.where("id < 3"), points.where("id = 0"), k=5)
    assert few.count() == 2


def test_nearest_codes_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(code_search, "PART_CODES", 60)
    monkeypatch.setattr(code_search, "PART_QUERIES", 2)
    rnd = random.Random(4)
    codes = {i: rnd.getrandbits(64) for i in range(300)}
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    points = spark.createDataFrame(signed, "id bigint, code bigint")
    got = {(r.query_id, r.rank): (r.distance, r.neighbour_id) for r in code_search.nearest_codes(points, points.where("id % 50 = 0"), k=4).collect()}
    near = {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:4] for q in range(0, 300, 50)}
    assert got == {(q, k): found for q, rows in near.items() for k, found in enumerate(rows, 1)}


def test_toxicity_finds_marked_words_and_nearest_examples_exactly(spark, monkeypatch):
    # "vilefoo" and "grimbar" stand for insults.
    texts = [prose(i, 40) + (f" {['vilefoo', 'grimbar'][i % 2]}x{i % 3} " if i % 4 == 0 else " ") + prose(i + 500, 20) for i in range(400)]
    sample = spark.createDataFrame([(i, t, int(i % 4 == 0)) for i, t in enumerate(texts[:300])], "doc_id bigint, text string, label int")
    model = toxicity.fit_toxicity(sample)
    test = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if i >= 300] + [(900, None), (901, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(test, model).collect()}
    assert all((s >= 0.5) == (i % 4 == 0 and i < 900) for i, s in scores.items())


@pytest.mark.parametrize("block, long_list", [(1, 0), (4, 20), (16, 100), (7, 10**6)])
def test_nearest_examples_equal_brute_force(block, long_list):
    rnd = np.random.default_rng(0)

    def vector(k):
        # The first terms are in many examples, the last ones in few.
        terms = np.unique((60 * rnd.random(k) ** 3).astype(int))
        weights = rnd.integers(1, 4, len(terms)) * (1 + terms / 7)
        return terms, weights / np.linalg.norm(weights)

    examples, texts = ([vector(rnd.integers(1, most)) for _ in range(500)] for most in (7, 12))
    examples[100:140] = examples[:40]
    matrix = np.zeros((500, 60), dtype=np.float32)
    for i, (terms, weights) in enumerate(examples):
        matrix[i, terms] = weights
    sizes = np.array([len(t) for t, _ in examples])
    index = block_max.BlockMaxIndex(*(np.concatenate(c) for c in zip(*examples, strict=True)), sizes, 60, block, long_list)
    for (terms, weights), (at, cosines) in zip(texts, index.nearest(texts, 15), strict=True):
        expected = matrix[:, terms].astype(float) @ weights
        order = np.lexsort((np.arange(500), -np.round(expected, 12)))[:15]
        assert at.tolist() == order[expected[order] > 0].tolist()
        assert np.allclose(cosines, expected[at])


def test_toxicity_compares_texts_without_telling_words(spark):
    # Invented words, each in two or three texts only: too few to mark a label.
    texts = [prose(i, 30) + f" rare{'abcdefghijklmnopqrstuvwxyz'[i // 3]}" for i in range(60)]
    rows = [(i, t, int(i < 6)) for i, t in enumerate(texts)] + [(60, "ab cd", 0)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    assert sorted(model.ids) == list(range(61))
    test = spark.createDataFrame([(100, texts[1] + " more"), (101, texts[40] + " more"), (102, "Ab, cd!"), (103, "1 2")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(test, model).collect()}
    assert [found[i].evidence[:1] for i in (100, 101, 102, 103)] == [[1], [40], [60], []]
    assert found[100].score > 0.5 > found[101].score


def test_quality_model_learns_shape_and_interaction(spark):
    rnd = np.random.default_rng(1)
    x = np.zeros((4000, len(quality_model.MEASURES)))
    x[:, :3] = rnd.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_tables(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    scored = quality_model.score_quality(odd_frame(spark), model)
    assert scored.count() == len(odd_docs()) and scored.where("score between 0 and 1").count() == len(odd_docs())
    assert quality_model.QualityModel().score(x[:2]).tolist() == [0.5, 0.5]


def test_an_index_is_sent_without_the_zeros_of_its_table():
    rnd = np.random.default_rng(2)
    sizes = np.full(200, 5)
    terms = np.concatenate([rnd.choice(100, 5, replace=False) for _ in sizes])
    index = block_max.BlockMaxIndex(terms, rnd.random(len(terms)), sizes, 100, long_list=2)
    sent = pickle.dumps(index)
    assert len(sent) < index.table.nbytes / 2
    asked = [(np.arange(i, i + 9), np.full(9, 1 / 3)) for i in range(0, 90, 9)]
    for (at, cosines), (same_at, same) in zip(index.nearest(asked, 4), pickle.loads(sent).nearest(asked, 4), strict=True):
        assert at.tolist() == same_at.tolist() and cosines.tolist() == same.tolist()


def test_an_index_is_made_without_its_table():
    examples, frequent = 4000, 500
    terms, sizes = np.tile(np.arange(frequent), examples // 40), np.zeros(examples, dtype=np.int64)
    sizes[::40] = frequent
    tracemalloc.start()
    index = block_max.BlockMaxIndex(terms, np.ones(len(terms)), sizes, frequent, long_list=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < index.table.nbytes


def test_used_examples_hold_their_frequent_weights_once():
    rnd = np.random.default_rng(5)
    terms = np.concatenate([np.sort(rnd.choice(12, 6, replace=False)) for _ in range(40)])
    index = block_max.BlockMaxIndex(terms, rnd.random(len(terms)), np.full(40, 6), 12, long_list=2)
    asked = [(np.arange(12), rnd.random(12))]
    (at, cosines), = index.nearest(asked, 4)
    assert index.place is None and index.value is None
    (same_at, same), = pickle.loads(pickle.dumps(index)).nearest(asked, 4)
    assert (at.tolist(), cosines.tolist()) == (same_at.tolist(), same.tolist())
