"""Token counts, spelling groups and phrases against brute force."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from itemsim.llm import phrases, spelling, token_counts
from tests.llm.rows import empty, odd_docs, odd_frame, prose


@pytest.fixture(scope="module")
def piece_model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_token_counts(spark, piece_model):
    model = SentencePieceProcessor(model_file=piece_model)
    got = token_counts.count_tokens(odd_frame(spark, repeated=True, nameless=True), piece_model).collect()
    texts = [t or "" for _, t, *_ in odd_docs() + odd_docs()[18:22]] + [prose(99, 50)]
    assert Counter((r["n_bytes"], r["n_tokens"]) for r in got) == Counter((len(t.encode()), len(model.encode(t))) for t in texts)
    assert sum(r["doc_id"] is None for r in got) == 1
    assert not token_counts.count_tokens(empty(spark), piece_model).count()


@pytest.mark.parametrize("chunk, overlap", [(300, 8), (50, 4), (1000, 100)])
def test_spliced_chunks_have_the_tokens_of_the_whole_text(piece_model, chunk, overlap):
    counter = token_counts.TokenCounter(piece_model, chunk, overlap)
    rnd = random.Random(chunk)
    odd = "ab  \n\t.中文🙂é▁<s>\x00́-_/09"
    texts = [prose(i, 900) for i in range(20)] + ["".join(rnd.choices(odd, k=3000)) for _ in range(40)]
    texts += ["a" * 2000, " " * 2000, "ab" * 1500, "🙂" * 700, "中" * 1000, "=" * 5000, "the cat " * 300]
    assert counter.count(texts) == [len(counter.model.encode(t)) for t in texts]


def test_splices_are_found(piece_model, monkeypatch):
    counter = token_counts.TokenCounter(piece_model, 300, 30)
    text, calls, placed = prose(5, 4000), [], counter._placed
    monkeypatch.setattr(counter, "_placed", lambda t, a, b: calls.append(b - a) or placed(t, a, b))
    counter.count([text])
    assert len(calls) >= len(text) // 300 and sum(calls) < 1.5 * len(text)


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _groups(texts):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = Counter()
    for w, n in found.items():
        words[re.sub("[A-Z]", lambda m: m[0].lower(), w)] += n
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in words if _near(w, o)] for w in words}
    form = {w: o if near[w] and words[o := min(near[w], key=lambda x: (-words[x], x))] >= 10 * n else None for w, n in words.items()}
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_spelling_groups(spark):
    rnd, letters = random.Random(8), "abcéÀxáâ\xe2"
    base = ["".join(rnd.choices(letters, k=rnd.randint(7, 10))) for _ in range(30)] + ["abababababab", "aaaaaaaa", "Grüßende", "garnière", "maàáâãabc"]
    pool = []
    for word in base:
        pool += [word] * rnd.choice([3, 40, 400])
        for _ in range(12):
            at, new = rnd.randrange(len(word)), rnd.choice(letters)
            pool += [rnd.choice([word[:at] + word[at + 1 :], word[:at] + new + word[at + 1 :], word[:at] + new + word[at:]])] * rnd.choice([1, 2, 4])
    pool += ["wandering"] * 500 + ["wanderin"] * 50 + ["wandrin"] * 5
    rnd.shuffle(pool)
    texts = [" ".join(pool[i : i + 50]) for i in range(0, len(pool), 50)] + [t for _, t, *_ in odd_docs()]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = spelling.group_spellings(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _groups(texts)
    assert any(r[1] and r[1] != r[2] for r in rows)
    assert not spelling.group_spellings(empty(spark)).count()


def test_words_one_edit_apart_share_a_key_of_every_gram_left_alone():
    rnd = random.Random(3)
    for _ in range(2000):
        word = "".join(rnd.choices("abc", k=rnd.randint(4, 12)))
        at, place = rnd.randrange(len(word)), rnd.randrange(len(word) - 1)
        kind = rnd.randrange(3)
        if place + (kind == 2) <= at <= place + 1:
            continue
        other = word[:at] + ["", "x", "x" + word[at]][kind] + word[at + 1 :]
        moved = place + (at <= place) * (len(other) - len(word))
        assert set(spelling.lookup_keys(word, place)) & set(spelling.lookup_keys(other, moved)), (word, other, place)


def test_rarest_grams_that_share_no_letter():
    rnd = random.Random(2)
    for _ in range(300):
        grams = [(i, rnd.randint(1, 9)) for i in sorted(rnd.sample(range(12), 3))]
        pairs = [(f + g, [i, j]) for i, f in grams for j, g in grams if j - i >= 2]
        assert spelling.rarest_apart(grams) == min(pairs)[1]


def _phrases(rows, least):
    words_in, seen = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            words_in[lang] += len(words)
            seen[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = defaultdict(int)
        for p in candidates:
            for part in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[part] = max(inside[part], f[p])
        found = []
        for p in candidates:
            if 100 * inside[p] < 80 * f[p]:
                score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, le, r, words_in[lang], -s) for i, (s, a, p, le, r) in enumerate(sorted(found)[:2000], 1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [phrases.CHUNK_BYTES, 700])
def test_phrases(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", chunk)
    rnd = random.Random(4)
    vocabulary = ["New", "york", "é", "İ", "a\xa0b", "the", "cat", "sat", "É", "🙂", "x\x00y"]
    rows = [(rnd.choice(["en", "en", "de", None, "und", ""]), "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rnd.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "in the middle of"), ("en", "in the middle of the")] * 20 + [("en", None), ("fr", "ab " * 3000), ("en", "\r\x0b\x0c!?")]
    rows += [(lang, text) for _, text, lang, *_ in odd_docs()]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    got = phrases.find_phrases(docs, least=5)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _phrases(rows, 5)


def test_phrases_of_no_rows(spark):
    assert not phrases.find_phrases(empty(spark)).count()


def test_fingerprints_that_collide_are_told_apart_by_text(spark, monkeypatch):
    monkeypatch.setattr(phrases, "mixed", lambda values: values % 3)
    rows = [("en", f"{a} {b} {c}") for a in "abc" for b in "de" for c in "fgh" for _ in range(ord(c) - 100)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(tuple(r) for r in phrases.find_phrases(docs, least=5).collect()) == _phrases(rows, 5)
