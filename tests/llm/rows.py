"""Small documents made up for the tests, with nulls, empty and long texts, ties, repeated rows and clashing columns."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_rnd = random.Random(5)
WORDS = ["".join(_rnd.choices("abcdefghijklmnop", k=_rnd.randint(2, 9))) for _ in range(400)]


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n)).strip()


def odd_docs():
    """Rows ``(doc_id, text, lang, source, n_chars)``."""
    texts = [None, "", " \n\t", "one", "a a a a", "É ü ñ 中文 🙂 x", "z" * 5000, "ab " * 3000, prose(1, 4000)]
    texts += [prose(i, 30 + 7 * i) for i in range(30)]
    texts += [texts[20]] * 5 + [texts[21] + " more", "well " + texts[21], "a  b", "\n x", "tab\there", "x\x00y z"]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return rows


def odd_frame(spark, repeated=False, nameless=False):
    """The odd rows with extra columns whose names operators might use themselves."""
    rows = odd_docs() + (odd_docs()[18:22] if repeated else []) + ([(None, prose(99, 50), None, None, 1)] if nameless else [])
    extra = {c: F.lit(1) for c in ("_text", "score", "size", "copies", "kept", "_matches", "_place")}
    return spark.createDataFrame(rows, SCHEMA).withColumns(extra)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
