"""Spelling variants: rare words that are one letter away from a much more frequent word.

The words of all texts are counted, and every pair of words at an edit
distance of one is found by pivotal grams.  A word's bigrams are ordered from
rare to frequent, and its first three are its prefix.  Two of these that share
no letter are its pivots; dynamic programming picks the rarest such two.  One
edit can spoil only one of them, so of two words one edit apart, one has a
pivot among the other's prefix.  The edit then lies before or after that
pivot: the words are the same from the pivot on, or up to it, and of what is
left at least half, at one end, is.  Pivots are looked up among
prefixes together with all these letters, which fix their place as well, and
the pairs found are verified by their edit distance.

Texts are read whole; a NULL text has no words, and repeated rows count again.
An empty table gives no rows.  Of the columns of a table only ``text`` is used.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.llm.storage import stored
from itemsim.sources.tables import shared_dir

# Letters of the shortest word, and the fewest times that a word has to occur.
LEAST_LETTERS = 7
LEAST_COUNT = 2

# How many times as frequent as a word its right form has to be.
FORM_RATIO = 10

# Letters of a gram, and the grams of a prefix and the pivots that one edit calls for.
GRAM = 2
PREFIX = GRAM + 1
PIVOTS = 2

# Most letters at one end of a word's edited side that are looked up.
END = 4

# Different words that a task counts before it passes their counts on.
HELD_WORDS = 500_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)``: how often each run of letters (A-Z, a-z and U+00C0 to U+00FF; A-Z in lower case) occurs in ``docs (text)``."""
    # In Latin-1 each of these letters is one byte, and every other character becomes none of them.
    letters = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_letters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(letters.findall((text.as_py() or "").encode("latin-1", "replace").translate(_LOWER)))
                if len(seen) > HELD_WORDS:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in seen], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(seen.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rarest_apart(grams: list[tuple[int, int]], count: int = PIVOTS) -> list[int]:
    """Places of the ``count`` grams that share no letter and are the rarest together.

    ``grams`` are ``(place, frequency)`` in order of place.
    """
    # best[c]: least total frequency, and places, of c grams among those seen; a gram can follow
    # only what was best before the grams that share a letter with it.
    best: list[list[tuple[int, list[int]] | None]] = []
    for at, (place, frequency) in enumerate(grams):
        before = next((best[i] for i in range(at - 1, -1, -1) if grams[i][0] <= place - GRAM), [(0, [])] + [None] * count)
        now = list(best[-1]) if best else [(0, []), *[None] * count]
        for c in range(1, count + 1):
            if before[c - 1] is not None:
                option = before[c - 1][0] + frequency, [*before[c - 1][1], place]
                now[c] = option if now[c] is None else min(now[c], option)
        best.append(now)
    return best[-1][count][1]


def lookup_keys(word: str, place: int) -> list[int]:
    """Keys of the gram at ``place``: words one edit apart, the gram being left alone, have one in common.

    A key is the CRC-32 of the letters that have to be the same; where two
    differ but have equal values, the pair is sorted out like any other.
    """
    keys = []
    for same, rest in ((word[: place + GRAM] + "<", word[place + GRAM :]), (">" + word[place:], word[:place])):
        # Half of the rest, also where that of the other word is one letter shorter.
        for half in {min(END, len(rest) // 2), min(END, max(0, len(rest) - 1) // 2)}:
            keys += [f"{same}{rest[:half]}-", f"{same}-{rest[len(rest) - half :]}"] if half else [same]
    return [zlib.crc32(k.encode()) for k in keys]


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)`` for all pairs of ``words (word, n)`` one edit apart, in both directions.

    An edit inserts, deletes or replaces one letter.  ``words`` are distinct
    and have at least four letters of those that :func:`count_words` takes.
    """
    places = F.sequence(F.lit(1), F.length("word") - GRAM + 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring(F.col("word"), i, GRAM))).alias("gram"))
    # One entry per pair of the 90 letters at most, whatever the number of words.
    frequency = {r["gram"]: r["n"] for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Per key: the word's place in the batch, the key, whether its gram is a pivot.
            rows: list[tuple[int, int, bool]] = []
            last, letters = [], []
            for at, word in enumerate(batch["word"].to_pylist()):
                order = sorted((frequency[g], g, i) for i in range(len(word) - GRAM + 1) if (g := word[i : i + GRAM]))
                pivots = rarest_apart(sorted((i, f) for f, _, i in order[:PREFIX]))
                end = order[PREFIX - 1][:2]
                # The last gram's other places belong to the prefix as well.
                rows += [(at, key, i in pivots) for f, gram, i in order if (f, gram) <= end for key in lookup_keys(word, i)]
                last.append(place[end])
                letters.append(sum(1 << b for b in {ord(c) % 63 for c in word}))
            at, keys, pivot = zip(*rows, strict=True) if rows else ((), (), ())
            some = pa.RecordBatch.from_arrays([*batch.columns, pa.array(last, pa.int32()), pa.array(letters, pa.int64())], names[:4]).take(pa.array(at, pa.int32()))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(keys, pa.int64()), pa.array(pivot, pa.bool_())], names)

    place = {end: i for i, end in enumerate(sorted((f, g) for g, f in frequency.items()))}
    names = ["word", "n", "last", "letters", "key", "pivot"]
    kinds = "word string, n bigint, last int, letters bigint, key bigint, pivot boolean"
    prefixes = stored(words.select("word", "n").mapInArrow(run, kinds), "grams")
    pivots = prefixes.where("pivot").select("key", *[F.col(c).alias(f"other_{c}") for c in names[:4]])
    # The pivots of the word whose prefix ends first are sure to be in the other's prefix, if left alone.
    # One edit changes the set of letters by two at most, which sorts most other pairs out quickly.
    likely = (F.col("other_last") <= F.col("last")) & (F.bit_count(F.col("letters").bitwiseXOR(F.col("other_letters"))) <= 2)
    found = (
        prefixes.join(pivots, "key")
        .where(likely & (F.abs(F.length("word") - F.length("other_word")) <= 1))
        .where(F.levenshtein("word", "other_word", 1) == 1)
        .select(F.struct("word", "n").alias("a"), F.struct(F.col("other_word").alias("word"), F.col("other_n").alias("n")).alias("b"))
    )
    # A pair may be found by several keys, and from either side.
    pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select("pair.a.*", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: where the forms lead from each word on.

    Each step leads to a more frequent word, so that there is an end; each round doubles the steps taken.
    """
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``docs (text)`` that occurs at least ``least_count`` times.

    ``n_near`` is the number of words one edit away.  ``form`` is the most
    frequent of these (the first in code-point order among equals) if it is at
    least ``ratio`` times as frequent as the word, else NULL; ``form_n`` is
    its count.  ``root`` is where the forms lead in the end: the word itself
    if it has none.
    """
    shared_dir(docs.sparkSession)
    words = stored(count_words(docs, least_letters).where(F.col("n") >= least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best")
    )
    known = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n"))
    right = F.col("form_n") >= ratio * F.col("n")
    known = stored(known.withColumns({"form": F.when(right, F.col("form")), "form_n": F.when(right, F.col("form_n"))}), "forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
