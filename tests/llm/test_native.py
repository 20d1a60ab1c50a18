"""Personal data, quality rules and source mixing against plain Python (all personal data here is made up)."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from itemsim.llm import mixing, pii, quality_rules
from tests.llm.rows import SCHEMA, empty, odd_docs, odd_frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


BASE = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]

PRIVATE = [
    "mail a.b+c@x-y.example.org_d@e.fg, x@y@z.com, @a.b a@b a@b..c",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 010.000.0255.1 0.0.0.0 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 🙂 5500005555555559 1",
    "call +1 (212) 555-0100 or +49 30 123456 or +1 2 or +1234567890123456",
    "account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33",
    "ssn 123-45-6789",
    "123-45-6789",
    "é" * 50 + "q@r.st " * 600,
    "9" * 20000 + " " + "a" * 20000 + " " + "1." * 5000,
    None,
]


def _spans(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id int, text string")
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in pii.find_personal_data(docs).collect()}


def test_base_spans_match_plain_regular_expressions(spark):
    got = _spans(spark)
    for i, text in enumerate(PRIVATE):
        # A run of 20,000 characters would take the plain patterns too long.
        if text is None or len(text) < 20000:
            want = [(k, m.start(), m.end()) for k, p, ok in BASE for m in re.finditer(p, text or "") if ok(m[0])]
            assert [s for s in got[i] if s[0] in pii.BASE_KINDS] == want


def test_checksums_and_context_decide_on_other_kinds(spark):
    got = _spans(spark)
    assert [s for s in got[4] if s[0] == "iban"] == [("iban", 8, 35)]
    assert ("ssn", 4, 15) in got[5] and not got[6]


def test_account_numbers_end_before_words_that_follow(spark):
    # Made-up account numbers with right check digits.
    texts = ["BE68 5390 0754 7034 BIC GKCCBEBB", "AT61 1904 3002 3457 3201 1234 EUR", "AB12 3456 7890 BE68 5390 0754 7034", "BE68539007547034 DE89 3704 0044 0532 0130 00 A"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masked = [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["<IBAN> BIC GKCCBEBB", "<IBAN> 1234 EUR", "AB12 3456 7890 <IBAN>", "<IBAN> <IBAN> A"]
    spans = [[(s.start, s.end) for s in r.pii if s.kind == "iban"] for r in pii.find_personal_data(docs).orderBy("doc_id").collect()]
    assert spans == [[(0, 19)], [(0, 24)], [(15, 34)], [(0, 16), (17, 44)]]


def test_masking_replaces_confirmed_spans(spark):
    docs = odd_frame(spark).limit(1).select(F.lit("a q@r.st, 4111 1111 1111 1111; 4111 1111 1111 1112.").alias("text"), "_matches")
    row = pii.mask_personal_data(docs).first()
    assert row.text == "a <EMAIL>, <CARD>; 4111 1111 1111 1112." and row["_matches"] == 1
    assert pii.mask_personal_data(odd_frame(spark)).where("doc_id = 0").first().text is None
    assert not pii.find_personal_data(empty(spark)).count()


def _measures(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_measures(spark):
    text = F.coalesce("text", F.lit(""))
    columns = [f(text) for f in (quality_rules.word_count, quality_rules.word_chars, quality_rules.symbol_count)]
    columns += [quality_rules.repeated_line_count(text), quality_rules.repeated_word_count(text)]
    got = {r[0]: tuple(r)[1:] for r in odd_frame(spark).select("doc_id", *columns).collect()}
    assert got == {d: _measures(t or "") for d, t, *_ in odd_docs()}


def test_rule_order_changes_no_verdict(spark):
    rules = quality_rules.standard_rules(F.col("text"))
    docs = odd_frame(spark).withColumn("text", F.coalesce("text", F.lit("")))
    one = docs.select("doc_id", quality_rules.passes(rules)).collect()
    assert sorted(one) == sorted(docs.select("doc_id", quality_rules.passes(rules[::-1])).collect())
    judged = {r.doc_id: r.kept for r in quality_rules.judge_quality(odd_frame(spark)).collect()}
    assert judged == dict(one) and not judged[0] and not judged[7] and judged[8]
    assert not quality_rules.judge_quality(empty(spark)).count()


def _targets(sizes):
    """Weights 5, 2, 1 in order of names; what exceeds twice a source's size is shared again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight, fixed = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = 1.5 * sum(sizes.values()) - sum(fixed.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 2 * sizes[s] for s in over}


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), None, [None, "a", "b", "c", "d"][min(4, i % 23)], 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len(WORD.findall(r.text)) and 0 <= r.copies <= 2
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    want = _targets(sizes)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * sum(sizes.values())
        assert abs(taken[s] - want[s]) <= 2 * 70 + 0.02 * want[s]
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(docs).collect())
    assert mixing.take_mix(docs).count() == sum(r.copies for r in got)


def test_mix_of_odd_rows(spark):
    docs = odd_frame(spark, repeated=True, nameless=True)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == docs.count()
    assert mixing.take_mix(docs).columns == docs.columns
    assert not mixing.take_mix(empty(spark)).count()
