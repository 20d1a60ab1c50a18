r"""Finding and masking personal data with SQL expressions only.

For each kind of personal data a regular expression proposes spans, a
validator (value ranges, digit counts, the Luhn and mod-97 checksums) confirms
or drops them, and context words close to a span raise its score.  A span is
reported when its score reaches :data:`THRESHOLD`; emails, IP addresses, cards
and phone numbers reach it by their form and validator alone.

The patterns are written so that a match starts only where a run of its first
characters starts and repeats are possessive: each text is scanned in linear
time, also when it is one run of a million digits.

A NULL text counts as empty and has no spans.  Repeated rows each give their
own result, and columns other than the text pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.columns import bind, running_sums, spare_prefix, whole_text

# Least score of a reported span.
THRESHOLD = 0.5

# Score added when a context word stands near the span, and how many characters near reaches.
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"

# Characters of an IBAN by country code.  With the length fixed, a match ends before a capital word that follows.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Country code, two check digits, and the country's number of further characters, in groups of four or unbroken."""

    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"

    # The look ahead spares nearly all places the list of countries.
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(of_length(*c) for c in _IBAN_COUNTRIES.items())})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    """One kind of personal data.

    ``needs`` is a substring every text with a match contains (or None); it
    spares most texts the regular expression.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_card(match: Column) -> Column:
    return bind(_digits(match), lambda d: F.when(F.length(d).between(13, 19), F.call_function("luhn_check", d)).otherwise(False))


def _is_iban(match: Column) -> Column:
    """Mod-97 check: first four characters moved to the end, letters read as 10 to 35."""
    code = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    value = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )
    return value == 1


# Base kinds first, in the order in which spans are listed.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.7,
        r"(?i)mail|contact|kontakt|courriel|correo",
        "@",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        r"(?i)\bip\b|address|host|server",
        ".",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.6, r"(?i)card|visa|karte|carte|tarjeta"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.6,
        r"(?i)phone|call|mobile|\btel|fax",
        "+",
    ),
    Kind(
        "iban",
        _iban_pattern(),
        _is_iban,
        0.7,
        r"(?i)iban|account|konto|compte|cuenta",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.3,
        r"(?i)\bssn\b|social security|tax ?id",
        "-",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")

# Masking takes kinds that can contain another kind's pattern first.
MASK_ORDER = ("iban", "email", "phone", "card", "ip", "ssn")


def _confirmed(kind: Kind, match: Column, before: Column, after: Column) -> Column:
    """The span's score, 0 when the validator rejects it."""
    near = F.concat_ws(
        "\n", F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS), F.substring(after, 1, CONTEXT_CHARS)
    )
    bonus = F.when(near.rlike(kind.context), F.lit(CONTEXT_BONUS)).otherwise(F.lit(0.0))
    return F.when(kind.valid(match), F.least(F.lit(1.0), F.lit(kind.score) + bonus)).otherwise(F.lit(0.0))


def _matches(text: Column, kind: Kind) -> Column:
    """Array of the pattern's leftmost non-overlapping matches; empty without a regex scan where none can be."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return found if kind.needs is None else F.when(text.contains(kind.needs), found).otherwise(F.array().cast("array<string>"))


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "pii") -> DataFrame:
    """Add column ``out``: all reported spans of each text, by kind as in :data:`KINDS`, then by start.

    Each span is a struct ``(kind, start, end, score)``; ``start`` and ``end``
    count code points, ``end`` is exclusive.
    """
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    p = spare_prefix(docs)
    text, found = F.col(f"{p}text"), docs.withColumn(f"{p}text", whole_text(F.col(text_col)))
    found = found.withColumns({p + k.name: _matches(text, k) for k in KINDS})

    def spans(kind: Kind) -> Column:
        matches = F.col(p + kind.name)

        def placed(gaps: Column) -> Column:
            steps = F.transform(matches, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("bigint"))
            return bind(
                running_sums(steps),
                lambda starts: F.transform(
                    matches,
                    lambda m, i: bind(
                        F.get(starts, i) + F.length(F.get(gaps, i)),
                        lambda start: F.struct(
                            F.lit(kind.name).alias("kind"),
                            start.cast("bigint").alias("start"),
                            (start + F.length(m)).cast("bigint").alias("end"),
                            _confirmed(kind, m, F.get(gaps, i), F.get(gaps, i + 1)).alias("score"),
                        ),
                    ),
                ),
            )

        scored = F.filter(bind(F.split(text, kind.pattern, -1), placed), lambda s: s["score"] >= THRESHOLD)
        return F.when(F.size(matches) > 0, scored).otherwise(none)

    every = F.concat(*[spans(k) for k in KINDS])
    return found.withColumn(out, every).drop(f"{p}text", *[p + k.name for k in KINDS])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each confirmed span in ``text_col`` by its kind in angle brackets, such as ``<EMAIL>``.

    Kinds are masked one after the other, in :data:`MASK_ORDER`.  A NULL text
    stays NULL, and a text without personal data stays as it is.
    """
    by_name, found = {k.name: k for k in KINDS}, f"{spare_prefix(docs)}matches"
    for name in MASK_ORDER:
        docs = docs.withColumn(found, _matches(F.col(text_col), by_name[name]))
        docs = docs.withColumn(text_col, _masked(F.col(text_col), F.col(found), by_name[name])).drop(found)
    return docs


def _masked(text: Column, matches: Column, kind: Kind) -> Column:
    def rebuilt(gaps: Column) -> Column:
        def part(match: Column, i: Column) -> Column:
            sure = _confirmed(kind, match, F.get(gaps, i), F.get(gaps, i + 1)) >= THRESHOLD
            return F.concat(F.get(gaps, i), F.when(sure, f"<{kind.name.upper()}>").otherwise(match))

        return F.concat(F.array_join(F.transform(matches, part), ""), F.get(gaps, F.size(matches)))

    return F.when(F.size(matches) > 0, bind(F.split(text, kind.pattern, -1), rebuilt)).otherwise(text)
