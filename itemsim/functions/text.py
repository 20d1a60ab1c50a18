"""Number-to-text column expressions for the text exports.

Two layouts are used by the exports:

* :func:`with_shortest_double_text` writes a double as the shortest decimal that
  reads back as the same double, laid out the way Java prints doubles: at
  least one digit after the point, plain notation for magnitudes in
  ``[1e-3, 1e7)`` and ``d.dddE±n`` outside it (``0.5``, ``-1.0``, ``1.0E-4``,
  ``1.2345678E7``).
* :func:`fixed4_text` writes a double with four decimals, rounded half away
  from zero from the exact binary value (0.03125 gives ``0.0313``).

Both are built from Spark expressions only, so they run inside whole-stage
code generation.  NULL and NaN are written ``NaN``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most significant digits a double can need for an exact round trip.
_MAX_DIGITS = 17

# Significant digits that every double of the normal range keeps, and where that range starts.
_SAFE_DIGITS = 15
_SMALLEST_NORMAL = 2.2250738585072014e-308

# Veltkamp splitting constant 2**27 + 1, used for an error-free product.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_shortest_double_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add column ``target``: ``source`` in the shortest round-trip double layout.

    Works on a DataFrame rather than a single column so that the digit search
    is computed once per row and referenced from the later steps, which keeps
    the generated code small.
    """
    x = F.col(source).cast("double")
    tmp = f"__{target}_sci"

    def shortest(digit_counts: Sequence[int]) -> Column:
        """The first text with so many digits that reads back as exactly the same double."""
        texts = [F.format_string(f"%.{digits - 1}e", x) for digits in digit_counts]
        return F.coalesce(*[F.when(text.try_cast("double") == x, text) for text in texts])

    # 15 digits hold every shorter text with zeros after it, which are cut off
    # below; only doubles under the normal range have fewer digits to give.
    every, usual = range(1, _MAX_DIGITS + 1), range(_SAFE_DIGITS, _MAX_DIGITS + 1)
    df = df.withColumn(tmp, F.when(F.abs(x) < F.lit(_SMALLEST_NORMAL), shortest(every)).otherwise(shortest(usual)))
    sci = F.col(tmp)
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    parts = {
        f"{tmp}_sign": F.regexp_extract(sci, pattern, 1),
        f"{tmp}_lead": F.regexp_extract(sci, pattern, 2),
        f"{tmp}_rest": F.regexp_replace(F.regexp_extract(sci, pattern, 3), "0+$", ""),
        f"{tmp}_exp": F.regexp_extract(sci, pattern, 4).try_cast("int"),
    }
    df = df.withColumns(parts)
    sign, lead, rest, exponent = (F.col(k) for k in parts)
    digits_all = F.concat(lead, rest)
    n_digits = F.length(digits_all)

    # Plain notation, |x| in [1e-3, 1e7): decimal exponent between -3 and 6.
    int_len = exponent + 1
    int_part = F.when(n_digits <= int_len, F.rpad(digits_all, int_len, "0")).otherwise(
        F.substring(digits_all, F.lit(1), int_len)
    )
    frac_part = F.when(n_digits <= int_len, F.lit("0")).otherwise(
        F.substring(digits_all, int_len + 1, F.lit(_MAX_DIGITS + 8))
    )
    plain_big = F.concat(sign, int_part, F.lit("."), frac_part)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits_all)
    plain = F.when(exponent >= 0, plain_big).otherwise(plain_small)
    scientific = F.concat(
        sign, lead, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest),
        F.lit("E"), exponent.cast("string"),
    )
    magnitude = F.abs(x)
    finite_text = F.when((magnitude >= F.lit(1e-3)) & (magnitude < F.lit(1e7)), plain).otherwise(scientific)
    text = (
        F.when(x.isNull() | F.isnan(x), F.lit("NaN"))
        .when(x == 0.0, x.cast("string"))
        .when(magnitude == F.lit(float("inf")), x.cast("string"))
        .otherwise(finite_text)
    )
    return df.withColumn(target, text).drop(tmp, *parts)


def fixed4_text(value: Column | str) -> Column:
    x = _col(value).cast("double")
    a = F.abs(x)
    # Whole part as an exact long and fractional part by exact subtraction;
    # only the fraction is rounded.
    whole0 = F.floor(a)
    frac = a - whole0.cast("double")
    p = frac * F.lit(10000.0)
    # Exact error of the product frac*10000 (Dekker's two-product): the
    # product rounded to double is p, and the true product is p + err.
    c = frac * F.lit(_SPLITTER)
    hi = c - (c - frac)
    lo = frac - hi
    err = (hi * F.lit(10000.0) - p) + lo * F.lit(10000.0)
    down = F.floor(p)
    over = p - down.cast("double")
    # A rest of exactly one half is rounded up only when the true product is not below it.
    units = F.when((over > 0.5) | ((over == 0.5) & (err >= 0)), down + 1).otherwise(down)
    whole = whole0 + F.when(units >= 10000, F.lit(1)).otherwise(F.lit(0))
    units = F.when(units >= 10000, units - 10000).otherwise(units)
    frac_text = F.lpad(units.cast("string"), 4, "0")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, whole.cast("string"), F.lit("."), frac_text)
    # Beyond the long range the value is an integer far past any score.
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("NaN"))
        .when(a >= F.lit(9.2e18), F.format_string("%.4f", x))
        .otherwise(text)
    )
