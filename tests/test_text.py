"""Number text layouts checked against exact decimal arithmetic in Python."""

import decimal
import random

from itemsim.functions.text import fixed4_text, with_shortest_double_text


def _java_shortest(x):
    if x != x:
        return "NaN"
    if x == 0:
        return repr(x)
    d = decimal.Decimal(repr(x))
    sign = "-" if x < 0 else ""
    t = d.as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp10 = t.exponent + len(t.digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        ip, _, fp = format(abs(d), "f").partition(".")
        return sign + ip + "." + (fp.rstrip("0") or "0")
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp10)


def _fixed4(x):
    if x is None or x != x:
        return "NaN"
    s = str(decimal.Decimal(x).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP))
    return s if s.startswith("-") or x >= 0 else "-" + s


def _values():
    rnd = random.Random(7)
    vals = [0.1, 4.9999999999999996e-05, 1e-4, 1e7, 1234567.0, 0.001, -0.5, 1.0e23, 1.0000000000000002, 0.03125, -0.03125,
            0.00005, 0.12345, 0.99995, 7.0, 6.666666666666667, 9999999.0, 0.0009999, 0.0, -1.0,
            1.5e-310, 2.2250738585072014e-308]
    for _ in range(3000):
        vals.append(rnd.randint(-10**6, 10**6) / rnd.randint(1, 10**6))
        vals.append((2 * rnd.randint(-20000, 20000) + 1) / 20000)
        vals.append(rnd.randint(1, 4000) / rnd.choice([2, 4, 8, 16, 32, 64, 1024]))
    return vals


def test_shortest_double_text(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    rows = with_shortest_double_text(df, "x", "s").collect()
    bad = [(r.x, r.s) for r in rows if r.s != (_java_shortest(r.x) if r.x is not None else "NaN")]
    assert bad == []


def test_fixed4_text_rounds_half_up_from_exact_binary(spark):
    # The exact path covers magnitudes below 2**63 (every score and count);
    # larger integers use the formatter's digits.
    vals = [v for v in _values() if abs(v) < 9.2e18] + [123456789012.34565, 2.0**60 + 0.0, 9.007199254740993e15]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    rows = df.select("x", fixed4_text("x").alias("f")).collect()
    bad = [(r.x, r.f) for r in rows if r.f != _fixed4(r.x)]
    assert bad == []
    assert _fixed4(0.03125) == "0.0313"
