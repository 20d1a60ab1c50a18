"""Parsing the raw ``::``-delimited catalog file and rating log.

Both logs arrive as Parquet tables of ``(line_no, value)``, one row per raw
line; ``line_no`` gives the write order (later lines have larger numbers).

Rating lines: ``user_id::item_id::rating[::stamp[::more]]``.  A line is valid
when, after dropping trailing empty fields, at least three fields remain and
the third is a whole signed decimal integer that fits 32 bits.  Ids are kept
verbatim (no trimming, leading zeros matter); extra fields are ignored.

Catalog lines: ``item_id::title[::genres]``.  Valid with at least two fields
left; genres is the third field when exactly three remain, else ``N/A`` (two
fields, or four and more as when a title holds ``::``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemsim.functions.fields import field, int32_or_null, split_fields

# Quarantine reasons for rating lines.
TOO_FEW_FIELDS = "too_few_fields"
BAD_RATING = "bad_rating"

# Text written where a catalog line has no genres field.
NO_GENRES = "N/A"

# A whole field holding a time stamp in seconds.
STAMP_TEXT = r"^[0-9]{1,10}\z"

ON_ERROR_CHOICES = ("fail", "drop")


class MalformedLinesError(ValueError):
    """Raised when a load with ``on_error='fail'`` meets invalid lines."""


def _split_once(lines: DataFrame) -> DataFrame:
    """``(line_no, value, _fields)`` with each line split exactly once.

    The split is produced by a one-row generator: filters on the fields can
    then not be pushed below it, where the optimizer would inline the split
    (and its regular expression) once per reference.
    """
    return lines.select(
        "line_no", "value", F.inline(F.array(F.struct(split_fields("value").alias("_fields"))))
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and a ``reason`` (NULL when valid).

    Output: ``line_no, value, user_id, item_id, rating, reason``.
    """
    split = _split_once(lines)
    fields = F.col("_fields")
    typed = split.select(
        "line_no",
        "value",
        field(fields, 1).alias("user_id"),
        field(fields, 2).alias("item_id"),
        int32_or_null(field(fields, 3)).alias("rating"),
        F.size(fields).alias("_n"),
    )
    reason = (
        F.when(F.col("_n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("rating").isNull(), F.lit(BAD_RATING))
    )
    return typed.select("line_no", "value", "user_id", "item_id", "rating", reason.alias("reason"))


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Every catalog line with its parsed fields and ``valid`` flag.

    Output: ``line_no, value, item_id, title, genres, valid``.
    """
    split = _split_once(lines)
    fields = F.col("_fields")
    n = F.size(fields)
    return split.select(
        "line_no",
        "value",
        field(fields, 1).alias("item_id"),
        field(fields, 2).alias("title"),
        F.when(n == 3, field(fields, 3)).otherwise(F.lit(NO_GENRES)).alias("genres"),
        (n >= 2).alias("valid"),
    )


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")


def _fail_on_invalid(invalid: DataFrame, what: str) -> None:
    bad = invalid.select("line_no", "value").limit(1).collect()
    if bad:
        raise MalformedLinesError(f"malformed {what} line {bad[0]['line_no']}: {bad[0]['value']!r}")


def parse_rating_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed ``(line_no, user_id, item_id, rating)`` per valid rating line.

    Duplicates are not resolved here.  ``on_error='fail'`` raises
    :class:`MalformedLinesError` when any line is invalid; ``'drop'`` skips them.
    """
    _check_on_error(on_error)
    classified = classify_rating_lines(lines)
    if on_error == "fail":
        _fail_on_invalid(classified.where(F.col("reason").isNotNull()), "rating")
    return classified.where(F.col("reason").isNull()).select("line_no", "user_id", "item_id", "rating")


def parse_rating_stamps(lines: DataFrame) -> DataFrame:
    """``(user_id, item_id, stamp)`` per valid rating line whose fourth field is a Unix time of up to ten digits."""
    split = _split_once(lines)
    fields = F.col("_fields")
    stamp = F.when(field(fields, 4).rlike(STAMP_TEXT), field(fields, 4).try_cast("bigint"))
    typed = split.select(field(fields, 1).alias("user_id"), field(fields, 2).alias("item_id"), int32_or_null(field(fields, 3)).alias("rating"), stamp.alias("stamp"))
    return typed.where("rating is not null and stamp is not null").drop("rating")


def rating_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid rating lines: ``(line_no, value, reason)``, each line once."""
    return (
        classify_rating_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_no", "value", "reason")
    )


def parse_movie_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed ``(line_no, item_id, title, genres)`` per valid catalog line."""
    _check_on_error(on_error)
    classified = classify_movie_lines(lines)
    if on_error == "fail":
        _fail_on_invalid(classified.where(~F.col("valid")), "catalog")
    return classified.where(F.col("valid")).select("line_no", "item_id", "title", "genres")


def movie_quarantine(lines: DataFrame) -> DataFrame:
    """Invalid catalog lines: ``(line_no, value)``, each line once."""
    return classify_movie_lines(lines).where(~F.col("valid")).select("line_no", "value")


# DuckDB statements stating the same parse over the raw tables, used to check
# the Spark operators.  ``fields`` drops trailing empty fields.
_DUCKDB_SPLIT = """
  SELECT line_no, value,
         list_slice(s, 1, len(s) - coalesce(list_position(list_reverse(list_transform(s, lambda x: x <> '')), true) - 1, len(s))) AS f
  FROM (SELECT line_no, value, string_split(value, '::') AS s FROM {table})
"""

VALID_RATING_LINES_SQL = f"""
SELECT line_no, f[1] AS user_id, f[2] AS item_id, CAST(f[3] AS INTEGER) AS rating
FROM ({_DUCKDB_SPLIT.format(table='rating_lines')})
WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND try_cast(f[3] AS INTEGER) IS NOT NULL
"""

RATING_QUARANTINE_SQL = f"""
SELECT line_no, value,
       CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_rating' END AS reason
FROM ({_DUCKDB_SPLIT.format(table='rating_lines')})
WHERE len(f) < 3 OR NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR try_cast(f[3] AS INTEGER) IS NULL
"""

VALID_MOVIE_LINES_SQL = f"""
SELECT line_no, f[1] AS item_id, f[2] AS title,
       CASE WHEN len(f) = 3 THEN f[3] ELSE 'N/A' END AS genres
FROM ({_DUCKDB_SPLIT.format(table='movie_lines')})
WHERE len(f) >= 2
"""

MOVIE_QUARANTINE_SQL = f"""
SELECT line_no, value FROM ({_DUCKDB_SPLIT.format(table='movie_lines')}) WHERE len(f) < 2
"""
