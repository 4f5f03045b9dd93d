"""Column expressions that repair and normalise catalog fields.

Every function takes and returns ``Column`` objects, so the work stays inside Spark's
generated code and composes into a single projection. All of them are safe under ANSI
mode: junk input gives NULL, never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft import presets

ColumnOrName = Column | str

# A decimal number in plain or scientific notation, nothing else.
_NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number.
_INTEGER_RE = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: ColumnOrName) -> Column:
    """True when the text (trimmed of white space) is a plain decimal number."""
    return F.coalesce(F.trim(_col(c).cast("string")).rlike(_NUMBER_RE), F.lit(False))


def to_number(c: ColumnOrName) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number becomes NULL.

    Guards against Spark's lenient casts (``'1d'`` would otherwise read as 1.0).
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_NUMBER_RE), text.try_cast("double"))


def to_integer(c: ColumnOrName) -> Column:
    """Text or number to BIGINT; fractional values and junk become NULL (``'12.0'`` is 12)."""
    text = F.trim(_col(c).cast("string"))
    as_double = F.when(text.rlike(_NUMBER_RE), text.try_cast("double"))
    return F.when(
        text.rlike(_INTEGER_RE), text.try_cast("bigint")
    ).when(
        as_double == F.floor(as_double), F.floor(as_double).try_cast("bigint")
    )


def to_strict_integer(c: ColumnOrName) -> Column:
    """Text to BIGINT only when it is written as a whole number (no fraction, no exponent)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_INTEGER_RE), text.try_cast("bigint"))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes NULL; everything else is kept verbatim."""
    col = _col(c)
    return F.when(col != F.lit(""), col)


def prefer_source(preferred: ColumnOrName, fallback: ColumnOrName) -> Column:
    """The preferred source unless it is NULL or empty, else the fallback verbatim."""
    p = _col(preferred)
    return F.when(p.isNull() | (p == F.lit("")), _col(fallback)).otherwise(p)


def collapse_spaces(c: ColumnOrName) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def parse_release_date(
    c: ColumnOrName, patterns: Sequence[str] = presets.RELEASE_DATE_PATTERNS
) -> Column:
    """Free-text release date to DATE: the first pattern that yields a real calendar date.

    White space runs are collapsed first; month abbreviations are matched ignoring case.
    Junk such as ``Coming soon`` or ``31 Feb, 2023`` gives NULL.
    """
    text = collapse_spaces(c)
    return F.coalesce(*[F.try_to_date(text, p) for p in patterns])


def leading_iso_date(c: ColumnOrName) -> Column:
    """DATE from text that starts with ``yyyy-MM-dd`` (a time part may follow)."""
    head = F.regexp_extract(_col(c).cast("string"), r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.when(head != F.lit(""), head), "yyyy-MM-dd")


def owner_bounds(c: ColumnOrName) -> tuple[Column, Column]:
    """Split an owner range text ``'A .. B'`` (thousands separated by commas) into bounds.

    Returns (lower, upper) BIGINT columns; junk and NULL give NULL bounds.
    """
    text = _col(c)
    pattern = r"^\s*([0-9][0-9,]*)\s*[.][.]\s*([0-9][0-9,]*)\s*$"
    ok = F.coalesce(text.rlike(pattern), F.lit(False))
    lo = F.regexp_replace(F.regexp_extract(text, pattern, 1), ",", "")
    hi = F.regexp_replace(F.regexp_extract(text, pattern, 2), ",", "")
    return F.when(ok, lo.try_cast("bigint")), F.when(ok, hi.try_cast("bigint"))


def is_censored_bucket(c: ColumnOrName, bucket: str = presets.CENSORED_OWNER_BUCKET) -> Column:
    """True exactly when the owner text is the censored lowest bucket (NULL counts as False)."""
    return _col(c).eqNullSafe(F.lit(bucket))


def floor_midpoint(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """``floor((lo + hi) / 2)``, NULL when either bound is NULL."""
    return F.floor((_col(lo) + _col(hi)) / F.lit(2)).cast("bigint")


_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
STRING_LIST = rf"(?s)^\s*\[\s*(?:{_QUOTED}\s*(?:,\s*{_QUOTED}\s*)*+)?\]\s*$"


def parse_tag_list(c: ColumnOrName) -> Column:
    """A list literal such as ``['Action', "Shoot 'em Up"]`` to ARRAY<STRING>.

    Both quote styles are accepted; anything but a list of quoted strings gives an empty array.
    """
    parsed = F.from_json(
        F.when(_col(c).rlike(STRING_LIST), _col(c)),
        "array<string>",
        {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"},
    )
    return F.coalesce(parsed, F.array().cast("array<string>"))


def tag_key(c: ColumnOrName) -> Column:
    """Normalised tag name used in indicator column names.

    Lower case; each run of characters other than a-z and 0-9 becomes one ``_``; a leading
    or trailing ``_`` is removed. ``Design & Illustration`` -> ``design_illustration``.
    """
    s = F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def tag_keys(tags: ColumnOrName) -> Column:
    """Distinct normalised keys of a tag array, sorted; NULL and empty keys are dropped."""
    keys = F.transform(_col(tags), lambda t: tag_key(t))
    return F.array_sort(F.array_distinct(F.filter(keys, lambda k: k.isNotNull() & (k != F.lit("")))))


def flag_to_int(c: ColumnOrName) -> Column:
    """Truthiness to 0/1: non-zero numbers and true are 1, zero and false are 0, NULL stays NULL."""
    col = _col(c)
    as_bool = col.cast("string").try_cast("boolean")
    as_num = to_number(col)
    return F.when(as_bool.isNotNull(), as_bool.cast("bigint")).when(
        as_num.isNotNull(), (as_num != F.lit(0.0)).cast("bigint")
    )


def repair_indicator(c: ColumnOrName) -> Column:
    """0/1 indicator repair: 1 when the value is at least 1, else 0 (NULL and junk give 0)."""
    num = to_number(_col(c))
    return F.when(num >= F.lit(1.0), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def clip_upper(c: ColumnOrName, upper: float) -> Column:
    """Cap values at ``upper``; NULL stays NULL (unlike ``least``)."""
    col = _col(c)
    return F.when(col > F.lit(upper), F.lit(upper)).otherwise(col)


def name_too_long(c: ColumnOrName, limit: int = 255) -> Column:
    """True when the text has more than ``limit`` characters."""
    return F.char_length(_col(c)) > F.lit(limit)
