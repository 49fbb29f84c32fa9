"""Column expressions: validity rules, number parsing, distances, keyed random draws.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs inside
whole-stage code generation and never leaves the JVM.

Validity rules of the catalogue. Spark orders NaN above every number, so ``NaN > 0`` is
true; each positive rule therefore also rejects NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid range of each numeric feature: (lower bound or None, lower inclusive,
# upper bound or None, upper inclusive). Loudness is valid below 0 dB, duration and
# tempo above 0; familiarity and both hotness values lie in (0, 1].
FEATURE_RANGES = {
    "duration": (0.0, False, None, False),
    "loudness": (None, False, 0.0, False),
    "tempo": (0.0, False, None, False),
    "artist_familiarity": (0.0, False, 1.0, True),
    "artist_hotness": (0.0, False, 1.0, True),
    "song_hotness": (0.0, False, 1.0, True),
}

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Anything else (NA, nan, Infinity, 1,5, blanks) is junk.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """Not null and not NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def negative(c: str | Column) -> Column:
    """A usable negative number (loudness rule)."""
    c = col_of(c)
    return present(c) & (c < 0)


def positive(c: str | Column) -> Column:
    """A usable positive number (duration and tempo rule)."""
    c = col_of(c)
    return present(c) & (c > 0)


def unit_interval(c: str | Column) -> Column:
    """A number in (0, 1], the strict hotness rule."""
    c = col_of(c)
    return present(c) & (c > 0) & (c <= 1)


def in_range(name: str, c: str | Column | None = None) -> Column:
    """True when a present value lies in the declared range of feature ``name``."""
    c = col_of(c if c is not None else name)
    lo, lo_inc, hi, hi_inc = FEATURE_RANGES[name]
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((c >= lo) if lo_inc else (c > lo))
    if hi is not None:
        cond = cond & ((c <= hi) if hi_inc else (c < hi))
    return cond


def valid_feature(feature: str) -> Column:
    """The catalogue's validity rule for one clustering feature.

    ``song_hotness`` follows the lax rule: both hotness values present, no range check.
    """
    if feature == "loudness":
        return negative("loudness")
    if feature in ("tempo", "duration"):
        return positive(feature)
    if feature == "song_hotness":
        return present("song_hotness") & present("artist_hotness")
    raise ValueError(f"unknown feature {feature!r}")


def strict_hotness() -> Column:
    """Both hotness values in (0, 1]."""
    return unit_interval("artist_hotness") & unit_interval("song_hotness")


def trimmed(text: str | Column) -> Column:
    """Text without white space at both ends, tabs and line ends included."""
    return F.btrim(col_of(text), F.lit(" \t\n\r\x0b\x0c"))


def finite_double(text: str | Column) -> Column:
    """Parse trimmed text as a finite decimal number, else NULL."""
    t = trimmed(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_number(text: str | Column) -> Column:
    """Parse trimmed text as a whole number in digits with an optional sign, else NULL."""
    t = trimmed(text)
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("int"))


def blank_to_null(text: str | Column) -> Column:
    """Trimmed text, NULL when empty."""
    t = trimmed(text)
    return F.when(F.length(t) > 0, t)


def keyed_uniform(key: str | Column, seed: int, salt: str = "") -> Column:
    """A repeatable uniform draw in [0, 1) per key.

    The first 8 hex digits of ``md5('seed:salt:key')`` read as an unsigned integer over
    2^32. It depends only on the key, never on partitioning, and plain SQL can repeat it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def distance_1d(a: str | Column, b: str | Column) -> Column:
    return F.abs(col_of(a) - col_of(b))


def distance_2d(x1: str | Column, y1: str | Column, x2: str | Column, y2: str | Column) -> Column:
    dx = col_of(x1) - col_of(x2)
    dy = col_of(y1) - col_of(y2)
    return F.sqrt(dx * dx + dy * dy)


def shared_count(a: str | Column, b: str | Column) -> Column:
    """Number of elements in both (duplicate-free) arrays."""
    return F.size(F.array_intersect(col_of(a), col_of(b)))


def union_count(a: str | Column, b: str | Column) -> Column:
    return F.size(F.array_union(col_of(a), col_of(b)))
