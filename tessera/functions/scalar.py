"""Scalar Column functions: keys, codes, recodes, buckets and dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def concat_key(*cols: Column | str) -> Column:
    """Join parts into one text key; any NULL part makes the key NULL."""
    return F.concat(*[_c(c).cast("string") for c in cols])


def format_url(template: str, *cols: Column | str) -> Column:
    """Fill a printf-style URL template with URL-encoded column values."""
    return F.format_string(template, *[F.url_encode(_c(c).cast("string")) for c in cols])


def coded(prefix: str, col: Column | str) -> Column:
    """Prefix the integer part of a number: 6.0 gives 'D6'; NULL stays NULL."""
    return F.concat(F.lit(prefix), _c(col).try_cast("int").cast("string"))


def case(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """A CASE expression from (condition, value) pairs."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(default)


def recode(col: Column | str, mapping: Mapping[object, object], strict: bool = False) -> Column:
    """Map values through a literal dictionary; unmapped values give NULL,
    or fail the job when ``strict``."""
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    value = F.try_element_at(lookup, _c(col))
    if strict:
        return F.when(value.isNull() & _c(col).isNotNull(),
                      F.raise_error(F.concat(F.lit("unmapped value: "), _c(col).cast("string")))
                      ).otherwise(value)
    return value


def per_period(amount: Column | str, periods: Column | str) -> Column:
    """amount / periods, a period count of 0 counting as 1; NULL propagates."""
    p = _c(periods)
    return _c(amount) / F.when(p == 0, F.lit(1)).otherwise(p)


def capped_bucket(col: Column | str, width: int, cap: int) -> Column:
    """Integer bucket value / width, truncated toward zero and capped; NULL stays NULL."""
    c = _c(col)
    raw = (c / F.lit(width)).cast("int")
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(raw > cap, F.lit(cap)).otherwise(raw))


def cut(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins: label i covers (edges[i], edges[i+1]]; outside gives NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    c = _c(col)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def above(col: Column | str, threshold: object) -> Column:
    """Boolean flag col > threshold; a missing value gives false."""
    return F.coalesce(_c(col) > F.lit(threshold), F.lit(False))


ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_iso(col: Column | str, pattern: str = ISO_UTC_PATTERN) -> Column:
    """Parse text such as 2016-04-29T18:38:08Z to TIMESTAMP_NTZ without a zone
    shift; malformed text fails the job, also in sessions without ANSI mode."""
    text = _c(col)
    parsed = F.to_timestamp_ntz(text, F.lit(pattern))
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed timestamp: "), text))).otherwise(parsed)


def hour_of(col: Column | str) -> Column:
    return F.hour(_c(col))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from start to end, ignoring the time of day."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def option_count(col: Column | str, sep: str = ",") -> Column:
    """Number of pieces when splitting at every separator, untrimmed."""
    return F.size(F.split(_c(col), F.lit(sep), -1))


def matches_any(col: Column | str, patterns) -> Column:
    """Case-sensitive, unanchored regular-expression match of any pattern,
    patterns used verbatim; NULL text gives NULL (false in a filter)."""
    return _c(col).rlike("|".join(f"(?:{p})" for p in patterns))
