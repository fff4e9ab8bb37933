"""Column expressions: tag normalization, date parsing, log text, rules.

All of these are compositions of built-in functions, so they stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Text form of every time written to the run log.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Publication dates look like 2025-12-31T20:50:40-0500.
PUBLISHED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
PUBLISHED_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$"
PUBLISHED_UTC_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+0000$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_tag(c: str | Column) -> Column:
    """Upper-case, then drop leading U+0020 spaces only (tabs and trailing spaces stay)."""
    return F.ltrim(F.upper(col(c)))


def normalized_tag_or_null(c: str | Column) -> Column:
    """The normalized tag, NULL when it is NULL or empty after normalizing."""
    n = normalize_tag(c)
    return F.when(F.length(n) > 0, n)


def trim_space_and_tab(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(col(c), r"^[ \t]+|[ \t]+$", "")


def parse_published(c: str | Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss±hhmm' into an instant; anything else gives NULL."""
    c = col(c)
    return F.when(c.rlike(PUBLISHED_SHAPE), F.try_to_timestamp(c, F.lit(PUBLISHED_FORMAT)))


def published_form(c: str | Column) -> Column:
    """Classify a publication date: null, empty, utc, offset or invalid."""
    c = col(c)
    parsed = parse_published(c)
    return (F.when(c.isNull(), "null")
            .when(c == "", "empty")
            .when(parsed.isNotNull() & c.rlike(PUBLISHED_UTC_SHAPE), "utc")
            .when(parsed.isNotNull(), "offset")
            .otherwise("invalid"))


def utc_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of an instant's UTC date, whatever the session zone."""
    return F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY)


def days_between_utc_dates(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the UTC date of ``start`` to the UTC date of ``end``."""
    return (utc_day(end) - utc_day(start)).cast("int")


def expiry_cutoff(now: str | Column, days: int = 1) -> Column:
    """Midnight UTC starting the day ``days`` before the date of ``now``."""
    seconds = (utc_day(now) - days) * SECONDS_PER_DAY
    return F.timestamp_seconds(seconds.cast("bigint"))


def log_text(ts: str | Column) -> Column:
    """A time as run-log text, truncated to the second (session zone is UTC)."""
    return F.date_format(col(ts), LOG_TIME_FORMAT)


def parse_log_text(c: str | Column) -> Column:
    """Run-log text back to a wall-clock timestamp; unparseable text gives NULL."""
    return F.try_to_timestamp(col(c), F.lit(LOG_TIME_FORMAT)).cast("timestamp_ntz")


def classify_by_rules(name: str | Column, rules: Sequence[tuple[str, str]],
                      default: str | Column | None = None) -> Column:
    """Substring rules applied in order, the later matching rule winning.

    ``rules`` are (substring, label) pairs; matching is case-sensitive. With no
    match the result is ``default`` (the name itself when not given).
    """
    name = col(name)
    result = name if default is None else col(default) if isinstance(default, Column) else F.lit(default)
    for needle, label in rules:
        result = F.when(name.contains(needle), F.lit(label)).otherwise(result)
    return result


def differing_columns(columns: Sequence[str], left: str, right: str) -> Column:
    """Sorted names of the columns whose values differ between two aliases (NULLs equal)."""
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
             for c in columns]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def any_differs(columns: Sequence[str], left: str, right: str) -> Column:
    """True when any column differs between two aliases (NULLs equal)."""
    result = F.lit(False)
    for c in columns:
        result = result | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return result


def insert_before_json(name: str | Column, marker: str) -> Column:
    """'a.json' -> 'a<marker>.json'; names not ending in .json are unchanged."""
    return F.regexp_replace(col(name), r"\.json$", f"{marker}.json")
