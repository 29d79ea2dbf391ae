"""Text predicates and normalisations used throughout the audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_test_name(c, pattern: str = "(?i)test") -> Column:
    """True when the text contains the test marker; null text is not a test record.

    The match is a substring match, so 'Taste Test' and 'Contest' count as test names too.
    """
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def not_equal_null_safe(c, value) -> Column:
    """``c`` is not ``value``, where a null ``c`` counts as different."""
    return ~col(c).eqNullSafe(F.lit(value) if not isinstance(value, Column) else value)


def is_true(c) -> Column:
    """Null-safe boolean: a null predicate is false."""
    return F.coalesce(col(c), F.lit(False))


def clean_email(c) -> Column:
    """Trim surrounding spaces and lower-case an email address."""
    return F.lower(F.trim(col(c)))


def escape_html(c) -> Column:
    """Text as HTML shows it literally."""
    return F.replace(F.replace(col(c), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def strip_unit_label(c) -> Column:
    """Remove the ' (County)', ' (District)' and 'Unit ' decorations of a raw unit label."""
    out = col(c)
    for token in (" (County)", " (District)", "Unit "):
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def first_digits(c) -> Column:
    """The text if it is all ASCII digits, else its first run of ASCII digits, else null.

    Leading zeros are kept, so '0123' and '123' stay different ids.
    """
    return F.regexp_substr(col(c), F.lit("[0-9]+"))


def name_parts(c) -> tuple[Column, Column]:
    """(first, last) of a 'Last, First' name; parts after the second comma are dropped."""
    parts = F.split(col(c), ",")
    last = F.trim(F.get(parts, 0))
    first = F.trim(F.get(parts, 1))
    return first, last


def reorder_last_first(c) -> Column:
    """'Last, First' to 'First Last'; null when either part is missing."""
    first, last = name_parts(c)
    return F.concat(first, F.lit(" "), last)


def first_word(c) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(col(c), " ", 1)
