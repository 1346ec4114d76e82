"""Cleaning of raw cell text: missing values, dates and numbers.

All of these are built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from referlens.schema import MISSING_TOKENS

# Date text: Y-M-D with a 4-digit year, then optionally a space or T, a time
# H:MM[:SS[.fraction]] and a zone suffix Z or +HH:MM / -HH:MM.
DATE_TEXT_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(?:Z|[+-]\d{2}:\d{2})?)?$"
)

_DATE_BODY = DATE_TEXT_PATTERN[1:-1]

# Text that is present: not empty, not white space only, not a missing-value
# token. Group 1 is the whole text when present and fails to match otherwise.
_PRESENT_PATTERN = (
    r"(?s)^(?!(?:\s*|" + "|".join(re.escape(t) for t in MISSING_TOKENS) + r")\z)(.*)\z"
)


# White space as the date grammar and the missing-value rule understand it.
_WHITESPACE = " \t\n\r\f\u000b"


def blank_to_null(c: Column) -> Column:
    """Empty text, white space only or a missing-value token becomes null.

    A trim and a hash lookup, no regular expression; ``c`` appears three
    times, so use :func:`blank_to_null_once` on large expressions.
    """
    blank = (F.btrim(c, F.lit(_WHITESPACE)) == "") | c.isin(MISSING_TOKENS)
    return F.when(blank, F.lit(None).cast("string")).otherwise(c)


def blank_to_null_once(c: Column) -> Column:
    """:func:`blank_to_null` written with a single reference to ``c``.

    Stacking the cleaning on a large expression (a decoded cell, say) then
    keeps the generated code small even after filters are pushed through it.
    """
    return F.nullif(F.regexp_extract(c, _PRESENT_PATTERN, 1), F.lit(""))


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# The common shapes (Y-M-D with two-digit month and day, optionally a space
# and HH:MM:SS) that a plain cast reads as they are.
_PLAIN_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def parse_date_text(c: Column, single_reference: bool = False) -> Column:
    """Zone-less timestamp of a date text; null when missing or malformed.

    The text is trimmed; Y-M-D alone is midnight, a time of day is kept and a
    zone suffix is dropped (the wall-clock time is kept). The result does not
    depend on the session time zone. Days that do not exist give null.

    The text is rewritten into ``yyyy-MM-dd HH:mm:ss[.f]`` by a chain of
    regular-expression replacements, each reading the previous one, so the
    input appears once in the expression tree however large it is. Text
    outside the grammar is first marked so that the final cast rejects it.
    Unless ``single_reference`` is asked for, texts already in a common
    shape skip the rewriting and are cast directly.
    """
    if single_reference:
        return _rewrite_date(_trimmed(c)).try_cast("timestamp_ntz")
    t = F.btrim(c, F.lit(_WHITESPACE))
    return F.when(t.rlike(_PLAIN_DATE_PATTERN), t).otherwise(_rewrite_date(t)).try_cast("timestamp_ntz")


def _rewrite_date(s: Column) -> Column:
    """Rewrites trimmed date text into ``yyyy-MM-dd HH:mm:ss[.f]``; other text gets a leading mark."""
    s = F.regexp_replace(s, r"^(?!(?:" + _DATE_BODY + r")\z)", "!")  # outside the grammar
    s = F.regexp_replace(s, DATE_TEXT_PATTERN, "$1-$2-$3 $4:$5:$6.$7")
    s = F.regexp_replace(s, r"-(\d)(?=[- ])", "-0$1")        # one-digit month and day
    s = F.regexp_replace(s, r" ::\.$", " 00:00:00")          # no time of day
    s = F.regexp_replace(s, r" (\d):", " 0$1:")               # one-digit hour
    s = F.regexp_replace(s, r":\.", ":00.")                   # no seconds
    s = F.regexp_replace(s, r"\.$", "")                       # no fraction
    return F.regexp_replace(s, r"(\.\d{6})\d+$", "$1")        # cut to microseconds


def date_is_malformed(c: Column, single_reference: bool = False) -> Column:
    """True when a text is present after missing-value mapping yet is no valid date."""
    present = blank_to_null_once(c) if single_reference else blank_to_null(c)
    return present.isNotNull() & parse_date_text(c, single_reference).isNull()


def number_text(x: Column) -> Column:
    """Plain text of a double: whole numbers as digits, others as shortest decimals.

    The shortest text of the double (``1.25E-19``) is written out without its
    exponent, whatever its size. NaN and null give null.
    """
    shortest = F.abs(x).cast("string")
    digits = F.regexp_replace(shortest, r"E.*|\.", "")
    exponent = F.coalesce(F.regexp_extract(shortest, r"E(-?\d+)$", 1).try_cast("int"), F.lit(0))
    point = F.length(F.substring_index(shortest, ".", 1)) + exponent  # digits before the decimal point
    whole = F.when(point > 0, F.rpad(digits.substr(F.lit(1), point), point, F.lit("0"))).otherwise(F.lit("0"))
    part = F.when(point >= 0, digits.substr(point + 1, F.length(digits))).otherwise(
        F.concat(F.repeat(F.lit("0"), -point), digits))
    part = F.regexp_replace(F.concat(F.lit("."), part), r"\.?0*$", "")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
        .when(shortest == "Infinity", x.cast("string"))
        .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), whole, part))
    )
