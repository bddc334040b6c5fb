"""Lenient parsing of the text columns that the source files carry.

Source extracts keep numbers, dates and ids as text. These expressions read
them the way the appraisal jobs need: a bad value becomes NULL instead of
failing the run (Spark's ANSI mode would otherwise throw on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional '-', digits, optional '.digits'.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# A yyyy-MM-dd date, alone or followed by a space or 'T' and a time.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# Integer prefix as a JavaScript parseInt reads it: optional '-', leading digits.
INTEGER_PREFIX_PATTERN = r"^-?[0-9]+"
# Unicode white space, no-break space included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c) -> Column:
    """Trimmed text that is a plain decimal number, as a double; else NULL.

    'NaN', '12d', '1,250,000', '' and letters give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def integer_prefix(c) -> Column:
    """Leading integer of the trimmed text ('12.9' gives 12); NULL without digits."""
    return F.regexp_extract(F.trim(_col(c)), INTEGER_PREFIX_PATTERN, 0).try_cast("bigint")


def parse_date(c) -> Column:
    """Date of a text starting with a valid yyyy-MM-dd (optionally with a time)."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def standard_id(c) -> Column:
    """Standard 9-character parcel id: trimmed, short all-digit ids zero-padded; blank is NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(t.rlike(r"^[0-9]{1,8}$"), F.lpad(t, 9, "0"))
        .otherwise(t)
    )


def ws_trim(c) -> Column:
    """Trim every kind of Unicode white space from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for NULL or white-space-only text."""
    c = _col(c)
    return c.isNull() | (ws_trim(c) == "")


def blank_to_null(c) -> Column:
    """NULL for blank text (after trimming spaces), else the text unchanged."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def utc_timestamp(text: str) -> Column:
    """A literal timestamp read as UTC whatever the session time zone ('2026-01-01 00:00:00')."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86400000000)).cast("int"))


def null_to_empty(c) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def round_half_up(c) -> Column:
    """Round to an integer with halves going up, also for negatives (floor(x + 0.5))."""
    return F.floor(_col(c) + F.lit(0.5))


def money_text(n) -> Column:
    """Whole dollars as '$1,234' or '-$1,234'; an em dash when missing."""
    n = _col(n)
    digits = F.format_number(F.abs(n), 0)
    return (
        F.when(n.isNull(), F.lit("—"))
        .when(n < 0, F.concat(F.lit("-$"), digits))
        .otherwise(F.concat(F.lit("$"), digits))
    )


def title_case(c) -> Column:
    """Lower-case the text, then upper-case each word character that starts a word.

    Word characters are [A-Za-z0-9_]; anything else (apostrophes, hyphens,
    accented letters) starts a new word, so "O'NEIL-SMITH" gives "O'Neil-Smith".
    """
    chars = F.split(F.lower(_col(c)), "")
    word = r"^[a-z0-9_]$"
    cased = F.transform(
        chars,
        lambda ch, i: F.when(
            ch.rlike(word) & ((i == 0) | ~F.get(chars, i - 1).rlike(word)),
            F.upper(ch),
        ).otherwise(ch),
    )
    return F.array_join(cased, "")
