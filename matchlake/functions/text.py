"""Text expressions: keys, scrubbing, list items, minutes, venues and name folding."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDDLE_DOT = "·"


def md5_key(*parts: Column) -> Column:
    """Lowercase hex MD5 of the parts concatenated with no separator (null if any part is null)."""
    return F.md5(F.concat(*parts))


def match_key(date: Column, home: Column, away: Column) -> Column:
    """Match key: MD5 of date text, home and away team as written, nulls read as empty text."""
    return F.md5(F.concat(*[F.coalesce(c, F.lit("")) for c in (date, home, away)]))


def strip_brackets(c: Column) -> Column:
    """Delete leading and trailing '[' characters, then leading and trailing ']' characters."""
    return F.btrim(F.btrim(c, F.lit("[")), F.lit("]"))


def pipe_fields(item: Column) -> Column:
    return F.split(item, r"\|", -1)


def field(item: Column, n: int) -> Column:
    """Field n (1-based) of a pipe-separated item, or its last field if it has fewer."""
    parts = pipe_fields(item)
    return F.element_at(parts, F.least(F.lit(n), F.size(parts)))


def last_field(item: Column) -> Column:
    return F.element_at(pipe_fields(item), -1)


def after_last(c: Column, sep: str) -> Column:
    return F.substring_index(c, sep, -1)


def before_first(c: Column, sep: str) -> Column:
    return F.substring_index(c, sep, 1)


def minute_number(minute_text: Column) -> Column:
    """'45+2' gives 47, all digits give their value, anything else gives null."""
    return (
        F.when(
            minute_text.contains("+"),
            before_first(minute_text, "+").try_cast("bigint") + after_last(minute_text, "+").try_cast("bigint"),
        )
        .when(minute_text.rlike("^[0-9]+$"), minute_text.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def is_stoppage(minute_text: Column) -> Column:
    """True when the minute text carries a '+'; a null minute is not stoppage time."""
    return F.coalesce(minute_text.contains("+"), F.lit(False))


def stadium_of(venue: Column) -> Column:
    return F.trim(before_first(venue, ","))


def city_of(venue: Column) -> Column:
    return F.when(venue.contains(","), F.trim(after_last(venue, ","))).otherwise(F.lit("Unknown"))


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Translate table that removes accents: every precomposed character whose
    canonical decomposition is one base character plus combining marks maps to
    that base, and every combining mark is deleted.  Built from the Unicode
    database by rule rather than listed by hand."""
    src, dst, marks = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(marks), "".join(dst)


def fold_name(c: Column) -> Column:
    """Comparison key for person names: lower-cased, accents removed."""
    src, dst = _accent_table()
    return F.translate(F.lower(c), src, dst)
