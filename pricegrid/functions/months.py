"""Month tokens found in sheet headers, as column expressions.

A token is cleaned (each pair of spaces becomes one in a single pass, dots are deleted, outer white
space ignored) and then read by the first of three forms that matches:

1. ISO ``yyyy-M``, optionally ``-d`` and a time of day;
2. exactly one English month word (full name, three letters or ``Sept``, any case) among the letter
   runs, plus exactly one run of digits, four long: ``Dec2022``, ``% Change Jan 2023``;
3. ``M/yyyy`` or ``M/d/yyyy``.

Anything else is null: ``Jan 23``, ``Ave2023``, ``Index``, ``%``, ``Market 2023``, ``2023-13-01``,
two month words.  Nothing depends on today's date, so re-runs are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month words accepted in headers: full names, three-letter forms and "sept".
MONTH_WORDS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
    "jan", "feb", "mar", "apr", "jun", "jul", "aug", "sep", "sept", "oct", "nov", "dec",
)
# Month number by the first three letters of a month word, January first.
MONTH_PREFIXES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_ISO = r"^(\d{4})-(\d{1,2})(-(\d{1,2}))?([ T]\d{1,2}:\d{2}(:\d{2}\d*)?)?$"
_SLASH = r"^(\d{1,2})/((\d{1,2})/)?(\d{4})$"
_MONTH_WORD = "^(" + "|".join(MONTH_WORDS) + ")$"


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or null when the parts do not form a real calendar day."""
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def clean_token(token: Column) -> Column:
    """Token text with double spaces halved (one pass), dots deleted and outer white space removed."""
    text = F.regexp_replace(F.replace(token.cast("string"), F.lit("  "), F.lit(" ")), r"\.", "")
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def month_end(token: Column | str) -> Column:
    """Last day of the month a header token names, or null when it names none."""
    tok = clean_token(F.col(token) if isinstance(token, str) else token)

    iso_date = F.when(
        tok.rlike(_ISO),
        _valid_date(
            F.regexp_extract(tok, _ISO, 1),
            F.regexp_extract(tok, _ISO, 2),
            F.when(F.regexp_extract(tok, _ISO, 4) != "", F.regexp_extract(tok, _ISO, 4)).otherwise(F.lit("1")),
        ),
    )

    words = F.regexp_extract_all(F.lower(tok), F.lit(r"\p{L}+"), 0)
    month_words = F.filter(words, lambda w: w.rlike(_MONTH_WORD))
    digit_runs = F.regexp_extract_all(tok, F.lit("[0-9]+"), 0)
    month_no = F.array_position(F.array(*[F.lit(p) for p in MONTH_PREFIXES]), F.substring(month_words[0], 1, 3))
    word_date = F.when(
        (F.size(month_words) == 1) & (F.size(digit_runs) == 1) & (F.length(digit_runs[0]) == 4),
        _valid_date(digit_runs[0], month_no.cast("string"), F.lit("1")),
    )

    slash_date = F.when(
        tok.rlike(_SLASH),
        _valid_date(
            F.regexp_extract(tok, _SLASH, 4),
            F.regexp_extract(tok, _SLASH, 1),
            F.when(F.regexp_extract(tok, _SLASH, 3) != "", F.regexp_extract(tok, _SLASH, 3)).otherwise(F.lit("1")),
        ),
    )
    return F.last_day(F.coalesce(iso_date, word_date, slash_date))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date; every published table stores months this way."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


def month_label(date: Column | str) -> Column:
    """English month name and four-digit year, e.g. ``March 2024``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "MMMM yyyy")
