"""Lenient parsing of exported text values into typed columns.

Raw shipment exports carry every value as text. Values that do not parse become
NULL instead of failing the job, so that the quality checks can count them.
All expressions are built-in Spark functions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), written out so that Java regular
# expressions and other engines agree on it: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space block, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

# The same characters as a plain string, for Spark's character-set ``trim``.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# Printable ASCII with no space at either end: nothing to strip. Most exported values are such.
STRIPPED_ASCII = r"^[!-~]([ -~]*[!-~])?\z"

# Key texts that mean "no value" in the exports, compared after upper-casing.
MISSING_TOKENS = ("NA", "N/A", "NAN", "NULL", "NONE")

# A plain decimal number: optional sign, digits, optional fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Ship dates: YYYY-MM-DD, optionally followed by a space and a valid HH:MM:SS.
SHIP_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Calendar dates: YYYY-MM-DD only.
PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Quality-check dates: YYYY-MM-DD, optionally followed by a valid time of day.
DATE_WITH_OPTIONAL_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                           r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` keeps tabs).

    This runs on every key of every raw line, so the slow character-set trim is
    left to texts that may need it.
    """
    col = _col(c)
    return F.when(col.rlike(STRIPPED_ASCII), col).otherwise(F.trim(col, F.lit(WHITE_SPACE_CHARS)))


def canonical_key(c: Column | str) -> Column:
    """Strip, upper-case, and map blank text and missing-value tokens to NULL."""
    s = F.upper(strip_white_space(c))
    return F.when((s == "") | s.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(s)


def parse_measure(c: Column | str) -> Column:
    """Text to double when the trimmed text is a plain decimal number, else NULL.

    ``NaN``, ``1,250``, ``12d`` and the like become NULL. A column that is
    already numeric has NaN mapped to NULL.
    """
    text = _col(c).cast("string")
    s = F.trim(text, F.lit(WHITE_SPACE_CHARS))
    # Most measures are plain numbers as they stand; only the others are trimmed.
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double")).when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Floating NaN becomes NULL so that it fails comparisons and skips sums."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def parse_ship_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` to a zone-less timestamp, else NULL.

    Impossible dates such as ``2021-02-30`` are NULL as well.
    """
    # The pattern fixes the shape, so a plain cast can do the rest: it runs on every
    # raw line and is several times faster than a parser with a date format.
    col = _col(c)
    return F.when(col.rlike(SHIP_DATE), col.try_cast("timestamp_ntz"))


def parse_plain_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` to a date, else NULL."""
    col = _col(c)
    return F.when(col.rlike(PLAIN_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def parse_loose_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` with an optional time of day to a date, else NULL (time ignored)."""
    col = _col(c).cast("string")
    return F.when(col.rlike(DATE_WITH_OPTIONAL_TIME), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))


def is_monday(d: Column) -> Column:
    """True when the date falls on a Monday (``weekday`` counts Monday as 0)."""
    return F.weekday(d) == 0


def monday_on_or_before(d: Column) -> Column:
    """The Monday that starts the week of ``d``, as a date; time of day is ignored."""
    return F.trunc(d.cast("date"), "week")
