"""Date expressions for the two text layouts found in the sources.

Land-tax birth dates are day first (``DD/MM/YYYY``); the death register uses
ISO order (``YYYY-MM-DD``) with ``0--`` for an unknown birth date. Parsing is
strict: after stripping outer spaces the text must be one- or two-digit day
and month and a four-digit year forming a real calendar date, otherwise the
result is NULL. ``try_to_date`` keeps impossible dates (31/02) from raising
under ANSI mode, and the regular expression gate rejects two-digit years and
stray characters before the formatter sees them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.names import strip_spaces

DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"
UNKNOWN_BIRTH = "0--"

ZERO_PARTS_NULL = "null"
ZERO_PARTS_FIRST = "first"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_zero_parts(zero_parts: str) -> None:
    if zero_parts not in (ZERO_PARTS_NULL, ZERO_PARTS_FIRST):
        raise ValueError(f"zero_parts must be 'null' or 'first', not {zero_parts!r}")


def parse_dmy(c, zero_parts: str = ZERO_PARTS_NULL) -> Column:
    """Parse day-first text (``d/M/yyyy``) to a date, NULL when malformed.

    With ``zero_parts='first'`` a day or month written ``0`` or ``00`` is read
    as 1, the way the source database reads it.
    """
    _check_zero_parts(zero_parts)
    t = strip_spaces(c)
    if zero_parts == ZERO_PARTS_FIRST:
        t = F.regexp_replace(F.regexp_replace(t, r"^0{1,2}/", "1/"), r"/0{1,2}/", "/1/")
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def parse_iso(c, zero_parts: str = ZERO_PARTS_NULL) -> Column:
    """Parse ISO text (``yyyy-M-d``) to a date, NULL when malformed or ``0--``."""
    _check_zero_parts(zero_parts)
    t = strip_spaces(c)
    if zero_parts == ZERO_PARTS_FIRST:
        t = F.regexp_replace(F.regexp_replace(t, r"-0{1,2}$", "-1"), r"^(\d{4})-0{1,2}-", "$1-1-")
    return F.when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def completed_years(birth, as_of: date) -> Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts.

    Integer arithmetic on year, month and day, so 29 February behaves like
    SQL ``age()``: born 2020-02-29, on 2023-02-28 the age is 2.
    """
    b = _col(birth)
    before_birthday = (F.lit(as_of.month) < F.month(b)) | (
        (F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b))
    )
    years = F.lit(as_of.year) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    return years.cast("long")


def years_before(as_of: date, years: int) -> Column:
    """``as_of`` minus whole years; 29 February becomes 28 February."""
    return F.add_months(F.lit(as_of), -12 * years)


def render_dmy(c) -> Column:
    """Render a date as zero-padded ``dd/MM/yyyy`` text."""
    return F.date_format(_col(c), "dd/MM/yyyy")


def render_iso(c) -> Column:
    """Render a date as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")
