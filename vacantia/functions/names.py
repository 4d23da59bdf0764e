"""Name normalisation and the one-way containment test used for linkage.

A register name links to an owner name when the normalised register name
contains the normalised owner name. Normalising strips outer spaces and
upper-cases; inner spaces, hyphens and accents are kept. Owner names are
read as patterns: ``%`` stands for any run of characters and ``_`` for one
character, every other character (backslash included) is literal. Names
without wildcards take the plain ``contains`` path; the rest use ``like``
with their backslashes escaped.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WILDCARD_PATTERN = r"[%_]"
# First run of three characters that are not wildcards; any linking register
# name must contain it, so it serves as an exact blocking key.
LITERAL_GRAM_PATTERN = r"[^%_]{3}"
GRAM_SIZE = 3


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@lru_cache(maxsize=1)
def space_characters() -> str:
    """Every Unicode space separator (general category Zs), the space first."""
    others = [chr(cp) for cp in range(0x10000) if unicodedata.category(chr(cp)) == "Zs" and cp != 0x20]
    return " " + "".join(others)


def strip_spaces(c) -> Column:
    """Strip outer spaces of any width (no-break and ideographic spaces too).

    Tabs and line breaks are not spaces and stay.
    """
    return F.btrim(_col(c), F.lit(space_characters()))


def normalise(c) -> Column:
    """Strip outer spaces and upper-case."""
    return F.upper(strip_spaces(c))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Translation table that removes diacritics, derived from Unicode data.

    Every code point whose canonical decomposition, stripped of combining
    marks, is a single different character maps to that character; every
    combining mark maps to nothing. Code points whose decomposition keeps
    several base characters (Hangul syllables) are left unchanged. The table
    covers the Basic Multilingual Plane, where all alphabetic scripts with
    precomposed accented letters live.
    """
    sources, targets, dropped = [], [], []
    for cp in range(0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if base != ch and len(base) == 1:
            sources.append(ch)
            targets.append(base)
    return "".join(sources) + "".join(dropped), "".join(targets)


def fold_diacritics(c) -> Column:
    """Replace each character by its canonical decomposition minus combining marks."""
    matching, replace = _fold_table()
    return F.translate(_col(c), matching, replace)


def has_wildcard(c) -> Column:
    return _col(c).rlike(WILDCARD_PATTERN)


def like_pattern(owner_norm) -> Column:
    """Pattern ``%<owner>%`` with backslashes made literal."""
    escaped = F.regexp_replace(_col(owner_norm), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def name_contains(register_norm, owner_norm) -> Column:
    """True when the register name contains the owner name (owner as pattern).

    NULL on either side gives NULL, which a join or filter treats as false. A
    blank owner name is contained in every non-NULL register name.
    """
    reg, own = _col(register_norm), _col(owner_norm)
    return F.when(has_wildcard(own), F.like(reg, like_pattern(own), F.lit("\\"))).otherwise(
        F.contains(reg, own)
    )


def blocking_gram(owner_norm) -> Column:
    """First three consecutive literal characters of an owner name, or NULL."""
    g = F.regexp_extract(_col(owner_norm), LITERAL_GRAM_PATTERN, 0)
    return F.when(g != "", g)


def distinct_grams(register_norm) -> Column:
    """Array of the distinct three-character substrings of a register name."""
    n = _col(register_norm)
    length = F.char_length(n)
    grams = F.transform(F.sequence(F.lit(1), length - (GRAM_SIZE - 1)), lambda i: F.substring(n, i, GRAM_SIZE))
    return F.when(length >= GRAM_SIZE, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))
