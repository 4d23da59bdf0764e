"""Address, label and code expressions used by the map layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.names import strip_spaces

# Dwelling type codes of the built-unit file and their labels.
DWELLING_TYPES = {"1": "Maison", "2": "Appartement"}
HOUSE = "1"
FLAT = "2"
# Legal-status codes that mean a succession is already known.
SUCCESSION_CODES = ("S", "V")
# Social-housing codes: 5 social landlord (HLM), 6 mixed-economy company (SEM).
SOCIAL_HOUSING_CODES = ("5", "6")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def street_address(number="dnvoiri", suffix="dindic", street="dvoilib") -> Column:
    """Number, suffix and street joined by single spaces, outer spaces stripped.

    NULL parts read as empty text, so a missing suffix leaves two inner spaces
    and the street number keeps its zeros.
    """
    parts = [F.coalesce(_col(x), F.lit("")) for x in (number, suffix, street)]
    return strip_spaces(F.concat(parts[0], F.lit(" "), parts[1], F.lit(" "), parts[2]))


def strip_leading_zeros(c) -> Column:
    """Remove leading zeros; an all-zero code becomes empty text."""
    return F.ltrim(_col(c), F.lit("0"))


def dwelling_label(c="dteloc") -> Column:
    code = _col(c)
    out = None
    for k, v in DWELLING_TYPES.items():
        out = F.when(code == k, F.lit(v)) if out is None else out.when(code == k, F.lit(v))
    return out


def is_dwelling(c="dteloc") -> Column:
    return _col(c).isin(*DWELLING_TYPES)


def section_id(id_com="id_com", pre="pre", section="section") -> Column:
    """Municipality code, section prefix and padded section."""
    return F.concat(_col(id_com), _col(pre), _col(section))


def search_label(section="section", parcelle="parcelle", commune="commune") -> Column:
    """Unpadded section, unpadded parcel number and municipality name."""
    return F.concat(
        strip_leading_zeros(section), F.lit(" "), strip_leading_zeros(parcelle), F.lit(" "), _col(commune)
    )


def built_flag(c="gparbat") -> Column:
    """'1' for a built parcel, otherwise NULL."""
    return F.when(_col(c) == "1", F.lit("1"))


def in_succession(c="ccodem") -> Column:
    """True when the legal status says succession or widow/heirs; NULL gives false."""
    return F.coalesce(_col(c).isin(*SUCCESSION_CODES), F.lit(False))


def is_social(c="hlmsem") -> Column:
    return F.coalesce(_col(c).isin(*SOCIAL_HOUSING_CODES), F.lit(False))


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true, as a long (0 when none)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
