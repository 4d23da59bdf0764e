"""Small hand-made tables aimed at the linkage and layer rules.

All rows are made up for the tests: invented names, accounts, dates and a
10 m triangle as geometry. The reference date is 2026-01-01, so the flag
cut-offs are 2023-01-01 (3 years), 2016-01-01 (10) and 1996-01-01 (30).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacantia.sources.readers import conform_source
from vacantia.sources.schemas import SCHEMAS

AS_OF = date(2026, 1, 1)

POLY_LE = bytes.fromhex(
    "0103000000010000000400000000000000C05C254100000000502D594100000000D45C254100000000502D5941"
    "00000000C05C254100000080522D594100000000C05C254100000000502D5941"
)
POLY_BE = bytes.fromhex(
    "0000000003000000010000000441255CC00000000041592D500000000041255CD40000000041592D5000000000"
    "41255CC00000000041592D528000000041255CC00000000041592D5000000000"
)
MULTI_HEADER = bytes.fromhex("010600000001000000")
MULTI_LE = MULTI_HEADER + POLY_LE
MULTI_BE = MULTI_HEADER + POLY_BE

# id_dnupro, dnomlp, dprnlp, jdatnss, ccodem
OWNERS = [
    ("A01", " martin ", "jean", "15/03/1930", None),      # case, padding, containment
    ("A02", "DURAND", "MARIE", "01/01/1920", "S"),        # birthday on the reference date
    ("A03", "PETIT", "LOUIS", "02/01/1940", "V"),         # two death records
    ("A04", "LEROY", "PAUL", "05/05/1935", "I"),          # joint account
    ("A04", "LEROY", "ANNE", None, "I"),                  # co-owner without birth date still counts
    ("A05", "MOREAU", "ANNE", "07/07/1945", None),        # death exactly 3 years ago
    ("A06", "SIMON", "PAUL", "08/08/1925", None),         # exactly 10 years
    ("A07", "ROBERT", "JEANNE", "09/09/1910", None),      # exactly 30 years
    ("A08", "THOMAS", "PIERRE", "10/10/1950", None),      # NULL death date
    ("A09", "LEFÈVRE", "HÉLÈNE", "11/11/1933", None),     # accents do not match
    ("A10", "DUBOIS-ROY", "JEAN", "12/12/1928", None),    # containment the wrong way
    ("A11", "RICHARD", "LOUIS", "13/01/1931", None),      # register birth date unknown
    ("A12", "BERNARD", "PAUL", "02/01/2024", None),       # age 1
    ("A13", "LAURENT", "MARIE", "01/01/1826", None),      # age 200
    ("A14", "", "", "14/02/1941", None),                  # blank names match anything
    ("A15", None, "LUC", "14/02/1941", None),             # NULL name matches nothing
    ("A16", "D_MAS", "EVE", "16/04/1942", None),          # wildcard
    (None, "GIRARD", "PAUL", "17/05/1943", None),         # no account
]

# nom, prenom, date_naissance, date_deces
DEATHS = [
    ("MARTIN-DUVAL", "JEAN CLAUDE", "1930-03-15", "2024-05-01"),
    ("DURAND", "MARIE", "1920-01-01", "1990-02-03"),
    ("DURAND", "MARIE", "1920-01-02", "2025-02-03"),
    ("PETIT", "LOUIS", "1940-01-02", "2025-01-10"),
    ("PETIT", "LOUISE", "1940-01-02", "2001-07-07"),
    ("LEROY", "PAUL", "1935-05-05", "2000-01-01"),
    ("MOREAU", "ANNE", "1945-07-07", "2023-01-01"),
    ("SIMON", "PAUL", "1925-08-08", "2016-01-01"),
    ("ROBERT", "JEANNE", "1910-09-09", "1996-01-01"),
    ("THOMAS", "PIERRE", "1950-10-10", None),
    ("LEFEVRE", "HELENE", "1933-11-11", "2005-05-05"),
    ("DUBOIS", "JEAN", "1928-12-12", "2006-06-06"),
    ("RICHARD", "LOUIS", "0--", "2007-07-07"),
    ("BERNARD", "PAUL", "2024-01-02", "2025-06-01"),
    ("LAURENT", "MARIE", "1826-01-01", "1900-01-01"),
    ("FAURE", "LUC", "1941-02-14", "2010-03-03"),
    ("DUMAS", "EVE", "1942-04-16", "2020-04-04"),
    ("GIRARD", "PAUL", "1943-05-17", "2011-11-11"),
]

COMMUNES = [("01001", "ALPHA"), ("01002", "BETA")]

# id_par, id_com, pre, section, parcelle, geom
PARCELS = [
    ("P1", "01001", "000", "0A", "0012", POLY_LE),
    ("P2", "01002", "000", "AB", "0100", MULTI_LE),
    ("P3", "01001", "001", "0B", "0000", None),
    ("P4", "09999", "000", "0C", "0004", POLY_LE),
    ("P5", "01001", "000", "0A", "0005", POLY_BE),
]

# id_par, id_dnupro, dcntpa, gparbat
PARCEL_ACCOUNTS = [
    ("P1", "A01", 520, "1"),
    ("P2", "A02", 12000, None),
    ("P3", "A08", 75, None),
    ("P4", "A03", 10, "1"),   # municipality not listed
    ("P5", "A12", 10, "1"),   # age 1
    ("P9", "A03", 10, "1"),   # parcel not listed
]

# id_local, id_par, id_dnupro, id_com, ccodep, dteloc, cconlc, dnvoiri, dindic, dvoilib
PREMISES = [
    ("L1", "P1", "A02", "01001", "01", "2", "AP", "0012", "B", "RUE HAUTE"),  # two lots, not the parcel's owner
    ("L2", "P2", "A01", "01002", "01", "1", "MA", "0007", None, "RUE BASSE"),  # double inner space
    ("L3", "P5", "A08", "01001", "01", "2", "AP", None, None, "LE BOURG"),     # NULL death date, big-endian WKB
    ("L4", "P1", "A03", "01001", "01", "3", "DE", "0001", None, "RUE HAUTE"),  # not a dwelling
    ("L5", "P1", "A03", "01001", "01", "1", "MA", "0002", None, "RUE HAUTE"),  # no lot
    ("L6", "P9", "A03", "01001", "01", "2", "AP", "0003", None, "RUE HAUTE"),  # parcel not listed
    ("L7", "P1", "A04", "01001", "01", "2", "AP", "0004", None, "RUE HAUTE"),  # joint account
    ("L8", "P1", "A13", "01001", "01", "2", "AP", "0005", None, "RUE HAUTE"),  # age 200
    ("L9", "P4", "A03", "09999", "09", "2", "AP", "0006", None, "RUE HAUTE"),  # municipality not listed
]

LOTS = [
    ("L1", "K1", "0001"), ("L1", "K2", "0002"), ("L2", "K3", "0003"), ("L3", "K4", "0004"),
    ("L4", "K5", "0005"), ("L6", "K6", "0006"), ("L7", "K7", "0007"), ("L8", "K8", "0008"), ("L9", "K9", "0009"),
]

EXPECTED_SUMMARY = {
    # id_dnupro: (age, date_deces, recent, old, very old)
    "A01": (95, "2024-05-01", True, False, False),
    "A02": (106, "1990-02-03", False, True, True),
    "A03": (85, "2025-01-10", True, True, False),
    "A05": (80, "2023-01-01", False, False, False),
    "A06": (100, "2016-01-01", False, False, False),
    "A07": (115, "1996-01-01", False, True, False),
    "A08": (75, None, None, None, None),
    "A12": (1, "2025-06-01", True, False, False),
    "A13": (200, "1900-01-01", False, True, True),
    "A14": (84, "2010-03-03", False, True, False),
    "A16": (83, "2020-04-04", False, False, False),
}

EXPECTED_LOTS = [
    ("L1", "K1", "0001", "01001", "ALPHA", "01", "0012 B RUE HAUTE", "Appartement", "AP", 106, "1990-02-03",
     False, True, True, MULTI_LE),
    ("L1", "K2", "0002", "01001", "ALPHA", "01", "0012 B RUE HAUTE", "Appartement", "AP", 106, "1990-02-03",
     False, True, True, MULTI_LE),
    ("L2", "K3", "0003", "01002", "BETA", "01", "0007  RUE BASSE", "Maison", "MA", 95, "2024-05-01",
     True, False, False, MULTI_LE),
    ("L3", "K4", "0004", "01001", "ALPHA", "01", "LE BOURG", "Appartement", "AP", 75, None,
     False, False, False, MULTI_BE),
]

EXPECTED_PARCELS = [
    (95, "01001", "12", "A", "P1", "010010000A", "ALPHA", "A 12 ALPHA", 520, MULTI_LE, "2024-05-01", True, False, "1"),
    (106, "01002", "100", "AB", "P2", "01002000AB", "BETA", "AB 100 BETA", 12000, MULTI_LE, "1990-02-03", False,
     True, None),
    (75, "01001", "", "B", "P3", "010010010B", "ALPHA", "B  ALPHA", 75, None, None, False, False, None),
]


def _frame(spark: SparkSession, name: str, columns: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    schema = ", ".join(f"{c} {SCHEMAS[name][c].dataType.simpleString()}" for c in columns)
    return conform_source(spark.createDataFrame(rows, schema), name)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "owners": _frame(spark, "owners", ("id_dnupro", "dnomlp", "dprnlp", "jdatnss", "ccodem"), OWNERS),
        "deaths": _frame(spark, "deaths", ("nom", "prenom", "date_naissance", "date_deces"), DEATHS),
        "communes": _frame(spark, "communes", ("id_com", "texte"), COMMUNES),
        "parcels": _frame(spark, "parcels", ("id_par", "id_com", "pre", "section", "parcelle", "geom"), PARCELS),
        "parcel_accounts": _frame(
            spark, "parcel_accounts", ("id_par", "id_dnupro", "dcntpa", "gparbat"), PARCEL_ACCOUNTS
        ),
        "premises": _frame(
            spark, "premises",
            ("id_local", "id_par", "id_dnupro", "id_com", "ccodep", "dteloc", "cconlc", "dnvoiri", "dindic",
             "dvoilib"),
            PREMISES,
        ),
        "lots": _frame(spark, "lots", ("id_local", "klot", "dnulot"), LOTS),
    }
