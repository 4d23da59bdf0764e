"""Declared layouts of the seven input tables.

Codes are text and keep their zeros; nothing here is ever cast to a number.
``REQUIRED`` lists the columns the reports read; the other columns are
optional and become NULL when a source does not carry them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OWNERS = _schema(
    ("id_dnupro", S), ("dnulp", S), ("ccodro", S), ("gtoper", S), ("dqualp", S), ("dnomlp", S),
    ("dprnlp", S), ("jdatnss", S), ("dldnss", S), ("ccodem", S), ("ddenom", S),
)
DEATHS = _schema(
    ("nom", S), ("prenom", S), ("sexe", S), ("date_naissance", S), ("lieu_naissance", S),
    ("commune_naissance", S), ("pays_naissance", S), ("date_deces", S), ("lieu_deces", S),
    ("num_acte", S), ("source_file", S), ("received_at", T.TimestampType()),
)
COMMUNES = _schema(("id_com", S), ("texte", S))
PARCELS = _schema(
    ("id_par", S), ("id_com", S), ("pre", S), ("section", S), ("parcelle", S), ("geom", T.BinaryType()),
)
PARCEL_ACCOUNTS = _schema(
    ("id_par", S), ("id_com", S), ("id_dnupro", S), ("dnvoiri", S), ("dindic", S), ("cconvo", S),
    ("dvoilib", S), ("dcntpa", L), ("gparbat", S),
)
PREMISES = _schema(
    ("id_local", S), ("id_par", S), ("id_dnupro", S), ("id_com", S), ("ccodep", S), ("ccocom", S),
    ("dteloc", S), ("cconlc", S), ("dnatlc", S), ("dnvoiri", S), ("dindic", S), ("dvoilib", S),
    ("dnubat", S), ("nesc", S), ("dniv", S), ("dpor", S), ("jannat", S), ("dvltrt", L),
    ("hlmsem", S), ("jdatat", S),
)
LOTS = _schema(("id_local", S), ("klot", S), ("dnulot", S), ("dnumql", L), ("ddenql", L))
LINK_CHECKS = _schema(
    ("id_dnupro", S), ("nom", S), ("prenom", S), ("date_naissance", S), ("lieu_deces", S), ("num_acte", S), ("verdict", S),
    ("checked_at", T.TimestampType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "owners": OWNERS,
    "deaths": DEATHS,
    "communes": COMMUNES,
    "parcels": PARCELS,
    "parcel_accounts": PARCEL_ACCOUNTS,
    "premises": PREMISES,
    "lots": LOTS,
    "link_checks": LINK_CHECKS,
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "owners": ("id_dnupro", "dnomlp", "dprnlp", "jdatnss"),
    "deaths": ("nom", "prenom", "date_naissance", "date_deces"),
    "communes": ("id_com", "texte"),
    "parcels": ("id_par", "id_com", "pre", "section", "parcelle", "geom"),
    "parcel_accounts": ("id_par", "id_dnupro", "dcntpa", "gparbat"),
    "premises": (
        "id_local", "id_par", "id_dnupro", "id_com", "ccodep", "dteloc", "cconlc", "dnvoiri", "dindic", "dvoilib",
    ),
    "lots": ("id_local", "klot", "dnulot"),
    "link_checks": ("id_dnupro", "nom", "date_naissance", "verdict", "checked_at"),
}
