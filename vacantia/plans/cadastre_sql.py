"""Reference SQL (DuckDB dialect) for the cadastre and built-unit audits."""

from __future__ import annotations

KIND = """CASE WHEN geom IS NULL THEN 'null'
  WHEN substr(hex(geom), 1, 10) = '0103000000' THEN 'polygon_le'
  WHEN substr(hex(geom), 1, 10) = '0000000003' THEN 'polygon_be'
  WHEN substr(hex(geom), 1, 10) = '0106000000' THEN 'multipolygon_le'
  WHEN substr(hex(geom), 1, 10) = '0000000006' THEN 'multipolygon_be'
  ELSE 'other' END"""
ADDRESS = "trim(coalesce(dnvoiri, '') || ' ' || coalesce(dindic, '') || ' ' || coalesce(dvoilib, ''))"

PARCEL_GEOMETRY_PROFILE_SQL = f"""
SELECT {KIND} AS kind, count(*) AS parcels, coalesce(sum(octet_length(geom)), 0)::BIGINT AS total_bytes,
       coalesce(max(octet_length(geom)), 0)::BIGINT AS max_bytes
FROM parcels GROUP BY 1
"""

GEOMETRY_REJECTS_SQL = f"""
SELECT id_par, id_com, lower(substr(hex(geom), 1, 10)) AS header, octet_length(geom)::BIGINT AS geom_bytes
FROM parcels WHERE geom IS NOT NULL AND {KIND} = 'other'
"""

MULTIPOLYGON_PARCELS_SQL = f"""
SELECT id_par, id_com, pre, section, parcelle,
       CASE WHEN {KIND} IN ('polygon_le', 'polygon_be') THEN unhex('010600000001000000' || hex(geom))
            ELSE geom END AS geom
FROM parcels WHERE geom IS NULL OR {KIND} <> 'other'
"""

PARCEL_SEARCH_LABELS_SQL = """
SELECT p.id_par, p.id_com, p.id_com || p.pre || p.section AS id_sec, c.texte AS commune,
       ltrim(p.section, '0') || ' ' || ltrim(p.parcelle, '0') || ' ' || c.texte AS recherche
FROM parcels p JOIN communes c ON p.id_com = c.id_com
"""

SECTION_INDEX_SQL = """
SELECT p.id_com, p.pre, p.section, p.id_com || p.pre || p.section AS id_sec, ltrim(p.section, '0') AS section_label,
       count(*) AS parcels, any_value(c.texte) AS commune
FROM parcels p LEFT JOIN communes c ON p.id_com = c.id_com
WHERE p.id_com IS NOT NULL GROUP BY p.id_com, p.pre, p.section
"""

PREMISES_ADDRESSES_SQL = f"""
SELECT id_local, id_com, {ADDRESS} AS adresse, {ADDRESS} = '' AS no_address FROM premises
"""

DWELLING_STOCK_BY_COMMUNE_SQL = """
SELECT p.id_com, any_value(c.texte) AS commune, count(*) AS units,
       count(*) FILTER (WHERE dteloc = '1') AS houses, count(*) FILTER (WHERE dteloc = '2') AS flats,
       count(*) FILTER (WHERE dteloc IS NULL OR dteloc NOT IN ('1', '2')) AS other_units,
       count(*) FILTER (WHERE hlmsem IN ('5', '6')) AS social_units
FROM premises p LEFT JOIN communes c ON p.id_com = c.id_com
WHERE p.id_com IS NOT NULL GROUP BY p.id_com
"""

LOTS_PER_UNIT_PROFILE_SQL = """
SELECT dteloc, lot_count, count(*) AS units FROM (
  SELECT p.dteloc, (SELECT count(*) FROM lots l WHERE l.id_local = p.id_local) AS lot_count FROM premises p
) GROUP BY ALL
"""

PREMISES_PARCEL_OWNER_MISMATCH_SQL = """
SELECT p.id_local, p.id_par, p.id_dnupro AS unit_owner, a.id_dnupro AS parcel_owner, p.dteloc
FROM premises p JOIN parcel_accounts a ON p.id_par = a.id_par
WHERE p.id_dnupro IS DISTINCT FROM a.id_dnupro
"""

PREMISES_PER_OWNER_TOP_SQL = """
SELECT row_number() OVER (ORDER BY units DESC, id_dnupro ASC) AS rank, * FROM (
  SELECT id_dnupro, count(*) AS units, count(*) FILTER (WHERE dteloc = '1') AS houses,
         count(*) FILTER (WHERE dteloc = '2') AS flats, count(*) FILTER (WHERE hlmsem IN ('5', '6')) AS social_units,
         count(DISTINCT id_par) AS parcels
  FROM premises WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro
) ORDER BY rank LIMIT 100
"""

PARCELS_PER_OWNER_SQL = """
SELECT id_dnupro, count(*) AS parcels, coalesce(sum(dcntpa), 0)::BIGINT AS area,
       count(*) FILTER (WHERE gparbat = '1') AS built, count(DISTINCT id_com) AS communes
FROM parcel_accounts WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro
"""


def _gap(name: str, table: str, key: str, ref: str, ref_key: str) -> str:
    return (f"SELECT '{name}' AS check, count(*) AS rows FROM {table} t "
            f"WHERE t.{key} IS NULL OR t.{key} NOT IN (SELECT {ref_key} FROM {ref} WHERE {ref_key} IS NOT NULL)")


REFERENTIAL_GAPS_SQL = "\nUNION ALL\n".join([
    _gap("premises_without_parcel", "premises", "id_par", "parcels", "id_par"),
    _gap("premises_without_commune", "premises", "id_com", "communes", "id_com"),
    _gap("premises_without_owner", "premises", "id_dnupro", "owners", "id_dnupro"),
    _gap("lots_without_premises", "lots", "id_local", "premises", "id_local"),
    _gap("parcel_accounts_without_parcel", "parcel_accounts", "id_par", "parcels", "id_par"),
    _gap("parcel_accounts_without_owner", "parcel_accounts", "id_dnupro", "owners", "id_dnupro"),
    _gap("parcels_without_commune", "parcels", "id_com", "communes", "id_com"),
    _gap("parcels_without_account", "parcels", "id_par", "parcel_accounts", "id_par"),
])
