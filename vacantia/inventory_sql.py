"""Reference SQL (DuckDB dialect) for the building blocks in ``vacantia.inventory``."""

from __future__ import annotations

from vacantia.plans.layers_sql import ADDRESS, MULTI_GEOM
from vacantia.plans.linkage_sql import (
    AS_OF,
    DEATH_LINKS_SQL,
    DEATH_SUMMARY_SQL,
    SOLE_OWNERS_SQL,
    contains_pattern,
    cutoff,
    dmy,
    iso,
)

SCAN_OWNERS_SQL = "SELECT id_dnupro, dnomlp, dprnlp, jdatnss, ccodem FROM owners"
SCAN_DEATHS_SQL = "SELECT nom, prenom, date_naissance, date_deces FROM deaths"
SCAN_PARCELS_SQL = "SELECT id_par, id_com, pre, section, parcelle, geom FROM parcels"
SCAN_COMMUNES_SQL = "SELECT id_com, texte FROM communes"
SCAN_PARCEL_ACCOUNTS_SQL = (
    "SELECT id_par, id_com, id_dnupro, dnvoiri, dindic, cconvo, dvoilib, dcntpa, gparbat FROM parcel_accounts"
)
SCAN_LOTS_SQL = "SELECT id_local, klot, dnulot, dnumql, ddenql FROM lots"
SCAN_PREMISES_SQL = "SELECT * FROM premises"

DWELLING_LABEL = "CASE p.dteloc WHEN '1' THEN 'Maison' WHEN '2' THEN 'Appartement' END"

PROJECT_RENAME_SQL = f"""
SELECT p.id_local, p.id_com, p.ccodep AS dep, {ADDRESS} AS adresse, {DWELLING_LABEL} AS type_local,
       p.cconlc AS nature_local
FROM premises p
"""
FILTER_DWELLING_TYPE_SQL = "SELECT id_local, dteloc FROM premises WHERE dteloc IN ('1', '2')"
FILTER_BIRTH_SENTINEL_SQL = (
    "SELECT nom, prenom, date_naissance FROM deaths WHERE date_naissance IS DISTINCT FROM '0--'"
)
FILTER_PLAUSIBLE_AGE_SQL = f"SELECT id_dnupro, age FROM ({SOLE_OWNERS_SQL}) s WHERE age > 1 AND age < 200"
NAME_CONTAINS_SQL = f"""
SELECT id_dnupro, dnulp, dnomlp, ddenom,
       {contains_pattern('upper(trim(ddenom))', 'upper(trim(dnomlp))')} AS contains
FROM owners
"""
DEATH_AGE_FLAGS_SQL = f"""
SELECT nom, prenom, date_deces, {iso('date_deces')} > {cutoff(3)} AS deces_recent,
       {iso('date_deces')} < {cutoff(10)} AS deces_ancien, {iso('date_deces')} < {cutoff(30)} AS deces_tres_ancien
FROM deaths
"""

SEMI_JOIN_UNIQUE_ACCOUNT_SQL = """
SELECT id_dnupro, dnomlp, dprnlp, jdatnss FROM owners
WHERE id_dnupro IN (SELECT id_dnupro FROM owners GROUP BY id_dnupro HAVING count(*) = 1)
"""
JOIN_LOT_PREMISES_SQL = """
SELECT l.id_local, l.klot, p.id_dnupro, p.dteloc FROM lots l JOIN premises p ON l.id_local = p.id_local
"""
JOIN_PREMISES_OWNER_SQL = f"""
SELECT p.id_local, p.id_dnupro, s.age FROM premises p JOIN ({SOLE_OWNERS_SQL}) s ON p.id_dnupro = s.id_dnupro
"""
JOIN_OWNER_DEATH_SQL = f"""
SELECT s.id_dnupro, s.jdatnss, d.date_deces
FROM ({SOLE_OWNERS_SQL}) s JOIN ({DEATH_SUMMARY_SQL}) d ON s.id_dnupro = d.id_dnupro
"""
JOIN_PREMISES_PARCEL_SQL = """
SELECT p.id_local, p.id_par, pa.geom FROM premises p JOIN parcels pa ON p.id_par = pa.id_par
"""
JOIN_COMMUNE_SQL = """
SELECT p.id_local, p.id_com, c.texte AS commune FROM premises p JOIN communes c ON p.id_com = c.id_com
"""
JOIN_PARCEL_OWNER_SQL = f"""
SELECT a.id_par, pa.id_com, a.id_dnupro, s.age
FROM parcel_accounts a JOIN parcels pa ON a.id_par = pa.id_par JOIN ({SOLE_OWNERS_SQL}) s ON a.id_dnupro = s.id_dnupro
"""

COUNT_HAVING_SQL = """
SELECT id_dnupro FROM owners WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro HAVING count(*) = 1
"""
LATEST_DEATH_DATE_SQL = f"SELECT id_dnupro, max(date_deces) AS date_deces FROM ({DEATH_LINKS_SQL}) l GROUP BY 1"
ANY_FLAG_SQL = f"""
SELECT id_dnupro, bool_or({iso('date_deces')} > {cutoff(3)}) AS deces_recent,
       bool_or({iso('date_deces')} < {cutoff(10)}) AS deces_ancien,
       bool_or({iso('date_deces')} < {cutoff(30)}) AS deces_tres_ancien
FROM ({DEATH_LINKS_SQL}) l GROUP BY 1
"""
SORT_OLDEST_DEATH_SQL = f"""
SELECT id_dnupro, date_deces FROM ({DEATH_SUMMARY_SQL}) s ORDER BY date_deces ASC NULLS LAST, id_dnupro
"""

UPPER_NAME_SQL = "SELECT id_dnupro, upper(dnomlp) AS dnomlp, upper(dprnlp) AS dprnlp FROM owners"
TRIM_SPACES_SQL = "SELECT id_dnupro, trim(dnomlp) AS dnomlp, trim(dprnlp) AS dprnlp FROM owners"
STRIP_LEADING_ZEROS_SQL = (
    "SELECT id_par, ltrim(section, '0') AS section, ltrim(parcelle, '0') AS parcelle FROM parcels"
)
CONCAT_TEXT_SQL = "SELECT id_local, dnvoiri || ' ' || dvoilib AS text FROM premises"
COALESCE_DEFAULTS_SQL = """
SELECT id_local, coalesce(dnvoiri, '') AS dnvoiri, coalesce(dindic, '') AS dindic, coalesce(dvoilib, '') AS dvoilib
FROM premises
"""
DWELLING_LABEL_SQL = f"SELECT p.id_local, p.dteloc, {DWELLING_LABEL} AS type_local FROM premises p"
STREET_ADDRESS_SQL = f"SELECT p.id_local, {ADDRESS} AS adresse FROM premises p"
SECTION_ID_SQL = "SELECT id_par, id_com || pre || section AS id_sec FROM parcels"
SEARCH_LABEL_SQL = """
SELECT pa.id_par, ltrim(pa.section, '0') || ' ' || ltrim(pa.parcelle, '0') || ' ' || c.texte AS recherche
FROM parcels pa JOIN communes c ON pa.id_com = c.id_com
"""
BUILT_FLAG_SQL = "SELECT id_par, CASE WHEN gparbat = '1' THEN '1' END AS gparbat FROM parcel_accounts"
PARSE_DMY_DATE_SQL = f"SELECT id_dnupro, dnulp, jdatnss, {dmy('jdatnss')} AS birth_date FROM owners"
PARSE_ISO_DATE_SQL = f"""
SELECT nom, date_naissance, date_deces, {iso('date_naissance')} AS birth_date, {iso('date_deces')} AS death_date
FROM deaths
"""
AS_OF_CUTOFF_SQL = f"""
SELECT date_deces, {cutoff(3)} AS cutoff_3, {cutoff(10)} AS cutoff_10, {cutoff(30)} AS cutoff_30 FROM deaths
"""
AGE_IN_YEARS_SQL = f"""
SELECT id_dnupro, dnulp, jdatnss, CAST(date_part('year', age({AS_OF}, {dmy('jdatnss')})) AS BIGINT) AS age
FROM owners
"""
CAST_VALUES_SQL = "SELECT id_par, CAST(dcntpa AS VARCHAR) AS dcntpa FROM parcel_accounts"
TO_MULTIPOLYGON_SQL = f"SELECT pa.id_par, {MULTI_GEOM} AS geom FROM parcels pa"
