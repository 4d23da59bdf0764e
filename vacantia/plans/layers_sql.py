"""Reference SQL (DuckDB dialect) for the map layers, at the default date.

Compared with the Spark layers by the test suite; geometry is compared as
hexadecimal text on both sides.
"""

from __future__ import annotations

from vacantia.plans.linkage_sql import (
    AS_OF,
    AS_OF_A,
    DEATH_SUMMARY_SQL,
    SUCCESSION_STATUS_SQL,
    iso,
    links_sql,
    sole_sql,
    summary_sql,
)

ADDRESS = "trim(coalesce(p.dnvoiri, '') || ' ' || coalesce(p.dindic, '') || ' ' || coalesce(p.dvoilib, ''))"
MULTI_GEOM = (
    "CASE WHEN substr(hex(pa.geom), 1, 10) IN ('0103000000', '0000000003') "
    "THEN unhex('010600000001000000' || hex(pa.geom)) ELSE pa.geom END"
)
DECEASED = f"(SELECT * FROM ({DEATH_SUMMARY_SQL}) s0 WHERE age > 1 AND age < 200)"

RESIDENTIAL_LOTS_SQL = """
SELECT l.id_local, l.klot, l.dnulot, l.dnumql, l.ddenql, p.id_par, p.id_dnupro, p.id_com, p.ccodep, p.ccocom,
       p.dteloc, p.cconlc, p.dnatlc, p.dnvoiri, p.dindic, p.dvoilib, p.dnubat, p.nesc, p.dniv, p.dpor, p.jannat,
       p.dvltrt, p.hlmsem, p.jdatat
FROM lots l JOIN premises p ON l.id_local = p.id_local
WHERE p.dteloc IN ('1', '2')
"""

DECEASED_OWNER_LOTS_SQL = f"""
SELECT l.id_local, l.klot, l.dnulot AS num_lot, p.id_com, c.texte AS commune, p.ccodep AS dep,
       {ADDRESS} AS adresse,
       CASE p.dteloc WHEN '1' THEN 'Maison' WHEN '2' THEN 'Appartement' END AS type_local,
       p.cconlc AS nature_local, s.age AS age_proprietaire, s.date_deces,
       coalesce(s.deces_recent, false) AS deces_recent, coalesce(s.deces_ancien, false) AS deces_ancien,
       coalesce(s.deces_tres_ancien, false) AS deces_tres_ancien, {MULTI_GEOM} AS geom
FROM lots l
JOIN premises p ON l.id_local = p.id_local
JOIN {DECEASED} s ON p.id_dnupro = s.id_dnupro
JOIN parcels pa ON p.id_par = pa.id_par
JOIN communes c ON p.id_com = c.id_com
WHERE p.dteloc IN ('1', '2')
ORDER BY s.date_deces ASC NULLS LAST
"""

DECEASED_OWNER_PARCELS_SQL = f"""
SELECT s.age, pa.id_com, ltrim(pa.parcelle, '0') AS parcelle, ltrim(pa.section, '0') AS section, pa.id_par,
       pa.id_com || pa.pre || pa.section AS id_sec, c.texte AS commune,
       ltrim(pa.section, '0') || ' ' || ltrim(pa.parcelle, '0') || ' ' || c.texte AS recherche,
       a.dcntpa AS contenance, {MULTI_GEOM} AS geom, s.date_deces,
       coalesce(s.deces_recent, false) AS deces_recent, coalesce(s.deces_ancien, false) AS deces_ancien,
       CASE WHEN a.gparbat = '1' THEN '1' END AS gparbat
FROM parcel_accounts a
JOIN {DECEASED} s ON a.id_dnupro = s.id_dnupro
JOIN parcels pa ON a.id_par = pa.id_par
JOIN communes c ON pa.id_com = c.id_com
"""

DECEASED_OWNER_PREMISES_SQL = f"""
SELECT p.id_local, p.id_par, p.id_com, p.dteloc, p.cconlc, c.texte AS commune, {ADDRESS} AS adresse,
       s.age, s.date_deces, coalesce(s.deces_recent, false) AS deces_recent,
       coalesce(s.deces_ancien, false) AS deces_ancien, coalesce(s.deces_tres_ancien, false) AS deces_tres_ancien,
       (SELECT count(*) FROM lots l WHERE l.id_local = p.id_local) AS lot_count
FROM premises p
JOIN {DECEASED} s ON p.id_dnupro = s.id_dnupro
LEFT JOIN communes c ON p.id_com = c.id_com
"""

DECEASED_OWNER_ACCOUNTS_SQL = f"""
SELECT s.id_dnupro, s.age, s.date_deces, coalesce(s.deces_recent, false) AS deces_recent,
       coalesce(s.deces_ancien, false) AS deces_ancien, coalesce(s.deces_tres_ancien, false) AS deces_tres_ancien,
       (SELECT count(*) FROM parcel_accounts a WHERE a.id_dnupro = s.id_dnupro
          AND a.id_par IN (SELECT id_par FROM parcels)) AS parcel_count,
       (SELECT coalesce(sum(a.dcntpa), 0) FROM parcel_accounts a WHERE a.id_dnupro = s.id_dnupro
          AND a.id_par IN (SELECT id_par FROM parcels))::BIGINT AS total_area,
       (SELECT count(*) FROM premises p WHERE p.id_dnupro = s.id_dnupro) AS premises_count,
       (SELECT count(*) FROM lots l JOIN premises p ON l.id_local = p.id_local
         WHERE p.id_dnupro = s.id_dnupro) AS lot_count
FROM {DECEASED} s
"""

DECEASED_OWNER_LOTS_BY_COMMUNE_SQL = f"""
SELECT id_com, any_value(commune) AS commune, count(*) AS lots, count(DISTINCT id_local) AS units,
       count(*) FILTER (WHERE deces_recent) AS recent, count(*) FILTER (WHERE deces_ancien) AS old,
       count(*) FILTER (WHERE deces_tres_ancien) AS very_old
FROM ({DECEASED_OWNER_LOTS_SQL}) x GROUP BY id_com
"""

DECEASED_OWNER_PARCELS_BY_COMMUNE_SQL = f"""
SELECT id_com, any_value(commune) AS commune, count(*) AS parcels,
       coalesce(sum(contenance), 0)::BIGINT AS area, count(*) FILTER (WHERE gparbat = '1') AS built,
       count(*) FILTER (WHERE deces_recent) AS recent, count(*) FILTER (WHERE deces_ancien) AS old
FROM ({DECEASED_OWNER_PARCELS_SQL}) x GROUP BY id_com
"""

TOP_COMMUNES_DECEASED_AREA_SQL = f"""
SELECT row_number() OVER (ORDER BY area DESC, id_com ASC) AS rank, id_com, commune, area, parcels
FROM ({DECEASED_OWNER_PARCELS_BY_COMMUNE_SQL}) x
ORDER BY rank LIMIT 20
"""

OWNERLESS_CANDIDATE_PARCELS_SQL = f"""
SELECT pa.id_par, pa.id_com, c.texte AS commune, a.dcntpa AS contenance, s.age, s.date_deces,
       coalesce(st.in_succession, false) AS in_succession
FROM parcel_accounts a
JOIN {DECEASED} s ON a.id_dnupro = s.id_dnupro
JOIN parcels pa ON a.id_par = pa.id_par
JOIN communes c ON pa.id_com = c.id_com
LEFT JOIN ({SUCCESSION_STATUS_SQL}) st ON st.id_dnupro = a.id_dnupro
WHERE s.deces_tres_ancien
"""

CONDOMINIUM_DECEASED_SHARE_SQL = f"""
WITH r AS ({RESIDENTIAL_LOTS_SQL}),
d AS (SELECT id_dnupro FROM {DECEASED} s)
SELECT id_par, count(*) AS lots,
       count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM d)) AS deceased_lots,
       (count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM d)))::DOUBLE / count(*) AS share,
       count(DISTINCT id_dnupro) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM d)) AS deceased_accounts
FROM r WHERE id_par IS NOT NULL GROUP BY id_par
"""

DECEASED_DWELLING_SHARE_BY_COMMUNE_SQL = f"""
WITH d AS (SELECT id_dnupro FROM {DECEASED} s)
SELECT id_com, count(*) AS dwellings,
       count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM d)) AS deceased,
       (count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM d)))::DOUBLE / count(*) AS share
FROM premises WHERE dteloc IN ('1', '2') AND id_com IS NOT NULL GROUP BY id_com
"""

DECEASED_RENTAL_VALUE_BY_COMMUNE_SQL = f"""
SELECT id_com, count(*) AS units, coalesce(sum(dvltrt), 0)::BIGINT AS rental_value,
       count(*) FILTER (WHERE dvltrt IS NULL) AS units_without_value
FROM premises
WHERE id_com IS NOT NULL AND id_dnupro IN (SELECT id_dnupro FROM {DECEASED} s)
GROUP BY id_com
"""


def _deceased_at(as_of: str) -> str:
    return f"(SELECT * FROM ({summary_sql(links_sql(sole_sql(as_of)), as_of)}) s0 WHERE age > 1 AND age < 200)"


def _lots_at(as_of: str) -> str:
    return DECEASED_OWNER_LOTS_SQL.replace(DECEASED, _deceased_at(as_of)).replace(
        "ORDER BY s.date_deces ASC NULLS LAST", "")


def _parcels_at(as_of: str) -> str:
    return DECEASED_OWNER_PARCELS_SQL.replace(DECEASED, _deceased_at(as_of))


def _refresh(old: str, new: str, keys: tuple[str, ...], tracked: tuple[str, ...]) -> str:
    on = " AND ".join(f"o.{k} = n.{k}" for k in keys)
    key_cols = ", ".join(f"coalesce(n.{k}, o.{k}) AS {k}" for k in keys)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in tracked)
    values = ", ".join(f"CASE WHEN n.{keys[0]} IS NOT NULL THEN n.{c} ELSE o.{c} END AS {c}" for c in tracked)
    return f"""
SELECT {key_cols},
       CASE WHEN o.{keys[0]} IS NULL THEN 'added' WHEN n.{keys[0]} IS NULL THEN 'removed'
            WHEN {differs} THEN 'changed' ELSE 'unchanged' END AS status,
       {values}
FROM ({old}) o FULL JOIN ({new}) n ON {on}
"""


LOT_LAYER_REFRESH_SQL = _refresh(
    _lots_at(AS_OF_A), _lots_at(AS_OF), ("id_local", "klot"),
    ("age_proprietaire", "date_deces", "deces_recent", "deces_ancien", "deces_tres_ancien"),
)
PARCEL_LAYER_REFRESH_SQL = _refresh(
    _parcels_at(AS_OF_A), _parcels_at(AS_OF), ("id_par",), ("age", "date_deces", "deces_recent", "deces_ancien"),
)

VACANCY_SIGNALS_SQL = f"""
SELECT p.id_local, p.id_dnupro, p.id_com, p.dteloc, s.date_deces,
       CASE WHEN regexp_full_match(trim(p.jdatat), '\\d{{8}}')
            THEN CAST(try_strptime(trim(p.jdatat), '%d%m%Y') AS DATE) END AS last_transfer,
       last_transfer > {iso('s.date_deces')} AS transferred_since_death,
       CAST(date_part('year', age({AS_OF}, {iso('s.date_deces')})) AS BIGINT) AS years_since_death,
       coalesce(s.deces_tres_ancien, false) AS deces_tres_ancien
FROM premises p JOIN {DECEASED} s ON p.id_dnupro = s.id_dnupro
"""

DECEASED_LOTS_BY_BUILDING_SQL = f"""
SELECT p.id_par, p.dnubat, p.nesc, count(*) AS lots, count(DISTINCT x.id_local) AS units,
       min(x.date_deces) AS oldest_death, count(*) FILTER (WHERE x.deces_tres_ancien) AS very_old
FROM ({DECEASED_OWNER_LOTS_SQL.replace("ORDER BY s.date_deces ASC NULLS LAST", "")}) x
JOIN premises p ON p.id_local = x.id_local
GROUP BY p.id_par, p.dnubat, p.nesc
"""
