"""Reference SQL (DuckDB dialect) for near matches, heirs, usufructs, joint property, estates and clerks' checks, at the default date."""

from __future__ import annotations

from vacantia.plans.layers_sql import MULTI_GEOM
from vacantia.plans.linkage_sql import (
    AS_OF, DEATH_SUMMARY_SQL, JOINT_ACCOUNT_DEATHS_SQL, SOLE_OWNERS_SQL, UNMATCHED_ELDERLY_OWNERS_SQL, contains_pattern, cutoff, dmy, iso,
)
from vacantia.plans.register_sql import DEATH_REGISTER_UPSERT_SQL


def _fold(col: str) -> str:
    return f"strip_accents(upper(trim({col})))"


def _part(col: str, i: int) -> str:
    return f"CAST(split_part(trim({col}), '-', {i}) AS INTEGER)"


MISSED_DEATH_CANDIDATES_SQL = f"""
WITH o AS (SELECT id_dnupro, {_fold('dnomlp')} AS sn, {_fold('dprnlp')} AS gn, {dmy('jdatnss')} AS b
           FROM ({UNMATCHED_ELDERLY_OWNERS_SQL}) e WHERE trim(dnomlp) <> '' AND trim(dprnlp) <> ''),
d AS (SELECT *, {_fold('nom')} AS dn, {_fold('prenom')} AS dp, {iso('date_naissance')} AS db,
             regexp_full_match(trim(date_naissance), '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') AS dated
      FROM (SELECT DISTINCT nom, prenom, date_naissance, date_deces FROM deaths))
SELECT id_dnupro, nom, prenom, date_naissance, date_deces, 'surname' AS reason
FROM o JOIN d ON o.b = d.db AND contains(dp, gn) AND (contains(dn, sn) OR levenshtein(dn, sn) = 1)
UNION ALL
SELECT id_dnupro, nom, prenom, date_naissance, date_deces, 'birth_date'
FROM o JOIN (SELECT *, {_part('date_naissance', 1)} AS y, {_part('date_naissance', 2)} AS m, {_part('date_naissance', 3)} AS a
             FROM d WHERE dated) d ON dn = sn AND contains(dp, gn)
WHERE (y = year(b))::INT + (m = month(b))::INT + (a = day(b))::INT = 2
"""

#: Every owners row with the deaths rows that it links to, if any.
ROW_LINKS_SQL = f"""
SELECT o.*, d.date_deces, d.b IS NOT NULL AS linked
FROM (SELECT *, row_number() OVER () AS rid, {dmy('jdatnss')} AS ob, upper(trim(dnomlp)) AS sn, upper(trim(dprnlp)) AS gn
      FROM owners WHERE id_dnupro IS NOT NULL) o
LEFT JOIN (SELECT date_deces, {iso('date_naissance')} AS b, upper(trim(nom)) AS dn, upper(trim(prenom)) AS dp
           FROM deaths WHERE date_naissance IS DISTINCT FROM '0--') d
ON o.ob = d.b AND {contains_pattern('d.dn', 'o.sn')} AND {contains_pattern('d.dp', 'o.gn')}
"""

HEIR_CANDIDATES_SQL = f"""
WITH held AS (SELECT id_dnupro, id_com FROM parcel_accounts UNION SELECT id_dnupro, id_com FROM premises),
dead AS (SELECT s.id_dnupro, s.date_deces, upper(trim(o.dnomlp)) AS sn FROM ({DEATH_SUMMARY_SQL}) s JOIN owners o USING (id_dnupro)
         WHERE s.age > 1 AND s.age < 200 AND trim(o.dnomlp) <> '' AND NOT regexp_matches(o.dnomlp, '[%_]')),
living AS (SELECT DISTINCT id_dnupro, dnomlp, dprnlp, jdatnss, sn FROM ({ROW_LINKS_SQL}) r WHERE NOT linked AND gtoper = '1')
SELECT dead.id_dnupro, dead.date_deces, l.id_dnupro AS heir_account, l.dnomlp, l.dprnlp, l.jdatnss, count(DISTINCT h.id_com) AS shared_communes
FROM dead JOIN living l ON l.sn = dead.sn AND l.id_dnupro <> dead.id_dnupro
JOIN held g ON g.id_dnupro = dead.id_dnupro JOIN held h ON h.id_dnupro = l.id_dnupro AND h.id_com = g.id_com
GROUP BY ALL
"""

ENDED_USUFRUCTS_SQL = f"""
WITH r AS (SELECT id_dnupro, rid, ccodro, bool_or(linked) AS linked, max(date_deces) AS latest FROM ({ROW_LINKS_SQL}) l GROUP BY ALL),
a AS (SELECT id_dnupro, count_if(ccodro = 'U') AS usufruct_rows, count_if(ccodro = 'N' AND NOT linked) AS living_bare_owners,
             max(latest) FILTER (ccodro = 'U') AS latest_death
      FROM r GROUP BY id_dnupro HAVING count_if(ccodro = 'U') > 0 AND count_if(ccodro = 'U' AND NOT linked) = 0
                                   AND count_if(ccodro = 'N' AND NOT linked) > 0)
SELECT a.*, (SELECT count(*) FROM parcel_accounts p WHERE p.id_dnupro = a.id_dnupro) AS parcel_count,
       (SELECT count(*) FROM premises p WHERE p.id_dnupro = a.id_dnupro) AS premises_count,
       CAST(coalesce((SELECT sum(dvltrt) FROM premises p WHERE p.id_dnupro = a.id_dnupro), 0) AS BIGINT) AS rental_value
FROM a
"""

DECEASED_JOINT_PROPERTY_SQL = f"""
WITH a AS (SELECT j.id_dnupro, j.owner_rows, j.latest_death, coalesce({iso('latest_death')} < {cutoff(30)}, false) AS over_thirty_years
           FROM ({JOINT_ACCOUNT_DEATHS_SQL}) j WHERE all_linked AND (
             SELECT bool_and(coalesce(g > 1 AND g < 200, false))
             FROM (SELECT date_part('year', age({AS_OF}, {dmy('jdatnss')})) AS g FROM owners o WHERE o.id_dnupro = j.id_dnupro)))
SELECT 'parcel' AS kind, x.id_par AS id, x.id_par, a.id_dnupro, pa.id_com, c.texte AS commune, owner_rows, latest_death, over_thirty_years,
       {MULTI_GEOM} AS geom
FROM a JOIN parcel_accounts x USING (id_dnupro) JOIN parcels pa ON pa.id_par = x.id_par JOIN communes c ON c.id_com = pa.id_com
UNION ALL
SELECT 'lot', l.klot, u.id_par, a.id_dnupro, u.id_com, c.texte, owner_rows, latest_death, over_thirty_years, {MULTI_GEOM}
FROM a JOIN premises u USING (id_dnupro) JOIN lots l ON l.id_local = u.id_local JOIN parcels pa ON pa.id_par = u.id_par
JOIN communes c ON c.id_com = u.id_com WHERE u.dteloc IN ('1', '2')
"""

MATCH_CONFIDENCE_LABELS_SQL = f"""
WITH links AS (
  SELECT DISTINCT o.id_dnupro, d.nom, d.prenom, d.date_naissance, d.lieu_deces, d.num_acte
  FROM ({SOLE_OWNERS_SQL}) o JOIN deaths d ON {dmy('o.jdatnss')} = {iso('d.date_naissance')}
   AND {contains_pattern('upper(trim(d.nom))', 'upper(trim(o.dnomlp))')}
   AND {contains_pattern('upper(trim(d.prenom))', 'upper(trim(o.dprnlp))')}),
c AS (SELECT l.*, k.verdict, k.checked_at, max(k.checked_at) OVER (
        PARTITION BY l.id_dnupro, l.nom, l.prenom, l.date_naissance, l.lieu_deces, l.num_acte) AS last
      FROM links l JOIN link_checks k ON l.id_dnupro = k.id_dnupro AND l.nom = k.nom AND l.date_naissance = k.date_naissance
       AND l.prenom IS NOT DISTINCT FROM k.prenom AND l.lieu_deces IS NOT DISTINCT FROM k.lieu_deces
       AND l.num_acte IS NOT DISTINCT FROM k.num_acte
      WHERE k.verdict IN ('S', 'N'))
SELECT id_dnupro, nom, prenom, date_naissance, lieu_deces, num_acte, min(verdict) = 'S' AS same_person, last AS checked_at
FROM c WHERE checked_at = last GROUP BY ALL HAVING count(DISTINCT verdict) = 1
"""

ESTATE_INVENTORIES_SQL = f"""
WITH p AS (SELECT *, {iso('date_naissance')} AS b FROM ({DEATH_REGISTER_UPSERT_SQL}) r WHERE date_naissance <> '0--'),
o AS (SELECT *, {dmy('jdatnss')} AS ob FROM (SELECT DISTINCT * FROM owners WHERE id_dnupro IS NOT NULL) x),
l AS (SELECT p.nom, p.prenom, p.date_naissance, p.lieu_deces, p.num_acte, p.date_deces, o.id_dnupro,
             string_agg(DISTINCT o.ccodro, ',' ORDER BY o.ccodro) AS rights, count(*) AS own
      FROM p JOIN o ON o.ob = p.b AND date_part('year', age({AS_OF}, o.ob)) BETWEEN 2 AND 199
       AND {contains_pattern('upper(trim(p.nom))', 'upper(trim(o.dnomlp))')}
       AND {contains_pattern('upper(trim(p.prenom))', 'upper(trim(o.dprnlp))')}
      GROUP BY ALL),
n AS (SELECT id_dnupro, count(*) AS total FROM o GROUP BY ALL),
h AS (SELECT id_dnupro, 'parcel' AS kind, id_par AS id, id_com, dcntpa AS area, NULL::BIGINT AS rental_value FROM parcel_accounts
      UNION ALL SELECT id_dnupro, 'unit', id_local, id_com, NULL, dvltrt FROM premises)
SELECT l.nom, l.prenom, l.date_naissance, l.lieu_deces, l.num_acte, l.date_deces, h.kind, h.id, h.id_com, l.id_dnupro, l.rights,
       n.total - l.own AS other_owners, h.area, h.rental_value
FROM l JOIN n USING (id_dnupro) JOIN h USING (id_dnupro)
"""

REVIEWED_PROPERTY_LAYER_SQL = f"""
WITH l AS (
  SELECT o.id_dnupro, o.age, d.date_deces, {iso('d.date_deces')} AS dd, k.same_person
  FROM ({SOLE_OWNERS_SQL}) o JOIN deaths d ON {dmy('o.jdatnss')} = {iso('d.date_naissance')}
   AND {contains_pattern('upper(trim(d.nom))', 'upper(trim(o.dnomlp))')}
   AND {contains_pattern('upper(trim(d.prenom))', 'upper(trim(o.dprnlp))')}
  LEFT JOIN ({MATCH_CONFIDENCE_LABELS_SQL}) k ON k.id_dnupro = o.id_dnupro AND k.nom = d.nom AND k.date_naissance = d.date_naissance
   AND k.prenom IS NOT DISTINCT FROM d.prenom AND k.lieu_deces IS NOT DISTINCT FROM d.lieu_deces
   AND k.num_acte IS NOT DISTINCT FROM d.num_acte
  WHERE o.age > 1 AND o.age < 200),
a AS (SELECT id_dnupro, max(date_deces) AS date_deces, coalesce(bool_or(dd > {cutoff(3)}), false) AS deces_recent,
             coalesce(bool_or(dd < {cutoff(10)}), false) AS deces_ancien, coalesce(bool_or(dd < {cutoff(30)}), false) AS deces_tres_ancien,
             coalesce(bool_or(same_person), false) AS confirmed
      FROM l WHERE same_person IS DISTINCT FROM false GROUP BY id_dnupro)
SELECT 'parcel' AS kind, x.id_par AS id, x.id_par, a.id_dnupro, pa.id_com, c.texte AS commune, a.* EXCLUDE (id_dnupro), {MULTI_GEOM} AS geom
FROM a JOIN parcel_accounts x ON x.id_dnupro = a.id_dnupro JOIN parcels pa ON pa.id_par = x.id_par JOIN communes c ON c.id_com = pa.id_com
UNION ALL
SELECT 'lot', l.klot, u.id_par, a.id_dnupro, u.id_com, c.texte, a.* EXCLUDE (id_dnupro), {MULTI_GEOM}
FROM a JOIN premises u ON u.id_dnupro = a.id_dnupro JOIN lots l ON l.id_local = u.id_local JOIN parcels pa ON pa.id_par = u.id_par
JOIN communes c ON c.id_com = u.id_com WHERE u.dteloc IN ('1', '2')
"""
