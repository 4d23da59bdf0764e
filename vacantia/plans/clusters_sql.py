"""Reference SQL (DuckDB dialect) for owner identity clusters.

Reachability by a recursive query over all directly alike node pairs: far
too slow for a national file, but an independent statement of the result.
"""

from __future__ import annotations

from vacantia.plans.linkage_sql import dmy

OWNER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE n AS (
  SELECT DISTINCT id_dnupro, dnulp, dnomlp, dprnlp, jdatnss FROM owners WHERE id_dnupro IS NOT NULL),
nn AS (
  SELECT *, {dmy('jdatnss')} AS b, upper(trim(dnomlp)) AS sn, upper(trim(dprnlp)) AS gn,
         id_dnupro || '/' || dnulp AS lab, row_number() OVER () AS nid
  FROM n),
v AS (SELECT * FROM nn WHERE b IS NOT NULL AND sn <> '' AND gn <> ''),
e AS (
  SELECT a.nid AS x, c.nid AS y FROM v a JOIN v c ON a.b = c.b AND a.nid <> c.nid
  WHERE (contains(a.sn, c.sn) OR contains(c.sn, a.sn)) AND (contains(a.gn, c.gn) OR contains(c.gn, a.gn))),
r(x, y) AS (SELECT nid, nid FROM v UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x),
comp AS (SELECT r.x, min(v.lab) AS cluster_id, count(*) AS cluster_size, count(DISTINCT v.id_dnupro) AS accounts
         FROM r JOIN v ON v.nid = r.y GROUP BY r.x)
SELECT v.id_dnupro, v.dnulp, v.dnomlp, v.dprnlp, v.jdatnss, comp.cluster_id, comp.cluster_size, comp.accounts
FROM v JOIN comp ON comp.x = v.nid
"""
