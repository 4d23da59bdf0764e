"""Reference SQL (DuckDB dialect) for the owner-file audits."""

from __future__ import annotations

from vacantia.plans.linkage_sql import SOLE_OWNERS_SQL, dmy

ACCOUNT_OWNERSHIP_PROFILE_SQL = """
SELECT owner_rows, count(*) AS accounts, count(*) FILTER (WHERE variants < owner_rows) AS with_repeats,
       count(*) FILTER (WHERE persons) AS persons_only
FROM (
  SELECT id_dnupro, count(*) AS owner_rows,
         count(DISTINCT (id_dnupro, dnulp, ccodro, gtoper, dqualp, dnomlp, dprnlp, jdatnss, dldnss, ccodem,
                         ddenom)) AS variants,
         bool_and(coalesce(gtoper = '1', false)) AS persons
  FROM owners WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro
) GROUP BY owner_rows
"""


def _name_category(c: str) -> str:
    return f"""CASE WHEN {c} IS NULL THEN 'null' WHEN trim({c}) = '' THEN 'blank'
  WHEN regexp_matches({c}, '[%_]') THEN 'wildcard'
  WHEN regexp_matches({c}, '[^\\x00-\\x7F]') THEN 'non_ascii'
  WHEN {c} <> upper(trim({c})) THEN 'not_normalised' ELSE 'clean' END"""


OWNER_NAME_QUALITY_SQL = f"""
SELECT 'dnomlp' AS column_name, {_name_category('dnomlp')} AS category, count(*) AS rows
FROM owners WHERE gtoper = '1' GROUP BY 1, 2
UNION ALL
SELECT 'dprnlp', {_name_category('dprnlp')}, count(*) FROM owners WHERE gtoper = '1' GROUP BY 1, 2
"""

OWNERS_DATE_QUALITY_SQL = f"""
SELECT gtoper, CASE WHEN jdatnss IS NULL THEN 'null' WHEN trim(jdatnss) = '' THEN 'empty'
  WHEN regexp_full_match(trim(jdatnss), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
       AND (CAST(split_part(trim(jdatnss), '/', 1) AS INT) = 0
            OR CAST(split_part(trim(jdatnss), '/', 2) AS INT) = 0) THEN 'zero_part'
  WHEN regexp_full_match(trim(jdatnss), '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN 'short_year'
  WHEN {dmy('jdatnss')} IS NOT NULL AND jdatnss = strftime({dmy('jdatnss')}, '%d/%m/%Y') THEN 'padded'
  WHEN {dmy('jdatnss')} IS NOT NULL THEN 'other_format' ELSE 'invalid' END AS category,
  count(*) AS rows
FROM owners GROUP BY 1, 2
"""

SUCCESSION_STATUS_SQL = """
SELECT id_dnupro, count(*) AS owner_rows, coalesce(bool_or(ccodem IN ('S', 'V')), false) AS in_succession
FROM owners WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro
"""

SOLE_AGES_SQL = f"SELECT left(id_dnupro, 2) AS department, age FROM ({SOLE_OWNERS_SQL}) s WHERE age IS NOT NULL"
