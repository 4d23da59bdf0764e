"""Reference SQL (DuckDB dialect) for the death-register audits."""

from __future__ import annotations

from vacantia.plans.linkage_sql import iso

UTC_DATE = "CAST(timezone('UTC', received_at) AS DATE)"
LAG = f"(date_diff('day', {iso('date_deces')}, {UTC_DATE}))"

DEATH_MONTH_COUNTS_SQL = f"""
SELECT strftime({iso('date_deces')}, '%Y-%m') AS month, count(*) AS rows,
       count(DISTINCT (nom, prenom, date_naissance, lieu_deces, num_acte)) AS records
FROM deaths WHERE {iso('date_deces')} IS NOT NULL GROUP BY 1
"""

LATE_DEATH_DECLARATIONS_SQL = f"""
SELECT nom, prenom, date_deces, source_file, {LAG} AS lag_days FROM deaths WHERE {LAG} > 365
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT source_file, count(*) AS rows, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (WHERE {LAG} > 365) AS late_rows,
       count(*) FILTER (WHERE {iso('date_deces')} IS NULL) AS no_death_date,
       count(*) FILTER (WHERE date_naissance IS NULL OR date_naissance = '0--') AS unknown_birth
FROM deaths GROUP BY source_file
"""

DEATH_REGISTER_DUPLICATES_SQL = """
SELECT nom, prenom, sexe, date_naissance, lieu_naissance, commune_naissance, pays_naissance, date_deces,
       lieu_deces, num_acte, source_file, received_at, count(*) AS copies
FROM deaths GROUP BY ALL HAVING count(*) >= 2
"""

DEATH_REGISTER_UPSERT_SQL = """
SELECT nom, prenom, sexe, date_naissance, lieu_naissance, commune_naissance, pays_naissance, date_deces,
       lieu_deces, num_acte, source_file, received_at, deliveries
FROM (
  SELECT *, count(*) OVER k AS deliveries,
         row_number() OVER (k ORDER BY received_at DESC, date_deces DESC NULLS LAST, sexe ASC NULLS FIRST,
                            lieu_naissance ASC NULLS FIRST, commune_naissance ASC NULLS FIRST,
                            pays_naissance ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
  FROM deaths
  WINDOW k AS (PARTITION BY nom, prenom, date_naissance, lieu_deces, num_acte)
) WHERE rn = 1
"""


def _category(col: str) -> str:
    t = f"trim({col})"
    return f"""CASE WHEN {col} IS NULL THEN 'null' WHEN {col} = '0--' THEN 'sentinel'
  WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}')
       AND (CAST(split_part({t}, '-', 2) AS INT) = 0 OR CAST(split_part({t}, '-', 3) AS INT) = 0) THEN 'zero_part'
  WHEN {iso(col)} IS NOT NULL AND {col} = strftime({iso(col)}, '%Y-%m-%d') THEN 'padded'
  WHEN {iso(col)} IS NOT NULL THEN 'other_format' ELSE 'invalid' END"""


DEATHS_DATE_QUALITY_SQL = f"""
SELECT 'date_naissance' AS column_name, {_category('date_naissance')} AS category, count(*) AS rows
FROM deaths GROUP BY 1, 2
UNION ALL
SELECT 'date_deces', {_category('date_deces')}, count(*) FROM deaths GROUP BY 1, 2
"""

DEATHS_QUARANTINE_SQL = f"""
SELECT nom, prenom, date_naissance, source_file,
       CASE WHEN date_naissance IS NULL OR date_naissance = '0--' THEN 'unknown_birth'
            WHEN {iso('date_naissance')} IS NULL THEN 'bad_birth'
            WHEN nom IS NULL OR prenom IS NULL THEN 'no_name' END AS reason
FROM deaths
WHERE date_naissance IS NULL OR date_naissance = '0--' OR {iso('date_naissance')} IS NULL
   OR nom IS NULL OR prenom IS NULL
"""

SURNAME_HEAVY_HITTERS_SQL = """
SELECT nom, count(*) AS rows
FROM (SELECT upper(trim(nom)) AS nom FROM deaths WHERE nom IS NOT NULL)
GROUP BY nom ORDER BY rows DESC, nom ASC LIMIT 50
"""
