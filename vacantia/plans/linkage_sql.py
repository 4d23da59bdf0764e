"""Reference SQL (DuckDB dialect) for the linkage reports, at the default date.

These statements restate each report's rules in plain SQL over views named
after the input tables. The test suite runs them in DuckDB on the same
Parquet files and compares the rows with the Spark results, so they are an
independent second reading of the rules, not the implementation.
"""

from __future__ import annotations

AS_OF = "DATE '2026-01-01'"
AS_OF_A = "DATE '2025-01-01'"


def _zero_dmy(t: str) -> str:
    return f"regexp_replace(regexp_replace({t}, '^0{{1,2}}/', '1/'), '/0{{1,2}}/', '/1/')"


def _zero_iso(t: str) -> str:
    return f"regexp_replace(regexp_replace({t}, '-0{{1,2}}$', '-1'), '^(\\d{{4}})-0{{1,2}}-', '\\1-1-')"


def dmy(col: str, zero_first: bool = False) -> str:
    """Day-first text to DATE, NULL unless d/M/yyyy and a real date."""
    t = f"trim({col})"
    if zero_first:
        t = _zero_dmy(t)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"
    )


def iso(col: str, zero_first: bool = False) -> str:
    """ISO text to DATE, NULL unless yyyy-M-d and a real date."""
    t = f"trim({col})"
    if zero_first:
        t = _zero_iso(t)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def contains_pattern(text: str, pattern: str) -> str:
    """``text`` contains ``pattern``, where % and _ in the pattern are wildcards."""
    return (
        f"(CASE WHEN regexp_matches({pattern}, '[%_]') "
        f"THEN {text} LIKE '%' || replace({pattern}, '\\', '\\\\') || '%' ESCAPE '\\' "
        f"ELSE contains({text}, {pattern}) END)"
    )


def cutoff(years: int, as_of: str = AS_OF) -> str:
    return f"CAST({as_of} - INTERVAL {years} YEAR AS DATE)"


def sole_sql(as_of: str = AS_OF, zero_first: bool = False) -> str:
    return f"""
SELECT o.id_dnupro, o.dnomlp, o.dprnlp, o.jdatnss, o.ccodem,
       CAST(date_part('year', age({as_of}, {dmy('o.jdatnss', zero_first)})) AS BIGINT) AS age
FROM owners o
WHERE o.id_dnupro IN (SELECT id_dnupro FROM owners GROUP BY id_dnupro HAVING count(*) = 1)
"""


SOLE_OWNERS_SQL = sole_sql()


def _norm(col: str, fold: bool) -> str:
    n = f"upper(trim({col}))"
    return f"strip_accents({n})" if fold else n


def links_sql(sole: str = SOLE_OWNERS_SQL, skip_blank: bool = False,
              death_cols: tuple[str, ...] = ("nom", "prenom", "date_naissance", "date_deces"),
              zero_first: bool = False, fold: bool = False) -> str:
    blank = "AND o.sn <> '' AND o.gn <> ''" if skip_blank else ""
    carried = ", ".join(death_cols)
    selected = ", ".join(f"d.{c}" for c in death_cols)
    return f"""
WITH so AS ({sole}),
o AS (SELECT id_dnupro, age, {dmy('jdatnss', zero_first)} AS b, {_norm('dnomlp', fold)} AS sn,
             {_norm('dprnlp', fold)} AS gn FROM so),
d AS (SELECT {carried}, {iso('date_naissance', zero_first)} AS b,
             {_norm('nom', fold)} AS dn, {_norm('prenom', fold)} AS dp
      FROM deaths WHERE date_naissance IS DISTINCT FROM '0--')
SELECT o.id_dnupro, o.age, {selected}
FROM o JOIN d ON o.b = d.b
WHERE {contains_pattern('d.dn', 'o.sn')} AND {contains_pattern('d.dp', 'o.gn')} {blank}
"""


DEATH_LINKS_SQL = links_sql()
DEATH_LINKS_SKIP_BLANK_SQL = links_sql(skip_blank=True)
DEATH_LINKS_ZERO_PARTS_FIRST_SQL = links_sql(sole_sql(zero_first=True), zero_first=True)
DEATH_LINKS_FOLDED_SQL = links_sql(fold=True)


def summary_sql(links: str = DEATH_LINKS_SQL, as_of: str = AS_OF) -> str:
    return f"""
SELECT id_dnupro, age, max(date_deces) AS date_deces,
       bool_or({iso('date_deces')} > {cutoff(3, as_of)}) AS deces_recent,
       bool_or({iso('date_deces')} < {cutoff(10, as_of)}) AS deces_ancien,
       bool_or({iso('date_deces')} < {cutoff(30, as_of)}) AS deces_tres_ancien
FROM ({links}) l
GROUP BY id_dnupro, age
"""


DEATH_SUMMARY_SQL = summary_sql()
DEATH_SUMMARY_A_SQL = summary_sql(links_sql(sole_sql(AS_OF_A)), AS_OF_A)

FLAG_TRANSITIONS_SQL = f"""
SELECT coalesce(a.id_dnupro, b.id_dnupro) AS id_dnupro,
       a.deces_recent AS deces_recent_a, a.deces_ancien AS deces_ancien_a, a.deces_tres_ancien AS deces_tres_ancien_a,
       b.deces_recent AS deces_recent_b, b.deces_ancien AS deces_ancien_b, b.deces_tres_ancien AS deces_tres_ancien_b
FROM ({DEATH_SUMMARY_A_SQL}) a FULL JOIN ({DEATH_SUMMARY_SQL}) b ON a.id_dnupro = b.id_dnupro
WHERE a.deces_recent IS DISTINCT FROM b.deces_recent OR a.deces_ancien IS DISTINCT FROM b.deces_ancien
   OR a.deces_tres_ancien IS DISTINCT FROM b.deces_tres_ancien
"""


def _variant(name: str, links: str) -> str:
    return (f"SELECT '{name}' AS variant, count(*) AS pairs, count(DISTINCT id_dnupro) AS accounts, "
            f"count(DISTINCT (nom, prenom, date_naissance, date_deces)) AS records FROM ({links}) l")


LINKAGE_VARIANT_COMPARISON_SQL = "\nUNION ALL\n".join([
    _variant("strict", DEATH_LINKS_SQL),
    _variant("skip_blank", DEATH_LINKS_SKIP_BLANK_SQL),
    _variant("zero_parts_first", DEATH_LINKS_ZERO_PARTS_FIRST_SQL),
    _variant("folded", DEATH_LINKS_FOLDED_SQL),
])

DEATH_FLAG_COUNTS_SQL = f"""
SELECT deces_recent, deces_ancien, deces_tres_ancien, count(*) AS accounts,
       count(*) FILTER (WHERE date_deces IS NULL) AS no_death_date
FROM ({DEATH_SUMMARY_SQL}) s
GROUP BY ALL
"""

DEATH_SUMMARY_AS_RECEIVED_SQL = summary_sql(DEATH_LINKS_SQL.replace(
    "FROM deaths WHERE", "FROM deaths WHERE received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND"
))

IMPLAUSIBLE_AGE_OWNERS_SQL = f"""
SELECT s.id_dnupro, o.jdatnss, s.age, s.date_deces
FROM ({DEATH_SUMMARY_SQL}) s JOIN ({SOLE_OWNERS_SQL}) o USING (id_dnupro)
WHERE s.age <= 1 OR s.age >= 200
"""

UNMATCHED_ELDERLY_OWNERS_SQL = f"""
SELECT id_dnupro, dnomlp, dprnlp, jdatnss, age
FROM ({SOLE_OWNERS_SQL}) o
WHERE age >= 100 AND age < 200
  AND id_dnupro NOT IN (SELECT id_dnupro FROM ({DEATH_SUMMARY_SQL}) s)
"""

SUCCESSION_TRIAGE_SQL = f"""
SELECT s.id_dnupro, s.age, s.date_deces, o.ccodem,
       coalesce(o.ccodem IN ('S', 'V'), false) AS in_succession,
       coalesce(s.deces_recent, false) AS deces_recent,
       coalesce(s.deces_ancien, false) AS deces_ancien,
       coalesce(s.deces_tres_ancien, false) AS deces_tres_ancien
FROM ({DEATH_SUMMARY_SQL}) s JOIN ({SOLE_OWNERS_SQL}) o USING (id_dnupro)
WHERE s.age > 1 AND s.age < 200
"""

NAMESAKE_RISK_SQL = f"""
WITH l AS ({DEATH_LINKS_SQL}),
r AS (SELECT DISTINCT id_dnupro, nom, prenom, date_naissance, date_deces FROM l)
SELECT a.id_dnupro,
       (SELECT count(*) FROM l WHERE l.id_dnupro = a.id_dnupro) AS linked_rows,
       (SELECT count(*) FROM r WHERE r.id_dnupro = a.id_dnupro) AS distinct_records,
       (SELECT count(DISTINCT r2.id_dnupro) FROM r r1 JOIN r r2
          ON r1.nom IS NOT DISTINCT FROM r2.nom AND r1.prenom IS NOT DISTINCT FROM r2.prenom
         AND r1.date_naissance IS NOT DISTINCT FROM r2.date_naissance
         AND r1.date_deces IS NOT DISTINCT FROM r2.date_deces
        WHERE r1.id_dnupro = a.id_dnupro AND r2.id_dnupro <> a.id_dnupro) AS other_accounts,
       (SELECT count(DISTINCT date_deces) FROM l WHERE l.id_dnupro = a.id_dnupro) AS distinct_deaths
FROM (SELECT DISTINCT id_dnupro FROM l) a
"""

DEATH_RECORDS_MULTI_OWNER_SQL = f"""
SELECT nom, prenom, date_naissance, date_deces, count(DISTINCT id_dnupro) AS accounts,
       min(id_dnupro) AS min_account, max(id_dnupro) AS max_account
FROM ({DEATH_LINKS_SQL}) l
GROUP BY nom, prenom, date_naissance, date_deces
HAVING count(DISTINCT id_dnupro) >= 2
"""

JOINT_ACCOUNT_DEATHS_SQL = f"""
WITH j AS (
  SELECT *, row_number() OVER () AS rid FROM owners
  WHERE id_dnupro IN (SELECT id_dnupro FROM owners WHERE id_dnupro IS NOT NULL
                      GROUP BY id_dnupro HAVING count(*) >= 2)),
o AS (SELECT id_dnupro, rid, {dmy('jdatnss')} AS b, upper(trim(dnomlp)) AS sn, upper(trim(dprnlp)) AS gn FROM j),
d AS (SELECT date_deces, {iso('date_naissance')} AS b, upper(trim(nom)) AS dn, upper(trim(prenom)) AS dp
      FROM deaths WHERE date_naissance IS DISTINCT FROM '0--'),
l AS (SELECT o.id_dnupro, o.rid, d.date_deces FROM o JOIN d ON o.b = d.b
      WHERE {contains_pattern('d.dn', 'o.sn')} AND {contains_pattern('d.dp', 'o.gn')}),
acc AS (SELECT id_dnupro, count(*) AS owner_rows FROM j GROUP BY id_dnupro)
SELECT acc.id_dnupro, acc.owner_rows, count(DISTINCT l.rid) AS linked_rows,
       count(DISTINCT l.rid) = acc.owner_rows AS all_linked, max(l.date_deces) AS latest_death
FROM acc JOIN l USING (id_dnupro)
GROUP BY acc.id_dnupro, acc.owner_rows
"""

DUPLICATE_ROW_ACCOUNTS_SQL = f"""
WITH dup AS (
  SELECT id_dnupro, count(*) AS owner_rows, any_value(dnomlp) AS dnomlp, any_value(dprnlp) AS dprnlp,
         any_value(jdatnss) AS jdatnss
  FROM owners WHERE id_dnupro IS NOT NULL
  GROUP BY id_dnupro
  HAVING count(*) >= 2 AND count(DISTINCT (id_dnupro, dnulp, ccodro, gtoper, dqualp, dnomlp, dprnlp, jdatnss,
                                           dldnss, ccodem, ddenom)) = 1),
o AS (SELECT id_dnupro, {dmy('jdatnss')} AS b, upper(trim(dnomlp)) AS sn, upper(trim(dprnlp)) AS gn FROM dup),
d AS (SELECT {iso('date_naissance')} AS b, upper(trim(nom)) AS dn, upper(trim(prenom)) AS dp
      FROM deaths WHERE date_naissance IS DISTINCT FROM '0--')
SELECT dup.id_dnupro, dup.owner_rows, dup.dnomlp, dup.dprnlp, dup.jdatnss,
       EXISTS (SELECT 1 FROM o JOIN d ON o.b = d.b
               WHERE o.id_dnupro = dup.id_dnupro
                 AND {contains_pattern('d.dn', 'o.sn')} AND {contains_pattern('d.dp', 'o.gn')}) AS would_link
FROM dup
"""

BIRTH_DATE_COLLISIONS_SQL = f"""
WITH o AS (SELECT {dmy('jdatnss')} AS birth_date, count(*) AS owners FROM ({SOLE_OWNERS_SQL}) s
           GROUP BY 1 HAVING birth_date IS NOT NULL),
d AS (SELECT {iso('date_naissance')} AS birth_date, count(*) AS deaths FROM deaths
      WHERE date_naissance IS DISTINCT FROM '0--' GROUP BY 1 HAVING birth_date IS NOT NULL)
SELECT birth_date, owners, deaths, owners * deaths AS candidate_pairs FROM o JOIN d USING (birth_date)
"""

PERSONS_WITH_SEVERAL_ACCOUNTS_SQL = f"""
WITH p AS (
  SELECT DISTINCT upper(trim(dnomlp)) AS surname, upper(trim(dprnlp)) AS given_names,
         {dmy('jdatnss')} AS birth_date, id_dnupro
  FROM owners WHERE gtoper = '1' AND id_dnupro IS NOT NULL),
k AS (SELECT * FROM p WHERE surname <> '' AND given_names <> '' AND birth_date IS NOT NULL),
so AS (SELECT id_dnupro FROM ({SOLE_OWNERS_SQL}) s),
m AS (SELECT id_dnupro FROM ({DEATH_SUMMARY_SQL}) s)
SELECT surname, given_names, birth_date, count(*) AS accounts,
       count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM so)) AS sole_accounts,
       count(*) FILTER (WHERE id_dnupro IN (SELECT id_dnupro FROM m)) AS matched_accounts
FROM k GROUP BY surname, given_names, birth_date HAVING count(*) >= 2
"""

SUCCESSION_STATUS_SQL = """
SELECT id_dnupro, count(*) AS owner_rows, coalesce(bool_or(ccodem IN ('S', 'V')), false) AS in_succession
FROM owners WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro
"""
