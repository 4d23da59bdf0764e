"""Owner-to-death record linkage and the per-account death summary.

A sole owner and a death record link when both birth dates parse to the same
date and each normalised register name contains the matching normalised
owner name (owner names read as ``%``/``_`` patterns). The register's
``0--`` unknown birth date never links.

The join is planned as an equi-join plus a residual name test. Blocking on
birth date alone makes every block a small cross product, which explodes on
dates shared by many people (1 January of a year, placeholder dates). Hot
dates are therefore blocked on (birth date, surname trigram): each owner
contributes the first three consecutive literal characters of its surname,
each register row the distinct trigrams of its surname. A linking register
surname must contain that trigram, and each register row carries a trigram
at most once, so the blocked join finds every pair exactly once. Owners
without such a trigram (blank, one or two letters, mostly wildcards) take
the birth-date-only path. The default ``method='auto'`` measures the blocks
first and uses trigrams only where a date is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.dates import (
    UNKNOWN_BIRTH,
    ZERO_PARTS_NULL,
    parse_dmy,
    parse_iso,
    years_before,
)
from vacantia.functions.names import (
    blocking_gram,
    distinct_grams,
    fold_diacritics,
    has_wildcard,
    like_pattern,
    normalise,
)
from vacantia.operators.joins import looked_up_keys

LINK_COLUMNS = ("id_dnupro", "age", "nom", "prenom", "date_naissance", "date_deces")
DEATH_RECORD = ("nom", "prenom", "date_naissance", "date_deces")
FLAG_YEARS = {"deces_recent": 3, "deces_ancien": 10, "deces_tres_ancien": 30}
FLAGS = tuple(FLAG_YEARS)

METHOD_AUTO = "auto"
METHOD_GRAM = "gram"
METHOD_BIRTH = "birth"
# A birth-date block testing more name pairs than this is split by trigram.
HOT_BLOCK_PAIRS = 250_000
# Rows of a hot date, on either side, for each further part that the date is divided into. One surname trigram
# holds perhaps a twentieth of them, so a task tests some 25 million pairs at most.
HOT_PART_ROWS = 100_000
# Block key of owners and register rows that are not split by trigram.
WHOLE_BLOCK = ""


def _norm(c: str, fold: bool) -> Column:
    n = normalise(c)
    return fold_diacritics(n) if fold else n


def owner_keys(
    owners: DataFrame,
    carry: Sequence[str],
    zero_parts: str = ZERO_PARTS_NULL,
    fold: bool = False,
    skip_blank: bool = False,
) -> DataFrame:
    """Owner side of the join: carried columns plus birth date and names."""
    out = owners.select(
        *carry,
        parse_dmy("jdatnss", zero_parts).alias("_o_birth"),
        _norm("dnomlp", fold).alias("_o_sn"),
        _norm("dprnlp", fold).alias("_o_gn"),
    ).where(F.col("_o_birth").isNotNull() & F.col("_o_sn").isNotNull() & F.col("_o_gn").isNotNull())
    if skip_blank:
        out = out.where((F.col("_o_sn") != "") & (F.col("_o_gn") != ""))
    # Wildcard detection and the LIKE pattern are worked out once per owner,
    # so each candidate pair costs a plain substring test.
    return out.withColumns({
        "_o_sn_pat": F.when(has_wildcard("_o_sn"), like_pattern("_o_sn")),
        "_o_gn_pat": F.when(has_wildcard("_o_gn"), like_pattern("_o_gn")),
    })


def death_keys(
    deaths: DataFrame,
    carry: Sequence[str],
    zero_parts: str = ZERO_PARTS_NULL,
    fold: bool = False,
) -> DataFrame:
    """Register side of the join: carried columns plus birth date and names.

    Rows that can never link (unknown or unparseable birth date, NULL name)
    are dropped here, before any shuffle.
    """
    return deaths.where(~F.col("date_naissance").eqNullSafe(UNKNOWN_BIRTH)).select(
        *carry,
        parse_iso("date_naissance", zero_parts).alias("_d_birth"),
        _norm("nom", fold).alias("_d_sn"),
        _norm("prenom", fold).alias("_d_gn"),
    ).where(F.col("_d_birth").isNotNull() & F.col("_d_sn").isNotNull() & F.col("_d_gn").isNotNull())


def _contains_prepared(register: str, owner: str, pattern: str) -> Column:
    """``name_contains`` with the owner's wildcard pattern prepared in advance."""
    return F.when(F.col(pattern).isNull(), F.contains(F.col(register), F.col(owner))).otherwise(
        F.like(F.col(register), F.col(pattern), F.lit("\\"))
    )


def _names_link() -> Column:
    return _contains_prepared("_d_sn", "_o_sn", "_o_sn_pat") & _contains_prepared("_d_gn", "_o_gn", "_o_gn_pat")


def _first_level(owner_side: DataFrame, death_side: DataFrame, hot: Column | None,
                 d_hot: Column | None) -> tuple[DataFrame, DataFrame]:
    """Surname-level block keys.

    An owner on a hot date with a surname trigram keys on that trigram; every
    other owner keys on the whole block. A register row on a hot date emits
    each distinct trigram of its surname and the whole-block key; other rows
    emit the whole-block key only.
    """
    whole = F.array(F.lit(WHOLE_BLOCK))
    if hot is None:
        o_key, d_keys = F.lit(WHOLE_BLOCK), whole
    else:
        gram = blocking_gram("_o_sn")
        o_key = F.when(hot & gram.isNotNull(), gram).otherwise(F.lit(WHOLE_BLOCK))
        d_keys = F.when(d_hot, F.array_union(distinct_grams("_d_sn"), whole)).otherwise(whole)
    return owner_side.withColumn("_o_key", o_key), death_side.withColumn("_d_key", F.explode(d_keys))


def _trigram_level(owner_side: DataFrame, death_side: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Surname-level block keys with every date split; register rows emit only keys that an owner born that day has."""
    owners_k = owner_side.withColumn("_o_key", F.coalesce(blocking_gram("_o_sn"), F.lit(WHOLE_BLOCK)))
    keys = F.array_union(distinct_grams("_d_sn"), F.array(F.lit(WHOLE_BLOCK)))
    probes = owners_k.select(F.col("_o_birth").alias("_group"), F.col("_o_key").alias("_probe"))
    return owners_k, looked_up_keys(death_side, F.col("_d_birth"), keys, probes).withColumnRenamed("_key", "_d_key")


def hot_surname_keys(owners_k: DataFrame, deaths_k: DataFrame, hot_pairs: int) -> DataFrame:
    """(birth date, surname key) blocks on hot dates still testing more than ``hot_pairs`` pairs."""
    o = owners_k.where("_o_hot").groupBy(
        F.col("_o_birth").alias("_vh_birth"), F.col("_o_key").alias("_vh_key")
    ).agg(F.count(F.lit(1)).alias("_o_n"))
    d = deaths_k.where("_d_hot").groupBy(
        F.col("_d_birth").alias("_vh_birth"), F.col("_d_key").alias("_vh_key")
    ).agg(F.count(F.lit(1)).alias("_d_n"))
    return (
        o.join(d, ["_vh_birth", "_vh_key"])
        .where(F.col("_o_n") * F.col("_d_n") > hot_pairs)
        .select("_vh_birth", "_vh_key")
    )


def _second_level(owners_k: DataFrame, deaths_k: DataFrame, very_hot: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Given-name keys inside the blocks that are still hot.

    Inside such a block an owner with a given-name trigram also keys on it
    and a register row emits each distinct trigram of its given names plus
    the whole-key entry; everywhere else both sides use the whole key.
    """
    whole = F.array(F.lit(WHOLE_BLOCK))
    if very_hot is None:
        return owners_k.withColumn("_o_key2", F.lit(WHOLE_BLOCK)), deaths_k.withColumn("_d_key2", F.lit(WHOLE_BLOCK))
    o = owners_k.join(
        very_hot.select(F.col("_vh_birth").alias("_o_vb"), F.col("_vh_key").alias("_o_vk"), F.lit(True).alias("_o_vh")),
        (F.col("_o_birth") == F.col("_o_vb")) & (F.col("_o_key") == F.col("_o_vk")), "left",
    )
    given = blocking_gram("_o_gn")
    o = o.withColumn(
        "_o_key2", F.when(F.col("_o_vh") & given.isNotNull(), given).otherwise(F.lit(WHOLE_BLOCK))
    ).drop("_o_vb", "_o_vk", "_o_vh")
    d = deaths_k.join(
        very_hot.select(F.col("_vh_birth").alias("_d_vb"), F.col("_vh_key").alias("_d_vk"), F.lit(True).alias("_d_vh")),
        (F.col("_d_birth") == F.col("_d_vb")) & (F.col("_d_key") == F.col("_d_vk")), "left",
    )
    d_keys = F.when(F.col("_d_vh"), F.array_union(distinct_grams("_d_gn"), whole)).otherwise(whole)
    d = d.withColumn("_d_key2", F.explode(d_keys)).drop("_d_vb", "_d_vk", "_d_vh")
    return o, d


def _keyed_join(owners_k: DataFrame, deaths_k: DataFrame) -> DataFrame:
    """One equi-join on (birth date, surname key, given-name key) plus the name test."""
    cond = (
        (F.col("_o_birth") == F.col("_d_birth"))
        & (F.col("_o_key") == F.col("_d_key"))
        & (F.col("_o_key2") == F.col("_d_key2"))
    )
    if "_o_row" in owners_k.columns:
        cond = cond & (F.col("_o_row") == F.col("_d_row")) & (F.col("_o_column") == F.col("_d_column"))
    joined = owners_k.join(deaths_k, cond).where(_names_link())
    return joined.drop("_o_key", "_d_key", "_o_key2", "_d_key2", "_o_hot", "_d_hot", "_o_sn_pat", "_o_gn_pat",
                       "_o_row", "_d_row", "_o_column", "_d_column")


def _marked_hot(side: DataFrame, hot: DataFrame, prefix: str, part_rows: int) -> DataFrame:
    """Mark rows on hot dates and give each its cells in the date's grid.

    The grid has a row for each part of the owners and a column for each part
    of the deaths. An owner keeps to one row and goes to all its columns, a
    death record keeps to one column and goes to all its rows, so every pair
    meets in exactly one cell.
    """
    rows, columns = (F.ceil(F.col(n) / part_rows).cast("int") for n in ("_o_n", "_d_n"))
    fixed, spread = (rows, columns) if prefix == "_o" else (columns, rows)
    names = ("_row", "_column") if prefix == "_o" else ("_column", "_row")
    # The few hot dates carry the copies, so all other rows pass the join as they are.
    cells = hot.select("_hot_birth", fixed.alias("_fixed"), F.explode(F.sequence(F.lit(0), spread - 1)).alias("_spread"))
    marked = side.join(F.broadcast(cells), F.col(f"{prefix}_birth") == F.col("_hot_birth"), "left")
    return marked.select(
        *side.columns, F.col("_hot_birth").isNotNull().alias(f"{prefix}_hot"),
        F.when(F.col("_fixed") > 1, F.pmod(F.xxhash64(*side.columns), F.col("_fixed"))).otherwise(0).alias(f"{prefix}{names[0]}"),
        F.coalesce("_spread", F.lit(0)).alias(f"{prefix}{names[1]}"),
    )


def owner_birth_dates(owners: DataFrame, zero_parts: str = ZERO_PARTS_NULL) -> DataFrame:
    """Parseable birth dates of all owner rows, for measuring block sizes.

    Every sole owner is an owner row, so counts taken here never understate
    a block; they only steer which dates are split, never which pairs link.
    """
    return owners.select(parse_dmy("jdatnss", zero_parts).alias("_o_birth")).where(F.col("_o_birth").isNotNull())


def hot_birth_dates(
    owner_side: DataFrame, death_side: DataFrame, hot_pairs: int, owner_births: DataFrame | None = None
) -> DataFrame:
    """Birth dates whose block would test more than ``hot_pairs`` name pairs.

    One row per date at most, so the table is bounded by the calendar
    (about 36,500 dates per century), whatever the size of the registers.
    Owner counts come from ``owner_births`` when given (see
    ``owner_birth_dates``), which avoids recomputing the owner side.
    """
    births = owner_side if owner_births is None else owner_births
    o = births.groupBy(F.col("_o_birth").alias("_hot_birth")).agg(F.count(F.lit(1)).alias("_o_n"))
    d = death_side.groupBy(F.col("_d_birth").alias("_hot_birth")).agg(F.count(F.lit(1)).alias("_d_n"))
    return (
        o.join(d, "_hot_birth")
        .where(F.col("_o_n") * F.col("_d_n") > hot_pairs)
        .select("_hot_birth", "_o_n", "_d_n")
    )


def join_keys(
    owner_side: DataFrame, death_side: DataFrame, method: str = METHOD_AUTO, hot_pairs: int = HOT_BLOCK_PAIRS,
    split_given: bool = False, owner_births: DataFrame | None = None, part_rows: int = HOT_PART_ROWS,
) -> DataFrame:
    """All linking (owner, death) pairs of two prepared sides, repeats kept.

    ``birth`` blocks on birth date only; ``gram`` splits every date by
    surname trigram; ``auto`` measures each birth-date block and splits only
    the hot ones (more than ``hot_pairs`` candidate pairs), so ordinary dates
    keep the cheaper plan and a date shared by a large part of the register
    becomes many smaller keys. A date with more than ``part_rows`` owners or
    deaths is also divided into a grid (see ``_marked_hot``), so that one
    common surname on it isn't one task. With ``split_given``, surname blocks
    on hot dates that are still hot are split once more by given-name
    trigram, at the cost of an extra statistics pass. Every path finds each
    linking pair once.
    """
    if method == METHOD_BIRTH:
        return _keyed_join(*_second_level(*_first_level(owner_side, death_side, None, None), None))
    if method == METHOD_GRAM:
        return _keyed_join(*_second_level(*_trigram_level(owner_side, death_side), None))
    if method != METHOD_AUTO:
        raise ValueError(f"method must be 'auto', 'gram' or 'birth', not {method!r}")
    # At most one row per calendar day with a four-digit year (under 3.3
    # million dates, whatever the data), in practice only the few hot dates:
    # a proven bound, so it is broadcast without a runtime count.
    hot = hot_birth_dates(owner_side, death_side, hot_pairs, owner_births)
    o, d = (_marked_hot(side, hot, prefix, part_rows) for side, prefix in ((owner_side, "_o"), (death_side, "_d")))
    owners_k, deaths_k = _first_level(o, d, F.col("_o_hot"), F.col("_d_hot"))
    # Blocks on hot dates that a surname trigram does not shrink enough are
    # split again by given-name trigram. Their list is small and joined
    # without a hint, so adaptive execution broadcasts it only when its
    # measured size allows.
    very_hot = hot_surname_keys(owners_k, deaths_k, hot_pairs) if split_given else None
    return _keyed_join(*_second_level(owners_k, deaths_k, very_hot))


def link_owners_to_deaths(
    sole: DataFrame,
    deaths: DataFrame,
    owner_carry: Sequence[str] = ("id_dnupro", "age"),
    death_carry: Sequence[str] = DEATH_RECORD,
    zero_parts: str = ZERO_PARTS_NULL,
    fold: bool = False,
    skip_blank: bool = False,
    method: str = METHOD_AUTO,
    block_owners: DataFrame | None = None,
) -> DataFrame:
    """Pairs of owner rows and register rows that link, with the carried columns.

    ``block_owners`` (the raw owner rows ``sole`` was derived from) lets the
    adaptive method measure birth-date blocks without recomputing ``sole``.
    """
    births = None if block_owners is None else owner_birth_dates(block_owners, zero_parts)
    pairs = join_keys(
        owner_keys(sole, owner_carry, zero_parts, fold, skip_blank),
        death_keys(deaths, death_carry, zero_parts, fold),
        method,
        owner_births=births,
    )
    return pairs.select(*owner_carry, *death_carry)


def death_links(
    sole: DataFrame,
    deaths: DataFrame,
    zero_parts: str = ZERO_PARTS_NULL,
    fold: bool = False,
    skip_blank: bool = False,
    method: str = METHOD_AUTO,
    block_owners: DataFrame | None = None,
) -> DataFrame:
    """Every (sole owner, death record) pair that links; repeated records repeat."""
    return link_owners_to_deaths(
        sole, deaths, zero_parts=zero_parts, fold=fold, skip_blank=skip_blank, method=method,
        block_owners=block_owners,
    ).select(*LINK_COLUMNS)


def death_flags(date_col: Column, as_of: date) -> dict[str, Column]:
    """Per-record flags: death after the 3-year cut-off, before the 10- and 30-year ones."""
    return {
        "deces_recent": date_col > years_before(as_of, FLAG_YEARS["deces_recent"]),
        "deces_ancien": date_col < years_before(as_of, FLAG_YEARS["deces_ancien"]),
        "deces_tres_ancien": date_col < years_before(as_of, FLAG_YEARS["deces_tres_ancien"]),
    }


def summarise_links(
    links: DataFrame, as_of: date, keys: Sequence[str] = ("id_dnupro", "age"), more: Sequence[Column] = ()
) -> DataFrame:
    """One row per account: latest death date as text, the three flags and the aggregates in ``more``.

    ``date_deces`` is the text maximum, so it is the latest date only for
    zero-padded ISO text. A flag is true when some parseable linked date
    qualifies, false when dates parse but none qualifies, NULL when none
    parses. Repeating a register row changes nothing.
    """
    flags = death_flags(parse_iso("date_deces"), as_of)
    return links.groupBy(*keys).agg(
        F.max("date_deces").alias("date_deces"), *[F.bool_or(flags[f]).alias(f) for f in FLAGS], *more
    )


def summarise_links_at(links: DataFrame, dates: Sequence[date], keys: Sequence[str] = ("id_dnupro",)) -> DataFrame:
    """``summarise_links`` for several reference dates in one pass; the flags of the first date end in ``_0``, and so on."""
    died = parse_iso("date_deces")
    return links.groupBy(*keys).agg(F.max("date_deces").alias("date_deces"), *[
        F.bool_or(flag).alias(f"{name}_{i}") for i, as_of in enumerate(dates) for name, flag in death_flags(died, as_of).items()])


def death_summary(
    sole: DataFrame,
    deaths: DataFrame,
    as_of: date,
    zero_parts: str = ZERO_PARTS_NULL,
    method: str = METHOD_AUTO,
    block_owners: DataFrame | None = None,
) -> DataFrame:
    """Sole-owner accounts matched to the register, with their death facts."""
    links = link_owners_to_deaths(
        sole, deaths, death_carry=("date_deces",), zero_parts=zero_parts, method=method, block_owners=block_owners
    )
    return summarise_links(links, as_of).select("id_dnupro", "age", "date_deces", *FLAGS)


def plausible_age(age: Column | str = "age", low: int = 1, high: int = 200) -> Column:
    """Ages strictly between ``low`` and ``high``; both bounds exclude."""
    a = F.col(age) if isinstance(age, str) else age
    return (a > low) & (a < high)


def deceased_accounts(summary: DataFrame) -> DataFrame:
    """Matched accounts that the reports keep: plausible owner age only."""
    return summary.where(plausible_age("age"))


def flags_false_when_null(df: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    return df.withColumns({f: F.coalesce(F.col(f), F.lit(False)) for f in flags})
