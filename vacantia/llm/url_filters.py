"""Allow and block rules on web addresses, all tried at once by one bit-parallel automaton.

Every rule is a glob over the canonical address: a dot, the host in lower
case, then the path. ``*`` stands for any run without a slash, ``**`` for any
run. The globs lie side by side in one bit mask of as many machine words as
they need, one bit for each place in a glob. Reading a byte moves all places
of all rules by one shift and one mask, so the cost of an address doesn't
depend on how many rules begin alike, and no rule is tried on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm.tables import read

#: (verdict, host and path): holds for the host and all below it, from the path on. The longest that fits wins.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Where no site rule fits, these globs block: hosts named after spam, and addresses that hold no prose.
BLOCKED = (
    "*casino*/**", "*-bets.*/**", "*-pills.*/**",
    "*/**/login", "*/**/login/**", "*/login", "*/login/**", "*/cart/**", "*/search/**",
    "**.css", "**.gif", "**.jpg", "**.js", "**.png", "**.zip",
)

_TOKEN = re.compile(rb"\*\*|\*|.", re.DOTALL)


class Automaton:
    """All globs as one machine; a set bit is a place that the bytes read so far may have led to."""

    def __init__(self, globs: Sequence[str]):
        self.steps = [0] * 256
        self.starts = self.within = self.across = 0
        self.ends: list[int] = []
        at = 0
        for glob in globs:
            self.starts |= 1 << at
            for token in _TOKEN.findall(glob.encode()):
                if token == b"**":
                    self.across |= 1 << at
                elif token == b"*":
                    self.within |= 1 << at
                else:
                    at += 1
                    self.steps[token[0]] |= 1 << at
            self.ends.append(1 << at)
            at += 1

    def matching(self, address: bytes) -> list[int]:
        """Which globs the whole address fits, by their place in the list."""
        places, steps, stay = self.starts, self.steps, self.within | self.across
        for byte in address:
            places = (places << 1 & steps[byte]) | (places & (self.across if byte == 0x2F else stay))
            if not places:
                return []
        return [i for i, end in enumerate(self.ends) if places & end]


def site_glob(site: str) -> str:
    """The glob of a site rule: the host itself or any below it, and everything under the path."""
    return f"*.{site}**"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _judged(site_rules: Sequence[tuple[str, str]], blocked: Sequence[str]):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Longest first, so that the first match is the one that wins.
        sites = sorted(site_rules, key=lambda rule: (-len(rule[1]), rule[1]))
        machine = Automaton([*(site_glob(site) for _, site in sites), *blocked])
        for batch in batches:
            rules, verdicts, globs = [], [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True):
                first = next(iter(machine.matching(f".{host}{path}".encode())), None)
                by_site = first is not None and first < len(sites)
                rules.append(sites[first][1] if by_site else None)
                verdicts.append(sites[first][0] if by_site else "allow" if first is None else "block")
                globs.append(None if by_site or first is None else blocked[first - len(sites)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.string()) for x in (rules, verdicts, globs))],
                [*batch.schema.names, "rule", "verdict", "glob"])

    return judge


def judge_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str]] = SITE_RULES, blocked: Sequence[str] = BLOCKED) -> DataFrame:
    """(page_id, host, path, rule, verdict, glob) of every row.

    ``pages`` needs page_id and url; further columns are ignored. ``rule`` is
    the longest site rule that fits, and its verdict holds. Where none fits,
    ``verdict`` is block if the address matches one of ``blocked``, which
    ``glob`` then names, and else allow. Of two site rules of one length that
    both fit, the first by text order wins. A null or empty address, and one
    without ``://``, has an empty host and path. Repeated rows each get a row;
    an empty table gives none.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(
        _judged(tuple(site_rules), tuple(blocked)), f"page_id {kind}, host string, path string, rule string, verdict string, glob string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by their addresses."""
    return judge_urls(read(spark, tables_dir, "pages"))
