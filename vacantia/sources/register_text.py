"""The death register from the fixed-width text files in which it is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.dates import UNKNOWN_BIRTH
from vacantia.functions.names import strip_spaces
from vacantia.sources.sinks import write_quarantine

#: Fields of a line with their widths in characters. ``names`` holds the surname, ``*``, the given names and ``/``.
FIELDS = {
    "names": 80, "sexe": 1, "date_naissance": 8, "lieu_naissance": 5, "commune_naissance": 30, "pays_naissance": 30,
    "date_deces": 8, "lieu_deces": 5, "num_acte": 9,
}
LINE_LENGTH = sum(FIELDS.values())


def _value(text: Column) -> Column:
    stripped = strip_spaces(text)
    return F.when(stripped != "", stripped)


def _date(text: Column, unknown: str | None) -> Column:
    """YYYYMMDD as YYYY-MM-DD, zero parts kept; ``unknown`` for all zeros and for anything but eight digits."""
    return F.when(text.rlike(r"^[0-9]{8}\z") & (text != "0" * 8), F.regexp_replace(text, "^(....)(..)(..)", "$1-$2-$3")).otherwise(
        F.lit(unknown))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Register rows of ``lines`` (value, source_file), each of the right length; empty fields are null."""
    start, fields = 1, {}
    for name, width in FIELDS.items():
        fields[name] = F.substring("value", start, width)
        start += width
    names = fields.pop("names")
    return lines.select(
        _value(F.regexp_extract(names, r"^[^*]*", 0)).alias("nom"),
        _value(F.regexp_extract(names, r"^[^*]*\*([^/]*)", 1)).alias("prenom"),
        *[{"date_naissance": lambda x: _date(x, UNKNOWN_BIRTH), "date_deces": lambda x: _date(x, None)}.get(name, _value)(field).alias(name)
          for name, field in fields.items()],
        "source_file")


def import_register(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """One register row for each line of the text files under ``path``; source_file is the file's name.

    Lines of another length can't be divided into fields. They are written to
    the quarantine table, with the name of their file, and the rest goes on.
    """
    # The name comes percent-encoded, but with plain plus signs.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path).select("value", name.alias("source_file"))
    whole = F.char_length("value") == LINE_LENGTH
    write_quarantine(lines.where(~whole), quarantine_path)
    return parse_lines(lines.where(whole))
