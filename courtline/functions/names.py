"""Match identifiers derived from delivered file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_stem(source_file: Column) -> Column:
    """File name without a final ``.json`` (case-sensitive)."""
    return F.regexp_replace(source_file, r"\.json$", "")


def match_id(source_file: Column, id_token: int = 1) -> Column:
    """The ``id_token``-th ``_``-separated token counted from the end of the
    stem; the whole stem when it has no ``_``.  With the default, a file named
    ``data_2000123_2024.json`` gets ``2024`` (the season token)."""
    stem = file_stem(source_file)
    if id_token == 1:
        return F.substring_index(stem, "_", -1)
    parts = F.split(stem, "_")
    n = F.size(parts)
    return F.when(n >= F.lit(id_token), F.element_at(parts, n - F.lit(id_token - 1))).otherwise(F.substring_index(stem, "_", -1))


def match_number(source_file: Column) -> Column:
    """Second-last token when the stem has at least three tokens, else null."""
    parts = F.split(file_stem(source_file), "_")
    n = F.size(parts)
    return F.when(n >= 3, F.element_at(parts, n - 1))
