"""Exports of the box-score table: per-match CSV, the merged table, and
reading exported CSV back.

The box-score table keeps statistics in a map, which keeps the ingest
schema fixed.  Exchange formats want one column per statistic; those wide
tables are built here.  Statistic keys may differ only by case
(``sPoints`` next to ``spoints``): the CSV headers keep them as they are,
tables give the later ones another name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import metrics
from ..plans.workspace import run_folder

LEAD_COLUMNS = ["source_file", "match_id", "team_key", "row_kind", "row_ord", "team", "name", "shirt"]
TAIL_COLUMNS = ["possessions", "off_efficiency", "player_impact"]
TEXT_COLUMNS = ("source_file", "match_id", "team_key", "row_kind", "team", "name", "shirt")
PARTITION_COLUMN = "match"
#: Rows of one exported file.  One task writes a file, and one reads it, since a
#: cell may hold line breaks.
ROWS_PER_FILE = 50_000
#: What stands for an empty text while CSV is read, to tell it from null.
EMPTY = "\x00"


def column_names(keys: Iterable[str]) -> dict[str, str]:
    """A column name for every key, no two equal when case is ignored.

    Of keys that differ only by case, the first in code point order keeps its
    name; the others get ``_2``, ``_3`` and so on."""
    named: dict[str, str] = {}
    taken = {k.lower() for k in keys}
    seen: set[str] = set()
    for key in sorted(keys):
        name, n = key, 2
        while name.lower() in seen or (n > 2 and name.lower() in taken):
            name, n = f"{key}_{n}", n + 1
        seen.add(name.lower())
        named[key] = name
    return named


def widen(rows: DataFrame, keys: Iterable[str], named: dict[str, str] | None = None) -> DataFrame:
    """Box-score rows with one double column per statistic key, called as in
    ``named`` if given."""
    stats = [metrics.stat(F.col("stats"), k).alias(named[k] if named else k) for k in keys]
    return rows.select(*LEAD_COLUMNS, *stats, *TAIL_COLUMNS)


def match_headers(rows: DataFrame) -> DataFrame:
    """``match_id``, its statistic ``keys`` in order and its number of rows ``n``.
    Rows are counted beside their keys, under a null key."""
    keys = rows.select("match_id", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.map_keys("stats"))).alias("k"))
    counts = keys.groupBy("match_id", "k").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("match_id").agg(F.array_sort(F.collect_list("k")).alias("keys"), F.max(F.when(F.col("k").isNull(), F.col("n"))).alias("n"))


def csv_cell(text: Column) -> Column:
    """A CSV cell: nothing for null, quotes alone for an empty text."""
    special = (text == "") | text.rlike(r'[",\r\n]|^\s|\s\z')
    return F.when(text.isNull(), F.lit("")).when(special, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def _line(cells: Sequence[Column], keys: Callable[[Column], Column], last: Sequence[Column]) -> Column:
    """A CSV line: ``cells``, one for each statistic key, then ``last``."""
    return F.array_join(F.concat(F.array(*cells), F.transform("keys", keys), F.array(*last)), ",")


def write_match_csv(spark: SparkSession, rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """One CSV output per match id under ``<path>/match=<id>/``, with a
    header and the columns present among that id's rows.  Dynamic
    partition overwrite replaces exactly the ids written.

    One job writes all of them, whatever columns they have: lines are put
    together as text, with a header line for each file.  A match id with many
    rows is dealt over several files, each in a task of its own."""
    folder = run_folder(spark, "export-headers")
    match_headers(rows).withColumn("files", F.ceil(F.col("n") / rows_per_file).cast("int")).write.parquet(folder)
    heads = spark.read.parquet(folder)
    most = heads.agg(F.max("files")).first()[0] or 1
    tasks = max(most, int(spark.conf.get("spark.sql.shuffle.partitions")))

    place = ["source_file", "team_key", "row_ord"]
    stat = lambda k: F.coalesce(metrics.stat(F.col("stats"), k).cast("string"), F.lit(""))
    number = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    data = _line([csv_cell(F.col(c).cast("string")) for c in LEAD_COLUMNS], stat, [number(c) for c in TAIL_COLUMNS])
    header = _line([F.lit(c) for c in LEAD_COLUMNS], csv_cell, [F.lit(c) for c in TAIL_COLUMNS])
    file = F.pmod(F.xxhash64(*place), F.col("files")).cast("int")
    lines = rows.join(heads, "match_id").select("match_id", file.alias("file"), F.lit(True).alias("data"), *place, data.alias("line"))
    none = [F.lit(None).cast(lines.schema[c].dataType).alias(c) for c in place]
    first = heads.select("match_id", F.explode(F.sequence(F.lit(0), F.col("files") - 1)).alias("file"), F.lit(False).alias("data"), *none, header.alias("line"))
    # Not null, so that Spark writes the lines in the order given.
    match = F.coalesce("match_id", F.lit("")).alias(PARTITION_COLUMN)
    (
        first.union(lines)
        .withColumn("task", F.pmod(F.hash("match_id").cast("bigint") + F.col("file"), F.lit(tasks)).cast("int"))
        .select(match, "task", "data", *place, "line")
        .repartitionById(tasks, F.col("task"))
        .sortWithinPartitions(PARTITION_COLUMN, "data", *place)
        .select(PARTITION_COLUMN, "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .text(path)
    )


def _cells(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Every line of exported CSV as text cells ``c0, c1, ...``, headers
    included; an empty text is ``EMPTY``.  A line break inside a quoted cell
    doesn't end the line."""
    return (
        spark.read.schema(", ".join(f"c{i} string" for i in range(width)))
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("emptyValue", EMPTY)
        .csv(path)
    )


def csv_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of exported CSV (headers dropped) with their keys."""
    data = _cells(spark, path, len(LEAD_COLUMNS)).where(F.col("c0") != LEAD_COLUMNS[0])
    return data.select(F.col("c1").alias("match_id"), F.col("c0").alias("source_file"), F.col("c2").alias("team_key"), F.col("c4").cast("int").alias("row_ord"))


def read_match_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV back into typed rows, each file by its own header.

    All files are read by one scan; the header of each is joined to its lines
    by the file's path.  Text columns stay text (``match_id`` ``2024`` and
    shirt ``N/A`` included), ``row_ord`` is an integer and every other column a
    double, with empty cells and ``N/A`` as null.  Columns are called as
    ``column_names`` says."""
    heads = spark.read.option("recursiveFileLookup", True).text(path).where(F.col("value").startswith(f"{LEAD_COLUMNS[0]},{LEAD_COLUMNS[1]},"))
    width = heads.agg(F.max(F.size(F.split("value", ",")))).first()[0] or len(LEAD_COLUMNS)
    lines = _cells(spark, path, width).select(F.col("_metadata.file_path").alias("file"), F.array(*[f"c{i}" for i in range(width)]).alias("cells"))
    folder = run_folder(spark, "import-headers")
    lines.where(F.col("cells")[0] == LEAD_COLUMNS[0]).select("file", F.filter("cells", lambda c: c.isNotNull()).alias("names")).write.parquet(folder)
    names = spark.read.parquet(folder)
    found = [r.k for r in names.select(F.explode("names").alias("k")).distinct().collect()]  # the statistic vocabulary
    data = lines.where(F.col("cells")[0] != LEAD_COLUMNS[0]).join(names, "file")
    cell = data.select(F.map_from_arrays("names", F.slice("cells", F.lit(1), F.size("names"))).alias("cell"))

    def typed(key: str) -> Column:
        text = F.try_element_at(F.col("cell"), F.lit(key))
        if key in TEXT_COLUMNS:
            return F.when(text == EMPTY, F.lit("")).otherwise(text)
        return text.cast("int") if key == "row_ord" else F.when(text != "N/A", text.try_cast("double"))

    keys = {*found} - {*LEAD_COLUMNS, *TAIL_COLUMNS}
    named = column_names(keys)
    return cell.select(*[typed(k).alias(named.get(k, k)) for k in [*LEAD_COLUMNS, *sorted(keys), *TAIL_COLUMNS]])


def merge_tables(rows: DataFrame) -> DataFrame:
    """All match ids in one wide table: a column for every statistic key of
    any of them, null where a match id lacks the key (see ``column_names``)."""
    keys = [r["k"] for r in rows.select(F.explode(F.map_keys("stats")).alias("k")).distinct().orderBy("k").collect()]  # the statistic vocabulary
    return widen(rows, keys, column_names(keys))


def write_merged_table(rows: DataFrame, path: str) -> None:
    """Store the all-matches table as the current version at ``path``; written
    for any number of accepted files, one included.

    A version becomes current once it is complete.  Earlier ones stay, so a
    crash leaves the last good table and readers at work aren't disturbed."""
    version = uuid.uuid4().hex
    rows.write.parquet(f"{path}/tables/{version}")
    made = rows.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("stored_at"))
    made.write.mode("append").parquet(f"{path}/versions")


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the all-matches table."""
    current = spark.read.parquet(f"{path}/versions").agg(F.max_by("version", "stored_at")).first()[0]
    return spark.read.parquet(f"{path}/tables/{current}")
