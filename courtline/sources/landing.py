"""Landed match files: admissibility, current versions and delivery audits.

``match_docs`` holds one row per landing.  A file can land several times:
identical repeats (same name and landing time) and corrected re-deliveries
(same name, later time, different body).  The newest landing of a name is
its current version.  Resolving versions is one aggregation keyed by
``source_file``; partial aggregation keeps one candidate per file and map
task, so the shuffle carries roughly one body per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_FOLDER = "raw"
MATCH_SUFFIX = ".json"


def is_admissible(folder: Column | None = None, source_file: Column | None = None) -> Column:
    """Folder exactly ``raw`` (no sub-folder) and a name ending in ``.json``
    (case-sensitive: ``.JSON`` and ``.json.tmp`` are out)."""
    folder = F.col("folder") if folder is None else folder
    source_file = F.col("source_file") if source_file is None else source_file
    return (folder == F.lit(LANDING_FOLDER)) & source_file.endswith(MATCH_SUFFIX)


def admissible_landings(match_docs: DataFrame) -> DataFrame:
    return match_docs.where(is_admissible())


def spread(landings: DataFrame) -> DataFrame:
    """Landings as they are, unless the scan has fewer tasks than there are
    cores: a small table in one file is then dealt to all of them."""
    cores = landings.sparkSession.sparkContext.defaultParallelism
    return landings if landings.rdd.getNumPartitions() >= cores else landings.repartition(cores)


def latest_per_file(landings: DataFrame, payload: list[str]) -> DataFrame:
    """One row per ``source_file``: its newest ``landed_at``, the payload
    columns of that landing and ``landings``, the row count of the name.

    Rows tied on (source_file, landed_at) are copies of one landing, so any
    of them may supply the payload."""
    value = F.struct(*[F.col(c) for c in payload])
    return (
        landings.groupBy("source_file")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.max_by(value, F.col("landed_at")).alias("_cur"),
            F.count(F.lit(1)).alias("landings"),
        )
        .select("source_file", "landed_at", *[F.col("_cur")[c].alias(c) for c in payload], "landings")
    )


def scan_match_json(match_docs: DataFrame, require_nonempty: bool = True) -> DataFrame:
    """Admissible files with the body and time of their newest landing.

    Empty bodies are kept.  With ``require_nonempty`` an empty listing raises
    ``ValueError`` (an ingest with nothing to read is a configuration error);
    the check reads at most one row."""
    out = latest_per_file(admissible_landings(match_docs), ["body"]).select(
        "source_file", "landed_at", "body", "landings"
    )
    if require_nonempty:
        ensure_nonempty(admissible_landings(match_docs))
    return out


def ensure_nonempty(df: DataFrame) -> None:
    if df.select(F.lit(1)).limit(1).count() == 0:
        raise ValueError("no admissible match file (folder 'raw', name ending '.json') in the landing table")


def select_match_files(files: DataFrame, selector: str | None = None) -> DataFrame:
    """Keep files whose name contains ``selector`` (case-sensitive, untrimmed);
    a null or empty selector keeps every file."""
    if selector is None or selector == "":
        return files
    return files.where(F.col("source_file").contains(selector))


def selector_matches(source_file: Column, selector: Column) -> Column:
    """Column form of :func:`select_match_files` for a per-row selector."""
    no_selector = F.coalesce(selector, F.lit("")) == F.lit("")
    return no_selector | F.coalesce(source_file.contains(selector), F.lit(False))


def current_file_versions(match_docs: DataFrame) -> DataFrame:
    """Per file over all folders: the current landing and version counts.

    Both aggregation levels are keyed by ``source_file`` first, so one hash
    exchange on ``source_file`` serves both and each body crosses the
    network once."""
    per_landing = (
        match_docs.repartition("source_file")
        .groupBy("source_file", "landed_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("body").alias("body"),
            F.any_value("folder").alias("folder"),
        )
    )
    return per_landing.groupBy("source_file").agg(
        F.max_by("folder", "landed_at").alias("folder"),
        F.max("landed_at").alias("current_landed_at"),
        F.max_by("body", "landed_at").alias("current_body"),
        F.sum("copies").alias("landings"),
        F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
        (F.sum("copies") - F.max_by("copies", "landed_at")).alias("superseded"),
    )


def duplicate_delivery_audit(match_docs: DataFrame) -> DataFrame:
    """Files delivered more than once: exact repeats versus corrected
    re-deliveries.  Bodies are compared through a SHA-256 digest so the
    shuffle carries 32 bytes per landing rather than the body."""
    digest = match_docs.select("source_file", "landed_at", F.sha2("body", 256).alias("digest"))
    return (
        digest.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct("landed_at", "digest").alias("_pairs"),
            F.count_distinct("digest").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("landings") >= 2)
        .select(
            "source_file",
            "landings",
            (F.col("landings") - F.col("_pairs")).alias("exact_repeats"),
            "versions",
            "first_landed_at",
            "last_landed_at",
            (F.col("versions") > 1).alias("changed"),
        )
    )
