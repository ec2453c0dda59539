"""Removal of lines that a site repeats on many of its pages.

A line's frequency is relative to its site: pages of the host that hold the
line, divided by all pages of that host.  Lines above ``ratio`` are
boilerplate and are dropped from every page of the host.  The ratio is low,
since many repeated lines stand in one section of a site only; on small hosts
``min_pages`` keeps an article that has a few near copies whole.

Pages of one host with equal text count as one page, so an article that was
fetched many times doesn't turn into boilerplate.  Lines are compared by the
64-bit hash of their trimmed text within one host.

Odd input: a null host is a host of its own; a null text stays null; blank
lines are never boilerplate; a page made of boilerplate alone becomes empty;
an empty table stays empty.  Other columns are carried unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.plans.workspace import run_folder

#: A line on more than this share of a host's pages, and on so many pages at
#: least, is boilerplate.
RATIO, MIN_PAGES = 0.01, 5


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host with any: ``host`` and ``lines``, the hashes of lines that
    stand on more than ``ratio`` of its pages and on ``min_pages`` at least.

    The list is short by its definition: lines above the ratio can't be more
    than the lines of an average page divided by the ratio."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    distinct = (
        pages.where(F.col(text).isNotNull())
        .select(F.col(host).alias("host"), F.xxhash64(F.col(text)).alias("page"), F.array_distinct(F.transform(lines, _line_hash)).alias("lines"))
        .groupBy("host", "page")
        .agg(F.first("lines").alias("lines"))
    )
    # Pages are counted beside their lines, under a null line.
    counts = (
        distinct.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("line").isNull() | (F.col("n") >= min_pages))
    )
    totals = counts.where(F.col("line").isNull()).select(F.col("host").alias("h"), F.col("n").alias("pages"))
    return (
        counts.where(F.col("line").isNotNull())
        .join(totals, F.col("host").eqNullSafe(F.col("h")))
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page`` (the row as given), ``clean`` (its text without boilerplate
    lines) and ``n_dropped``.

    The boilerplate table is written first: its true size then decides
    whether Spark broadcasts it or joins by host, where adaptive execution
    splits a host that holds a large share of the pages."""
    spark = pages.sparkSession
    path = run_folder(spark, "boilerplate")
    boilerplate(pages, host, text, ratio, min_pages).write.parquet(path)
    known = spark.read.parquet(path).select(F.col("host").alias("known_host"), F.col("lines").alias("known_lines"))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), F.col(host).alias("page_host"), F.col(text).alias("page_text"))
    joined = rows.join(known, F.col("page_host").eqNullSafe(F.col("known_host")), "left")
    split = joined.select("page", "page_text", "known_lines", F.split("page_text", "\n").alias("all_lines"))
    kept = F.filter("all_lines", lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("known_lines"), _line_hash(x)))
    cut = split.select("page", "page_text", "all_lines", F.when(F.col("known_lines").isNull(), F.col("all_lines")).otherwise(kept).alias("kept"))
    return cut.select(
        "page",
        F.array_join("kept", "\n").alias("clean"),
        F.coalesce(F.size("all_lines") - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )
