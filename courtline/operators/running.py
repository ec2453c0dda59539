"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import run_folder


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], inclusive: bool = True) -> DataFrame:
    """``rows`` with ``<value>_so_far`` for each of ``values``: its sum over the
    rows of the same ``keys`` that don't come later in ``order``.  With
    ``inclusive=False``, rows at the same place don't count either; ``order``
    is then a whole number.

    A window over ``keys`` would put a whole group in one task.  Here rows are
    dealt out by ranges of ``keys`` and ``order``, so a large group, or one group
    of all rows, spans many ranges: sums run inside each range, on top of the
    group's total in the ranges before, which take one row a group and range.
    The ranges are written once, as they were drawn."""
    spark = rows.sparkSession
    path = run_folder(spark, "running-totals")
    rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)

    here = Window.partitionBy("_range", *keys).orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    sums = ranged.select("*", *[F.sum(v).over(here).alias(f"_{v}_here") for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *keys).agg(*[F.sum(v).alias(v) for v in values])
    carried = totals.select(
        F.col("_range").alias("_r"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.sum(v).over(earlier).alias(f"_{v}_before") for v in values]
    )
    same = F.col("_range") == F.col("_r")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    so_far = [(F.coalesce(f"_{v}_here", F.lit(0)) + F.coalesce(f"_{v}_before", F.lit(0))).alias(f"{v}_so_far") for v in values]
    return sums.join(carried, same).select(*rows.columns, *so_far)
