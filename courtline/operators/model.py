"""Impact model: features, split, scaling, forest, scoring and the bundle.

The label is the impact formula itself, computed from five of the
features, so a high R² mostly confirms that the forest can learn a linear
formula.  The task is kept as defined; callers may pass their own feature
list and label column.

Scale notes: the feature list is schema metadata (distinct statistic keys,
a few dozen) and the scaling moments are one value pair per feature, so
both are small, size-checked values on the Spark driver.  Rows never pass through the
Spark driver: the split is a hash of the row key, moments are one aggregation,
and the forest is MLlib's distributed trainer (executors aggregate split
statistics per tree level; the Spark driver only grows the trees).
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DERIVED_FEATURES = ("off_efficiency", "possessions")
SHIRT_FEATURE = "shirt"
SPLIT_SEED = 42
TEST_BOUNDARY = "33333333"  # 0x33333333 / 0x100000000 = 20% of the MD5 range
N_TREES = 100
MAX_DEPTH = 10
FOREST_SEED = 42
# Memory of one task for the split statistics of one pass over the data.  More
# means fewer passes, not a different forest.
SPLIT_STATS_MB = 64
#: Training rows that one task holds at most while a forest is fitted.
ROWS_PER_TASK = 1_000_000


def feature_columns(rows: DataFrame, include_shirt: bool = False) -> list[str]:
    """Distinct statistic keys of all box-score rows in code point order,
    then ``off_efficiency`` and ``possessions``.  Text fields are never
    features; ``include_shirt`` adds the shirt number read as a number."""
    keys = rows.select(F.explode(F.map_keys("stats")).alias("k")).distinct()
    found = [r.k for r in keys.collect()]  # the statistic vocabulary
    return sorted(found) + list(DERIVED_FEATURES) + ([SHIRT_FEATURE] if include_shirt else [])


def feature_frame(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(features)), "position int, feature string")


def feature_vector(features: Sequence[str]) -> Column:
    """Array of feature values in list order, missing or null as 0.0.

    Statistics are looked up by one expression over their names.  One for each
    name makes a method so long that the JVM doesn't compile it."""
    zero = F.lit(0.0)
    others = {f: F.col(f) for f in DERIVED_FEATURES} | {SHIRT_FEATURE: F.col("shirt").try_cast("double")}
    parts = []
    for other, run in groupby(features, lambda f: f in others):
        if other:
            parts.append(F.array(*[F.coalesce(others[f], zero) for f in run]))
        else:
            parts.append(F.transform(F.lit(list(run)), lambda key: F.coalesce(F.try_element_at("stats", key), zero)))
    return F.concat(*parts)


def split_side(seed: int = SPLIT_SEED) -> Column:
    """``test`` when md5('seed|source_file|team_key|row_ord') sorts before
    ``33333333``, else ``train``: repeatable under any partitioning."""
    key = F.concat_ws("|", F.lit(str(seed)), F.col("source_file"), F.col("team_key"), F.col("row_ord").cast("string"))
    return F.when(F.md5(key) < F.lit(TEST_BOUNDARY), F.lit("test")).otherwise(F.lit("train"))


def feature_matrix(usable: DataFrame, features: Sequence[str], label: str = "player_impact") -> DataFrame:
    return usable.select("source_file", "team_key", "row_ord", feature_vector(features).alias("features"), F.col(label).cast("double").alias("label"))


@dataclass
class Scaler:
    """Centring and scaling moments fitted on training rows."""

    features: list[str]
    mean: list[float]
    sd: list[float]

    @property
    def scale_sd(self) -> list[float]:
        return [s if s != 0.0 else 1.0 for s in self.sd]

    def apply(self, raw: Column) -> Column:
        means = F.array(*[F.lit(float(m)) for m in self.mean])
        scales = F.array(*[F.lit(float(s)) for s in self.scale_sd])
        return F.transform(raw, lambda x, i: (x - F.element_at(means, i + 1)) / F.element_at(scales, i + 1))

    def varying(self) -> Scaler:
        """Only the features that differ between training rows (one at least).

        No tree can split on another one, but each costs as much time.  Team
        totals, about half of all features, are 0 in every player's row."""
        kept = [i for i, sd in enumerate(self.sd) if sd != 0.0] or [0]
        return Scaler(*[[own[i] for i in kept] for own in (self.features, self.mean, self.sd)])

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, self.mean[i], self.sd[i], self.scale_sd[i]) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "position int, feature string, mean double, sd double, scale_sd double")


def fit_scaler(train: DataFrame, features: Sequence[str], raw: str = "raw") -> Scaler:
    """Mean and population deviation per position over ``train`` only, in
    one aggregation."""
    x = F.col("value")
    moments = train.select(F.posexplode(raw).alias("position", "value")).groupBy("position").agg(F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"))
    found = {r.position: r for r in moments.collect()}  # one row per feature
    mean = [found[i].mean if i in found else 0.0 for i in range(len(features))]
    sd = [found[i].sd if i in found else 0.0 for i in range(len(features))]
    return Scaler(list(features), mean, sd)


def training_rows(usable: DataFrame, features: Sequence[str], seed: int = SPLIT_SEED, label: str = "player_impact") -> DataFrame:
    """Key, split side, label and raw feature array of every usable row."""
    return usable.select(
        "source_file",
        "team_key",
        "row_ord",
        split_side(seed).alias("split"),
        F.col(label).cast("double").alias("label"),
        feature_vector(features).alias("raw"),
    )


class EmptySideError(ValueError):
    """A train/test split without rows on one of its sides."""


def ensure_both_sides(rows: DataFrame) -> tuple[int, int]:
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = counts.get("train", 0), counts.get("test", 0)
    if n_train == 0 or n_test == 0:
        raise EmptySideError(f"train/test split has an empty side (train={n_train}, test={n_test})")
    return n_train, n_test


def forest(n_trees: int = N_TREES, max_depth: int = MAX_DEPTH, seed: int = FOREST_SEED, memory_mb: int = SPLIT_STATS_MB) -> RandomForestRegressor:
    """Bootstrapped regression forest trying every feature at each split.
    ``memory_mb`` is the memory a task may use for split statistics."""
    return RandomForestRegressor(
        featuresCol="vec",
        labelCol="label",
        predictionCol="pred",
        numTrees=n_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        cacheNodeIds=True,
        maxMemoryInMB=memory_mb,
    )


def dealt_evenly(rows: DataFrame, n_rows: int, at_once: int = 1) -> DataFrame:
    """Label and vector of training rows in equal parts, one for each core, or
    several when there are more than ``ROWS_PER_TASK`` rows for each.

    For every tree node a task sends statistics whose size doesn't depend on its
    rows, and each pass lasts as long as its slowest task.  So a part more than
    needed costs as much as all nodes.  ``at_once`` forests share the cores."""
    cores = max(1, rows.sparkSession.sparkContext.defaultParallelism // at_once)
    return rows.select("label", "vec").repartition(cores * max(1, math.ceil(n_rows / (cores * ROWS_PER_TASK))))


def with_vector(df: DataFrame, scaled: str = "scaled") -> DataFrame:
    return df.withColumn("vec", array_to_vector(F.col(scaled)))


def only_varying(rows: DataFrame, scaler: Scaler) -> DataFrame:
    """``rows`` whose ``vec`` keeps only the features that vary.

    Rows to fit on are dealt out before, since their order decides what a tree draws."""
    places = [scaler.features.index(f) for f in scaler.varying().features]
    return VectorSlicer(inputCol="every", outputCol="vec", indices=places).transform(rows.withColumnRenamed("vec", "every")).drop("every")


def fit_measures(scored: DataFrame, by: Sequence[str] = ("split",), label: str = "label", pred: str = "pred") -> DataFrame:
    """Rows, R² and mean absolute error of each group, in one aggregation.

    R² is 1 - SSE/SST; an SST of 0 gives 1 for an exact fit, else 0, and fewer
    than two rows give null."""
    err = F.col(label) - F.col(pred)
    g = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("sst"),
        F.avg(F.abs(err)).alias("mae"),
    )
    r2 = (
        F.when(F.col("n") < 2, F.lit(None).cast("double"))
        .when(F.col("sst") == 0, F.when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("sse") / F.col("sst"))
    )
    return g.select(*by, "n", r2.alias("r2"), "mae")


def quality(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Rows and R² of each split side."""
    return fit_measures(scored, label=label, pred=pred).drop("mae")


def mean_abs_error(scored: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    test = scored.where(F.col("split") == "test")
    return test.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col(label) - F.col(pred))).alias("mae"))


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass
class ModelBundle:
    """Forest, scaling moments and ordered feature list of one run."""

    run_id: str
    forest: RandomForestRegressionModel
    scaler: Scaler

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def save(self, spark: SparkSession, model_root: str) -> str:
        path = bundle_path(model_root, self.run_id)
        self.forest.write().save(f"{path}/forest")
        self.scaler.frame(spark).coalesce(1).write.parquet(f"{path}/scaler")
        return path

    @property
    def used(self) -> Scaler:
        """The features that the forest knows: those that vary, or all in a
        forest that was fitted on all."""
        return self.scaler if self.forest.numFeatures == len(self.features) else self.scaler.varying()

    def score(self, rows: DataFrame, out: str = "impact_pred") -> DataFrame:
        """Project rows on the bundle's own feature list (absent = 0), scale
        with the saved moments and predict."""
        scored = self.forest.transform(rows.withColumn("vec", array_to_vector(self.used.apply(feature_vector(self.used.features)))))
        return scored.withColumnRenamed("pred", out).drop("vec")

    def importances(self, spark: SparkSession) -> DataFrame:
        imp = dict(zip(self.used.features, self.forest.featureImportances.toArray().tolist(), strict=True))
        return spark.createDataFrame([(f, imp.get(f, 0.0)) for f in self.features], "feature string, importance double")


def bundle_path(model_root: str, run_id: str) -> str:
    return f"{model_root.rstrip('/')}/run_id={run_id}"


def stored(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def load_bundle(spark: SparkSession, model_root: str, run_id: str) -> ModelBundle:
    """Load the bundle of ``run_id``; an unknown run id raises ValueError."""
    path = bundle_path(model_root, run_id)
    if not run_id or not stored(spark, f"{path}/forest") or not stored(spark, f"{path}/scaler"):
        raise ValueError(f"no model bundle for run id {run_id!r} under {model_root}")
    forest_model = RandomForestRegressionModel.load(f"{path}/forest")
    rows = sorted(spark.read.parquet(f"{path}/scaler").collect(), key=lambda r: r.position)
    scaler = Scaler([r.feature for r in rows], [r.mean for r in rows], [r.sd for r in rows])
    return ModelBundle(run_id, forest_model, scaler)
