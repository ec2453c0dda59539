"""Run history: normalization, quality gates and drift verdicts.

Training runs are exported from run tracking with repeated rows, NaN
scores and inconsistently spelled experiment names.  ``run_history``
collapses repeats by ``run_id`` and turns NaN into null once, so every
gate sees a missing score as null and takes the failing outcome (in Spark,
``NaN >= 0.7`` is true, which would promote a broken model).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import run_folder
from ..sources import landing
from .running import running_totals

MIN_R2 = 0.7
WARNING_R2 = 0.75
EXCELLENT_R2 = 0.8
RELATIVE_DROP = 0.1

RUN_LOG_COLUMNS = [
    "run_id", "experiment", "run_name", "start_time", "end_time", "lifecycle",
    "train_r2", "test_r2", "mae", "status", "copies",
]
#: What the stored run history holds of exported and of newly trained runs.
HISTORY_COLUMNS = [
    "run_id", "experiment", "run_name", "start_time", "end_time", "lifecycle", "params",
    "train_r2", "test_r2", "mae", "status", "features", "model_path",
]
SCORES = ("train_r2", "test_r2", "mae")


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def run_history(train_runs: DataFrame) -> DataFrame:
    """One row per run id with every exported column, NaN scores as null and
    ``copies`` = rows the run had.  Repeated rows are identical, so any copy
    supplies the values."""
    others = [c for c in train_runs.columns if c != "run_id"]
    agg = [F.any_value(c).alias(c) for c in others]
    out = train_runs.groupBy("run_id").agg(*agg, F.count(F.lit(1)).alias("copies"))
    for c in SCORES:
        out = out.withColumn(c, nan_to_null(F.col(c)))
    return out


def run_log(train_runs: DataFrame) -> DataFrame:
    return run_history(train_runs).select(*RUN_LOG_COLUMNS)


def append_new_runs(spark, records: DataFrame, path: str) -> DataFrame:
    """Append to the stored run history at ``path`` the records whose
    run_id it does not hold yet (a left anti join on run_id), so a run id is
    never stored twice; returns the stored history."""
    records = records.select(*HISTORY_COLUMNS)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    new = records.join(spark.read.parquet(path).select("run_id"), "run_id", "left_anti") if exists else records
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def newest_first(partition: str = "experiment") -> Window:
    return Window.partitionBy(partition).orderBy(F.col("start_time").desc(), F.col("run_id").desc())


def latest_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest runs per experiment (null experiments form one group)."""
    return (
        runs.withColumn("rank", F.row_number().over(newest_first()))
        .where(F.col("rank") <= k)
        .select("experiment", "rank", "run_id", "start_time", "test_r2")
    )


def is_drift(latest: Column, previous: Column, drop: float = RELATIVE_DROP) -> Column:
    """latest < previous * (1 - drop); false when either side is null."""
    return F.coalesce(latest < previous * F.lit(1.0 - drop), F.lit(False))


def relative_drift(runs: DataFrame, drop: float = RELATIVE_DROP) -> DataFrame:
    """Newest run of each experiment against the one before it."""
    top2 = runs.withColumn("rank", F.row_number().over(newest_first())).where(F.col("rank") <= 2)
    return (
        top2.groupBy("experiment")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("run_id"))).alias("latest_run_id"),
            F.max(F.when(F.col("rank") == 1, F.col("test_r2"))).alias("latest_r2"),
            F.max(F.when(F.col("rank") == 2, F.col("test_r2"))).alias("previous_r2"),
        )
        .withColumn("drift", is_drift(F.col("latest_r2"), F.col("previous_r2"), drop))
    )


def drift_history(runs: DataFrame, drop: float = RELATIVE_DROP) -> DataFrame:
    """Every run against the run just before it in its experiment, ordered
    by (start_time, run_id).

    A plain ``lag`` over ``partitionBy(experiment)`` would put a whole
    experiment in one task.  Runs are instead dealt out by ranges of that
    order, so a long experiment spans many ranges of bounded size: ``lag``
    runs inside each range, and the first run of a range takes the last run of
    the closest earlier range, found in a table of one row per (experiment,
    range).  The ranges are written once, as they were drawn."""
    path = run_folder(runs.sparkSession, "drift-ranges")
    ordered = runs.select("run_id", "experiment", "start_time", "test_r2").repartitionByRange("experiment", "start_time", "run_id")
    ordered.withColumn("_b", F.spark_partition_id()).write.parquet(path)
    base = runs.sparkSession.read.parquet(path)
    w = Window.partitionBy("experiment", "_b").orderBy(F.col("start_time").asc(), F.col("run_id").asc())
    local = base.select(
        "*",
        F.lag("run_id").over(w).alias("_prev_id"),
        F.lag("test_r2").over(w).alias("_prev_r2"),
        (F.row_number().over(w) == 1).alias("_first"),
    )
    order = F.struct("start_time", "run_id")
    last = base.groupBy("experiment", "_b").agg(F.max_by(F.struct("run_id", "test_r2"), order).alias("_last"))
    wb = Window.partitionBy("experiment").orderBy("_b")
    carry = last.select(
        F.col("experiment").alias("_e"),
        F.col("_b").alias("_bb"),
        F.lag("_last").over(wb).alias("_before"),
    )
    joined = local.join(carry, local["experiment"].eqNullSafe(carry["_e"]) & (local["_b"] == carry["_bb"]), "left")
    prev_id = F.when(F.col("_first"), F.col("_before")["run_id"]).otherwise(F.col("_prev_id"))
    prev_r2 = F.when(F.col("_first"), F.col("_before")["test_r2"]).otherwise(F.col("_prev_r2"))
    return joined.select(
        "run_id",
        "experiment",
        "start_time",
        "test_r2",
        prev_id.alias("previous_run_id"),
        prev_r2.alias("previous_r2"),
    ).withColumn("drift", is_drift(F.col("test_r2"), F.col("previous_r2"), drop))


def promotion_status(r2: Column, threshold: Column | float = MIN_R2) -> Column:
    """``production_ready`` when r2 >= threshold, else ``needs_tuning``; a
    null or NaN on either side fails."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    ok = F.coalesce((r2 >= t) & ~F.isnan(r2) & ~F.isnan(t), F.lit(False))
    return F.when(ok, F.lit("production_ready")).otherwise(F.lit("needs_tuning"))


def absolute_level(r2: Column, alert_below: float = MIN_R2, warn_below: float = WARNING_R2) -> tuple[Column, Column]:
    """(level, action): alert/send_alert below ``alert_below`` or missing,
    warning/end_pipeline below ``warn_below``, else ok/end_pipeline."""
    missing = r2.isNull() | F.isnan(r2)
    level = F.when(missing | (r2 < alert_below), F.lit("alert")).when(r2 < warn_below, F.lit("warning")).otherwise(F.lit("ok"))
    action = F.when(level == "alert", F.lit("send_alert")).otherwise(F.lit("end_pipeline"))
    return level, action


def quality_tier(r2: Column, fail_below: float = MIN_R2, excellent_from: float = EXCELLENT_R2) -> Column:
    missing = r2.isNull() | F.isnan(r2)
    return (
        F.when(missing | (r2 < fail_below), F.lit("QUALITY_FAIL"))
        .when(r2 < excellent_from, F.lit("QUALITY_WARNING"))
        .otherwise(F.lit("QUALITY_EXCELLENT"))
    )


def run_success(lifecycle: Column, r2: Column, threshold: float = MIN_R2) -> Column:
    return F.coalesce((lifecycle == "FINISHED") & (r2 >= threshold) & ~F.isnan(r2), F.lit(False))


def promotion_table(runs: DataFrame, threshold: float = MIN_R2) -> DataFrame:
    return runs.select("run_id", "test_r2", promotion_status(F.col("test_r2"), threshold).alias("status"))


def absolute_drift_table(runs: DataFrame, alert_below: float = MIN_R2, warn_below: float = WARNING_R2) -> DataFrame:
    level, action = absolute_level(F.col("test_r2"), alert_below, warn_below)
    return runs.select("run_id", "test_r2", level.alias("level"), action.alias("action"))


def quality_tier_table(runs: DataFrame, fail_below: float = MIN_R2, excellent_from: float = EXCELLENT_R2) -> DataFrame:
    return runs.select("run_id", "test_r2", quality_tier(F.col("test_r2"), fail_below, excellent_from).alias("tier"))


def run_success_table(runs: DataFrame, threshold: float = MIN_R2) -> DataFrame:
    return runs.select("run_id", "lifecycle", "test_r2", run_success(F.col("lifecycle"), F.col("test_r2"), threshold).alias("success"))


def quality_gate_report(runs: DataFrame) -> DataFrame:
    """All four gates side by side; every gate is a column expression, so
    this is one projection over the run history (no joins)."""
    level, action = absolute_level(F.col("test_r2"))
    status = promotion_status(F.col("test_r2"))
    return runs.select(
        "run_id",
        "experiment",
        "test_r2",
        status.alias("status"),
        level.alias("level"),
        action.alias("action"),
        quality_tier(F.col("test_r2")).alias("tier"),
        run_success(F.col("lifecycle"), F.col("test_r2")).alias("success"),
        F.col("status").alias("stored_status"),
        F.coalesce(F.col("status") != status, F.lit(True)).alias("status_mismatch"),
    )


def settings_array(job_configs: DataFrame, columns: list[str]) -> Column:
    """The job-settings rows as one literal array of structs.

    Settings are a small fixed table, and the array lets every row be expanded per setting without a
    join."""
    schema = job_configs.select(*columns).schema
    rows = job_configs.select(*columns).orderBy(columns[0]).collect()
    structs = [
        F.struct(*[F.lit(r[c]).cast(schema[c].dataType).alias(c) for c in columns]) for r in rows
    ]
    element = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in schema.fields)
    return F.array(*structs) if structs else F.array().cast(f"array<struct<{element}>>")


def config_threshold_gates(runs: DataFrame, job_configs: DataFrame) -> DataFrame:
    """Promotion status of every run under each job setting's threshold:
    by definition one row per (setting, run), produced by expanding each
    run over the literal settings array (one scan of the run history, no
    join, no shuffle)."""
    configs = settings_array(job_configs, ["config_id", "min_r2_threshold"])
    return runs.select("run_id", "test_r2", F.inline(configs)).select(
        "config_id",
        "run_id",
        "min_r2_threshold",
        "test_r2",
        promotion_status(F.col("test_r2"), F.col("min_r2_threshold")).alias("status"),
    )


def drift_alerts(runs: DataFrame) -> DataFrame:
    level, _ = absolute_level(F.col("test_r2"))
    return runs.where((F.col("lifecycle") == "FINISHED") & (level == "alert")).select(
        "run_id",
        "experiment",
        "start_time",
        "test_r2",
        F.when(F.col("test_r2").isNull(), F.lit("no_score")).otherwise(F.lit("below_threshold")).alias("reason"),
    )


def status_tag_audit(runs: DataFrame) -> DataFrame:
    finished = runs.where(F.col("lifecycle") == "FINISHED")
    report = quality_gate_report(finished)
    return report.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status_mismatch")).alias("mismatches"),
        F.count_if(F.col("test_r2").isNull()).alias("nan_scores"),
    )


def model_drift_monitor(runs: DataFrame, drop: float = RELATIVE_DROP) -> DataFrame:
    rel = relative_drift(runs, drop)
    level, action = absolute_level(F.col("latest_r2"))
    return rel.select(
        "experiment",
        "latest_run_id",
        "latest_r2",
        "previous_r2",
        "drift",
        level.alias("level"),
        action.alias("action"),
        (F.col("drift") | (level == "alert")).alias("alert"),
    )


def run_history_dedupe(train_runs: DataFrame) -> DataFrame:
    """Run ids exported more than once; ``identical`` when all copies agree
    in every column (grouping treats NaN as equal to NaN, null to null)."""
    whole = F.struct(*[F.col(c) for c in train_runs.columns])
    return (
        train_runs.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("_v"))
        .where(F.col("copies") > 1)
        .select("run_id", "copies", (F.col("_v") == 1).alias("identical"))
    )


def experiment_leaderboard(runs: DataFrame) -> DataFrame:
    """Best finished run per experiment: highest test R², then earliest
    start, then smallest run id — one ``min_by`` per experiment."""
    ok = runs.where((F.col("lifecycle") == "FINISHED") & F.col("test_r2").isNotNull())
    order = F.struct((-F.col("test_r2")).alias("a"), F.col("start_time").alias("b"), F.col("run_id").alias("c"))
    best = F.min_by(F.struct("run_id", "test_r2", "mae"), order)
    return ok.groupBy("experiment").agg(best.alias("_b"), F.count(F.lit(1)).alias("finished_runs")).select(
        "experiment",
        F.col("_b")["run_id"].alias("best_run_id"),
        F.col("_b")["test_r2"].alias("best_test_r2"),
        F.col("_b")["mae"].alias("best_mae"),
        "finished_runs",
    )


def request_run_validation(requests: DataFrame, runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Verdict per report request on the run it names; columns in ``keep`` are
    carried along.

    Requests without a run id cannot match and are answered without the
    join, so a large share of null ids never piles up in one partition of
    the join's exchange."""
    r = runs.select(F.col("run_id").alias("_rid"), "lifecycle", "model_path")
    named = requests.where(F.col("run_id").isNotNull())
    j = named.join(r, named["run_id"] == r["_rid"], "left")
    verdict = (
        F.when(F.col("_rid").isNull(), F.lit("unknown_run"))
        .when(F.coalesce(F.col("lifecycle") != "FINISHED", F.lit(True)) | F.col("model_path").isNull(), F.lit("not_finished"))
        .otherwise(F.lit("ok"))
    )
    unnamed = requests.where(F.col("run_id").isNull()).select("request_id", "run_id", *keep, F.lit("no_run").alias("verdict"))
    return j.select("request_id", "run_id", *keep, verdict.alias("verdict")).unionByName(unnamed)


def data_freshness(runs: DataFrame, match_docs: DataFrame) -> DataFrame:
    """How many match files each run could know, and how many have arrived or
    been corrected since it started.

    Landings are turned into events that raise or lower two counts: files known,
    and known files whose body differs from the newest.  Runs are put among the
    events by their start, and running totals give both counts for all of them
    in one sweep over time.  Bodies are compared by SHA-256 digests."""
    digest = landing.admissible_landings(match_docs).select("source_file", "landed_at", F.sha2("body", 256).alias("digest"))
    landings = digest.groupBy("source_file", "landed_at").agg(F.first("digest").alias("digest"))
    in_time = Window.partitionBy("source_file").orderBy("landed_at")
    newest = F.last("digest").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    states = landings.withColumn("outdated", (F.col("digest") != newest).cast("bigint"))
    before = F.lag("outdated").over(in_time)
    events = (
        states.select(F.col("landed_at").alias("at"), before.isNull().cast("bigint").alias("known"), (F.col("outdated") - F.coalesce(before, F.lit(0))).alias("changed"))
        .groupBy("at")
        .agg(F.sum("known").alias("known"), F.sum("changed").alias("changed"))
        .select(F.lit(None).cast("string").alias("run_id"), "at", "known", "changed")
    )
    none = F.lit(0).cast("bigint")
    asked = runs.select("run_id", F.col("start_time").alias("at"), none.alias("known"), none.alias("changed"))
    files = digest.select(F.count_distinct("source_file")).first()[0]
    swept = running_totals(events.union(asked), [], "at", ["known", "changed"])
    return swept.where(F.col("run_id").isNotNull()).select(
        "run_id",
        F.col("at").alias("start_time"),
        F.col("known_so_far").alias("files_known"),
        (F.lit(files) - F.col("known_so_far")).alias("files_new"),
        F.col("changed_so_far").alias("files_changed"),
    )
