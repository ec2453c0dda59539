"""The whole jobs: ingest, training, scoring, reports, monitoring and the
daily run.  Each job writes its outputs as tables and reads them back, so
later stages start from stored data instead of re-running lineage, and a
lost executor costs at most the stage in flight.  Jobs write into folders
that must not exist yet (a fresh folder per run); they never replace data
they did not write in the same run."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import boxscore, model, rankings, reports, runs
from ..sources import exports, landing

EXPERIMENT = "sport_impact_v1"
RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, start_time timestamp, "
    "params struct<n_estimators:bigint,max_depth:bigint,random_state:bigint>, n_train bigint, n_test bigint, "
    "train_r2 double, test_r2 double, mae double, status string, features array<string>"
)


@dataclass
class IngestResult:
    folder: str
    files: DataFrame
    rows: DataFrame
    rejects: DataFrame


def ingest(
    spark: SparkSession,
    match_docs: DataFrame,
    out: str,
    selector: str | None = None,
    team_keys: Sequence[str] | None = boxscore.DEFAULT_TEAM_KEYS,
    require_files: bool = True,
    merged: str | None = None,
) -> IngestResult:
    """Landed files -> box-score table, rejects and merged table.

    Fails when no admissible file exists.  The parsed current version of
    every file is written once; box rows and rejects are both read from
    it, so each body is parsed once per run.  ``merged`` names the place of
    the merged table; it may hold earlier versions."""
    if require_files:
        landing.ensure_nonempty(landing.admissible_landings(match_docs))
    docs = landing.select_match_files(match_docs, selector)
    files = boxscore.resolve_files(docs, team_keys)
    files.write.parquet(f"{out}/files")
    files = spark.read.parquet(f"{out}/files")
    boxscore.box_rows(files).write.parquet(f"{out}/box_rows")
    boxscore.rejects(files).write.parquet(f"{out}/rejects")
    rows = spark.read.parquet(f"{out}/box_rows")
    exports.write_merged_table(rows, merged or f"{out}/merged")
    return IngestResult(out, files, rows, spark.read.parquet(f"{out}/rejects"))


@dataclass
class TrainResult:
    run: DataFrame
    bundle: model.ModelBundle
    run_id: str
    test_r2: float | None
    importances: DataFrame


def train(
    spark: SparkSession,
    rows: DataFrame,
    work: str,
    model_root: str,
    history: str,
    experiment: str = EXPERIMENT,
    run_name: str | None = None,
    features: Sequence[str] | None = None,
    threshold: float = runs.MIN_R2,
    n_trees: int = model.N_TREES,
    max_depth: int = model.MAX_DEPTH,
    seed: int = model.FOREST_SEED,
) -> TrainResult:
    """Fit the impact forest, measure it, gate it, save the bundle under a
    new run id and append the run to the run history."""
    start = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    run_id = model.new_run_id()
    run_name = run_name or f"pipeline_run_{start:%Y%m%d_%H%M%S}"
    features = list(features) if features is not None else model.feature_columns(rows)
    usable = boxscore.player_filter(rows)
    model.training_rows(usable, features).write.parquet(f"{work}/training_rows")
    tr = spark.read.parquet(f"{work}/training_rows")
    n_train, n_test = model.ensure_both_sides(tr)
    scaler = model.fit_scaler(tr.where(F.col("split") == "train"), features)
    data = model.with_vector(tr.withColumn("scaled", scaler.apply(F.col("raw"))))
    dealt = model.dealt_evenly(data.where(F.col("split") == "train"), n_train)
    fitted = model.forest(n_trees, max_depth, seed).fit(model.only_varying(dealt, scaler))
    measured = {r.split: r for r in model.fit_measures(fitted.transform(model.only_varying(data, scaler))).collect()}
    bundle = model.ModelBundle(run_id, fitted, scaler)
    bundle.save(spark, model_root)
    imp = bundle.importances(spark)
    imp.write.parquet(f"{model.bundle_path(model_root, run_id)}/importances")
    test_r2, mae = measured["test"].r2, measured["test"].mae
    run = spark.createDataFrame(
        [(run_id, experiment, run_name, start, (n_trees, max_depth, seed), n_train, n_test, measured["train"].r2, test_r2, mae, status_of(test_r2, threshold), features)],
        RUN_SCHEMA,
    )
    log_runs(spark, run.withColumn("model_path", F.lit(model.bundle_path(model_root, run_id))), history)
    return TrainResult(run, bundle, run_id, test_r2, imp)


def status_of(test_r2: float | None, threshold: float = runs.MIN_R2) -> str:
    return "production_ready" if test_r2 is not None and test_r2 == test_r2 and test_r2 >= threshold else "needs_tuning"


def log_runs(spark: SparkSession, finished: DataFrame, history: str) -> DataFrame:
    """Append finished runs to the run history and return it."""
    return runs.append_new_runs(spark, finished.withColumns({"end_time": F.current_timestamp(), "lifecycle": F.lit("FINISHED")}), history)


def score_matches(spark: SparkSession, rows: DataFrame, bundle: model.ModelBundle, out: str) -> DataFrame:
    """Score every match's de-duplicated players in one pass and store the
    predictions."""
    scored = bundle.score(rankings.dedupe_players(rows))
    cols = ["match_id", "source_file", "team_key", "row_ord", "name", "player_impact", "impact_pred"]
    scored.select(*cols).write.parquet(out)
    return spark.read.parquet(out)


def insights(rows: DataFrame, bundle: model.ModelBundle | None = None, work: str | None = None) -> DataFrame:
    """Match insights of team 1 for every match id; predictions from the
    bundle, or the deterministic stand-in when none is given.

    Top-3 and key statistics both start from the scored, de-duplicated
    players; with ``work`` those rows are written once and both branches
    read the stored table instead of re-deriving them from the documents."""
    deduped = rankings.dedupe_players(rows).where(F.col("team_key") == "1")
    if bundle is None:
        scored = deduped.withColumn("impact_pred", reports.stand_in_prediction(F.col("player_impact"), F.col("row_ord")))
    else:
        scored = bundle.score(deduped)
    if work is not None:
        keep = ["match_id", "team_key", "name", "source_file", "row_ord", "stats", "off_efficiency", "player_impact", "impact_pred"]
        scored.select(*keep).write.parquet(f"{work}/scored_players")
        scored = rows.sparkSession.read.parquet(f"{work}/scored_players")
    return reports.match_insights(reports.top3_predicted(scored), rankings.match_key_stats(scored))


def report_prompts(requests: DataFrame, match_insights: DataFrame) -> DataFrame:
    resolved = reports.resolve_requests(requests, match_insights)
    return reports.prompts(reports.report_inputs(resolved, keep=("found",)), keep=("found",))


def report_batch(
    spark: SparkSession,
    match_insights: DataFrame,
    requests: DataFrame,
    train_runs: DataFrame,
    out: str,
    complete: reports.Completion = reports.echo_completion,
) -> DataFrame:
    """For every report request: build the prompt from its match's insights,
    generate the report once and store it under the request's run name.

    What is known of a request travels with it, up to the stored report."""
    known = ("run_id", "run_verdict", "found")
    judged = runs.request_run_validation(requests, runs.run_history(train_runs), keep=("match_ref",)).withColumnRenamed("verdict", "run_verdict")
    resolved = reports.resolve_requests(judged, match_insights, keep=known[:2])
    prompts = reports.prompts(reports.report_inputs(resolved, keep=known), keep=known)
    reports.generate_reports(prompts, complete, keep=known).write.parquet(f"{out}/generated")
    generated = spark.read.parquet(f"{out}/generated").withColumn("run_name", F.concat(F.lit("run_"), F.coalesce(F.col("run_id"), F.lit("none"))))
    reports.store_reports(generated, f"{out}/reports")
    return generated.select("request_id", "match_ref", "run_id", "run_verdict", "found", "run_name", "prompt", "report", "error")


def monitor(spark: SparkSession, train_runs: DataFrame, out: str) -> DataFrame:
    """Per-experiment drift and quality verdict, stored with its alert rows."""
    result = runs.model_drift_monitor(runs.run_history(train_runs))
    result.write.parquet(f"{out}/monitor")
    stored = spark.read.parquet(f"{out}/monitor")
    stored.where(F.col("alert")).write.parquet(f"{out}/alerts")
    return stored


def daily_run(
    spark: SparkSession,
    match_docs: DataFrame,
    job_configs: DataFrame,
    config_id: int,
    work: str,
    model_root: str,
    history: str,
    complete: reports.Completion = reports.echo_completion,
) -> DataFrame:
    """Ingest the files selected by one job setting, train, generate and store
    a report for every match id with insights, then gate the run on
    the setting's own threshold.  Reports are written before the gate."""
    cfg = job_configs.where(F.col("config_id") == config_id).collect()
    if not cfg:
        raise ValueError(f"no job setting with config_id {config_id}")
    cfg = cfg[0]
    result = ingest(spark, match_docs, f"{work}/ingest", selector=cfg.selected_match)
    counts = result.files.agg(F.count_if(F.col("reason").isNull()).alias("a"), F.count_if(F.col("reason").isNotNull()).alias("r")).collect()[0]
    trained = train(spark, result.rows, f"{work}/train", model_root, history)
    ins = insights(result.rows, trained.bundle, f"{work}/insights")
    per_match = reports.prompts(
        ins.select(
            F.lit(0).cast("bigint").alias("request_id"),
            F.col("match_id").alias("match_ref"),
            F.to_json("top3").alias("ml_insights"),
            "key_stats",
        )
    )
    written = reports.generate_reports(per_match, complete)
    written.select(F.col("match_ref").alias("match_id"), "prompt", "report", "error").write.parquet(f"{work}/reports")
    n_reports = spark.read.parquet(f"{work}/reports").count()
    threshold = cfg.min_r2_threshold
    test_r2 = trained.test_r2
    ok = threshold is not None and threshold == threshold and test_r2 is not None and test_r2 == test_r2 and test_r2 >= threshold
    row = (config_id, int(counts.a), int(counts.r), trained.run_id, test_r2, "production_ready" if ok else "needs_tuning", n_reports, bool(ok))
    return spark.createDataFrame(
        [row],
        "config_id bigint, files_accepted bigint, files_rejected bigint, run_id string, test_r2 double, status string, reports bigint, success boolean",
    )


def newest_model_run(spark: SparkSession, history: str, model_root: str) -> str | None:
    """Run id of the newest training run in the run history whose model is in
    the store; None if there is none.  Trials, reviews and models of single
    seasons are logged as experiments of their own and don't count."""
    if not model.stored(spark, history):
        return None
    ours = spark.read.parquet(history).where((F.col("experiment") == EXPERIMENT) & F.col("model_path").startswith(model_root))
    return ours.agg(F.max_by("run_id", "start_time")).first()[0]
