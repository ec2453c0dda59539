"""Named queries over a data folder holding the landing tables.

Every function takes ``(spark, data_dir)``, reads ``match_docs``,
``train_runs``, ``report_requests``, ``job_configs`` and ``fixtures`` from that
folder and returns a DataFrame.  Jobs that must store results write under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit, boxscore, calendar, model, play_by_play, rankings, ratings, reports, runs, seasons
from ..sources import exports, landing, tables
from . import jobs, model_jobs, workspace

DEFAULT_MATCH_REF = "2024"
DEFAULT_CONFIG_ID = 1


def _docs(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "match_docs")


def _runs(spark: SparkSession, d: str) -> DataFrame:
    return runs.run_history(tables.read_table(spark, d, "train_runs"))


def _files(spark: SparkSession, d: str, team_keys=boxscore.DEFAULT_TEAM_KEYS) -> DataFrame:
    return boxscore.resolve_files(_docs(spark, d), team_keys)


def _rows(spark: SparkSession, d: str, with_club: bool = False) -> DataFrame:
    return boxscore.box_rows(_files(spark, d), with_club=with_club)


# ---- landing files ---------------------------------------------------------

def scan_match_json(spark: SparkSession, d: str) -> DataFrame:
    """Admissible match files with the body and time of their newest landing; fails when there is none."""
    return landing.scan_match_json(_docs(spark, d))


def select_match_files(spark: SparkSession, d: str, selector: str | None = None) -> DataFrame:
    """Admissible files whose name contains the selector (all files when it is null or empty)."""
    files = landing.scan_match_json(_docs(spark, d), require_nonempty=False)
    return landing.select_match_files(files, selector).select("source_file")


def reject_bad_files(spark: SparkSession, d: str) -> DataFrame:
    """Files that cannot be used, each with the first rule it breaks."""
    return boxscore.rejects(_files(spark, d))


def match_id_from_name(spark: SparkSession, d: str) -> DataFrame:
    """Match id (last name token) and match number (the token before it) of every admissible file."""
    names = landing.admissible_landings(_docs(spark, d)).select("source_file").distinct()
    return boxscore.match_ids(names)


def current_file_versions(spark: SparkSession, d: str) -> DataFrame:
    """Newest landing of every delivered name over all folders, with version and repeat counts."""
    return landing.current_file_versions(_docs(spark, d))


def duplicate_delivery_audit(spark: SparkSession, d: str) -> DataFrame:
    """Names delivered more than once, separating identical repeats from corrected bodies."""
    return landing.duplicate_delivery_audit(_docs(spark, d))


# ---- box-score rows --------------------------------------------------------

def team_totals(spark: SparkSession, d: str) -> DataFrame:
    """Team 1's numeric feed totals, one row per accepted file."""
    return boxscore.team_totals(_files(spark, d))


def player_rows(spark: SparkSession, d: str) -> DataFrame:
    """Team 1's players in document order with their numeric statistics."""
    return boxscore.player_rows(_files(spark, d))


def box_score_union(spark: SparkSession, d: str) -> DataFrame:
    """Team row followed by its player rows for every accepted file."""
    return boxscore.box_rows(_files(spark, d), with_derived=False)


def possessions(spark: SparkSession, d: str) -> DataFrame:
    """Estimated possessions of every box-score row."""
    return _rows(spark, d).select("source_file", "team_key", "row_ord", "possessions")


def off_efficiency(spark: SparkSession, d: str) -> DataFrame:
    """Points per possession of every box-score row."""
    return _rows(spark, d).select("source_file", "team_key", "row_ord", "off_efficiency")


def player_impact(spark: SparkSession, d: str) -> DataFrame:
    """Impact score of every box-score row (null for team rows)."""
    return _rows(spark, d).select("source_file", "team_key", "row_ord", "player_impact")


def player_filter(spark: SparkSession, d: str) -> DataFrame:
    """Rows usable for the model: an impact and a name without 'tot_s'."""
    return boxscore.player_filter(_rows(spark, d)).select("source_file", "team_key", "row_ord", "match_id", "name", "player_impact")


def match_filter(spark: SparkSession, d: str, match_ref: str = DEFAULT_MATCH_REF) -> DataFrame:
    """Box-score rows of one match id, compared as text."""
    rows = boxscore.box_rows(_files(spark, d), with_derived=False)
    return boxscore.match_filter(rows, match_ref).select("source_file", "team_key", "row_ord", "match_id", "name")


def stat_key_catalog(spark: SparkSession, d: str) -> DataFrame:
    """Statistic keys of accepted documents with how often they are numeric, text or null, and case clashes."""
    files = boxscore.resolve_files(_docs(spark, d), keep_body=True)
    return boxscore.stat_key_catalog(boxscore.accepted(files))


def all_team_rows(spark: SparkSession, d: str) -> DataFrame:
    """Box-score rows with metrics for every team of each accepted file."""
    rows = boxscore.box_rows(_files(spark, d, team_keys=None))
    return rows.select("source_file", "match_id", "team_key", "row_kind", "row_ord", "team", "name", "possessions", "off_efficiency", "player_impact")


def team_pair_results(spark: SparkSession, d: str) -> DataFrame:
    """Both teams of each accepted file side by side with the efficiency margin."""
    return rankings.team_pair_results(boxscore.box_rows(_files(spark, d, team_keys=None)))


def match_ingest_batch(spark: SparkSession, d: str) -> DataFrame:
    """Whole ingest job: box-score table, rejects and merged table of the landing folder."""
    return jobs.ingest(spark, _docs(spark, d), workspace.run_folder(spark, "ingest")).rows


def ingest_by_config(spark: SparkSession, d: str) -> DataFrame:
    """Box rows per job setting: the ingest is run once and each row is
    expanded over the settings whose file-name selector it passes
    (acceptance is a per-file decision, so selecting before or after parsing
    gives the same rows).  Settings are a small, size-checked literal
    array, so no join is needed."""
    configs = runs.settings_array(tables.read_table(spark, d, "job_configs"), ["config_id", "selected_match"])
    rows = _rows(spark, d).drop("stats")
    matching = F.filter(configs, lambda c: landing.selector_matches(F.col("source_file"), c["selected_match"]))
    joined = rows.select("*", F.inline(matching))
    return joined.select("config_id", "source_file", "match_id", "team_key", "row_kind", "row_ord", "name", "possessions", "off_efficiency", "player_impact")


def dataset_summary(spark: SparkSession, d: str) -> DataFrame:
    """One-row summary of an ingest: files, rows, usable players and match ids."""
    folder = f"{workspace.run_folder(spark, 'summary')}/files"
    _files(spark, d).write.parquet(folder)
    files = spark.read.parquet(folder)
    return rankings.dataset_summary(files, boxscore.box_rows(files))


def match_id_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Accepted files that share one derived match id."""
    return rankings.match_id_collisions(boxscore.match_ids(boxscore.accepted(_files(spark, d))))


def match_id_file_counts(spark: SparkSession, d: str) -> DataFrame:
    """Number of accepted files behind each match id, with one example."""
    return rankings.match_id_file_counts(boxscore.match_ids(boxscore.accepted(_files(spark, d))))


def rejects_summary(spark: SparkSession, d: str) -> DataFrame:
    """Rejected files counted by reason, with one example each."""
    return rankings.rejects_summary(boxscore.rejects(_files(spark, d)))


def top5_impact(spark: SparkSession, d: str) -> DataFrame:
    """The five highest-impact usable players of each file."""
    return rankings.top5_impact(_rows(spark, d))


def dedupe_players(spark: SparkSession, d: str) -> DataFrame:
    """First row of each player name within a match id, before scoring."""
    return rankings.dedupe_players(_rows(spark, d)).select("match_id", "team_key", "name", "source_file", "row_ord", "player_impact")


def match_key_stats(spark: SparkSession, d: str) -> DataFrame:
    """Mean turnovers and mean per-player efficiency of each match id's de-duplicated players."""
    return rankings.match_key_stats(rankings.dedupe_players(_rows(spark, d)))


def player_impact_by_club(spark: SparkSession, d: str) -> DataFrame:
    """Impact totals and averages of every player name within each club."""
    return rankings.player_impact_by_club(_rows(spark, d, with_club=True))


def club_top_players(spark: SparkSession, d: str) -> DataFrame:
    """The ten players with the largest total impact in each club."""
    return rankings.club_top_players(rankings.player_impact_by_club(_rows(spark, d, with_club=True)))


def team_efficiency_by_club(spark: SparkSession, d: str) -> DataFrame:
    """Average possessions and efficiency of each club's team rows."""
    return rankings.team_efficiency_by_club(_rows(spark, d))


def approx_distinct_players(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct player names per club."""
    return rankings.approx_distinct_players(_rows(spark, d, with_club=True))


def approx_impact_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 90th percentile of impact per club."""
    return rankings.approx_impact_quantiles(_rows(spark, d, with_club=True))


# ---- seasons and play-by-play ----------------------------------------------

def _dated_rows(spark: SparkSession, d: str, team_keys=None) -> DataFrame:
    """Box-score rows of every file with a dated match, with its season and date."""
    docs = _docs(spark, d)
    files = calendar.with_dates(boxscore.resolve_files(docs, team_keys), docs, tables.read_table(spark, d, "fixtures"))
    return boxscore.box_rows(files, extra=["season", "played_at"], with_club=True)


def season_player_form(spark: SparkSession, d: str) -> DataFrame:
    """Games, mean impact and its trend for every player in each season and club."""
    return seasons.season_player_form(_dated_rows(spark, d)).select(
        "season", "club", "player", "games", "avg_impact", "first_played", "last_played", "trend"
    )


def training_focus(spark: SparkSession, d: str) -> DataFrame:
    """Where each team fell short of its own season so far, for every match."""
    return seasons.training_focus(_dated_rows(spark, d))


def feature_drift(spark: SparkSession, d: str) -> DataFrame:
    """Distance of each feature's distribution in a season from all earlier seasons."""
    return seasons.feature_drift(_dated_rows(spark, d, boxscore.DEFAULT_TEAM_KEYS))


def team_ratings(spark: SparkSession, d: str) -> DataFrame:
    """Every club's rating in each season, from its margins and its opponents' strength."""
    docs = _docs(spark, d)
    files = calendar.with_dates(_files(spark, d, team_keys=None), docs, tables.read_table(spark, d, "fixtures"))
    return ratings.team_ratings(ratings.match_margins(files))


def box_score_audit(spark: SparkSession, d: str) -> DataFrame:
    """Feed totals of every team against its players and its score.

    Files that contradict themselves are stored in a quarantine table."""
    folder = workspace.run_folder(spark, "audit")
    audit.box_score_audit(_files(spark, d, team_keys=None)).write.parquet(f"{folder}/audit")
    checked = spark.read.parquet(f"{folder}/audit")
    audit.quarantine(checked).write.parquet(f"{folder}/quarantine")
    return checked


def game_flow(spark: SparkSession, d: str) -> DataFrame:
    """Lead changes, largest leads and scoring runs of every match with play-by-play data.

    The table of counting actions is stored beside it."""
    folder = workspace.run_folder(spark, "game_flow")
    play_by_play.accepted_actions(_docs(spark, d)).write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    play_by_play.action_table(lists).write.parquet(f"{folder}/actions")
    return play_by_play.game_flow(lists)


# ---- exports ---------------------------------------------------------------

def _exported(spark: SparkSession, d: str) -> tuple[str, DataFrame]:
    out = workspace.run_folder(spark, "export")
    rows = jobs.ingest(spark, _docs(spark, d), f"{out}/ingest").rows
    exports.write_match_csv(spark, rows, f"{out}/csv")
    return out, rows


def sink_match_csv(spark: SparkSession, d: str) -> DataFrame:
    """Exports the box-score table as one CSV output per match id and reads the data lines back."""
    out, _ = _exported(spark, d)
    return exports.csv_data_lines(spark, f"{out}/csv")


def scan_processed_csv(spark: SparkSession, d: str) -> DataFrame:
    """Reads the CSV export back into typed rows, each file by its own header."""
    out, _ = _exported(spark, d)
    return exports.read_match_csv(spark, f"{out}/csv")


def sink_merged_table(spark: SparkSession, d: str) -> DataFrame:
    """Stores the all-matches table and reads it back."""
    path = workspace.store_folder(spark, "merged", d)
    jobs.ingest(spark, _docs(spark, d), workspace.run_folder(spark, "ingest"), merged=path)
    return exports.read_merged_table(spark, path).select("source_file", "match_id", "team_key", "row_ord", "name", "possessions", "off_efficiency", "player_impact")


def merge_matches(spark: SparkSession, d: str) -> DataFrame:
    """One wide table of all matches, a column for every statistic key of any."""
    rows = jobs.ingest(spark, _docs(spark, d), workspace.run_folder(spark, "merge")).rows
    return exports.merge_tables(rows)


# ---- model -----------------------------------------------------------------

def history_folder(spark: SparkSession, d: str) -> str:
    """The stored run history of a data folder."""
    return workspace.store_folder(spark, "run_history", d)


def train_model(spark: SparkSession, d: str) -> jobs.TrainResult:
    """Train on all matches of the folder, store the model and log the run."""
    rows = jobs.ingest(spark, _docs(spark, d), workspace.run_folder(spark, "ingest")).rows
    return jobs.train(spark, rows, workspace.run_folder(spark, "train"), model_store(spark), history_folder(spark, d))


def model_store(spark: SparkSession) -> str:
    return workspace.store_folder(spark, "models")


def stored_model(spark: SparkSession, d: str, run_id: str | None = None) -> model.ModelBundle:
    """The model of ``run_id``; by default that of the newest training run in
    the folder's run history, trained now if there is none."""
    run_id = run_id or jobs.newest_model_run(spark, history_folder(spark, d), model_store(spark))
    return model.load_bundle(spark, model_store(spark), run_id) if run_id else train_model(spark, d).bundle


def impact_model_training(spark: SparkSession, d: str) -> DataFrame:
    """Trains, measures, gates and logs the impact forest; one row for the new run."""
    return train_model(spark, d).run


def feature_columns(spark: SparkSession, d: str) -> DataFrame:
    """Ordered model features: statistic keys in code point order, then efficiency and possessions."""
    return model.feature_frame(spark, model.feature_columns(_rows(spark, d)))


def _stored_rows(spark: SparkSession, d: str) -> DataFrame:
    """Box-score rows written once to a fresh folder and read back, for
    queries that make several passes over them (feature list, moments,
    output): the documents are parsed once, not once per pass."""
    folder = f"{workspace.run_folder(spark, 'box_rows')}/rows"
    _rows(spark, d).write.parquet(folder)
    return spark.read.parquet(folder)


def _training_rows(spark: SparkSession, d: str) -> tuple[DataFrame, list[str]]:
    """Split side, label and raw feature array of every usable row, with
    the feature list."""
    rows = _stored_rows(spark, d)
    features = model.feature_columns(rows)
    return model.training_rows(boxscore.player_filter(rows), features), features


def feature_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Feature vector (missing as 0) and label of every usable row."""
    rows = _stored_rows(spark, d)
    return model.feature_matrix(boxscore.player_filter(rows), model.feature_columns(rows))


def train_test_split(spark: SparkSession, d: str) -> DataFrame:
    """Train or test side of every usable row; fails when a side is empty."""
    usable = boxscore.player_filter(_rows(spark, d))
    out = usable.select("source_file", "team_key", "row_ord", model.split_side().alias("split"))
    model.ensure_both_sides(out)
    return out


def standard_scale(spark: SparkSession, d: str) -> DataFrame:
    """Per-feature mean and population deviation over training rows only."""
    tr, features = _training_rows(spark, d)
    return model.fit_scaler(tr.where(F.col("split") == "train"), features).frame(spark)


def training_set_build(spark: SparkSession, d: str) -> DataFrame:
    """Split side, label, raw and scaled feature vectors of every usable row."""
    tr, features = _training_rows(spark, d)
    model.ensure_both_sides(tr)
    scaler = model.fit_scaler(tr.where(F.col("split") == "train"), features)
    return tr.withColumn("scaled", scaler.apply(F.col("raw"))).select("source_file", "team_key", "row_ord", "split", "label", "raw", "scaled")


def fit_forest(spark: SparkSession, d: str) -> DataFrame:
    """Fits the forest on the folder's matches and returns its train and test quality."""
    return train_model(spark, d).run.select("n_train", "n_test", "train_r2", "test_r2", "mae")


def predict_impact(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Predicted impact of every de-duplicated player with a stored model."""
    scored = stored_model(spark, d, run_id).score(rankings.dedupe_players(_rows(spark, d)))
    return scored.select("match_id", "source_file", "team_key", "row_ord", "name", "player_impact", "impact_pred")


def match_scoring(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Scores every match with a stored model and stores the predictions."""
    return jobs.score_matches(spark, _rows(spark, d), stored_model(spark, d, run_id), f"{workspace.run_folder(spark, 'scoring')}/predictions")


def feature_importance(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Impurity importance of each feature of a stored model."""
    return stored_model(spark, d, run_id).importances(spark)


def model_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Predictions of a new model before saving and after loading it by its run id."""
    result = train_model(spark, d)
    loaded = model.load_bundle(spark, model_store(spark), result.run_id)
    deduped = rankings.dedupe_players(_rows(spark, d))
    before = result.bundle.score(deduped, "pred_before")
    both = loaded.score(before, "pred_after")
    return both.select("source_file", "team_key", "row_ord", "pred_before", "pred_after")


def season_retraining(spark: SparkSession, d: str) -> DataFrame:
    """A model after each season, trained on all matches so far and checked for drift."""
    folder = workspace.run_folder(spark, "seasons")
    _dated_rows(spark, d, boxscore.DEFAULT_TEAM_KEYS).write.parquet(f"{folder}/rows")
    return model_jobs.retrain_by_season(spark, spark.read.parquet(f"{folder}/rows"), folder, model_store(spark), history_folder(spark, d))


def impact_model_tuning(spark: SparkSession, d: str, settings: Sequence[tuple[int, int]] = model_jobs.SETTINGS) -> DataFrame:
    """Compares forest settings on held-out matches and refits the best one."""
    return model_jobs.tune(spark, _stored_rows(spark, d), workspace.run_folder(spark, "tuning"), model_store(spark), history_folder(spark, d), settings)


def model_change_review(spark: SparkSession, d: str, current_run: str | None = None, new_run: str | None = None) -> DataFrame:
    """How every match's report would change if the new model took the current one's place.

    A run id that isn't given stands for a model trained now: the new one with the
    usual settings, the current one smaller."""
    rows = _stored_rows(spark, d)
    small = {"n_trees": 50, "max_depth": 5}

    def trained(**settings: int) -> str:
        experiment = f"{jobs.EXPERIMENT}_review"
        return jobs.train(spark, rows, workspace.run_folder(spark, "train"), model_store(spark), history_folder(spark, d), experiment, **settings).run_id

    bundles = [model.load_bundle(spark, model_store(spark), run) for run in (current_run or trained(**small), new_run or trained())]
    return model_jobs.review_change(spark, rows, *bundles, workspace.run_folder(spark, "review"))


def r2_score(spark: SparkSession, d: str) -> DataFrame:
    """R² of a deterministic stand-in prediction on each split side."""
    tr, _ = _training_rows(spark, d)
    pred = tr.withColumn("pred", reports.stand_in_prediction(F.col("label"), F.col("row_ord")))
    return model.quality(pred)


def mean_abs_error(spark: SparkSession, d: str) -> DataFrame:
    """Mean absolute error of the stand-in prediction on test rows."""
    tr, _ = _training_rows(spark, d)
    pred = tr.withColumn("pred", reports.stand_in_prediction(F.col("label"), F.col("row_ord")))
    return model.mean_abs_error(pred)


# ---- insights and reports --------------------------------------------------

def top3_predicted(spark: SparkSession, d: str) -> DataFrame:
    """Top three players of each match id by (stand-in) predicted impact."""
    deduped = rankings.dedupe_players(_rows(spark, d))
    scored = deduped.withColumn("impact_pred", reports.stand_in_prediction(F.col("player_impact"), F.col("row_ord")))
    return reports.top3_predicted(scored)


def _insights(spark: SparkSession, d: str) -> DataFrame:
    return jobs.insights(_rows(spark, d), work=workspace.run_folder(spark, "insights"))


def match_insights(spark: SparkSession, d: str) -> DataFrame:
    """Top-3 records, key statistics and the packed insight line of each match id."""
    return _insights(spark, d)


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return tables.read_table(spark, d, "report_requests")


def report_request_resolution(spark: SparkSession, d: str) -> DataFrame:
    """Each report request's insight, or a no-data message for an unknown match."""
    return reports.resolve_requests(_requests(spark, d), _insights(spark, d))


def report_inputs(spark: SparkSession, d: str) -> DataFrame:
    """Player and team parts of each request's insight line."""
    return reports.report_inputs(report_request_resolution(spark, d))


def report_prompts(spark: SparkSession, d: str) -> DataFrame:
    """Coaching-report instructions filled with each request's data."""
    return reports.prompts(report_inputs(spark, d))


def generate_reports(spark: SparkSession, d: str) -> DataFrame:
    """Report text for each prompt from the text-generation function."""
    return reports.generate_reports(report_prompts(spark, d))


def sink_reports(spark: SparkSession, d: str) -> DataFrame:
    """Stores one text per run name and request and reads them back unchanged."""
    req = _requests(spark, d)
    texts = req.select(
        F.concat(F.lit("run_"), F.coalesce(F.col("run_id"), F.lit("none"))).alias("run_name"),
        "request_id",
        F.concat(F.lit("report "), F.col("request_id").cast("string"), F.lit(" "), F.coalesce(F.col("match_ref"), F.lit(""))).alias("report"),
    )
    path = f"{workspace.run_folder(spark, 'reports')}/reports"
    reports.store_reports(texts, path)
    return reports.read_reports(spark, path)


def coaching_report_batch(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Whole report job: score, build insight and prompt, generate and store a report per request.

    ``run_id`` names the stored model to score with, else it is the newest."""
    return _report_batch(spark, d, run_id)[0]


def _report_batch(spark: SparkSession, d: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Generated reports and the match insights they were made from."""
    folder = workspace.run_folder(spark, "report_batch")
    rows = jobs.ingest(spark, _docs(spark, d), f"{folder}/ingest").rows
    jobs.insights(rows, stored_model(spark, d, run_id), folder).write.parquet(f"{folder}/insights")
    insights = spark.read.parquet(f"{folder}/insights")
    return jobs.report_batch(spark, insights, _requests(spark, d), tables.read_table(spark, d, "train_runs"), folder), insights


def report_content_check(spark: SparkSession, d: str) -> DataFrame:
    """Whether each generated report names its match's top-3 players and quotes both key statistics."""
    return reports.report_content_check(*_report_batch(spark, d))


def end_to_end_daily_run(spark: SparkSession, d: str, config_id: int = DEFAULT_CONFIG_ID) -> DataFrame:
    """Daily job for one setting: ingest, train, build reports, gate; one summary row."""
    return jobs.daily_run(
        spark,
        _docs(spark, d),
        tables.read_table(spark, d, "job_configs"),
        config_id,
        workspace.run_folder(spark, "daily"),
        model_store(spark),
        history_folder(spark, d),
    )


# ---- run monitoring --------------------------------------------------------

def run_log(spark: SparkSession, d: str) -> DataFrame:
    """Normalized run records, appended to the stored run history without
    duplicating a run id."""
    exported = tables.read_table(spark, d, "train_runs")
    runs.append_new_runs(spark, runs.run_history(exported), history_folder(spark, d))
    return runs.run_log(exported)


def latest_runs(spark: SparkSession, d: str) -> DataFrame:
    """Ten newest runs of each experiment."""
    return runs.latest_runs(_runs(spark, d))


def relative_drift(spark: SparkSession, d: str) -> DataFrame:
    """Whether each experiment's newest run lost more than 10% of test R² against the previous one."""
    return runs.relative_drift(_runs(spark, d))


def drift_history(spark: SparkSession, d: str) -> DataFrame:
    """Relative drift verdict of every run against the run before it."""
    return runs.drift_history(_runs(spark, d))


def model_drift_monitor(spark: SparkSession, d: str) -> DataFrame:
    """Per experiment: relative drift, absolute level and alert decision; stores alerts."""
    return jobs.monitor(spark, tables.read_table(spark, d, "train_runs"), workspace.run_folder(spark, "monitor"))


def run_data_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Match files that arrived or were corrected since each training run started."""
    return runs.data_freshness(_runs(spark, d), _docs(spark, d))


def run_history_dedupe(spark: SparkSession, d: str) -> DataFrame:
    """Run ids exported more than once and whether the copies agree."""
    return runs.run_history_dedupe(tables.read_table(spark, d, "train_runs"))


def experiment_leaderboard(spark: SparkSession, d: str) -> DataFrame:
    """Best finished run of each experiment by test R²."""
    return runs.experiment_leaderboard(_runs(spark, d))


def promotion_status(spark: SparkSession, d: str) -> DataFrame:
    """Promotion tag of every run from its test R²."""
    return runs.promotion_table(_runs(spark, d))


def absolute_drift(spark: SparkSession, d: str) -> DataFrame:
    """Absolute quality level and follow-up action of every run."""
    return runs.absolute_drift_table(_runs(spark, d))


def quality_tier(spark: SparkSession, d: str) -> DataFrame:
    """Three-tier quality label of every run."""
    return runs.quality_tier_table(_runs(spark, d))


def run_success_gate(spark: SparkSession, d: str) -> DataFrame:
    """Whether each run counts as a successful end-to-end run."""
    return runs.run_success_table(_runs(spark, d))


def quality_gate_report(spark: SparkSession, d: str) -> DataFrame:
    """All four gates side by side, with the stored tag and mismatches."""
    return runs.quality_gate_report(_runs(spark, d))


def config_threshold_gates(spark: SparkSession, d: str) -> DataFrame:
    """Promotion status of every run under each job setting's threshold."""
    return runs.config_threshold_gates(_runs(spark, d), tables.read_table(spark, d, "job_configs"))


def drift_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Finished runs that must raise an alert, with the reason."""
    return runs.drift_alerts(_runs(spark, d))


def status_tag_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per experiment, finished runs whose stored tag disagrees with the rule."""
    return runs.status_tag_audit(_runs(spark, d))


def request_run_validation(spark: SparkSession, d: str) -> DataFrame:
    """Whether each report request names a usable model run."""
    return runs.request_run_validation(_requests(spark, d), _runs(spark, d))


# ---- incremental and streaming ---------------------------------------------

def box_rows_upsert(spark: SparkSession, d: str, cutoffs: list | None = None) -> DataFrame:
    """Landings applied in landed_at order as batches into the stored
    table; by default one batch per calendar year of landing."""
    from ..streaming import landing_log

    docs = _docs(spark, d)
    if cutoffs is None:
        years = [r.y for r in docs.select(F.year("landed_at").alias("y")).distinct().orderBy("y").collect()]
        cutoffs = [f"{y}-12-31 23:59:59.999999" for y in years[:-1]]
    log = landing_log.LandingLog(spark, workspace.run_folder(spark, "upsert"))
    landing_log.apply_in_batches(docs, log, cutoffs)
    rows, _ = log.materialize()
    return rows.select("source_file", "landed_at", "match_id", "team_key", "row_kind", "row_ord", "name", "possessions", "off_efficiency", "player_impact")


def match_ingest_stream(spark: SparkSession, d: str) -> DataFrame:
    """Ingest as a stream of landings; the final table equals the batch ingest."""
    from ..streaming import landing_log

    folder = workspace.run_folder(spark, "ingest_stream")
    log = landing_log.LandingLog(spark, folder)
    q = landing_log.run_ingest_stream(spark, landing_log.landing_stream(spark, d), log, f"{folder}/checkpoint")
    q.awaitTermination()
    rows, _ = log.tables()
    return rows.drop("landed_at")


def stream_drift_monitor(spark: SparkSession, d: str) -> DataFrame:
    """Drift verdicts kept current as run records stream in, in any order."""
    from ..streaming import landing_log, monitoring

    folder = workspace.run_folder(spark, "drift_stream")
    stream = landing_log.landing_stream(spark, d, table="train_runs")
    q = monitoring.run_drift_stream(spark, stream, folder, f"{folder}/checkpoint")
    q.awaitTermination()
    return monitoring.current_verdicts(spark, folder)


def stream_report_requests(spark: SparkSession, d: str) -> DataFrame:
    """Prompts for report requests as they stream in, once per request."""
    from ..streaming import landing_log, requests

    folder = workspace.run_folder(spark, "request_stream")
    _insights(spark, d).write.parquet(f"{folder}/insights")
    insights = spark.read.parquet(f"{folder}/insights")
    stream = landing_log.landing_stream(spark, d, table="report_requests")
    q = requests.run_request_stream(spark, stream, insights, folder, f"{folder}/checkpoint")
    q.awaitTermination()
    return requests.stored_prompts(spark, folder).select("request_id", "match_ref", "found", "prompt")
