"""Selection, filters, features, errors and newest runs on small made-up tables,
with results worked out by hand or in plain Python."""

import datetime as dt
import hashlib

import pytest

from courtline.operators import boxscore, model, runs
from courtline.sources import landing


@pytest.mark.parametrize(
    "selector, kept",
    [(None, 4), ("", 4), ("2024", 2), ("data_1", 2), ("DATA", 0), (" ", 1), (".json", 4), ("%", 0), ("_", 3)],
)
def test_files_are_selected_by_part_of_their_name(spark, selector, kept):
    names = ["data_1_2024.json", "data_1_2023.json", "data_22024.json", "a b.json"]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    found = {r.source_file for r in landing.select_match_files(files, selector).collect()}
    assert found == {n for n in names if not selector or selector in n} and len(found) == kept


@pytest.mark.parametrize("ref, rows", [("2024", [1, 4]), ("02024", []), ("2024 ", [2]), ("", [5]), (None, [])])
def test_match_ids_are_compared_as_text(spark, ref, rows):
    ids = ["2023", "2024", "2024 ", None, "2024", ""]
    table = spark.createDataFrame(list(enumerate(ids)), "n int, match_id string")
    assert sorted(r.n for r in boxscore.match_filter(table, ref).collect()) == rows


def test_feature_matrix_fills_what_is_missing(spark):
    schema = "source_file string, team_key string, row_ord int, stats map<string,double>, off_efficiency double, possessions double, player_impact double"
    rows = [("a", "1", 0, {"sB": 2.0, "sb": 3.0}, None, 4.0, 5.0), ("a", "1", 1, {"sA": None, "other": 9.0}, 0.5, None, -1.0)]
    table = spark.createDataFrame(rows, schema)
    features = ["sA", "sB", "sb", "tot_sX", "off_efficiency", "possessions"]
    found = sorted((r.row_ord, r.features, r.label) for r in model.feature_matrix(table, features).collect())
    assert found == [(0, [0.0, 2.0, 3.0, 0.0, 0.0, 4.0], 5.0), (1, [0.0, 0.0, 0.0, 0.0, 0.5, 0.0], -1.0)]
    assert model.feature_columns(table) == ["other", "sA", "sB", "sb", "off_efficiency", "possessions"]


def test_split_follows_the_hash_of_the_row_key(spark):
    table = spark.createDataFrame([(f"f{i}", "1", i) for i in range(200)], "source_file string, team_key string, row_ord int")
    side = lambda r: "test" if hashlib.md5(f"42|{r.source_file}|{r.team_key}|{r.row_ord}".encode()).hexdigest() < "33333333" else "train"
    found = table.select("*", model.split_side().alias("split")).collect()
    assert all(r.split == side(r) for r in found) and {r.split for r in found} == {"test", "train"}


def test_errors_are_measured_on_test_rows_only(spark):
    rows = [("train", 0.0, 100.0), ("test", 1.0, 2.0), ("test", -1.0, -4.0), ("test", 5.0, 5.0)]
    scored = spark.createDataFrame(rows, "split string, label double, pred double")
    assert tuple(model.mean_abs_error(scored).first()) == (3, pytest.approx(4 / 3))
    measured = {r.split: (r.n, r.r2, r.mae) for r in model.fit_measures(scored).collect()}
    mean = 5 / 3
    r2 = 1 - (1 + 9) / sum((y - mean) ** 2 for y in (1, -1, 5))
    assert measured == {"train": (1, None, 100.0), "test": (3, pytest.approx(r2), pytest.approx(4 / 3))}


def test_latest_runs_are_the_newest_of_each_experiment(spark):
    at = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)
    # Ties in time go to the larger run id; a missing experiment is one of its own.
    rows = [(f"r{i:02}", "x", at(i // 2), float(i)) for i in range(25)] + [("n1", None, at(1), None), ("n2", None, at(0), 0.5)]
    found = runs.latest_runs(spark.createDataFrame(rows, "run_id string, experiment string, start_time timestamp, test_r2 double")).collect()
    by_rank = lambda e: [r.run_id for r in sorted(found, key=lambda r: r["rank"]) if r.experiment == e]
    assert by_rank("x") == [f"r{i:02}" for i in range(24, 14, -1)] and by_rank(None) == ["n1", "n2"]
