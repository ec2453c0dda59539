"""Impact model: split, scaling, forest quality and the saved bundle."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import model
from courtline.plans import catalog, jobs


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("model")
    rows = jobs.ingest(spark, catalog._docs(spark, sf001), str(base / "ingest")).rows
    result = jobs.train(spark, rows, str(base / "work"), str(base / "models"), str(base / "history"))
    return rows, result, str(base / "models")


def test_split_is_repeatable_and_about_a_fifth(spark, sf001):
    a = catalog.train_test_split(spark, sf001)
    b = catalog.train_test_split(spark, sf001).repartition(7)
    ka = {(r.source_file, r.team_key, r.row_ord): r.split for r in a.collect()}
    kb = {(r.source_file, r.team_key, r.row_ord): r.split for r in b.collect()}
    assert ka == kb
    share = sum(v == "test" for v in ka.values()) / len(ka)
    assert 0.15 < share < 0.25


def test_md5_rule_on_one_key(spark):
    import hashlib

    df = spark.createDataFrame([("data_1_2024.json", "1", 3)], "source_file string, team_key string, row_ord int")
    got = df.select(model.split_side().alias("s")).collect()[0].s
    digest = hashlib.md5(b"42|data_1_2024.json|1|3").hexdigest()
    assert got == ("test" if digest < "33333333" else "train")


def test_scaler_uses_train_rows_only(spark, sf001):
    tr, features = catalog._training_rows(spark, sf001)
    moments = {r.position: r for r in catalog.standard_scale(spark, sf001).collect()}
    raw = np.array([r.raw for r in tr.where(F.col("split") == "train").collect()])
    assert np.allclose([moments[i].mean for i in range(len(features))], raw.mean(axis=0))
    sd = raw.std(axis=0)
    assert np.allclose([moments[i].sd for i in range(len(features))], sd)
    assert all(moments[i].scale_sd == (sd[i] if moments[i].sd != 0 else 1.0) or np.isclose(moments[i].scale_sd, sd[i]) for i in range(len(features)))


def test_forest_quality_and_importances(spark, trained):
    rows, result, _ = trained
    run = result.run.collect()[0]
    assert run.test_r2 >= 0.7
    assert run.train_r2 >= run.test_r2 - 0.05
    assert run.status == "production_ready"
    assert list(run.features) == model.feature_columns(rows)
    imp = [r.importance for r in result.importances.collect()]
    assert len(imp) == len(run.features)
    assert min(imp) >= 0 and abs(sum(imp) - 1.0) < 1e-9


def test_round_trip_is_bit_exact_and_unknown_id_fails(spark, trained):
    from courtline.operators import rankings

    rows, result, root = trained
    loaded = model.load_bundle(spark, root, result.run_id)
    deduped = rankings.dedupe_players(rows)
    both = loaded.score(result.bundle.score(deduped, "before"), "after")
    assert both.where(F.col("before") != F.col("after")).count() == 0
    scored = both.select("player_impact", "after").collect()
    y = np.array([r.player_impact for r in scored])
    p = np.array([r.after for r in scored])
    assert 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= 0.7
    with pytest.raises(ValueError):
        model.load_bundle(spark, root, "0" * 32)


def test_empty_split_side_fails(spark):
    df = spark.createDataFrame([("f", "1", 0, "train", 1.0, [1.0])], "source_file string, team_key string, row_ord int, split string, label double, raw array<double>")
    with pytest.raises(ValueError):
        model.ensure_both_sides(df)


def test_r2_edge_cases(spark):
    df = spark.createDataFrame(
        [("a", 2.0, 2.0), ("a", 2.0, 2.0), ("b", 3.0, 3.0), ("b", 3.0, 4.0), ("c", 1.0, 0.0)],
        "split string, label double, pred double",
    )
    got = {r.split: r.r2 for r in model.quality(df).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_features_that_never_vary_cost_nothing_and_change_nothing(spark):
    rows = spark.range(400, numPartitions=1).select(
        F.array(F.lit(0.0), (F.col("id") % 20).cast("double"), F.lit(3.0), (F.col("id") % 7).cast("double")).alias("raw"),
        (F.col("id") % 20 * 2 + F.col("id") % 7).cast("double").alias("label"),
    )
    scaler = model.fit_scaler(rows, ["tot_sPoints", "sPoints", "sSame", "possessions"])
    every = model.with_vector(rows.withColumn("scaled", scaler.apply(F.col("raw"))))
    bundles = [model.ModelBundle("made_up", model.forest(5, 4).fit(r), scaler) for r in (model.only_varying(every, scaler), every)]
    assert [b.forest.numFeatures for b in bundles] == [2, 4]
    importances = [[r.importance for r in b.importances(spark).collect()] for b in bundles]
    assert importances[0] == pytest.approx(importances[1]) and importances[0][0] == importances[0][2] == 0.0
    players = rows.select(F.create_map(F.lit("sPoints"), F.col("raw")[1]).alias("stats"), F.col("raw")[3].alias("possessions"), F.lit(None).cast("double").alias("off_efficiency"), F.lit("7").alias("shirt"))
    both = bundles[1].score(bundles[0].score(players, "narrow"), "every").select("narrow", "every").collect()
    assert all(r.narrow == r.every for r in both) and len({r.narrow for r in both}) > 10


def test_features_keep_their_order(spark):
    row = spark.createDataFrame([({"sA": 1.0, "sB": None}, 5.0, None, "9")], "stats map<string,double>, possessions double, off_efficiency double, shirt string")
    features = ["possessions", "sB", "sA", "shirt", "off_efficiency", "sC", "sA"]
    assert row.select(model.feature_vector(features)).first()[0] == [5.0, 0.0, 1.0, 9.0, 0.0, 0.0, 1.0]
