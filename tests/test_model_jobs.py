"""Retraining by season, tuning and model reviews, checked against plain Python
on small tables."""

from collections import defaultdict

import pytest

from courtline.operators import model
from courtline.plans import catalog


@pytest.fixture(scope="module")
def rows(spark, odd):
    return catalog._stored_rows(spark, odd)


def test_training_rows_are_dealt_evenly_to_the_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    uneven = spark.range(0, 8000, 1, 1).union(spark.range(0, 80, 1, 3 * cores)).selectExpr("double(id) AS label", "array(double(id)) AS scaled")
    uneven = model.with_vector(uneven)
    sizes = lambda df: df.rdd.glom().map(len).collect()
    whole, shared = sizes(model.dealt_evenly(uneven, 8080)), sizes(model.dealt_evenly(uneven, 8080, at_once=cores))
    assert len(whole) == cores and max(whole) - min(whole) <= 4 * cores and sum(whole) == 8080
    assert shared == [8080]
    monkeypatch.setattr(model, "ROWS_PER_TASK", 8000 // cores)
    assert len(sizes(model.dealt_evenly(uneven, 8080))) == 2 * cores


def test_models_are_taken_from_the_run_history(spark, odd):
    trained = catalog.train_model(spark, odd)
    assert catalog.stored_model(spark, odd).run_id == trained.run_id
    first = catalog.fit_forest(spark, odd).count()
    newer = catalog.stored_model(spark, odd).run_id
    assert first == 1 and newer != trained.run_id
    assert catalog.stored_model(spark, odd, trained.run_id).run_id == trained.run_id
