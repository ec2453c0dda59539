"""Property tests: metric formulas and match ids on generated inputs, all
cases of a run evaluated by one Spark job."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.functions import metrics, names

from . import brute

KEYS = list(metrics.TEAM_REQUIRED) + list(metrics.PLAYER_REQUIRED)
value = st.one_of(st.none(), st.integers(-50, 150).map(float), st.floats(-50, 150, allow_nan=False, width=32).map(float))
stats_maps = st.dictionaries(st.sampled_from(KEYS), value).map(lambda d: {k: v for k, v in d.items() if v is not None})


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(stats_maps, min_size=1, max_size=200))
def test_metrics_match_python_formulas(spark, cases):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(cases)], "i int, stats map<string,double>")
    got = {r.i: r for r in metrics.with_metrics(df).collect()}
    for i, m in enumerate(cases):
        poss, eff, imp = brute.metrics(m)
        for a, b in ((got[i].possessions, poss), (got[i].off_efficiency, eff), (got[i].player_impact, imp)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (m, a, b)


token = st.text(alphabet="abcXYZ0123456789.", min_size=0, max_size=6)
file_names = st.lists(token, min_size=1, max_size=4).map(lambda ts: "_".join(ts)).flatmap(
    lambda stem: st.sampled_from([stem + ".json", stem, stem + ".JSON"])
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(file_names, min_size=1, max_size=100))
def test_match_id_is_last_token_of_stem(spark, files):
    df = spark.createDataFrame([(f,) for f in files], "source_file string")
    out = df.select("source_file", names.match_id(F.col("source_file")).alias("m"), names.match_number(F.col("source_file")).alias("n")).collect()
    for r in out:
        stem = r.source_file[:-5] if r.source_file.endswith(".json") else r.source_file
        parts = stem.split("_")
        assert r.m == parts[-1]
        assert r.n == (parts[-2] if len(parts) >= 3 else None)
