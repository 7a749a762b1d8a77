"""Price models: split laws, quality bounds, importances, saved-model scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propsift.operators import metrics as ME
from propsift.operators import models as MO
from propsift.operators.boosting import boost
from propsift.plans import modeling


@pytest.fixture(scope="module")
def run(spark, mid_dir):
    return modeling.ModelRun(spark, mid_dir, trees=150)


def test_split_is_disjoint_and_covering(spark, mid_dir):
    split = modeling.holdout_split_job(spark, mid_dir)
    n = split.count()
    assert split.select("ingest_seq").distinct().count() == n
    share = split.where("is_test").count() / n
    assert 0.15 < share < 0.25
    again = {r.ingest_seq: r.is_test for r in modeling.holdout_split_job(spark, mid_dir).collect()}
    assert again == {r.ingest_seq: r.is_test for r in split.collect()}


def _median_mae(run, pred):
    median = run.train.agg(F.median("price")).first()[0]
    return pred.agg(F.avg(F.abs(F.col("price") - F.lit(median)))).first()[0]


def test_models_beat_constant_and_rescore(spark, run, mid_dir, monkeypatch):
    base_model, base = run.baseline()
    _, eng = run.engineered()
    for pred in (base, eng):
        m = ME.all_metrics(pred).first()
        assert m.r2 > 0.3
        assert m.mae < _median_mae(run, pred)
    imp = MO.importances(spark, base_model, MO.BASELINE_FEATURES).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r.importance >= 0 for r in imp)
    monkeypatch.setattr(MO, "fit", None)  # scoring must not train
    rescored = {r.ingest_seq: r.predicted for r in modeling.model_score_job(spark, mid_dir, run.path("engineered")).collect()}
    original = {r.ingest_seq: r.predicted for r in eng.collect()}
    assert rescored.keys() == original.keys()
    for k, v in original.items():
        assert rescored[k] == pytest.approx(v, rel=1e-9)
    unpriced = modeling.unpriced_estimates_job(spark, mid_dir, run.path("engineered")).collect()
    assert len(unpriced) == len({r.ingest_seq for r in unpriced}) > 50
    low, high = modeling.processed(spark, mid_dir).agg(F.percentile("price_per_sqft", F.array(F.lit(0.1), F.lit(0.9)))).first()[0]
    assert min(r.predicted for r in unpriced) > 0
    assert low < sorted(r.predicted / r.area for r in unpriced)[len(unpriced) // 2] < high


def test_engineered_rates_fitted_on_training_rows_only(spark, run):
    from propsift.operators import features as FE
    rates = FE.sector_rates(run.train)
    test_only = run.test.join(run.train.select("sector").distinct(), "sector", "left_anti")
    if test_only.count():
        frame = MO.engineered_frame(test_only, run.dictionary, rates)
        assert {r.sector_avg_rate for r in frame.select("sector_avg_rate").collect()} == {-1.0}


def test_jobs_train_the_whole_preset(spark, small_dir, monkeypatch):
    class Asked(Exception):
        pass

    def fit(frame, features, params):
        raise Asked(params)

    monkeypatch.setattr(modeling.MO, "fit", fit)
    for job, preset in ((modeling.model_baseline_job, modeling.MO.BASELINE), (modeling.model_engineered_job, modeling.MO.ENGINEERED)):
        with pytest.raises(Asked) as asked:
            job(spark, small_dir)
        assert asked.value.args[0] == preset and preset.trees == 1000


def test_boosting_fits_steps_and_missing_values():
    x = np.array([[float(i % 7), float(i % 3)] for i in range(2000)])
    x[::5, 0] = np.nan
    y = np.where(np.isnan(x[:, 0]), 0.0, x[:, 0]) * 2 + (x[:, 1] > 1)
    model = boost(x, y, trees=200, depth=4, learning_rate=0.1, row_sampling=0.8, feature_sampling=1.0, seed=1)
    assert np.abs(model.predict(x) - y).max() < 0.05
    assert model.importances(2)[0] > 0.8
    again = boost(x, y, trees=200, depth=4, learning_rate=0.1, row_sampling=0.8, feature_sampling=1.0, seed=1)
    assert (model.predict(x) == again.predict(x)).all()


def test_fit_draws_a_bounded_sample(spark, run):
    frame = MO.baseline_frame(run.train, run.dictionary)
    trees = MO.load_trees(MO.fit(frame, MO.BASELINE_FEATURES, MO.BASELINE.with_trees(5), most_rows=200))
    assert trees.feature.shape == (5, 127)
    with pytest.raises(ValueError):
        MO.fit(frame.limit(0), MO.BASELINE_FEATURES, MO.BASELINE)
