"""Tip model laws: better than the mean, attributions add up, one optimal trial, saved-model scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fareline.jobs import tips as jobs
from fareline.ml import tips
from fareline.sources.tables import read_table


def _fitted(spark, folder):
    features = tips.tip_features(read_table(spark, folder, "yellow_trips")).cache()
    train, evaluation = tips.split(features)
    return features, train, evaluation, tips.fit(train)


def test_split_is_deterministic_and_covers_all_rows(spark, sf_dir):
    features, train, evaluation, _ = _fitted(spark, sf_dir)
    n = tips.labelled(features).count()
    assert train.count() + evaluation.count() == n
    assert 0.15 < evaluation.count() / n < 0.25
    _, _, again, _ = _fitted(spark, sf_dir)
    assert again.exceptAll(evaluation).count() == 0


def test_model_beats_the_mean(spark, sf_dir):
    _, train, evaluation, model = _fitted(spark, sf_dir)
    m = tips.regression_metrics(tips.predict(model, evaluation)).first()
    assert m["r2_score"] > 0
    assert m["mean_absolute_error"] < tips.baseline_mae(train, evaluation)


def test_attributions_add_up_to_prediction(spark, sf_dir):
    features, train, _, model = _fitted(spark, sf_dir)
    a = tips.all_attributions(model, train, tips.labelled(features))
    total = F.col("baseline_prediction_value") + sum(F.col(c) for c in a.columns if c.startswith("attr_"))
    assert a.agg(F.max(F.abs(total - F.col("predicted_tip_amount")))).first()[0] < 1e-6
    top = tips.explain(model, train, tips.labelled(features)).first()["top_feature_attributions"]
    sizes = [abs(x["attribution"]) for x in top]
    assert len(top) == 3 and sizes == sorted(sizes, reverse=True)


def test_unseen_category_contributes_zero(spark, sf_dir):
    features, train, _, model = _fitted(spark, sf_dir)
    row = tips.labelled(features).limit(1)
    unseen = row.withColumn("PULocationID", F.lit("no-such-zone"))
    missing = row.withColumn("PULocationID", F.lit(None).cast("string"))
    p1 = tips.predict(model, unseen).first()["predicted_tip_amount"]
    p2 = tips.predict(model, missing).first()["predicted_tip_amount"]
    assert abs(p1 - p2) < 1e-9


def test_tuning_marks_one_best_trial(spark, small_dir):
    features = tips.tip_features(read_table(spark, small_dir, "yellow_trips"))
    train, evaluation = tips.split(features)
    results, _ = tips.tune(train, evaluation, trials=3, parallelism=2)
    best = [r for r in results if r["is_optimal"]]
    assert len(best) == 1 and best[0]["eval_loss"] == min(r["eval_loss"] for r in results)
    assert all(0 <= r["l1_reg"] <= 20 and r["l2_reg"] in tips.L2_CHOICES for r in results)


def test_saved_model_scores_json_requests(spark, small_dir, tmp_out):
    features = tips.tip_features(read_table(spark, small_dir, "yellow_trips"))
    train, _ = tips.split(features)
    tips.fit(train).write().save(f"{tmp_out}/model")
    model = PipelineModel.load(f"{tmp_out}/model")
    rows = tips.labelled(features).limit(20)
    # Made-up malformed requests for the test.
    requests = rows.select(F.to_json(F.struct(*tips.FEATURES)).alias("request")).unionByName(
        spark.createDataFrame([("{not json",), ("[1, 2]",)], "request string"))
    scored = tips.score_requests(model, requests)
    direct = tips.predict(model, rows).drop("tip_amount")
    assert scored.count() == 20
    assert scored.exceptAll(direct).count() == 0


def test_jobs_reuse_a_saved_model(spark, small_dir, monkeypatch):
    *_, path = jobs.saved_model(spark, small_dir)

    def no_training(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(tips, "fit", no_training)
    assert jobs.evaluate_tip_model(spark, small_dir, path).count() == 1
    assert jobs.predict_tips(spark, small_dir, path).count() > 0
    assert jobs.explain_tip_predictions(spark, small_dir, model_path=path).count() > 0
