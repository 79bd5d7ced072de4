"""Tip-model jobs: feature table, training, metrics, predictions, attributions, tuning."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.ml import tips
from fareline.session import run_dir
from fareline.sources.store import materialize
from fareline.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tip feature table."""
    return materialize(spark, tips.tip_features(read_table(spark, data_dir, "yellow_trips")),
                       "tip_features")


def tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four numeric and three categorical features plus the tip, stored as a table."""
    return build_features(spark, data_dir)


TIP_FEATURES_SQL = """SELECT TRY_CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
  CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
  CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0"""


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None):
    """The model saved at ``model_path``; without a path, train one and save it.

    Training uses the feature table's training split.  Returns the features,
    both splits, the model and where it is saved.
    """
    features = build_features(spark, data_dir)
    train, evaluation = tips.split(features)
    if model_path:
        return features, train, evaluation, PipelineModel.load(model_path), model_path
    model = tips.fit(train)
    path = run_dir(spark, "tip_model")
    model.write().save(path)
    return features, train, evaluation, model, path


def train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip regression with a held-out split; report split sizes and eval metrics."""
    features, _, evaluation, model, _ = saved_model(spark, data_dir)
    flag = tips.is_eval()
    sizes = tips.labelled(features).agg(F.count_if(~flag).alias("train_rows"),
                                        F.count_if(flag).alias("eval_rows"))
    metrics = tips.regression_metrics(tips.predict(model, evaluation))
    return _beside(sizes, metrics.select("mean_absolute_error", "r2_score"))


def _beside(left: DataFrame, right: DataFrame) -> DataFrame:
    """Place two one-row aggregates side by side (two values each reach the driver)."""
    a, b = left.first(), right.first()
    spark = left.sparkSession
    return spark.createDataFrame([tuple(a) + tuple(b)],
                                 "train_rows bigint, eval_rows bigint, mean_absolute_error double, r2_score double")


def tip_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each model input feature."""
    rows = tips.labelled(build_features(spark, data_dir))
    aggs = []
    for c in tips.NUMERIC:
        x = F.col(c).cast("double")
        # Counts are whole numbers and the rest two-decimal amounts: the mean is
        # taken from an exact sum of whole units.
        unit = 1 if c == "passenger_count" else 100
        units = F.round(x * unit).cast("long")
        exact_mean = F.try_divide(F.sum(units), F.count(x) * F.lit(float(unit)))
        aggs += [F.min(x).alias(f"{c}|min"), F.max(x).alias(f"{c}|max"), exact_mean.alias(f"{c}|mean"),
                 F.stddev_samp(x).alias(f"{c}|stddev"),
                 F.lit(None).cast("bigint").alias(f"{c}|category_count"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}|null_count")]
    for c in tips.CATEGORICAL:
        aggs += [F.lit(None).cast("double").alias(f"{c}|{s}") for s in ("min", "max", "mean", "stddev")]
        aggs += [F.count_distinct(c).alias(f"{c}|category_count"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}|null_count")]
    one = rows.agg(*aggs)
    stats = ["min", "max", "mean", "stddev", "category_count", "null_count"]
    per_feature = [one.select(F.lit(c).alias("input"),
                              *[F.col(f"`{c}|{s}`").alias(s) for s in stats])
                   for c in tips.FEATURES]
    out = per_feature[0]
    for df in per_feature[1:]:
        out = out.unionByName(df)
    return out


TIP_FEATURE_INFO_SQL = f"""WITH f AS ({TIP_FEATURES_SQL}), t AS (SELECT * FROM f WHERE tip_amount IS NOT NULL)
""" + "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS input, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
  sum(CAST(round({c} * {1 if c == 'passenger_count' else 100}) AS BIGINT)) / (count({c}) * {1.0 if c == 'passenger_count' else 100.0}) AS mean,
  stddev_samp({c}) AS stddev, CAST(NULL AS BIGINT) AS category_count,
  count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM t""" for c in tips.NUMERIC]
    + [f"""SELECT '{c}', NULL, NULL, NULL, NULL, count(DISTINCT {c}),
  count(*) FILTER (WHERE {c} IS NULL) FROM t""" for c in tips.CATEGORICAL])


def evaluate_tip_model(spark: SparkSession, data_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """MAE, MSE and R^2 of the saved (or newly trained) model over all labelled feature rows."""
    features, _, _, model, _ = saved_model(spark, data_dir, model_path)
    return tips.regression_metrics(tips.predict(model, tips.labelled(features)))


def predict_tips(spark: SparkSession, data_dir: str,
                 model_path: str | None = None) -> DataFrame:
    """Every labelled feature row with the saved (or newly trained) model's predicted tip."""
    features, _, _, model, _ = saved_model(spark, data_dir, model_path)
    return tips.predict(model, tips.labelled(features))


def explain_tip_predictions(spark: SparkSession, data_dir: str, k: int = 3,
                            model_path: str | None = None) -> DataFrame:
    """Predictions with each row's three most influential features."""
    features, train, _, model, _ = saved_model(spark, data_dir, model_path)
    return tips.explain(model, train, tips.labelled(features), k)


def tune_tip_model(spark: SparkSession, data_dir: str, trials: int = 5, parallelism: int = 2) -> DataFrame:
    """Random search over L1 and L2 strengths; the best model is saved."""
    features = build_features(spark, data_dir)
    train, evaluation = tips.split(features)
    results, best = tips.tune(train, evaluation, trials, parallelism)
    best.write().save(run_dir(spark, "tip_model_tuned"))
    rows = [(r["trial_id"], float(r["l1_reg"]), float(r["l2_reg"]), float(r["eval_loss"]), r["is_optimal"])
            for r in results]
    return spark.createDataFrame(rows, "trial_id int, l1_reg double, l2_reg double, eval_loss double, "
                                       "is_optimal boolean")
