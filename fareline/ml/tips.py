"""Tip regression: features, training, evaluation, prediction and attributions.

The model is an MLlib pipeline: missing numeric values are replaced by the
training mean, categories are one-hot encoded (unseen or missing categories
give an all-zero block), and a linear regression predicts ``tip_amount``.
Training, scoring and every metric are distributed Spark jobs; only the
fitted coefficients (one number per feature column) reach the driver.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
            "fare_amount", "tolls_amount"]
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"
EVAL_PERCENT = 20


def tip_features(yellow: DataFrame) -> DataFrame:
    """Four numeric and three categorical features plus the tip, for non-zero fares."""
    return (yellow.where(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0))
                  .select(F.col("passenger_count").try_cast("bigint").alias("passenger_count"),
                          "trip_distance",
                          F.col("PULocationID").cast("string").alias("PULocationID"),
                          F.col("DOLocationID").cast("string").alias("DOLocationID"),
                          F.col("payment_type").cast("string").alias("payment_type"),
                          "fare_amount", "tolls_amount", LABEL))


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def is_eval(eval_percent: int = EVAL_PERCENT) -> Column:
    """Deterministic held-out flag: a hash of the row's values, about ``eval_percent``%."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in FEATURES + [LABEL]]), F.lit(100)) < eval_percent


def split(features: DataFrame, eval_percent: int = EVAL_PERCENT) -> tuple[DataFrame, DataFrame]:
    rows = labelled(features)
    flag = is_eval(eval_percent)
    return rows.where(~flag), rows.where(flag)


# Every category has its own one-hot column next to the intercept, so the
# normal equations are singular; a negligible ridge term keeps them solvable
# in a single distributed pass instead of an iterative fallback.
MIN_RIDGE = 1e-6


def pipeline(reg_param: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100) -> Pipeline:
    imputer = Imputer(strategy="mean", inputCols=NUMERIC,
                      outputCols=[f"{c}_imputed" for c in NUMERIC])
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_index" for c in CATEGORICAL],
                            handleInvalid="keep", stringOrderType="alphabetAsc")
    # The indexer sends unseen and missing values to one extra last index;
    # dropping the last one-hot column makes that bucket an all-zero block.
    encoder = OneHotEncoder(inputCols=[f"{c}_index" for c in CATEGORICAL],
                            outputCols=[f"{c}_onehot" for c in CATEGORICAL], dropLast=True)
    assembler = VectorAssembler(
        inputCols=[f"{c}_imputed" for c in NUMERIC] + [f"{c}_onehot" for c in CATEGORICAL],
        outputCol="features")
    solver = "normal" if elastic_net == 0 else "l-bfgs"
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION,
                          regParam=max(reg_param, MIN_RIDGE), elasticNetParam=elastic_net, solver=solver,
                          maxIter=max_iter, standardization=False)
    return Pipeline(stages=[imputer, indexer, encoder, assembler, lr])


def _as_double(df: DataFrame) -> DataFrame:
    return df.withColumn("passenger_count", F.col("passenger_count").cast("double"))


def fit(train: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0) -> PipelineModel:
    return pipeline(reg_param, elastic_net).fit(_as_double(train))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Feature rows unchanged plus ``predicted_tip_amount``."""
    scored = model.transform(_as_double(features).withColumn("_pc", F.col("passenger_count")))
    return scored.select(F.col("_pc").cast("bigint").alias("passenger_count"),
                         *[c for c in FEATURES[1:]], *( [LABEL] if LABEL in features.columns else []),
                         PREDICTION)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """MAE, MSE and R^2 in a single aggregation pass."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.avg(F.abs(err)).alias("mean_absolute_error"),
                     F.avg(err * err).alias("mean_squared_error"),
                     F.sum(err * err).alias("_sse"),
                     (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"))
    return agg.select("mean_absolute_error", "mean_squared_error",
                      (F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2_score"))


def baseline_mae(train: DataFrame, evaluation: DataFrame) -> float:
    """MAE on ``evaluation`` of always predicting the training mean."""
    mean = train.agg(F.avg(LABEL)).first()[0]
    return evaluation.agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean)))).first()[0]


# --- attributions --------------------------------------------------------------

def _stages(model: PipelineModel):
    imputer, indexer, _, _, lr = model.stages
    return imputer, indexer, lr


def attribution_terms(model: PipelineModel, train: DataFrame):
    """Per-feature attribution expressions and the baseline prediction.

    Numeric: weight * (value - training mean).  Categorical: weight of the
    row's category minus the frequency-weighted average weight of that
    feature's categories in training.  The baseline is the prediction at the
    training means and frequencies, so baseline + attributions = prediction.
    """
    imputer, indexer, lr = _stages(model)
    coef = lr.coefficients.toArray().tolist()
    means = imputer.surrogateDF.first().asDict()
    terms, baseline, pos = {}, lr.intercept, 0
    for c in NUMERIC:
        w, m = coef[pos], float(means[c])
        value = F.coalesce(F.col(c).cast("double"), F.lit(m))
        terms[c] = F.lit(w) * (value - F.lit(m))
        baseline += w * m
        pos += 1
    n_train = train.count()
    for c, labels in zip(CATEGORICAL, indexer.labelsArray):
        weights = dict(zip(labels, coef[pos:pos + len(labels)]))
        pos += len(labels)
        freq_rows = train.groupBy(c).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per category
        avg_w = sum(weights.get(r[c], 0.0) * r["n"] for r in freq_rows) / n_train
        lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v))])
        row_w = F.coalesce(F.element_at(lookup, F.col(c)), F.lit(0.0)) if weights else F.lit(0.0)
        terms[c] = row_w - F.lit(avg_w)
        baseline += avg_w
    return terms, baseline


def explain(model: PipelineModel, train: DataFrame, features: DataFrame, k: int = 3) -> DataFrame:
    """Predictions with the baseline and each row's ``k`` largest attributions."""
    terms, baseline = attribution_terms(model, train)
    scored = predict(model, features)
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), expr.alias("attribution"))
                      for name, expr in terms.items()])

    def by_size(a, b):
        return (F.when(F.abs(a["attribution"]) > F.abs(b["attribution"]), F.lit(-1))
                 .when(F.abs(a["attribution"]) < F.abs(b["attribution"]), F.lit(1))
                 .when(a["feature"] < b["feature"], F.lit(-1))
                 .when(a["feature"] > b["feature"], F.lit(1)).otherwise(F.lit(0)))

    return scored.select("*", F.lit(baseline).alias("baseline_prediction_value"),
                         F.slice(F.array_sort(pairs, by_size), 1, k).alias("top_feature_attributions"))


def all_attributions(model: PipelineModel, train: DataFrame, features: DataFrame) -> DataFrame:
    """Every feature's attribution per row (used to check that they add up)."""
    terms, baseline = attribution_terms(model, train)
    return predict(model, features).select(
        "*", F.lit(baseline).alias("baseline_prediction_value"),
        *[expr.alias(f"attr_{name}") for name, expr in terms.items()])


# --- tuning --------------------------------------------------------------------

L2_CHOICES = [0.0, 0.1, 1.0, 10.0]


def trial_params(trials: int = 5, seed: int = 7) -> list[tuple[float, float]]:
    """Random search points: l1 uniform in [0, 20], l2 from a fixed set."""
    rnd = random.Random(seed)
    return [(round(rnd.uniform(0.0, 20.0), 4), rnd.choice(L2_CHOICES)) for _ in range(trials)]


def spark_params(l1: float, l2: float) -> tuple[float, float]:
    """(regParam, elasticNetParam) for L1 and L2 strengths."""
    total = l1 + l2
    return (total, l1 / total) if total > 0 else (0.0, 0.0)


def tune(train: DataFrame, evaluation: DataFrame, trials: int = 5, parallelism: int = 2,
         seed: int = 7) -> tuple[list[dict], PipelineModel]:
    """Fit each trial (``parallelism`` at a time), score MSE on the held-out rows."""
    params = trial_params(trials, seed)

    def run(item):
        i, (l1, l2) = item
        reg, alpha = spark_params(l1, l2)
        model = fit(train, reg, alpha)
        mse = regression_metrics(predict(model, evaluation)).first()["mean_squared_error"]
        return {"trial_id": i + 1, "l1_reg": l1, "l2_reg": l2, "eval_loss": mse, "model": model}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(params)))
    best = min(results, key=lambda r: (r["eval_loss"], r["trial_id"]))
    for r in results:
        r["is_optimal"] = r is best
    return results, best["model"]


# --- serving -----------------------------------------------------------------------

REQUEST_SCHEMA = ("passenger_count bigint, trip_distance double, PULocationID string, "
                  "DOLocationID string, payment_type string, fare_amount double, tolls_amount double")


def score_requests(model: PipelineModel, requests: DataFrame, text_col: str = "request") -> DataFrame:
    """Score JSON feature records; malformed requests give no row."""
    schema = REQUEST_SCHEMA + ", _corrupt string"
    parsed = requests.select(
        F.from_json(F.col(text_col), schema, {"columnNameOfCorruptRecord": "_corrupt"}).alias("r"),
        F.col(text_col).alias("_raw"))
    ok = parsed.where(F.col("r").isNotNull() & F.col("r._corrupt").isNull()
                      & F.ltrim(F.col("_raw")).startswith("{")).select("r.*").drop("_corrupt")
    return predict(model, ok)
