"""Queries of the modelling stage: model input, folds, backtests, the fitted model and its explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast import presets
from wardcast.operators import additive, backtest, pair_terms
from wardcast.plans.features import FEATURES_CTE_SQL
from wardcast.plans.inputs import Inputs, keep

FIT_FOLD = 3


def model_input_table(spark: SparkSession, base: str) -> DataFrame:
    """Target and the 37 model features of every transaction, in training column order."""
    return backtest.model_input(Inputs(spark, base).features)


def expanding_folds(spark: SparkSession, base: str) -> DataFrame:
    """Transactions assigned to the three expanding backtest folds as training or test rows."""
    feats = Inputs(spark, base).silver.select("id", "transaction_year")
    return backtest.expanding_folds(feats).select("fold", "id", "transaction_year", "role")


def baseline_backtest_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Backtest metrics of the training-mean predictor per fold."""
    inputs = backtest.model_input(Inputs(spark, base).features)
    return backtest.baseline_metrics(inputs)


def training_rows(inputs: DataFrame, fold: int = FIT_FOLD) -> DataFrame:
    """Model input rows in the training years of one fold."""
    for f, tr0, tr1, _, _ in presets.BACKTEST_FOLDS:
        if f == fold:
            return inputs.where(F.col("transaction_year").between(tr0, tr1))
    raise ValueError(f"no fold {fold}")


def fit(inputs: DataFrame) -> additive.AdditiveModel:
    """The additive price model fitted on model input rows."""
    return additive.fit_additive_model(
        inputs, presets.MODEL_FEATURES, "target", text_features=presets.MODEL_TEXT_FEATURES,
        shared_features=presets.MODEL_SHARED_FEATURES,
    )


def stored_terms(inp: Inputs) -> DataFrame:
    """The stored term table of the model fitted on the training years of fold 3."""
    return inp.stored(lambda: [fit(training_rows(backtest.model_input(inp.features))).term_table(inp.spark)], "model_terms")[0]


def stored_model(inp: Inputs) -> additive.AdditiveModel:
    """The model that scoring, explanation and forecasting share."""
    return additive.model_from_terms(stored_terms(inp), presets.MODEL_FEATURES, presets.MODEL_TEXT_FEATURES)


def fit_additive_model(spark: SparkSession, base: str) -> DataFrame:
    """Term table of the additive model fitted on the training years of fold 3."""
    return stored_terms(Inputs(spark, base))


def score_additive_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted total price of every model input row."""
    inp = Inputs(spark, base)
    return additive.score(backtest.model_input(inp.features), stored_model(inp))


def explain_global(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute contribution of each model term over its training rows."""
    return additive.explain_global(stored_terms(Inputs(spark, base)))


def explain_local(spark: SparkSession, base: str) -> DataFrame:
    """Each term's contribution to each transaction's predicted price."""
    inp = Inputs(spark, base)
    return additive.explain_local(backtest.model_input(inp.features), stored_model(inp))


def backtest_models(inputs: DataFrame) -> tuple[DataFrame, dict[int, additive.AdditiveModel]]:
    """(metrics per fold, fitted model per fold) of the out-of-time backtest.

    The three folds' models are trained together: each training row is given once per
    fold whose training years hold it, and one pair of passes fits all three.
    """
    assigned = backtest.expanding_folds(inputs)
    models = additive.fit_additive_models(
        assigned.where(F.col("role") == "train"), "fold", presets.MODEL_FEATURES, "target",
        text_features=presets.MODEL_TEXT_FEATURES, shared_features=presets.MODEL_SHARED_FEATURES,
    )
    scored = None
    for fold, *_ in presets.BACKTEST_FOLDS:
        test = assigned.where((F.col("fold") == fold) & (F.col("role") == "test"))
        part = additive.score(test, models[fold], keep=["fold", "target"])
        scored = part if scored is None else scored.unionByName(part)
    counts = [(fold, models[fold].n_rows) for fold, *_ in presets.BACKTEST_FOLDS]
    n_train = inputs.sparkSession.createDataFrame(counts, "fold int, n_train long")
    metrics = backtest.regression_metrics(scored, ["fold"])
    out = n_train.join(metrics, "fold").select(
        F.col("fold").cast("int"), "n_train", F.col("n_test").cast("long"), "mae", "mse", "rmse", "mape", "r2"
    )
    return out, models


def backtest_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-time backtest of the additive model over three expanding folds."""
    metrics, _ = backtest_models(backtest.model_input(Inputs(spark, base).features))
    return metrics


def backtest_pair_terms(spark: SparkSession, base: str) -> DataFrame:
    """Does the model predict better with pair terms? Both models' metrics per fold; the chosen
    pair terms and their scores are written as the table `pair_terms`."""
    inputs = backtest.model_input(Inputs(spark, base).features)
    main, models = backtest_models(inputs)
    assigned = backtest.expanding_folds(inputs)
    train = assigned.where(F.col("role") == "train")
    pairs, errors = pair_terms.fit_pair_terms(train, models, "fold", "target", shared_features=presets.MODEL_SHARED_FEATURES)
    keep(pair_terms.pair_table(spark, pairs), "pair_terms")
    scored = None
    for fold, model in models.items():
        test = assigned.where((F.col("fold") == fold) & (F.col("role") == "test"))
        part = pair_terms.score_with_pairs(test, model, pairs[fold], keep=["fold"])
        scored = part if scored is None else scored.unionByName(part)
    sizes = spark.createDataFrame([(fold, models[fold].n_rows, len(p.pairs)) for fold, p in pairs.items()], "fold int, n_train long, n_pairs long")
    with_pairs = backtest.regression_metrics(scored, ["fold"]).join(sizes, "fold").withColumn("model", F.lit("pairs"))
    both = main.withColumns({"model": F.lit("main"), "n_pairs": F.lit(0).cast("long")}).unionByName(with_pairs)
    train_mse = F.when(F.col("model") == "main", F.col("main_mse")).otherwise(F.col("pairs_mse")).alias("train_mse")
    return both.join(F.broadcast(errors), "fold").select(
        "fold", "model", "n_pairs", "n_train", F.col("n_test").cast("long"), train_mse, "mae", "mse", "rmse", "mape", "r2"
    )


# Reference SQL (DuckDB, tables registered as views under their names), used by the tests.

FOLDS_CTE_SQL = """,
folds AS (
  SELECT * FROM (VALUES (1, 'train', 2014, 2016), (1, 'test', 2017, 2019), (2, 'train', 2014, 2019),
    (2, 'test', 2020, 2022), (3, 'train', 2014, 2022), (3, 'test', 2023, 2025)) t(fold, role, y0, y1)
)
"""
MODEL_INPUT_TABLE_SQL = FEATURES_CTE_SQL + "SELECT id, transaction_price AS target, " + ", ".join(
    f'"{c}"' for c in presets.MODEL_FEATURES
) + " FROM features"
EXPANDING_FOLDS_SQL = FEATURES_CTE_SQL + FOLDS_CTE_SQL + """
SELECT CAST(f.fold AS INTEGER) AS fold, x.id, x.transaction_year, f.role
FROM features x JOIN folds f ON x.transaction_year BETWEEN f.y0 AND f.y1
"""
BASELINE_BACKTEST_METRICS_SQL = FEATURES_CTE_SQL + FOLDS_CTE_SQL + """,
assigned AS (
  SELECT f.fold, f.role, CAST(x.transaction_price AS DOUBLE) AS y
  FROM features x JOIN folds f ON x.transaction_year BETWEEN f.y0 AND f.y1
),
train AS (SELECT fold, count(*) AS n_train, avg(y) AS p FROM assigned WHERE role = 'train' GROUP BY 1),
test AS (
  SELECT a.fold, a.y, t.p, avg(a.y) OVER (PARTITION BY a.fold) AS ybar
  FROM assigned a JOIN train t USING (fold) WHERE a.role = 'test'
)
SELECT CAST(t.fold AS INTEGER) AS fold, t.n_train, count(*) AS n_test, avg(abs(y - p)) AS mae,
  avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
  avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
  CASE WHEN sum((y - ybar) * (y - ybar)) <> 0 THEN 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar)) END AS r2
FROM test JOIN (SELECT fold, n_train FROM train) t USING (fold) GROUP BY t.fold, t.n_train
"""
