"""Model input selection, expanding-window folds and out-of-time accuracy metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcast import presets

EPSILON = 2.220446049250313e-16


def model_input(features: DataFrame, target: str = "transaction_price", key: str = "id") -> DataFrame:
    """`id`, `target` and the model features in the feature table's column order."""
    return features.select(key, F.col(target).alias("target"), *presets.MODEL_FEATURES)


def fold_table(spark, folds=presets.BACKTEST_FOLDS) -> DataFrame:
    """(fold, role, first year, last year) of each expanding fold."""
    rows = []
    for fold, tr0, tr1, te0, te1 in folds:
        rows.append((fold, "train", tr0, tr1))
        rows.append((fold, "test", te0, te1))
    return spark.createDataFrame(rows, "fold int, role string, y0 long, y1 long")


def expanding_folds(df: DataFrame, year_col: str = "transaction_year", folds=presets.BACKTEST_FOLDS) -> DataFrame:
    """Rows assigned to each fold as training or test rows by year; other years fall in no fold."""
    table = F.broadcast(fold_table(df.sparkSession, folds))
    return df.join(table, (F.col(year_col) >= F.col("y0")) & (F.col(year_col) <= F.col("y1"))).drop("y0", "y1")


def regression_metrics(scored: DataFrame, by: Sequence[str], y: str = "target", p: str = "prediction") -> DataFrame:
    """MAE, MSE, RMSE, MAPE (a fraction, denominator floored at machine epsilon) and R² per group.

    R² uses the group's own mean and is NULL when the group's total sum of squares is 0.
    """
    by = list(by)
    e = F.col(y).cast("double") - F.col(p)
    # The variance gives the sum of squares around the mean in the same pass as all other sums.
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e) / F.greatest(F.abs(F.col(y).cast("double")), F.lit(EPSILON))).alias("mape"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(F.col(y).cast("double")) * F.count(y)).alias("_sst"),
    )
    return agg.select(
        *by,
        "n_test",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mape",
        F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def baseline_metrics(inputs: DataFrame, folds=presets.BACKTEST_FOLDS) -> DataFrame:
    """Metrics per fold of the predictor that always predicts the training mean target."""
    assigned = expanding_folds(inputs, folds=folds)
    train = assigned.where(F.col("role") == "train").groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(F.col("target").cast("double")).alias("prediction")
    )
    test = assigned.where(F.col("role") == "test").join(F.broadcast(train), "fold")
    metrics = regression_metrics(test, ["fold"])
    return train.select("fold", "n_train").join(metrics, "fold").select(
        F.col("fold").cast("int"), F.col("n_train").cast("long"), F.col("n_test").cast("long"), "mae", "mse", "rmse", "mape", "r2"
    )
