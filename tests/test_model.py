"""The additive model on a planted additive signal: laws of the term table, scoring and explanation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardcast.operators import additive
from wardcast.operators.backtest import regression_metrics


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(11)
    n = 4000
    ward = rng.choice(["a", "b", "c", "d"], n)
    year = rng.integers(2014, 2026, n)
    area = rng.integers(20, 150, n).astype(float)
    area[rng.random(n) < 0.05] = np.nan
    effect = {"a": 0.0, "b": 5.0, "c": -3.0, "d": 8.0}
    y = 50 + np.array([effect[w] for w in ward]) + 0.4 * (year - 2014) + 0.2 * np.nan_to_num(area, nan=60.0) + rng.normal(0, 1, n)
    rows = [(str(i), w, int(yr), None if np.isnan(a) else float(a), float(t)) for i, (w, yr, a, t) in enumerate(zip(ward, year, area, y))]
    return spark.createDataFrame(rows, "id string, ward string, year long, area double, target double")


def test_term_laws_and_accuracy(spark, planted):
    train = planted.where(F.col("year") <= 2022)
    model = additive.fit_additive_model(train, ["ward", "year", "area"], "target", text_features=["ward"])
    terms = model.term_table(spark).toPandas()
    assert set(terms["term"]) == {"intercept", "ward", "year", "area"}
    mean = train.agg(F.avg("target")).first()[0]
    assert abs(terms.loc[terms.term == "intercept", "score"].iloc[0] - mean) < 1e-9
    for name, part in terms[terms.term != "intercept"].groupby("term"):
        assert abs((part.score * part.n_rows).sum() / part.n_rows.sum()) < 1e-6 * abs(mean)
    scored = additive.score(planted, model, keep=["id", "year", "target"])
    test = scored.where(F.col("year") > 2022)
    m = regression_metrics(test.withColumn("g", F.lit(1)), ["g"]).first()
    base = test.agg(F.avg(F.abs(F.col("target") - F.lit(mean)))).first()[0]
    assert m["mae"] < base
    tr = scored.where(F.col("year") <= 2022).agg(F.avg((F.col("target") - F.col("prediction")) ** 2), F.var_pop("target")).first()
    assert tr[0] < tr[1]


def test_explanations_sum_to_prediction_and_survive_repartition(spark, planted):
    model = additive.fit_additive_model(planted, ["ward", "year", "area"], "target", text_features=["ward"])
    pred = {r["id"]: r["prediction"] for r in additive.score(planted.repartition(7), model).collect()}
    local = additive.explain_local(planted, model).groupBy("id").agg(F.sum("contribution").alias("s")).collect()
    assert all(abs(r["s"] - pred[r["id"]]) < 1e-6 for r in local)
    unseen = spark.createDataFrame([("z", "zz", 2030, 500.0)], "id string, ward string, year long, area double")
    row = additive.explain_local(unseen, model).where(F.col("term") == "ward").first()
    assert row["contribution"] == 0.0
    imp = additive.explain_global(model.term_table(spark)).collect()
    assert all(r["importance"] >= 0 for r in imp)


def test_model_round_trips_through_its_term_table(spark, planted):
    model = additive.fit_additive_model(planted, ["ward", "year", "area"], "target", text_features=["ward"])
    again = additive.model_from_terms(model.term_table(spark), ["ward", "year", "area"], ["ward"])
    a = additive.score(planted, model).withColumnRenamed("prediction", "a")
    b = additive.score(planted, again).withColumnRenamed("prediction", "b")
    assert a.join(b, "id").where(F.abs(F.col("a") - F.col("b")) > 1e-6).count() == 0


def test_partitioning_does_not_move_the_fit(spark, planted):
    fits = [additive.fit_additive_model(planted.repartition(n), ["ward", "year", "area"], "target", text_features=["ward"]) for n in (5, 16)]
    a, b = ([(t.name, t.cuts) for t in f.terms] for f in fits)
    assert a == b
    tables = [f.categories.toPandas().sort_values("category").reset_index(drop=True) for f in fits]
    assert tables[0]["category"].equals(tables[1]["category"]) and np.allclose(tables[0]["score"], tables[1]["score"])


def test_every_category_has_a_score_of_its_own(spark):
    """3,000 categories, more than there are bins, each with an effect of its own; NULL is one more."""
    rows = [(f"{i}-{k}", None if i == 0 else f"c{i}", float((i * 37) % 101)) for i in range(3000) for k in range(4)]
    df = spark.createDataFrame(rows, "id string, kind string, target double").withColumn("size", F.lit(1.0))
    model = additive.fit_additive_model(df, ["kind", "size"], "target", text_features=["kind"])
    terms = model.term_table(spark).where("term = 'kind'")
    assert terms.count() == 3000 and terms.where("n_rows <> 4").count() == 0
    assert terms.where("bin_label is null").count() == 1
    error = additive.score(df, model, keep=["target"]).agg(F.avg(F.pow(F.col("target") - F.col("prediction"), F.lit(2))), F.var_pop("target")).first()
    assert error[0] < 0.01 * error[1]
    unseen = spark.createDataFrame([("z", "new", 1.0)], "id string, kind string, size double")
    assert additive.explain_local(unseen, model).where("term = 'kind'").first()["contribution"] == 0.0


def test_much_free_text_does_not_shuffle_rows_for_short_category_lists(spark, tmp_path, monkeypatch):
    rows = spark.range(3000).select("id", F.concat(F.lit("note "), "id").alias("note"), (F.col("id") % 3).cast("string").alias("ward"))
    notes = rows.select(F.lit("note").alias("term"), F.col("note").alias("category"), F.col("id").cast("double").alias("score"))
    wards = spark.createDataFrame([("ward", str(i), float(-i)) for i in range(3)], notes.schema)
    notes.union(wards).write.parquet(str(tmp_path / "categories"))
    monkeypatch.setattr(additive, "DEFAULT_BROADCAST_BYTES", 10_000)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1000")
    try:
        found = additive.look_up(rows, spark.read.parquet(str(tmp_path / "categories")), ["ward", "note"], "score", "_s")
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert found.where("_s0 = -(id % 3) and _s1 = id").count() == 3000
    finally:
        spark.conf.set(limit, before)
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1


def test_metrics_read_the_predictions_once(spark):
    scored = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 8.0, 7.0), ("b", 4.0, 5.0), ("b", 4.0, 4.0)], "g string, target double, prediction double")
    metrics = regression_metrics(scored, ["g"])
    assert "Join" not in metrics._jdf.queryExecution().optimizedPlan().toString()
    r2 = {r["g"]: r["r2"] for r in metrics.collect()}
    assert abs(r2["a"] - (1 - 2 / 26)) < 1e-12 and r2["b"] is None


def test_sums_of_whole_targets_need_no_decimals(spark):
    rows = spark.createDataFrame([("a", 30_000_001, 0.1), ("a", 5, 0.2), ("b", 7, 0.4)], "ward string, price long, share double")
    assert [rows.select(additive._exact(rows, c).alias(c)).dtypes[0][1] for c in ("price", "share")] == ["bigint", "decimal(28,10)"]
    model = additive.fit_additive_model(rows, ["ward"], "price", text_features=["ward"])
    assert model.intercept == 30_000_013 / 3


@pytest.mark.parametrize("shared, most_kinds, most_counts", [([], 4096, 21), ([0, 1, 2], 4096, 13), ([2, 0, 1], 5, 18), (range(6), 4096, 7)])
def test_shared_features_are_counted_once_for_many_rows(monkeypatch, shared, most_kinds, most_counts):
    rng = np.random.default_rng(5)
    ward, y, sizes = rng.integers(0, 6, 2000), rng.normal(size=2000), [6, 3, 2, 4, 5, 4]
    bins = np.stack([ward, ward // 2, ward // 3, *(rng.integers(0, size, 2000) for size in sizes[3:])])
    monkeypatch.setattr(additive, "MOST_KINDS", most_kinds)
    count, calls = np.bincount, []
    monkeypatch.setattr(np, "bincount", lambda *args, **options: calls.append(1) or count(*args, **options))
    for weight in (None, y):
        calls.clear()
        total = np.zeros((24, 24))
        additive.add_pairs([total], [weight], bins, sizes, shared)
        inside = np.concatenate([b[None] == np.arange(size)[:, None] for b, size in zip(bins, sizes)]).astype(float)
        assert np.allclose(np.triu(total), np.triu(inside * (1 if weight is None else weight) @ inside.T))
        assert len(calls) <= most_counts


def test_leftovers_of_categories_are_summed_inside_the_tasks(spark):
    rows = spark.range(0, 900, 1, 1).selectExpr("cast(id % 2 as int) _fold", "cast(id as double) _y", "nullif(concat('c', id % 3), 'c0') layout", "cast(id % 3 as double) _x0")
    models = {fold: [additive.Term("layout", [1.0, 2.0], 0.0, 2.0, np.array([0.0, 10.0, 20.0, 30.0]) + fold)] for fold in (0, 1)}
    found = {(r["_fold"], r["category"]): r for r in additive.category_leftovers(rows, models, ["layout"]).collect()}
    assert len(found) == 6 and sum(r["n_rows"] for r in found.values()) == 900
    for (fold, category), r in found.items():
        k = int((category or "c0")[1:])
        start = 10.0 * (k + 1) + fold
        assert r["start"] == start and r["left"] == sum(i - start for i in range(900) if i % 2 == fold and i % 3 == k)
