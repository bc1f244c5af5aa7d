"""Stored tables: found again while the inputs stay the same, made anew when they change."""

from pyspark.sql import functions as F

from wardcast.plans import model, stored


def test_tables_are_made_once_per_state_of_the_inputs(spark, tmp_path):
    folder, made = str(tmp_path / "inputs"), []

    def make():
        made.append(1)
        return [spark.read.parquet(f"{folder}/deals").withColumn("twice", F.col("id") * 2), spark.range(1)]

    def ask():
        state = stored.input_state(spark, folder, ["deals", "stations"])
        return stored.find_or_make(spark, state, make, "doubled", "one")

    spark.range(3).write.parquet(f"{folder}/deals")
    first, again = ask(), ask()
    assert len(made) == 1 and [t.inputFiles() for t in first] == [t.inputFiles() for t in again]
    spark.range(3, 5).write.mode("append").parquet(f"{folder}/deals")
    assert {r["twice"] for r in ask()[0].collect()} == {0, 2, 4, 6, 8} and len(made) == 2


def test_a_failed_job_leaves_no_entry(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "deals"))
    state = stored.input_state(spark, str(tmp_path), ["deals"])
    broken = spark.range(1).select(F.raise_error(F.lit("stop")).alias("x"))
    try:
        stored.find_or_make(spark, state, lambda: [spark.range(1), broken], "good", "broken")
    except Exception as error:
        assert "stop" in str(error)
    assert stored.find(spark, state, "good", "broken") is None


def test_explanations_sum_to_the_predictions_of_another_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    scored = model.score_additive_model(spark, folder)
    parts = model.explain_local(spark, folder).groupBy("id").agg(F.sum("contribution").alias("total"))
    both = scored.join(parts, "id")
    assert both.count() == scored.count() > 0
    assert both.where(F.abs(F.col("prediction") - F.col("total")) > 1e-3).count() == 0
