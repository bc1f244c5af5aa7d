"""The corpus pipeline on the small tables."""

import os

from corpus_pipeline import STAGES
from wardcast.llm.common import stored


def test_stages_keep_the_columns_and_most_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        after = docs.count()
        assert docs.columns == columns and 0.7 * before < after <= before, name
        before = after
    assert stored(STAGES[-1][1](spark, docs, folder), "stage").count() == before
