from pyspark.sql import functions as F

import corpus_pipeline
from fitspark.llm.common import table
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = data_dir("sf0.001")
    docs = table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_one_row_is_left_of_copies_and_of_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    near = text + " more"
    rows = [(1, text), (1, text), (1, text), (2, near), (3, text), (4, "another text altogether"), (4, "another text altogether")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 4]
