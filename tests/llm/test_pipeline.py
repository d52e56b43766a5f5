import os

import corpus_pipeline


def test_pipeline_over_all_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    pieces = corpus_pipeline.run(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < pieces.select("doc_id").distinct().count() <= documents.count()
    assert pieces.where("length * 4 <> length(ids)").count() == 0


def test_stages_keep_the_columns_of_documents(spark, documents, data_root):
    table = documents([(1, "one two three"), (1, "one two three"), (2, None), (None, ""), (3, "x " * 20_000)])
    for given in (table, table.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, given, os.path.join(data_root, "sf0.001")).columns == given.columns
