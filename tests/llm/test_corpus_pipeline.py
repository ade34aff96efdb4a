"""The corpus pipeline from end to end, on the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_one_of_each_and_no_leaks(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "shard"]
    assert out.where("shard is null").count() == 0
    again = out.select(docs.columns).distinct()
    assert 0 < again.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:  # nothing is left for the filters to find
        assert stage(spark, again, sf0001).count() == again.count()


def test_rows_without_an_id_stay_and_rows_delivered_twice_count_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) > 300").orderBy("doc_id").limit(40)
    no_id = docs.withColumn("doc_id", F.lit(None).cast(docs.schema["doc_id"].dataType))
    expected = corpus_pipeline.keep_one_of_similar(spark, docs, sf0001).count()
    assert corpus_pipeline.keep_known_languages(spark, no_id, sf0001).count() == corpus_pipeline.keep_known_languages(spark, docs, sf0001).count() > 0
    for rows in (no_id, docs.union(docs), docs.union(no_id)):
        kept = corpus_pipeline.keep_one_of_similar(spark, rows, sf0001)
        assert kept.count() == expected and kept.columns == docs.columns


def test_columns_of_any_name_pass_all_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    names = ["copies", "row_key", "row", "key1", "class_id", "lang_pred", "items", "a.b c"]
    wide = docs.select("*", *[F.col("doc_id").alias(name) for name in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, wide, sf0001)
        assert out.columns == wide.columns
        assert out.where(F.col("`a.b c`") != F.col("doc_id")).count() == 0 < out.count()
        assert out.count() == stage(spark, docs, sf0001).count()
