import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_from_documents_to_mixture(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    mixture = corpus_pipeline.run(spark, small)
    assert mixture.columns == [*docs.columns, "repetition"]
    counts = mixture.groupBy("doc_id").agg(F.max("repetition").alias("n")).collect()
    assert 0 < len(counts) <= docs.count() and max(r["n"] for r in counts) == 2


def test_each_stage_takes_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert docs.count() * 0.5 < kept.count() <= docs.count()
