import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark):
    """Documents from (id, text) pairs; further columns are filled in."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)

    return make


@pytest.fixture()
def odd_docs(spark, odd):
    """The odd documents with columns whose names operators might use themselves."""
    from pyspark.sql import functions as F

    names = ["id", "row", "text_", "score", "size", "fingerprint", "shard", "line", "at", "taken", "item", "window", "weight"]
    names += ["of", "doc", "_id", "_kept", "_leaking", "_of", "_of_version", "_bits", "_taken", "_size"]
    return spark.read.parquet(f"{odd}/documents.parquet").withColumns({n: F.lit("clash") for n in names})
