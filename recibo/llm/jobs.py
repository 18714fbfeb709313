"""Corpus jobs over a dataset folder: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recibo import session
from recibo.llm import collocations, decontaminate, language, lexical_search, licences, line_dedup, mixing, neighbours, repeats, simhash, warc
from recibo.sources.tables import read_dataset_table

# Shares at which sources are mixed, dealt out in turn by source name.
MIX_WEIGHTS = (3.0, 1.0, 2.0)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    session.ensure_checkpoint_dir(spark)
    return read_dataset_table(spark, root, name)


def held_out(id: str = "doc_id"):
    """Whether a document is kept from training, so predictions can be judged on it."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, root, "documents")
    found = language.predict(docs, language.train(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mixture takes of each document: 150% of the corpus, two passes at most."""
    taken = mixing.mix(_table(spark, root, "documents"), MIX_WEIGHTS, share=1.5, max_epochs=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.group_near_copies(_table(spark, root, "documents"), shingle_words=3, radius=3)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Crawled pages written as WARC archives, made seekable and read back."""
    records = warc.archive_pages(_table(spark, root, "pages"), session.work_dir(spark, "warc"))
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, as they are or with other values."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier line repeats."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that documents carry, as their whole text or anywhere in it."""
    return licences.find_licences(_table(spark, root, "documents"), licences.licence_templates(spark))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    cut = repeats.remove_repeats(_table(spark, root, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=20)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_phrases(_table(spark, root, "documents"), top=2000, least=10)
