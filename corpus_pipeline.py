"""From crawled documents to a training mixture, stage by stage.

Each stage is a function of ``(spark, docs, folder)``: it gets what the stage
before it kept and may read other tables of the dataset folder.  All stages
but the last return the columns of ``documents``; the last returns the mixture
with its repetitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recibo import session
from recibo.llm import decontaminate, jobs, language, line_dedup, mixing, simhash
from recibo.sources.tables import read_dataset_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    return language.keep_identified(docs, language.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the earliest of lines that are equal or one word apart."""
    shorter = line_dedup.remove_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontaminate.drop_leaking(docs, read_dataset_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out sources until their words are near the target weights."""
    return mixing.repeat_documents(docs, mixing.mix(docs, jobs.MIX_WEIGHTS, share=1.5, max_epochs=2.0))


STAGES = [
    ("language", identify_language),
    ("lines", remove_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as a table that the next one reads."""
    session.ensure_checkpoint_dir(spark)
    docs, work = read_dataset_table(spark, folder, "documents"), session.work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
