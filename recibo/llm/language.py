"""Language identification with naive Bayes over hashed character n-grams.

Training counts each language's n-grams in hash buckets with a grouped sum,
so the model is one row of log-probabilities per bucket and its size depends
on the languages and buckets alone, never on the corpus.  It is broadcast and
scores whole texts in numpy, many texts per call.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Longest stretch of text looked at in one numpy call.
_BLOCK_CHARS = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by bucket and language; the last row is all zeros."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray
    gram: int


def _blocks(texts: list[str], gram: int) -> Iterator[tuple[list[int], list[str]]]:
    """Padded lower-case pieces of whole texts, with the text each comes from.

    Long texts are cut into pieces that overlap by ``gram - 1`` characters, so
    every n-gram is met exactly once.
    """
    owners, pieces, held = [], [], 0
    for i, text in enumerate(texts):
        padded = f" {text.lower()} ".ljust(gram)
        for at in range(0, len(padded) - gram + 1, _BLOCK_CHARS):
            owners.append(i)
            pieces.append(padded[at : at + _BLOCK_CHARS + gram - 1])
            held += len(pieces[-1])
            if held >= _BLOCK_CHARS:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces


def _buckets(pieces: list[str], gram: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every character, and where each piece starts.

    Positions whose n-gram would run into the next piece get bucket ``buckets``.
    """
    codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(p) for p in pieces])
    mixed = np.zeros(len(codes), np.uint64)
    for k in range(gram):
        mixed[: len(codes) - k] = (mixed[: len(codes) - k] + codes[k:]) * np.uint64(0x9E3779B97F4A7C15)
    found = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    for k in range(1, gram):
        found[ends - k] = buckets
    return found, np.concatenate(([0], ends[:-1]))


def train(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_key: str = "doc_id",
    gram: int = 3,
    buckets: int = 1 << 16,
    max_rows: int = 20_000,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the classifier on labelled rows of ``docs``.

    Rows with a null text or label teach nothing.  Of more than ``max_rows``
    labelled rows, a share chosen by the hash of ``sample_key`` (about
    ``max_rows`` rows) is used; the key serves for nothing else.  Without any
    labelled row the model has no language and finds every text undetermined.
    """
    rows = docs.select(
        F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(F.col(sample_key), F.lit(7)).alias("key")
    ).filter("text IS NOT NULL AND label IS NOT NULL")
    total = rows.count()
    if total > max_rows:
        rows = rows.filter(F.pmod("key", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, texts in frame.groupby("label")["text"]:
                sums = np.zeros(buckets + 1, np.int64)
                for _, pieces in _blocks(texts.tolist(), gram):
                    sums += np.bincount(_buckets(pieces, gram, buckets)[0], minlength=buckets + 1)
                sums[buckets] = len(texts)  # the spare bucket carries the number of texts
                used = np.flatnonzero(sums)
                yield pd.DataFrame({"label": name, "bucket": used, "n": sums[used]})

    counted = (
        rows.select("label", "text")
        .mapInPandas(count, "label string, bucket long, n long")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counted["label"].unique())
    table = np.zeros((buckets + 1, len(languages)))
    table[counted["bucket"], [languages.index(x) for x in counted["label"]]] = counted["n"]
    priors = np.log(table[buckets] / max(1, table[buckets].sum())) if languages else np.zeros(0)
    table[buckets] = 0
    weights = np.log((table + smoothing) / (table.sum(axis=0) + smoothing * buckets))
    weights[buckets] = 0
    return LanguageModel(languages, weights, priors, gram)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Most probable language of each whole text and its posterior probability."""
    worded = [i for i, t in enumerate(texts) if t is not None and model.languages and any(map(str.isalpha, t))]
    scores = np.zeros((len(texts), len(model.languages)))
    buckets = len(model.weights) - 1
    for owners, pieces in _blocks([texts[i] for i in worded], model.gram):
        found, starts = _buckets(pieces, model.gram, buckets)
        np.add.at(scores, [worded[i] for i in owners], np.add.reduceat(model.weights[found], starts, axis=0))
    names, certain = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if worded:
        own = scores[worded] + model.priors
        odds = np.exp(own - own.max(axis=1, keepdims=True))
        certain[worded] = odds.max(axis=1) / odds.sum(axis=1)
        for i, best in zip(worded, own.argmax(axis=1)):
            names[i] = model.languages[best]
    return names, certain


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct column ``lang, score`` for the whole text of each row.

    ``lang`` is a language of the model, or ``und`` with score 0 when the text
    is null or has no letter.  Nothing but the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, certain = classify([None if t is None else t for t in batch], shared.value)
            yield pd.DataFrame({"lang": names, "score": certain})

    return of_text(docs[text])


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text has a language, found with ``least_score`` or more."""
    found = predict(docs, model, text)
    return docs.filter((found["lang"] != UNDETERMINED) & (found["score"] >= least_score))
