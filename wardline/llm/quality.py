"""Document quality by averaged subword vectors and a softmax output.

Every word, and every run of three and of four bytes, has a learned vector
found by hashing.  A document is the average of its vectors, and a softmax
layer turns the average into class chances.  The vectors and the layer are
trained together by stochastic gradient descent.  Because averaging and the
layer are linear, scoring needs one number per feature: its vector's
projection on the difference of the two output rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import column_of, held_out, labelled_sample
from wardline.sources.tables import scan_table

FIT_ROWS = 4000
GOOD_FROM = 0.5
BUCKET_BITS = 18
BYTES_AT_ONCE = 1 << 20
AGAIN = b" again"  # stands for a word equal to the one before it; no word holds a space


def _hashed(values: np.ndarray) -> np.ndarray:
    return (values.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def features(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of a whole text's words and byte runs, in bounded parts."""
    raw = text.encode()
    words = raw.split()
    words = [AGAIN if word == before else word for before, word in zip([b""] + words, words)]
    yield _hashed(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)))
    for at in range(0, len(raw), BYTES_AT_ONCE):
        part = np.frombuffer(raw[at:at + BYTES_AT_ONCE + 3], np.uint8).astype(np.uint32)
        last = at + BYTES_AT_ONCE + 3 >= len(raw)
        three = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        yield _hashed(three if last else three[:-1])
        yield _hashed((three[:-1] | part[3:] << 24) + np.uint32(1))
        if last:
            break


@dataclass(frozen=True)
class QualityModel:
    """Projection of every hashed feature on the output layer, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Chance (0 to 1) that a whole text is of good quality."""
        total, count = 0.0, 0
        for part in features(text):
            total += float(self.weights[part].sum())
            count += len(part)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


def fit(texts: list[str], labels: list[int], size: int = 8, epochs: int = 5, rate: float = 0.5,
        seed: int = 7) -> QualityModel:
    """Train vectors of ``size`` numbers and the output layer on labelled texts.

    Steps are scaled by the squared norms of a document's feature shares and
    of the layer, so short, long and repetitive texts all move their average by the
    same amount.  The rarer class weighs up to five times more.  Without
    examples every text scores one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    output, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        found, counts = np.unique(np.concatenate(list(features(text))), return_counts=True)
        docs.append((found, (counts / max(counts.sum(), 1)).astype(np.float32)))
    share = np.bincount(np.array(labels, int), minlength=2) / max(len(labels), 1)
    weight = 0.5 / np.maximum(share, 1e-9)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(docs)):
            found, mean = docs[i]
            hidden = mean @ vectors[found]
            logits = hidden @ output + bias
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            error *= np.float32(step * min(weight[labels[i]], 5.0))
            back, back_norm = output @ error, np.square(output).sum()
            output -= np.outer(hidden, error) / (1 + hidden @ hidden)
            bias -= error * np.float32(0.1)
            vectors[found] -= np.outer(mean / np.float32(max(mean @ mean, 1e-6)), back / (1 + back_norm))
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def quality(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score column (0 to 1) for whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from column_of(batches, shared.value.score)

    return scored(text.cast("string"))


def fit_documents(spark: SparkSession, root: str, rows: int = FIT_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled documents outside the held-out third."""
    sample = labelled_sample(spark, root, "quality", 3, 1, rows).toPandas()
    return fit(sample.text.tolist(), sample.label.tolist())


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that score as good quality, columns unchanged."""
    return docs.where(quality(spark, fit_documents(spark, root), F.col("text")) >= GOOD_FROM)


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    scores = quality(spark, fit_documents(spark, root), F.col("text"))
    return (scan_table(spark, root, "documents").select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), scores.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
