"""Toxicity by class-conditional Kneser-Ney models over the letters of a word.

One model is trained on toxic and one on ordinary documents.  Each predicts a
letter from the letters before it in the word, with discounted counts.  What
the discount takes goes to the next shorter context, where both models share
the number of different letters that a sequence follows; so an expression that
neither class knows well has nearly the same likelihood in both and weighs
little.  Reading words letter by letter lets an unseen ending share what its
stem has shown.  In a long word the context slides along, and an unseen
compound is read by the known words in it.  Context does not cross words: an
expression whose words are all ordinary does not stand out.

Letters are counted on the executors; only the log ratios of sequences that
enough documents hold come to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import column_of, held_out, labelled_sample, stored
from wardline.sources.tables import scan_table

FIT_ROWS = 8000
TOXIC_FROM = 0.3
WORD_END, INSIDE = "\n", "\t"
CACHED_WORDS = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios (toxic to ordinary) of letters after their context, and the calibration."""

    ratios: dict[str, float]
    order: int
    margin: float
    slope: float
    intercept: float

    def word_ratio(self, word: str) -> float:
        """Sum of the letters' log ratios; 0 within ``margin``, where shared counts decide.

        Where the letters so far are not known to go on like this, the context
        drops its first letters until the rest begins a known word.  What is
        read from there on counts as far as it is a whole word.
        """
        word, start, part, whole, total = word + WORD_END, 0, 0.0, 0.0, 0.0
        for end in range(1, len(word) + 1):
            step = self.ratios.get(_context(word, start, end - 1, self.order) + word[end - 1])
            if step is None:
                total += self._beyond(whole if start else part)
                start, part, whole = max(start + 1, end - self.order), 0.0, 0.0
                while start < end and word[start:end] not in self.ratios:
                    start += 1
                part = sum(self.ratios[word[start:n]] for n in range(start + 1, end + 1))
            else:
                part += step
            if start and end < len(word):
                closing = self.ratios.get(_context(word, start, end, self.order) + WORD_END)
                whole = whole if closing is None else part + closing
        return total + self._beyond(part)

    def _beyond(self, ratio: float) -> float:
        return ratio if abs(ratio) > self.margin else 0.0

    def evidence(self, text: str, cache: dict[str, float]) -> float:
        """Difference of the whole text's log-likelihoods over the root of its word count."""
        words = text.lower().split()
        if len(cache) > CACHED_WORDS:
            cache.clear()
        total = 0.0
        for word in words:
            ratio = cache.get(word)
            if ratio is None:
                ratio = cache[word] = self.word_ratio(word)
            total += ratio
        return total / math.sqrt(len(words) or 1)

    def score(self, evidence: Column) -> Column:
        """Calibrated chance (0 to 1) that a text with this evidence is toxic."""
        return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), self.slope * evidence + self.intercept))))


def _context(word: str, start: int, end: int, order: int) -> str:
    """What the letter at ``end`` is read after: all letters from ``start``, or the last ones, marked, in a long word."""
    return word[start:end] if end - start < order else INSIDE + word[end - order + 1:end]


def letter_counts(sample: DataFrame, order: int) -> DataFrame:
    """Documents of each class (``n0``, ``n1``) per letter sequence: a letter after its context, both in ``run``."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"(?U)\s+"))).alias("word")
    words = sample.select("label", word).where("word <> ''").groupBy(F.concat("word", F.lit(WORD_END)).alias("word")).agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"), F.count(F.when(F.col("label") == 1, 1)).alias("n1"))
    runs = F.expr(f"""explode(transform(sequence(1, length(word)), i ->
        if(i <= {order}, substr(word, 1, i), concat('{INSIDE}', substr(word, i - {order} + 1, {order}))))) as run""")
    return words.select(runs, "n0", "n1").groupBy("run").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def log_ratios(runs: DataFrame, discount: float, least: int) -> DataFrame:
    """``run`` and its ``ratio``, the log of its chance in toxic over that in ordinary documents.

    Runs in fewer than ``least`` documents are left out.
    """
    size = F.length("run")
    runs = stored(runs.select("run", "n0", "n1", F.substring("run", F.lit(1), size - 1).alias("context"),
                              F.substring("run", F.lit(2), size - 1).alias("short"), F.substring("run", F.lit(2), size - 2).alias("short_context")))
    contexts = runs.groupBy("context").agg(*[F.sum(c).alias(f"seen{c[1]}") for c in ("n0", "n1")],
                                           *[F.sum(F.least(F.col(c), F.lit(discount))).alias(f"taken{c[1]}") for c in ("n0", "n1")])
    endings = runs.groupBy("short").agg(F.count("*").alias("endings"))
    kinds = runs.groupBy("short_context").agg(F.count("*").alias("kinds"))
    known = runs.where(F.col("n0") + F.col("n1") >= least).join(contexts, "context").join(endings, "short").join(kinds, "short_context")
    shared = F.when(F.col("context") == "", (F.col("n0") + F.col("n1")) / (F.col("seen0") + F.col("seen1"))).otherwise(F.col("endings") / F.col("kinds"))

    def chance(c: int) -> Column:
        own = F.greatest(F.col(f"n{c}") - discount, F.lit(0.0)) + F.col(f"taken{c}") * shared
        return F.when(F.col(f"seen{c}") > 0, own / F.nullif(f"seen{c}", F.lit(0))).otherwise(shared)

    return known.select("run", F.log(chance(1) / chance(0)).alias("ratio"))


def calibrate(evidence: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic fit (Newton steps with a small ridge)."""
    x = np.column_stack([evidence, np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 1e-2, x.T @ (p - labels) + 1e-2 * beta)
        beta -= np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def evidence_of(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Evidence column for whole texts; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, cache = shared.value, {}
        yield from column_of(batches, lambda t: known.evidence(t, cache))

    return read(text.cast("string"))


def fit(sample: DataFrame, order: int = 8, discount: float = 3.0, margin: float = 4.0, least: int = 4) -> ToxicityModel:
    """Train both class models and their calibration on ``sample(text, label)``.

    ``discount`` is taken off every count and given to the shared backoff;
    letters seen in their context in fewer than ``least`` documents back off
    entirely.  Without an example of each class nothing is learnt: every text
    scores nearly 1 if all examples are toxic, else nearly 0.
    """
    sample = stored(sample)
    classes = {r[0] for r in sample.select("label").distinct().collect()}
    if classes != {0, 1}:
        return ToxicityModel({}, order, margin, 0.0, 30.0 if classes == {1} else -30.0)
    known = log_ratios(letter_counts(sample, order), discount, least).toPandas()
    model = ToxicityModel(dict(zip(known.run.tolist(), known.ratio.tolist())), order, margin, 1.0, 0.0)
    found = sample.select(evidence_of(sample.sparkSession, model, F.col("text")).alias("evidence"), "label").toPandas()
    slope, intercept = calibrate(found.evidence.to_numpy(), found.label.to_numpy(float))
    return replace(model, slope=slope, intercept=intercept)


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Score column (0 to 1) for whole texts; null counts as empty."""
    return model.score(evidence_of(spark, model, text))


def fit_documents(spark: SparkSession, root: str, rows: int = FIT_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents outside the held-out quarter."""
    return fit(labelled_sample(spark, root, "toxic", 4, 2, rows))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that score below the toxicity threshold, columns unchanged."""
    return docs.where(toxicity(spark, fit_documents(spark, root), F.col("text")) < TOXIC_FROM)


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    scores = toxicity(spark, fit_documents(spark, root), F.col("text"))
    return (scan_table(spark, root, "documents").select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), scores.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
