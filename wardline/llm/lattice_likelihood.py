"""Document likelihood over all subword segmentations of every word.

Word counts of the training documents give the pieces of an existing
vocabulary their probabilities (expectation maximisation over the lattices of
the distinct words).  A document's likelihood sums over every segmentation of
every word, so it does not depend on how a tokenizer would cut it.

Each distinct word is scored once.  Words that make up at least one in
``FREQUENT`` of all tokens, at most that many by definition, are sent to every
task; the rest of each document's words meet their scores in a join, whose
keys are all rare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import held_out, stored
from wardline.llm.subwords import Vocabulary, build_lattice, expected_pieces, load_vocabulary, vocabulary_file
from wardline.sources.tables import scan_table

FREQUENT = 1_000_000
ROUNDS = 3
WORDS_AT_ONCE = 2_000  # their lattices fit a core's cache
COUNTED_AT_ONCE = 500_000
UNSEEN = 0.01


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word``, its count in training documents (``trained``) and in all (``total``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())

        def table() -> pd.DataFrame:
            words = list(counts[0].keys() | counts[1].keys())
            trained = [counts[0][w] for w in words]
            return pd.DataFrame({"word": [w.decode() for w in words], "trained": trained,
                                 "total": [t + counts[1][w] for t, w in zip(trained, words)]})

        for batch in batches:
            for text, apart in zip(batch["text"], batch["held_out"]):
                counts[int(apart)].update(_words(text))
                if len(counts[0]) + len(counts[1]) > COUNTED_AT_ONCE:
                    yield table()
                    counts = (Counter(), Counter())
        if counts[0] or counts[1]:
            yield table()

    return (docs.select("text", "held_out").mapInPandas(count, "word string, trained long, total long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), WORDS_AT_ONCE):
            yield batch.iloc[at:at + WORDS_AT_ONCE]


def fit_scores(words: DataFrame, ends: int, vocabulary: Vocabulary) -> tuple[Vocabulary, float]:
    """Piece scores after ``ROUNDS`` of expectation maximisation, and the log score of a text's end.

    Only expected counts of the vocabulary's pieces reach the driver.
    """
    end = np.log(0.01)
    for _ in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(vocabulary)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            known = shared.value
            uses, of_bytes = np.zeros(len(known.scores)), 0.0
            for part in _chunks(batches):
                lattice = build_lattice([" " + w for w in part["word"]], known)
                more, extra = expected_pieces(lattice, part["trained"].to_numpy(float), len(uses))
                uses, of_bytes = uses + more, of_bytes + extra
            some = np.flatnonzero(uses)
            yield pd.DataFrame({"piece": np.append(some, -1), "uses": np.append(uses[some], of_bytes)})

        found = (words.where("trained > 0").select("word", "trained").mapInPandas(expect, "piece long, uses double")
                 .groupBy("piece").agg(F.sum("uses").alias("uses")).toPandas())
        uses = np.where(np.isfinite(vocabulary.scores), UNSEEN, 0.0)
        plain = found[found.piece >= 0]
        uses[plain.piece] += plain.uses
        of_bytes = float(found.uses[found.piece == -1].sum()) + 1
        total = uses.sum() + of_bytes + ends + 1
        with np.errstate(divide="ignore"):
            vocabulary = vocabulary.with_scores(np.log(uses / total), float(np.log(of_bytes / total / 256)))
        end = float(np.log((ends + 1) / total))
    return vocabulary, end


def text_likelihood(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Likelihood of every whole text by the subword model and by plain word counts.

    Reads ``doc_id``, ``text`` (null: empty) and ``held_out``; rows held out
    teach nothing.  Words are lower-cased runs between ASCII white space, and
    every text ends in one further token.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one word model) and ``score``, both log10.
    """
    spark = docs.sparkSession
    words = stored(word_counts(docs))
    ends = docs.where("not held_out").count()
    sums = words.agg(F.sum("trained"), F.sum((F.col("trained") > 0).cast("long")), F.sum("total")).first()
    trained, distinct, total = (int(x or 0) for x in sums)
    trained, distinct = trained + ends, distinct + (ends > 0)
    vocabulary, end = fit_scores(words, ends, load_vocabulary(vocabulary_path))
    model = spark.sparkContext.broadcast(vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _chunks(batches):
            lattice = build_lattice([" " + w for w in part["word"]], model.value)
            yield pd.DataFrame({"word": [_key(w.encode()) for w in part["word"]], "known": (part["trained"] > 0).astype("int64"),
                                "base": np.log10(part["trained"] + 1.0), "own": lattice.total() / np.log(10), "total": part["total"]})

    scored = stored(words.mapInPandas(score, "word long, known long, base double, own double, total long"))
    head = scored.where(F.col("total") >= max(total / FREQUENT, 2)).drop("total").toPandas()
    head = head.sort_values("word")
    frequent = spark.sparkContext.broadcast((head["word"].to_numpy(), head[["known", "base", "own"]].to_numpy(float)))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent_keys, values = frequent.value
        places: dict[bytes, int] = {}  # rows of the frequent words met so far
        for batch in batches:
            rows = []
            for doc, apart, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                words = _words(text)
                at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                new = [words[i] for i in np.flatnonzero(at < 0)]
                keys = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64)
                found = np.searchsorted(frequent_keys, keys)
                common = np.searchsorted(frequent_keys, keys, "right") > found
                places.update((new[i], int(found[i])) for i in np.flatnonzero(common))
                known, base, own = values[np.concatenate([at[at >= 0], found[common]])].sum(0)
                rows.append((doc, apart, _key((text or "").encode()), len(words) + 1, int(known), base, own, keys[~common]))
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "version", "n_tokens", "known", "base", "own", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = stored(docs.select("doc_id", "held_out", "text").mapInPandas(
        add_up, f"doc_id {kind}, held_out boolean, version long, n_tokens long, known long, base double, own double, rest array<long>"))
    rare = (sums.dropDuplicates(["doc_id", "version"]).select("doc_id", "version", F.explode("rest").alias("word"))
            .join(scored.drop("total"), "word").groupBy("doc_id", "version")
            .agg(F.sum("known").alias("known_"), F.sum("base").alias("base_"), F.sum("own").alias("own_")))
    both = lambda name: F.col(name) + F.coalesce(F.col(name + "_"), F.lit(0))
    unseen = float(np.log10(trained + distinct + 1))
    return sums.drop("rest").join(rare, ["doc_id", "version"], "left").select(
        "doc_id", "held_out", "n_tokens", (both("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (both("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * unseen).alias("base_score"),
        (both("own") + end / float(np.log(10))).alias("score"))


def _key(word: bytes) -> int:
    value = xxhash.xxh64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def run_text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of all documents, learnt from six sevenths of them."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    return text_likelihood(docs, vocabulary_file())
