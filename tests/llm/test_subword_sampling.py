import hashlib
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wardline.llm import subword_sampling as sampling
from wardline.llm import subwords
from wardline.llm.subwords import load_vocabulary, vocabulary_file
from wardline.sources.tables import scan_table

TEXTS = ["the tokenizers", "", "a", "  two  spaces\n\ttabs ", "▁ marks ▁▁ and é😀漢字", "x" * 40, "word " * 50, "\x85\x1c end"]


def test_round_trip_distinct_and_seeded():
    path = vocabulary_file()
    vocabulary = load_vocabulary(path)
    keys = list(range(len(TEXTS)))
    found = list(sampling.encode_samples(TEXTS, keys, vocabulary, 6, 3))
    for text, rows in zip(TEXTS, found):
        assert rows and all(sampling.decode(r[0].tolist(), path) == text for r in rows)
        assert len({tuple(r[0]) for r in rows}) == len(rows)
        values = [r[2] for r in rows]
        assert values == sorted(values, reverse=True) and all(r[3] <= 1e-9 for r in rows)
    alone = next(sampling.encode_samples(TEXTS[3:4], [3], vocabulary, 6, 3))
    assert [r[0].tolist() for r in alone] == [r[0].tolist() for r in found[3]]


def test_samples_follow_probabilities():
    vocabulary = load_vocabulary(vocabulary_file())
    runs = 4000
    first, inclusion, sums = Counter(), Counter(), 0.0
    chance = {}
    for rows in sampling.encode_samples(["then"] * runs, list(range(runs)), vocabulary, 2, 5):
        first[tuple(rows[0][0])] += 1
        for ids, log_chance, _, log_inclusion in rows:
            chance[tuple(ids)] = math.exp(log_chance)
            inclusion[tuple(ids)] += 1
            sums += math.exp(log_chance - log_inclusion)
    for ids, p in chance.items():
        assert abs(first[ids] / runs - p) < 4 * math.sqrt(p / runs) + 1e-3
    assert abs(sums / runs - 1) < 0.05  # weighted by inclusion, the samples' probabilities add up to one
    assert math.isclose(sum(chance.values()), 1, abs_tol=0.02)


def test_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, "some text"), (2, "some text")], "doc_id long, text string")
    rows = sampling.sample_segmentations(docs, vocabulary_file()).collect()
    assert sorted((r.doc_id, r["sample"]) for r in rows) == [(1, 0), (2, 0), (2, 0), (2, 1), (2, 1)]
    assert all(np.isfinite(r.log_probability) for r in rows)


def test_decoded_column(spark):
    path = vocabulary_file()
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = sampling.sample_segmentations(docs, path).withColumn("back", sampling.decoded(F.col("ids"), path)).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and all(r.back == TEXTS[r.doc_id] for r in rows)
    odd = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(sampling.decoded(F.col("ids"), path)).collect()
    assert [r[0] for r in odd] == [None, ""]


def test_very_long_text_in_bounded_lattices(monkeypatch):
    """A long text of many different words is encoded whole, a few thousand words' lattices at a time."""
    path, sizes = vocabulary_file(), []

    def build(words, vocabulary):
        sizes.append(sum(map(len, words)))
        return subwords.build_lattice(words, vocabulary)

    monkeypatch.setattr(sampling, "build_lattice", build)
    text = " ".join("".join(chr(97 + n * 7 // 26 ** k % 26) for k in range(4)) for n in range(60000))
    rows = next(sampling.encode_samples([text], [1], load_vocabulary(path), 2, 3))
    assert len(rows) == 2 and all(sampling.decode(r[0], path) == text for r in rows)
    assert sum(sizes) == len(text) + 1 and max(sizes) < 40000


def test_texts_decoded_while_sampling(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None)], "doc_id long, text string")
    rows = sampling.sample_segmentations(docs, vocabulary_file(), samples=3, decoded_column="back").collect()
    assert {r.doc_id for r in rows} == {*range(len(TEXTS)), 99}
    assert all(r.back == [*TEXTS, ""][min(r.doc_id, len(TEXTS))] for r in rows)


def test_every_sample_decodes_to_its_document(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in scan_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = sampling.run_sampled_segmentations(spark, sf001).select("doc_id", "text_sha256").collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)
