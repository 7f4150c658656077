"""SimHash groups, toxicity, quality and packing.  All texts are made up for the tests."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from wardline.llm import packing, quality, simhash, toxicity
from wardline.sources.tables import scan_table


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, sf001):
    texts = {r.doc_id: r.text for r in scan_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    marks = {i: plain_simhash(t) for i, t in texts.items()}
    lowest = {i: i for i in texts}

    def top(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (marks[i] ^ marks[j]).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                lowest[b] = a
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.run_text_components(spark, sf001).collect()}
    assert got == {i: (f"{marks[i]:016x}", top(i)) for i in ids}


def test_simhash_odd_rows(spark):
    docs = spark.createDataFrame([(3, None, "x"), (2, "", "x"), (5, "a b c d", "x"), (5, "a b c d", "x")],
                                 "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(2, 2), (3, 2), (5, 5), (5, 5)]
    assert sorted(r.doc_id for r in simhash.keep_one(docs).collect()) == [2, 5]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(None, "one two three four"), (None, "five six seven eight"), (7, "nine ten eleven"), (7, "red green blue"),
                                  (8, "red green blue"), (None, "red green blue"), (7, "red green blue")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in simhash.keep_one(docs).collect())
    assert got == [(0, "five six seven eight"), (0, "one two three four"), (7, "nine ten eleven"), (7, "red green blue")]


def labelled(n, bad, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text = bad(text, rng)
        rows.append((" ".join(text), int(i % 4 == 0)))
    return rows


def accuracy(score, rows, threshold):
    return np.mean([(score(text) >= threshold) == bool(y) for text, y in rows])


def toxicity_scores(spark, model, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r[1] for r in sorted(df.select("i", toxicity.toxicity(spark, model, df.text)).collect())]


def test_toxicity_on_held_out_texts(spark):
    rows = labelled(800, lambda t, rng: t + [f"zworp{rng.choice(['', 'ed', 'ing', 'ish'])}" for _ in range(3)], 1)
    model = toxicity.fit(spark.createDataFrame(rows[:600], "text string, label int"))
    scores = dict(zip((t for t, _ in rows[600:]), toxicity_scores(spark, model, [t for t, _ in rows[600:]])))
    assert accuracy(scores.get, rows[600:], toxicity.TOXIC_FROM) > 0.97
    assert all(0 <= s < toxicity.TOXIC_FROM for s in toxicity_scores(spark, model, ["", None]))
    assert toxicity_scores(spark, toxicity.fit(spark.createDataFrame([("a", 0)], "text string, label int")), ["a"])[0] < 0.01


def test_toxicity_ratios_match_counts_by_hand(spark):
    texts = [("ab abc", 1), ("ab", 1), ("ab b", 0), ("abd", 0), ("ab", 0)]
    runs, order, discount = Counter(), 2, 0.5
    for text, label in texts:
        for word in set(text.split()):
            word += "\n"
            for at in range(len(word)):
                runs[(word[:at] if at < order else "\t" + word[at - order + 1:at], word[at], label)] += 1
    pairs = {(c, x) for c, x, _ in runs}

    def chance(context, letter, label):
        seen = sum(n for (c, _, y), n in runs.items() if (c, y) == (context, label))
        taken = sum(min(n, discount) for (c, _, y), n in runs.items() if (c, y) == (context, label))
        if context:
            shared = sum((c + x)[1:] == (context + letter)[1:] for c, x in pairs) / sum((c + x)[1:-1] == context[1:] for c, x in pairs)
        else:
            shared = sum(n for (c, x, _), n in runs.items() if (c, x) == ("", letter)) / sum(n for (c, _, _), n in runs.items() if c == "")
        return (max(runs[context, letter, label] - discount, 0) + taken * shared) / seen if seen else shared

    sample = spark.createDataFrame(texts, "text string, label int")
    got = {r.run: r.ratio for r in toxicity.log_ratios(toxicity.letter_counts(sample, order), discount, 1).collect()}
    assert got == pytest.approx({c + x: math.log(chance(c, x, 1) / chance(c, x, 0)) for c, x in pairs})


def test_toxic_rows_go_and_others_stay_as_they_are(spark, sf001):
    texts = [r.text for r in scan_table(spark, sf001, "documents").select("text").limit(20).collect()]
    docs = spark.createDataFrame([(1, None, 0.5), (1, None, 0.5), (None, "", 0.1)] + [(i, t, 0.0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, score double")
    kept = toxicity.drop_toxic(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.where("text is null or text = ''").count() == 3
    assert toxicity.drop_toxic(spark, docs.limit(0), sf001).count() == 0


def test_toxicity_reads_whole_words(spark):
    rows = labelled(800, lambda t, rng: t + ["zworp", "aeioulnrstzwick"], 3)
    rows += [(text + " aeioulnrstle", 0) for text, y in rows if not y]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    for word in ("zworp", "aeioulnrstzwick", "rieselnzworp", "aeioulnrstlezworp", "rieselnzworpen"):
        assert model.word_ratio(word) > model.margin, word
    assert model.word_ratio("aeioulnrstle") <= 0 and model.word_ratio("rieseln") == 0


def test_quality_on_held_out_texts():
    rows = [(t, 1 - y) for t, y in labelled(800, lambda t, rng: [w.upper() + "!!" for w in t], 2)]
    model = quality.fit(*zip(*rows[:600]))
    assert accuracy(model.score, rows[600:], quality.GOOD_FROM) > 0.97
    assert 0 <= model.score("") <= 1 and quality.fit([], []).score("x") == 0.5


def test_packing_is_gapless_and_matches_the_tokenizer(spark, sf001):
    docs = scan_table(spark, sf001, "documents").select("doc_id", "text").limit(150).union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "  a \n b  <|endoftext|>'s"), (-4, " x" * 3000),
                               (-5, "<|endoftext|><|endoftext|> a<|endoftext|>b  <|endoftext|")], "doc_id long, text string")).collect()
    rows = packing.pack(spark.createDataFrame(docs), packing.tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(packing.tokenizer_file())
    pieces, bins = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == sum(map(len, pieces.get(r.doc_id, []))) and (r.piece == 0 or r.length == 1024)
        pieces.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc in docs:
        assert np.concatenate(pieces[doc.doc_id]).tolist() == tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
    for held in bins.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 1024
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / 1024 + 2


def test_packing_plan_beats_no_known_bound():
    counts = np.bincount(np.random.default_rng(4).integers(1, 1025, 20_000), minlength=1025)
    plan = packing.plan_sequences(counts)
    assert (counts * np.arange(1025)).sum() / 1024 <= plan.sequences <= 1.02 * (counts * np.arange(1025)).sum() / 1024
    assert packing.plan_sequences(np.zeros(1025, int)).sequences == 0


def test_held_out_rows_follow_the_checksum(spark):
    from wardline.llm.common import held_out
    got = [r[0] for r in spark.range(50).select(held_out("id", 4, 2)).collect()]
    assert got == [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(50)]
