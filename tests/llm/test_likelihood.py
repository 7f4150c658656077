import itertools
import math
import zlib
from collections import Counter

import numpy as np

from wardline.llm import lattice_likelihood as model
from wardline.llm import subwords
from wardline.sources.tables import scan_table


def segmentations(word, scores):
    """Probability of every way to cut a word into known pieces."""
    if not word:
        return [0.0]
    return [scores[word[:n]] + rest for n in range(1, len(word) + 1) if word[:n] in scores for rest in segmentations(word[n:], scores)]


def test_lattice_sums_all_segmentations():
    vocabulary = subwords.load_vocabulary(subwords.vocabulary_file())
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_file=subwords.vocabulary_file())
    scores = {pieces.id_to_piece(i): s for i, s in enumerate(vocabulary.scores) if np.isfinite(s)}
    words = [" the", " tokenizers", "étéé", " a▁b", "x", " 😀!"]
    lattice = subwords.build_lattice(words, vocabulary)
    for word, total in zip(words[:3], lattice.total()):
        ways = segmentations(word.replace(" ", "▁"), scores)
        assert math.isclose(total, np.logaddexp.reduce(ways), rel_tol=1e-5)
    assert np.isfinite(lattice.total()).all()
    uses, of_bytes = subwords.expected_pieces(lattice, np.ones(len(words)), len(vocabulary.scores))
    length = sum(len(pieces.id_to_piece(i)) * u for i, u in enumerate(uses) if u)
    spelt = 3 + (4 if np.isinf(scores.get("😀", -np.inf)) else 0)
    assert math.isclose(length, sum(map(len, words)) - 1 - (spelt > 3), rel_tol=1e-4) and math.isclose(of_bytes, spelt, rel_tol=1e-4)


def test_documents_match_plain_counts(spark, sf001):
    texts = {r.doc_id: r.text for r in scan_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    words = {i: t.encode().lower().split() + [None] for i, t in texts.items()}
    apart = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(itertools.chain.from_iterable(w for i, w in words.items() if not apart[i]))
    n, v = sum(counts.values()), len(counts)
    rows = model.run_text_likelihood(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (apart[r.doc_id], len(own), n)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
        assert -40 * len(own) - 2000 < r.score < 0
    print("mean log10 a token, held out:", sum(r.score for r in rows if r.held_out) / sum(r.n_tokens for r in rows if r.held_out),
          "plain:", sum(r.base_score for r in rows if r.held_out) / sum(r.n_tokens for r in rows if r.held_out))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, False), (2, "", True), (3, "a b a", False), (3, "a b a", False)], "doc_id long, text string, held_out boolean")
    rows = model.text_likelihood(docs, subwords.vocabulary_file()).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in rows) == [(1, 1, 1), (2, 1, 1), (3, 4, 4), (3, 4, 4)]
    assert len({r.score for r in rows if r.doc_id == 3}) == 1
    assert model.text_likelihood(docs.limit(0), subwords.vocabulary_file()).count() == 0
