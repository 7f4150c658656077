"""Subword vocabularies and the lattice of all segmentations of words.

A space belongs to the word after it, as in SentencePiece, so no piece spans
two words and the lattice of a text is a chain of word lattices.  They are
built for many words at once with numpy.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import sentencepiece

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = 0x2581
LITERAL_SPACE_MARK = 0x110000  # stands for a text's own U+2581, which is spelt in bytes
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 16
#: Words with the space before them, and single white-space characters.
WORDS = re.compile(r" ?\S+|\s")


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def code_points(text: str) -> np.ndarray:
    """Characters as the vocabulary spells them: spaces become U+2581."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    points[points == SPACE] = LITERAL_SPACE_MARK
    points[points == 32] = SPACE
    return points


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by length and hash, with log scores; ``byte_score`` is that of any one byte piece."""

    hashes: list[np.ndarray]
    ids: list[np.ndarray]
    seen: np.ndarray
    start: np.ndarray  # by length and leading bits of a hash, the first piece that has them
    scores: np.ndarray
    byte_score: float
    first_byte: int

    def with_scores(self, scores: np.ndarray, byte_score: float) -> Vocabulary:
        return replace(self, scores=scores, byte_score=byte_score)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece vocabulary with byte pieces.

    Its scores may be ranks (merge order) rather than log probabilities; they
    are turned into a Zipf distribution over the order they give.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    order = sorted(plain, key=lambda i: (-model.get_score(i), i))
    scores = np.full(size, -np.inf)
    scores[order] = -np.log(np.arange(len(order)) + 10.0)
    total = np.logaddexp.reduce(scores[order])
    byte = next(i for i in range(size) if model.is_byte(i))
    longest = max(len(model.id_to_piece(i)) for i in plain)
    hashes, ids = [], []
    for length in range(1, longest + 1):
        own = np.array([i for i in plain if len(model.id_to_piece(i)) == length], np.int64)
        points = np.array([[ord(c) for c in model.id_to_piece(int(i))] for i in own], np.uint64).reshape(len(own), length)
        value = np.zeros(len(own), np.uint64)
        for letter in points.T:
            value = (value + letter) * BASE
        rank = np.argsort(value)
        hashes.append(value[rank])
        ids.append(own[rank])
    seen = np.zeros((longest, 1 << FILTER_BITS), bool)  # by length, the leading bits of the pieces' hashes
    for row, value in zip(seen, hashes):
        row[value >> np.uint64(64 - FILTER_BITS)] = True
    tops = np.arange(1 << FILTER_BITS, dtype=np.uint64) << np.uint64(64 - FILTER_BITS)
    start = np.array([np.searchsorted(value, tops) for value in hashes], np.int32)
    return Vocabulary(hashes, ids, seen, start, scores - total, -12.0, byte)


@dataclass
class WordLattice:
    """Lattices of several words; word ``w`` has the nodes ``first[w]`` to ``last[w]``.

    ``piece[l, n]`` is the id of the piece of ``l + 1`` characters that ends at
    node ``n`` (-1: none, -2: the bytes of one character) and ``chance[l, n]``
    its share of all segmentations up to ``n``, whose log sum is ``forward[n]``.
    """

    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    forward: np.ndarray
    size: np.ndarray  # UTF-8 bytes of the character that ends at each node

    def total(self) -> np.ndarray:
        """Log probability of each word over all its segmentations."""
        return self.forward[self.last]


def build_lattice(words: list[str], vocabulary: Vocabulary) -> WordLattice:
    """Find every piece in every word and run the forward recursion."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    last = np.cumsum(length + 1) - 1
    first = last - length
    nodes = int(last[-1]) + 1 if len(words) else 0
    char = np.zeros(nodes, np.uint64)
    inside = np.ones(nodes, bool)
    inside[first] = False
    if nodes:
        char[inside] = code_points("".join(words))
    place = np.arange(nodes) - np.repeat(first, length + 1)
    size = np.where(char == LITERAL_SPACE_MARK, 3, np.where(char == SPACE, 1, 1 + (char > 127) + (char > 2047) + (char > 65535)))
    value = np.zeros(nodes, np.uint64)  # hash of the characters that end at each node, one more in every pass
    longest = min(len(vocabulary.hashes), max(int(length.max(initial=0)), 1))
    piece = np.full((longest, nodes), -1, np.int32)
    chance = np.full((longest, nodes), -np.inf, np.float32)  # log scores until the recursion
    for n in range(longest):
        value[1:] = (value[:-1] + char[1:]) * BASE
        known = vocabulary.hashes[n]
        if not len(known):
            continue
        top = (value >> np.uint64(64 - FILTER_BITS)).view(np.int64)
        ends = np.flatnonzero(vocabulary.seen[n].take(top) & (place > n))
        own, at = value[ends], vocabulary.start[n].take(top[ends])
        later = np.flatnonzero(known[at] < own)
        while len(later):  # few pieces share their leading bits
            later = later[at[later] < len(known) - 1]
            at[later] += 1
            later = later[known[at[later]] < own[later]]
        found = known[at] == own
        ends, ids = ends[found], vocabulary.ids[n][at[found]]
        piece[n, ends] = ids
        chance[n, ends] = vocabulary.scores[ids]
    bare = inside & (piece[0] == -1)
    piece[0, bare] = -2
    chance[0, bare] = vocabulary.byte_score * size[bare]
    forward = np.zeros(nodes)
    order = np.argsort(-length, kind="stable")
    for t in range(1, int(length.max(initial=0)) + 1):
        node = first[order[:np.searchsorted(-length[order], -t, "right")]] + t
        reach = min(t, longest)
        back_steps = node - np.arange(1, reach + 1)[:, None]
        terms = forward[back_steps] + chance[:reach, node]
        top = terms.max(0)
        terms = np.exp(terms - top)
        total = terms.sum(0)
        forward[node] = top + np.log(total)
        chance[:reach, node] = terms / total
    chance[piece == -1] = 0
    return WordLattice(first, last, piece, chance, forward, size)


def expected_pieces(lattice: WordLattice, counts: np.ndarray, pieces: int) -> tuple[np.ndarray, float]:
    """Expected uses of every piece, and of single bytes, in words that occur ``counts`` times.

    The counts flow from each word's end back to its start, split at every node by the chances of the steps into it.
    """
    length = lattice.last - lattice.first
    longest = len(lattice.chance)
    visits = np.zeros(len(lattice.forward))
    visits[lattice.last] = counts
    order = np.argsort(-length, kind="stable")
    for t in range(int(length.max(initial=0)), 0, -1):
        node = lattice.first[order[:np.searchsorted(-length[order], -t, "right")]] + t
        reach = min(t, longest)
        visits[node - np.arange(1, reach + 1)[:, None]] += visits[node] * lattice.chance[:reach, node]
    uses, of_bytes = np.zeros(pieces), 0.0
    for n in range(longest):
        ends = np.flatnonzero(lattice.piece[n] != -1)
        ids, times = lattice.piece[n, ends], visits[ends] * lattice.chance[n, ends]
        plain = ids >= 0
        uses += np.bincount(ids[plain], times[plain], pieces)
        of_bytes += float((times * lattice.size[ends])[~plain].sum())
    return uses, of_bytes
