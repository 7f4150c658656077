"""SentencePiece encoding with sampled segmentations, and decoding.

Samples are drawn without replacement by Gumbel top-k: give every
segmentation of a text its log probability plus Gumbel noise and take the
largest.  An A-star search does so without listing them.  A region holds all
segmentations that share their first choices with a sample and differ at the
next; the largest perturbed value inside it can be drawn at once from its total
probability.  The search takes the region with the largest value, draws its
best segmentation, and splits what remains into new regions.

The noise comes from the row's key and the seed, so a row gives the same
samples wherever and however often it is processed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count as numbers

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.subwords import WORDS, Vocabulary, build_lattice, load_vocabulary, vocabulary_file
from wardline.sources.tables import scan_table

SAMPLES = 2
SEED = 17
#: Characters of the texts that share one set of word lattices, and of those whose samples are drawn together.
SHARED_CHARACTERS = 1 << 22
DRAWN_CHARACTERS = 1 << 18
#: Nodes of the lattices built at once: few enough to stay in the processor's cache.
LATTICE_NODES = 1 << 15
#: What a draw reads of a step, side by side as draws jump about in memory.  ``up_to`` is the chance of this or a
#: shorter step, 1 for the last; ``before`` the first step of the node that this one leaves, -1 at the word's start;
#: ``piece`` the id, or -2 less the code point where a character is spelt in bytes.
STEP = np.dtype([("up_to", np.float32), ("log_chance", np.float32), ("before", np.int32), ("piece", np.int32)])


@dataclass
class Choices:
    """The last steps into every lattice node, by length; ``first`` has the first step of every node.

    The node at a word's start has none, so every other node is known by its first step.
    """

    first: np.ndarray
    steps: np.ndarray
    chance: np.ndarray
    length: np.ndarray
    longest: int


@dataclass
class Path:
    """One segmentation: its steps word by word, each word from its end, and every word's number of steps."""

    step: np.ndarray
    log_chance: np.ndarray
    piece: np.ndarray
    size: np.ndarray


def word_choices(words: list[str], vocabulary: Vocabulary) -> tuple[Choices, np.ndarray]:
    """The steps of all words' lattices, and the first step into each word's end.

    Words of like length are built together, some at a time, and only steps that exist are kept.
    """
    length = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(length, kind="stable")
    ends = np.cumsum(length[order] + 1)
    last = np.empty(len(words), np.int64)
    parts, start, nodes, made = [], 0, 0, 0
    while start < len(words):
        stop = max(int(np.searchsorted(ends, nodes + LATTICE_NODES, "right")), start + 1)
        own = [words[i] for i in order[start:stop]]
        lattice = build_lattice(own, vocabulary)
        node, step = np.nonzero(np.ascontiguousarray((lattice.chance > 0).T))
        steps = np.bincount(node, minlength=len(lattice.forward))
        first = made + np.cumsum(steps) - steps
        last[order[start:stop]] = first[lattice.last]
        chance = lattice.chance[step, node]
        own_steps = np.empty(len(node), STEP)
        own_steps["up_to"] = lattice.chance.cumsum(0)[step, node]
        own_steps["up_to"][(first + steps - made)[steps > 0] - 1] = 1  # nothing longer follows, whatever rounding says
        own_steps["log_chance"] = np.log(chance)
        own_steps["before"] = np.where(steps > 0, first, -1)[node - step - 1]
        piece = lattice.piece[step, node]
        bare = np.flatnonzero(piece == -2)
        if len(bare):
            letters = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.int32)
            piece[bare] -= letters[node[bare] - 1 - np.searchsorted(lattice.last, node[bare])]
        own_steps["piece"] = piece
        parts.append((first[steps > 0], own_steps, chance, (step + 1).astype(np.int8)))
        start, nodes, made = stop, int(ends[stop - 1]), made + len(node)
    return Choices(*[np.concatenate(p) for p in zip(*parts)], len(vocabulary.hashes)), last


def draw(choices: Choices, begins: list[np.ndarray], rngs: list[np.random.Generator]) -> list[Path]:
    """For every text, sample the way from each of its nodes back to the word's start."""
    step = np.concatenate(begins)
    bounds = np.cumsum([0, *map(len, begins)])
    place = np.arange(len(step))
    size = np.zeros(len(step), np.int64)
    taken = []
    while True:
        go = np.flatnonzero(step >= 0)
        if not len(go):
            break
        place, step = place[go], step[go]
        noise = np.empty(len(step), np.float32)
        cuts = np.searchsorted(place, bounds).tolist()
        for rng, start, stop in zip(rngs, cuts, cuts[1:]):
            if stop > start:
                rng.random(dtype=np.float32, out=noise[start:stop])
        drawn = choices.steps.take(step)
        later = np.flatnonzero(drawn["up_to"] <= noise)
        while len(later):
            step[later] += 1
            longer = choices.steps.take(step[later])
            drawn[later] = longer
            later = later[longer["up_to"] <= noise[later]]
        taken.append((place, step, drawn["log_chance"], drawn["piece"]))
        size[place] += 1
        step = drawn["before"].astype(np.int64)
    start = np.concatenate([[0], np.cumsum(size)])
    path = [np.empty(start[-1], kind) for kind in (np.int64, np.float32, np.int32)]
    for n, (place, *values) in enumerate(taken):
        to = start[place] + n
        for column, value in zip(path, values):
            column[to] = value
    return [Path(*[column[start[a]:start[b]] for column in path], size[a:b]) for a, b in zip(bounds, bounds[1:])]


class Search:
    """The regions of one text that may hold its next sample, by the largest perturbed value in them."""

    def __init__(self, choices: Choices, last: np.ndarray, count: int, rng: np.random.Generator):
        self.choices, self.last, self.count, self.rng = choices, last, count, rng
        self.found: list[tuple[float, Path]] = []
        self.made = 1
        self.queue: list[tuple[float, int, Path | None, int, np.ndarray]] = [
            (float(np.log(rng.exponential())), 0, None, 0, np.empty(0, int))]

    def begin(self) -> np.ndarray:
        """Take the best region and its first free step; returns the nodes from which the rest is to be drawn."""
        self.value, _, self.parent, self.at, self.barred = heapq.heappop(self.queue)
        if self.parent is None:
            return self.last
        choices, parent = self.choices, self.parent
        ends = np.cumsum(parent.size)
        word = int(np.searchsorted(ends, self.at, "right"))
        node = int(np.searchsorted(choices.first, parent.step[self.at], "right"))
        own = slice(int(choices.first[node - 1]), int(choices.first[node]) if node < len(choices.first) else None)
        chance = np.zeros(choices.longest, np.float32)
        chance[choices.length[own] - 1] = choices.chance[own]
        chance[choices.length[self.barred] - 1] = 0
        length = 1 + int(min((chance.cumsum() < self.rng.random() * chance.sum()).sum(), np.flatnonzero(chance)[-1]))
        step = own.start + int(np.searchsorted(choices.length[own], length))
        self.kept = Path(np.append(parent.step[:self.at], step),
                         np.append(parent.log_chance[:self.at], choices.steps["log_chance"][step]),
                         np.append(parent.piece[:self.at], choices.steps["piece"][step]),
                         np.append(parent.size[:word], self.at + 1 - (ends[word] - parent.size[word])))
        return np.append(choices.steps["before"][step], self.last[word + 1:])

    def end(self, path: Path) -> None:
        """Complete the sample with what was drawn and split what remains of its region."""
        start = 0  # the region's samples share all steps before this one
        if self.parent is not None:
            start, kept = self.at, self.kept
            kept.size[-1] += path.size[0]  # the drawn steps begin inside the last word kept
            path = Path(*[np.concatenate(p) for p in ((kept.step, path.step), (kept.log_chance, path.log_chance),
                                                      (kept.piece, path.piece), (kept.size, path.size[1:]))])
        self.found.append((-self.value, path))
        before = np.concatenate([[0.0], np.cumsum(path.log_chance)[:-1]])[start:]
        other = np.clip(-np.expm1(path.log_chance[start:]), 0, 1)
        if self.parent is not None:
            self.barred = np.append(self.barred, path.step[start])
            other[0] = max(1 - self.choices.chance[self.barred].sum(), 0)
        open_ = np.flatnonzero(other > 1e-7)
        # minus each region's largest perturbed value, before it is bounded by this sample's
        free = np.log(self.rng.exponential(size=len(open_))) - (before[open_] + np.log(other[open_]))
        most = self.count - len(self.found) + 1
        best = np.argpartition(free, most)[:most] if len(free) > most else np.arange(len(free))
        for i in best[np.argsort(free[best])]:
            place = start + int(open_[i])
            used = self.barred if self.parent is not None and place == start else path.step[place:place + 1]
            heapq.heappush(self.queue, (float(np.logaddexp(self.value, free[i])), self.made, path, place, used))
            self.made += 1


def sample_paths(choices: Choices, texts: list[np.ndarray], count: int,
                 rngs: list[np.random.Generator]) -> Iterator[tuple[list[tuple[float, Path]], float]]:
    """For every text, given by the first steps into its words' ends, the ``count`` segmentations with the largest perturbed values, and the next value.

    A text with fewer segmentations gives them all, and minus infinity.
    """
    searches = [Search(choices, last, count, rng) for last, rng in zip(texts, rngs)]
    for _ in range(count):
        going = [s for s in searches if s.queue]
        if going:
            for search, drawn in zip(going, draw(choices, [s.begin() for s in going], [s.rng for s in going])):
                search.end(drawn)
    for search in searches:
        yield search.found, -search.queue[0][0] if search.queue else -np.inf


def path_ids(path: Path, first_byte: int) -> np.ndarray:
    """Token ids of a segmentation in reading order; unknown characters become their bytes."""
    order = np.repeat(2 * np.cumsum(path.size) - path.size - 1, path.size) - np.arange(len(path.step))  # turns each word round
    ids = path.piece[order]
    bare = np.flatnonzero(ids < 0)
    if not len(bare):
        return ids
    parts, at = [], 0
    for i in bare.tolist():
        letter = chr(-2 - int(ids[i]))
        parts += [ids[at:i], first_byte + np.frombuffer(letter.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int32)]
        at = i + 1
    return np.concatenate([*parts, ids[at:]])


def _runs(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most ``most``, or one larger item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_samples(texts: list[str], keys: list, vocabulary: Vocabulary, count: int, seed: int) -> Iterator[list[tuple]]:
    """For every text its samples as ids, log probability, perturbed value and log inclusion chance."""
    sizes = [len(t) + 1 for t in texts]
    for shared in _runs(sizes, SHARED_CHARACTERS):
        place: defaultdict[str, int] = defaultdict(numbers().__next__)
        cut = [np.array([*map(place.__getitem__, WORDS.findall(" " + t))], np.int32) for t in texts[shared]]
        choices, last = word_choices(list(place), vocabulary)
        for part in _runs(sizes[shared], DRAWN_CHARACTERS):
            rngs = [np.random.default_rng(xxhash.xxh64_intdigest(str(key).encode(), seed)) for key in keys[shared][part]]
            for found, following in sample_paths(choices, [last[own] for own in cut[part]], count, rngs):
                rows = []
                for value, path in found:
                    total = float(path.log_chance.sum())
                    inclusion = float(np.log(-np.expm1(-np.exp(min(total - following, 700.0))))) if total - following > -30 else total - following
                    rows.append((path_ids(path, vocabulary.first_byte), total, value, inclusion))
                yield rows


def sample_segmentations(docs: DataFrame, vocabulary_path: str, samples: int = SAMPLES, seed: int = SEED,
                         id_column: str = "doc_id", text_column: str = "text", decoded_column: str | None = None) -> DataFrame:
    """``samples`` different segmentations of every whole text, drawn without replacement.

    Returns the id, ``sample`` (from 0, by falling perturbed value), ``ids``,
    ``log_probability`` of the segmentation, ``perturbed`` and
    ``log_inclusion``, the log chance that the sample holds this segmentation
    given the next perturbed value; weights for unbiased sums follow from it.
    ``decoded_column`` names one more column for the text that the ids decode
    to, which costs less here than in a pass of its own.
    A text with fewer segmentations has fewer rows; null counts as empty, which
    has one.  Rows that share an id and text have the same samples.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(vocabulary_path)
        for batch in batches:
            sizes = batch.column(1).cast(pa.binary()).to_pandas().str.len().fillna(0).astype(int).tolist()
            keys = batch.column(0).to_pandas().tolist()
            for shared in _runs(sizes, SHARED_CHARACTERS):
                texts = [t or "" for t in batch.column(1)[shared].to_pylist()]
                rows = []
                held = 0
                for at, found in enumerate(encode_samples(texts, keys[shared], vocabulary, samples, seed), shared.start):
                    rows += [(at, n, *row) for n, row in enumerate(found)]
                    held += sum(len(row[0]) for row in found)
                    if held > DRAWN_CHARACTERS:
                        yield table(batch.column(0), rows)
                        rows, held = [], 0
                if rows:
                    yield table(batch.column(0), rows)

    def table(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
        at, sample, ids, *numbers_ = zip(*rows)
        bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        columns = [keys.take(pa.array(at)), pa.array(sample, pa.int32()), pa.ListArray.from_arrays(bounds, np.concatenate(ids)),
                   *[pa.array(x, pa.float64()) for x in numbers_]]
        if decoded_column:
            columns.append(pa.array([decode(i, vocabulary_path) for i in ids], pa.string()))
        return pa.RecordBatch.from_arrays(columns, names)

    names = [id_column, "sample", "ids", "log_probability", "perturbed", "log_inclusion", *[decoded_column] * bool(decoded_column)]
    kinds = [docs.schema[id_column].dataType.simpleString(), "int", "array<int>", "double", "double", "double", "string"]
    return docs.select(id_column, F.col(text_column).cast("string").alias("_text")).mapInArrow(
        encode, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))


def decode(ids: list[int] | np.ndarray, vocabulary_path: str) -> str:
    """The exact text that a list of ids encodes.

    Control pieces stand for no text.  Bytes that are not UTF-8, which only ids
    from elsewhere can spell, become replacement characters.
    """
    raw = b"".join(_spellings(vocabulary_path)[np.asarray(ids, np.int64)].tolist()).removeprefix(b" ")
    try:
        return raw.decode("utf-8", "surrogatepass")
    except UnicodeDecodeError:
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _spellings(path: str) -> np.ndarray:
    """The bytes that each id stands for."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    first_byte = load_vocabulary(path).first_byte
    return np.array([bytes([i - first_byte]) if first_byte <= i < first_byte + 256 else b"" if model.is_control(i)
                     else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())], object)


def decoded(ids: Column, vocabulary_path: str) -> Column:
    """Text column of the texts that a column of id arrays encodes; null stays null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([None if row is None else decode(row, vocabulary_path) for row in batch], dtype=object)

    return texts(ids)


def run_sampled_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document, each with the digest of the text that its ids decode to."""
    path = vocabulary_file()
    samples = sample_segmentations(scan_table(spark, root, "documents"), path, decoded_column="text")
    return samples.withColumn("text_sha256", F.sha2("text", 256)).drop("text")
