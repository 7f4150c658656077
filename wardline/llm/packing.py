"""Packing tokenised documents into as few fixed-length sequences as possible.

All that packing needs to know of the corpus is how many pieces have each
length, a table no longer than a sequence.  The plan is made on that table:

1. large lengths are rounded up within groups of equally many pieces, which
   leaves few sizes;
2. a linear program over those sizes finds how often to use each
   configuration of a sequence;
3. the pieces' own lengths take the places of the rounded ones;
4. small pieces, and what rounding the program left over, go best-fit into
   the gaps.

Tasks then number the pieces of each length and look their places up, so no
task or driver ever holds the corpus.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.llm.common import stored
from wardline.sources.tables import scan_table

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Groups of equally many large pieces, and the part of a sequence from which a piece is large.
SETTINGS = ((64, 2), (64, 3), (128, 3))
SPREAD = 256
CACHED_WORDS = 600_000
#: A space after a character that is not white space always starts a new token.
BOUNDARY = re.compile(r"(?<=\S)(?= )")
BLANKS = re.compile(r"\s ")


#: How byte-level BPE splits a text before merging bytes.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file; ids are also merge ranks.

    Added tokens are left out: texts are split on them before.
    """
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {t["content"] for t in stated["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    ranks = {bytes(letters[c] for c in token): n for token, n in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _added(path: str) -> tuple[re.Pattern, dict[str, bytes]]:
    """What splits a text on the added tokens of a ``tokenizers`` file, and their packed ids.

    White space that a token takes in on a side goes with it.
    """
    with open(path, encoding="utf-8") as file:
        tokens = sorted(json.load(file)["added_tokens"], key=lambda t: -len(t["content"]))
    patterns = []
    for t in tokens:
        own = re.escape(t["content"])
        own = rf"(?<!\w){own}(?!\w)" if t["single_word"] else own
        patterns.append((r"\s*" if t["lstrip"] else "") + f"({own})" + (r"\s*" if t["rstrip"] else ""))
    return re.compile("|".join(patterns) or r"(?!)"), {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in tokens}


class KnownIds(dict):
    """Packed ids of every word met after a space so far."""

    def __init__(self, path: str):
        super().__init__()
        self.path = path

    def __missing__(self, word: str) -> bytes:
        found = self[word] = _packed(" " + word, self.path)
        return found


@lru_cache(maxsize=2)
def _known(path: str) -> KnownIds:
    """The ids that a worker's tasks share."""
    return KnownIds(path)


def token_bytes(text: str, path: str) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit numbers."""
    pattern, ids = _added(path)
    parts, at = [], 0
    for found in pattern.finditer(text):
        parts += [_plain_bytes(text[at:found.start()], path), ids[found[found.lastindex]]]
        at = found.end()
    return b"".join([*parts, _plain_bytes(text[at:], path)])


def _plain_bytes(text: str, path: str) -> bytes:
    """Packed ids of a text without added tokens."""
    spaced = _known(path)
    if len(spaced) > CACHED_WORDS:
        spaced.clear()
    if BLANKS.search(text):
        return b"".join([_packed(part, path) for part in BOUNDARY.split(text)])
    first, *rest = text.split(" ")
    return _packed(first, path) + b"".join(map(spaced.__getitem__, rest))


def _packed(part: str, path: str) -> bytes:
    """Ids of a string as little-endian unsigned 32-bit numbers."""
    ids = array("I", _encoding(path).encode_ordinary(part))
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece``, ``start``, ``length``, ``ids``.

    Every document ends in ``end_id``, so an empty or null text is one piece of
    one token.  Only the first piece of a longer document may be shorter than
    ``capacity``.  ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                keys = batch[id_column].iloc[at:at + 500]
                rows = []
                for key, text in zip(keys, batch["_text"].iloc[at:at + 500]):
                    ids = token_bytes(text or "", tokenizer_path) + end
                    size = len(ids) // 4
                    bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                    rows += [(key, n, a, b - a, ids[4 * a:4 * b]) for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pd.DataFrame(rows, columns=[id_column, "piece", "start", "length", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.col(text_column).cast("string").alias("_text")).mapInPandas(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, ids binary")


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of ``sizes``, by column generation.

    Solves the linear program that covers ``counts`` with the fewest sequences
    and rounds its answer down; the caller places what that leaves over.
    """
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    times = counts / np.diag(basis)
    while True:
        price = np.linalg.solve(basis.T, np.ones(k))
        column, value = _best_column(sizes, price, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, column)
        rising = change > 1e-9
        ratio = np.where(rising, times / np.where(rising, change, 1), np.inf)
        leave = int(ratio.argmin())
        times = np.maximum(times - ratio[leave] * change, 0)
        times[leave] = ratio[leave]
        basis[:, leave] = column
    return [(basis[:, j].astype(int), int(times[j] + 1e-9)) for j in range(k) if times[j] + 1e-9 >= 1]


def _best_column(sizes: np.ndarray, price: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The combination of sizes within capacity that is worth most at these prices."""
    best, picks = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        longer, pick = best.copy(), np.full(capacity + 1, -1)
        for j, size in enumerate(sizes):
            worth = best[:-size] + price[j]
            better = worth > longer[size:] + 1e-12
            longer[size:][better] = worth[better]
            pick[size:][better] = j
        picks.append(pick)
        best = longer
    column, room = np.zeros(len(sizes)), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            column[pick[room]] += 1
            room -= sizes[pick[room]]
    return column, float(column @ price)


@dataclass
class Plan:
    """Runs of places: all pieces of one length, in order, fall into consecutive runs."""

    first: np.ndarray      # number of the run's first piece, counted over lengths in order
    length: np.ndarray
    repeats: np.ndarray    # pieces of this run in each sequence
    sequence: np.ndarray   # first sequence of the run
    offset: np.ndarray
    sequences: int

    def place(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these numbers."""
        run = np.searchsorted(self.first, number, "right") - 1
        within = number - self.first[run]
        return (self.sequence[run] + within // self.repeats[run],
                self.offset[run] + within % self.repeats[run] * self.length[run])


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Best plan over ``SETTINGS`` for ``counts[n]`` pieces of each length ``n`` up to ``capacity``."""
    return min((_plan(counts, capacity, *s) for s in SETTINGS), key=lambda plan: plan.sequences)


def _plan(counts: np.ndarray, capacity: int, groups: int, part: int) -> Plan:
    left = {n: int(c) for n, c in enumerate(counts) if c and n}
    bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by free room: how many, contents
    for times, lengths in _large_configurations(left, capacity, groups, capacity // part):
        bins[capacity - sum(lengths)].append((times, [(n, lengths.count(n)) for n in sorted(set(lengths), reverse=True)]))
    for length in sorted(left, reverse=True):
        while left[length]:
            room = next((r for r in range(length, capacity) if bins.get(r)), capacity)
            times, held = bins[room].pop() if bins.get(room) else (left[length], [])
            each = min(room // length, left[length])
            used = min(times, left[length] // each)
            if used < times and held:
                bins[room].append((times - used, held))
            bins[room - each * length].append((used, [*held, (length, each)]))
            left[length] -= used * each
    runs, sequence = defaultdict(list), 0
    for times, held in (b for same in bins.values() for b in same):
        offset = 0
        for length, each in held:
            runs[length].append((each * times, length, each, sequence, offset))
            offset += length * each
        sequence += times
    rows = np.array([r for n in sorted(runs) for r in runs[n]], np.int64).reshape(-1, 5)
    return Plan(np.cumsum(rows[:, 0]) - rows[:, 0], *rows[:, 1:].T, sequence)


def _large_configurations(left: dict[int, int], capacity: int, groups: int,
                          above: int) -> Iterator[tuple[int, list[int]]]:
    """Sequences of large pieces, as times and lengths; takes the pieces out of ``left``."""
    large = [n for n in sorted(left, reverse=True) if n > above]
    total = sum(left[n] for n in large)
    if total < groups:
        return
    members: list[list[list[int]]] = [[] for _ in range(groups)]
    seen = 0
    for n in large:
        rest = left[n]
        while rest:
            group = seen * groups // total
            take = min(rest, -(-(group + 1) * total // groups) - seen)
            members[group].append([n, take])
            seen, rest = seen + take, rest - take
    by_size: dict[int, list[list[int]]] = {}
    for runs in members:
        by_size.setdefault(runs[0][0], []).extend(runs)
    sizes = np.array(list(by_size))
    demand = np.array([sum(c for _, c in runs) for runs in by_size.values()], float)
    for column, times in configurations(sizes, demand, capacity):
        parts = [(by_size[int(sizes[j])], int(column[j])) for j in np.flatnonzero(column)]
        while times:
            whole = min([times, *[runs[0][1] // each for runs, each in parts]])
            lengths = []
            for runs, each in parts:
                for _ in range(each):
                    lengths.append(runs[0][0])
                    runs[0][1] -= max(whole, 1)
                    left[runs[0][0]] -= max(whole, 1)
                    if not runs[0][1]:
                        runs.pop(0)
            times -= max(whole, 1)
            yield max(whole, 1), lengths


def place(pieces: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry id, ``piece`` and ``length``.

    Pieces of one length are numbered in ``SPREAD`` parts, so a length that
    most pieces share is spread over as many tasks.  Repeated rows are packed
    as often as they occur; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.withColumn("_part", F.pmod(F.xxhash64(id_column, "piece"), F.lit(SPREAD)).cast("int")))
    found = rows.groupBy("length", "_part").count().toPandas()
    counts = np.zeros((capacity + 1, SPREAD), np.int64)
    counts[found["length"].to_numpy(np.int64), found["_part"].to_numpy(np.int64)] = found["count"]
    before = (np.cumsum(counts) - counts.ravel()).reshape(counts.shape)
    shared = spark.sparkContext.broadcast((before, plan_sequences(counts.sum(1), capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        start, plan = shared.value
        sequence, offset = plan.place(start[length, part] + number.to_numpy() - 1)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    order = Window.partitionBy("length", "_part").orderBy(id_column, "piece")
    return (rows.withColumn("_number", F.row_number().over(order))
            .withColumn("_place", placed("length", "_part", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack(docs: DataFrame, tokenizer_path: str, **options) -> DataFrame:
    """Tokenise ``docs`` and give every piece its ids, sequence and offset."""
    return place(tokenize(docs, tokenizer_path, **options), options.get("capacity", CAPACITY),
                 options.get("id_column", "doc_id"))


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_places(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Places of all pieces with a checksum of their ids instead of the ids themselves."""
    pieces = tokenize(docs, tokenizer_file(tokenizer_folder))
    return place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def run_packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed: one row per piece with its checksum, sequence and offset."""
    return pack_places(scan_table(spark, root, "documents"))
