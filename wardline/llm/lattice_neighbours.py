"""Near-duplicate vectors by E8 lattice hashing.

Each of several tables projects a vector to eight random directions and takes
the nearest point of the E8 lattice as its cell.  A vector also probes the
neighbouring cells it lies closest to.  Vectors of one label that meet in a
cell, at least one of them at home there, are compared by cosine.

Equal vectors are compared once, as one row with a count.  Inside a task links
are summed per vector and reduced to a spanning forest, so pairs are never
sent anywhere; cells with very many vectors are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import connected_components, stored
from wardline.sources.tables import scan_table

TABLES = 6
PROBES = 7
SEED = 11
BLOCK_ROWS = 2048
PAIRS_AT_ONCE = 1 << 18
PART_ROWS = 1 << 13
LEAST_PARTS = 64

#: The 240 shortest vectors of E8: the steps from a lattice point to its neighbours.
_halves = np.array([[1 - 2 * (n >> b & 1) for b in range(8)] for n in range(256)]) / 2
_units = np.eye(8)
ROOTS = np.vstack([[a * _units[i] + b * _units[j] for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)],
                   _halves[_halves.prod(1) > 0]])


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of every row: the closer of the even-sum integers and the same shifted by a half."""
    found = []
    for shift in (0.0, 0.5):
        near = np.round(x - shift)
        error = x - shift - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(error[odd]).argmax(1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        found.append(near + shift)
    closer = np.square(x - found[1]).sum(1) < np.square(x - found[0]).sum(1)
    return np.where(closer[:, None], found[1], found[0])


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors: rows by table by home cell and probed neighbours."""
    rng = np.random.default_rng([SEED, vectors.shape[1]])
    keys = rng.integers(1, 1 << 62, 8) * 2 + 1
    out = np.empty((len(vectors), TABLES, PROBES + 1), np.int64)
    for table in range(TABLES):
        x = vectors @ rng.standard_normal((vectors.shape[1], 8))
        home = nearest_point(x)
        best = np.argpartition(-((x - home) @ ROOTS.T), PROBES, axis=1)[:, :PROBES]
        points = np.concatenate([home[:, None], home[:, None] + ROOTS[best]], axis=1)
        out[:, table] = ((points * 2).astype(np.int64) * keys).sum(2) + table
    return out


def _located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same in batch.groupby(batch["embedding"].map(len)):
            vectors = np.stack(same["embedding"].to_numpy()).astype(np.float64)
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield same.assign(cells=list(cells(vectors).reshape(len(same), -1)))


def _meetings(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that share a cell, one of them at home, in bounded parts."""
    cell = rows["meeting"].to_numpy()
    end = np.searchsorted(cell, cell, "right")
    count = end - np.arange(len(cell)) - 1
    home, block = rows["home"].to_numpy(), rows["block"].to_numpy()
    split = rows["split"].to_numpy()
    total = np.cumsum(count)
    at = 0
    while at < len(cell):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        left = np.repeat(np.arange(at, to), count[at:to])
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count[at:to]) - count[at:to], count[at:to])
        keep = (home[left] | home[right]) & (~split[left] | (block[left] != block[right]))
        yield left[keep], right[keep]
        at = to


def _first_meeting(cells_left: np.ndarray, cells_right: np.ndarray, cell: np.ndarray, table: int) -> np.ndarray:
    """True where no earlier table, nor a smaller cell of this one, brings the pair together."""
    first = np.ones(len(cell), bool)
    for t in range(table + 1):
        for a, b in ((cells_left[:, t], cells_right[:, t]), (cells_right[:, t], cells_left[:, t])):
            met = (a[:, :1] == b).any(1)
            first &= ~(met & ((t < table) | (a[:, 0] < cell)))
    return first


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("meeting", kind="stable", ignore_index=True)
        table = int(rows["table"].iloc[0])
        vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        vectors /= np.abs(vectors).max(1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = np.stack(rows["cells"].to_numpy()).reshape(len(rows), TABLES, PROBES + 1)
        ids, copies, cell = rows["rep"].to_numpy(), rows["copies"].to_numpy(), rows["cell"].to_numpy()
        unique, node = np.unique(ids, return_inverse=True)
        links, lowest = np.zeros(len(unique), np.int64), np.arange(len(unique))
        joined = []
        for left, right in _meetings(rows):
            linked = np.einsum("ij,ij->i", vectors[left], vectors[right]) >= threshold
            left, right = left[linked], right[linked]
            first = _first_meeting(near[left], near[right], cell[left], table)
            left, right = left[first], right[first]
            np.add.at(links, node[left], copies[right])
            np.add.at(links, node[right], copies[left])
            joined.append(np.column_stack([node[left], node[right]]))
        pairs = np.concatenate(joined) if joined else np.empty((0, 2), int)
        before = None
        while before is None or (lowest != before).any():
            before = lowest.copy()
            both = np.minimum(lowest[pairs[:, 0]], lowest[pairs[:, 1]])
            np.minimum.at(lowest, pairs[:, 0], both)
            np.minimum.at(lowest, pairs[:, 1], both)
            lowest = lowest[lowest]
        some = links > 0
        return pd.DataFrame({"rep": unique[some], "links": links[some], "lowest": unique[lowest[some]]})

    return compare


def _parts(rows: int) -> int:
    """Parts of each table such that one holds about ``PART_ROWS`` of all ``rows`` that meet, however many there are."""
    return max(LEAST_PARTS, -(-rows // (TABLES * PART_ROWS)))


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of equal, non-null label at cosine ``threshold`` or more.

    Reads ``vec_id`` (long), ``embedding`` and ``label``; other columns are left
    out.  Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (it names its own
    component).  A vector that is null, empty or zero, or holds a null or
    non-finite number, links with nothing, and neither does one without label.
    Vectors of different length never link.
    Every reported link is exact; a pair far apart in all tables can be missed.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select("vec_id", "label", numbers.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"))
    groups = stored(rows.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    located = groups.mapInPandas(
        _located, f"label {groups.schema['label'].dataType.simpleString()}, embedding array<double>, rep long, copies long, "
                  "cells array<long>")
    width = PROBES + 1
    placed = stored(located.select("*", F.posexplode("cells").alias("slot", "cell"))
                    .withColumn("table", F.floor(F.col("slot") / width).cast("int"))
                    .withColumn("home", F.col("slot") % width == 0)
                    .withColumn("at", F.xxhash64("label", F.size("embedding"), "cell")).drop("slot"))
    sizes = placed.groupBy("at").agg(F.count("*").alias("n"), F.max("home").alias("lived_in")).where("lived_in and n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    sizes = stored(sizes.select("at", "n", blocks.alias("blocks")))
    parts = _parts(sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0)
    met = (placed.join(sizes.drop("n"), "at")
           .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("split", F.col("other") != F.col("block"))
           .withColumn("meeting", F.xxhash64("at", F.least("block", "other"), F.greatest("block", "other")))
           .withColumn("part", F.pmod("meeting", F.lit(parts))))
    by_length = met.groupBy("table", "part", F.size("embedding"))
    found = stored(by_length.applyInPandas(_compare(threshold), "rep long, links long, lowest long"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("src"), F.col("lowest").alias("dst")))
    labelled = (groups.join(links, "rep", "left").join(components.withColumnRenamed("node", "rep"), "rep", "left")
                .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "rep").alias("component_id"), F.lit(True).alias("usable")))
    return (rows.join(labelled, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(scan_table(spark, root, "embeddings"))
