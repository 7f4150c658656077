"""Shared parts of the corpus operators: lineage cuts, labelled samples, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import work_root
from wardline.sources.tables import scan_table


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later jobs read the written rows, so a lost executor costs a re-read, not
    a recomputation.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def held_out(key: str, folds: int, fold: int):
    """True for the rows whose CRC-32 of the key's text falls in the held-out fold."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def labelled_sample(spark: SparkSession, root: str, label: str, folds: int, fold: int,
                    rows: int) -> DataFrame:
    """At most ``rows`` labelled training documents as ``text``, ``label``.

    Rows of the held-out fold are never read.  The sample takes the smallest
    hashes of the key, so it is the same on every run; its row bound is what
    makes broadcasting the chosen keys safe.
    """
    chosen = (scan_table(spark, root, "labels")
              .where(~held_out("doc_id", folds, fold) & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    documents = scan_table(spark, root, "documents").select("doc_id", "text")
    return documents.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def column_of(batches: Iterator[pd.Series], score) -> Iterator[pd.Series]:
    """Apply ``score(text)`` to every value of a text column; null counts as empty."""
    for texts in batches:
        yield pd.Series([score(t or "") for t in texts], dtype="float64")


def text_slices(texts: pa.Array, most: int = 1 << 23) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of a text column with their UTF-8 bytes and the rows' bounds in them.

    A slice holds at most ``most`` bytes, or one longer text.
    """
    whole = texts.cast(pa.binary()).cast(pa.large_binary())
    _, bounds, data = whole.buffers()
    if not len(whole):
        return
    bounds = np.frombuffer(bounds, np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(whole):
        end = max(int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1, start + 1)
        yield slice(start, end), data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start]
        start = end


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of the undirected ``edges(src, dst)``.

    Alternates the large-star and small-star steps until the edges no longer
    change; every step is an aggregation and a join, so a node with very many
    neighbours is never held in one task.  Returns ``node``, ``component``;
    nodes without an edge to another node are absent.
    """
    now = stored(edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .where("u <> v").distinct())
    seen = None
    while True:
        both = now.union(now.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        now = stored(large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .union(lowest).where("u <> v").distinct())
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
