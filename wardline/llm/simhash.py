"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2r`` bits share a variant that
differs from each in at most ``r`` bits.  Every distinct fingerprint therefore
emits all its variants within ``r`` bits; fingerprints that meet on a variant
are linked to the smallest one there.  A variant can be reached from no more
fingerprints than its own ball holds, so no group grows with the data, and
links through the smallest member keep all connections without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import connected_components, stored
from wardline.sources.tables import scan_table

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint of a whole text, as a signed integer.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A text with fewer words than a shingle is one shingle; a text
    without words (empty or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8", len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id_column`` and ``fingerprint`` (long) for every row; other columns are left out."""

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(id_column, fingerprint(F.col(text_column).cast("string")).alias("fingerprint"))


def _check_distance(max_distance: int) -> None:
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints link at ``max_distance`` or fewer bits.

    Returns one row per input row: ``id_column``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, its own included.
    Rows with equal texts, and all empty or null texts, share a component;
    repeated rows come back as often as they came in.  A null id keeps its row
    and never names a component unless no other id is there.
    ``max_distance`` must be even: half of it is the radius each side emits.
    """
    _check_distance(max_distance)
    marked = stored(fingerprints(docs, id_column, text_column, shingle_words))
    labels = _components(marked, id_column, max_distance)
    return marked.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")


def _components(marked: DataFrame, id_column: str, max_distance: int) -> DataFrame:
    """``component`` (its smallest fingerprint) and ``component_id`` of every distinct ``fingerprint``."""
    distinct = marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    masks = [sum(1 << b for b in bits) for r in range(max_distance // 2 + 1) for bits in combinations(range(BITS), r)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    balls = distinct.select(
        "fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in signed])).alias("variant"))
    smallest = F.expr("min(fingerprint) over (partition by variant)")
    links = (balls.select(F.col("fingerprint").alias("src"), smallest.alias("dst"))
             .where("src <> dst").distinct()
             .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance))
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = linked.join(distinct, "fingerprint")
    names = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component", "component_id")
    return distinct.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"),
        F.coalesce("component_id", "first_id").alias("component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents of ``docs`` without near copies: of each group one row stays.

    It is the one with the smallest id, a null id coming last; rows that share
    an id but are no near copies all stay.  All columns are kept as they are.
    """
    _check_distance(max_distance)
    version = F.xxhash64(F.col("text").cast("string"))
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", version.alias("version"))
    marked = stored(fingerprints(docs.select(row.alias("_row"), "text"), "_row", "text", shingle_words).select("_row.*", "fingerprint"))
    kept = (marked.join(_components(marked, "doc_id", max_distance), "fingerprint")
            .groupBy("component").agg(F.min(F.struct("last", "doc_id", "version")).alias("_row"))
            .select(F.col("_row.doc_id").alias("_id"), F.col("_row.version").alias("_kept")))
    versions = docs.withColumn("_version", version)
    return (versions.join(kept, versions["doc_id"].eqNullSafe(kept["_id"]) & (F.col("_version") == F.col("_kept")), "left_semi")
            .dropDuplicates(["doc_id", "_version"]).drop("_version"))


def run_text_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash groups over all documents: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``."""
    found = near_duplicates(scan_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
