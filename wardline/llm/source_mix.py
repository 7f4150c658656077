"""Mix the sources of a corpus to target weights, in whole documents.

Every document has a fixed hash.  A source takes all documents below a hash
threshold, so a larger target takes the same documents and more.  Thresholds
come from histograms: words are summed by source and hash bucket, the bucket
in which the target is reached is found, and only that bucket is divided
further until it holds few documents.  Those are taken largest first while they fit.
No step sorts the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.llm.common import stored
from wardline.operators.ordering import number_rows
from wardline.sources.tables import scan_table

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 60, 10
FEW_DOCUMENTS = 16
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """Add ``target`` words to ``sizes(source, source_size, documents)``.

    The targets divide ``share`` of all words by weight; a source stops at
    ``most_repeats`` times its size, and the others divide what it leaves.
    Weights go round the sources in code-point order, null last.
    """
    number = number_rows(sizes, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1).cast("int") % len(weights) + 1)
    weighed = stored(number.select("source", "source_size", "documents", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("most")))
    wanted = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        reached = F.col("most") <= F.col("weight") * level
        now = weighed.agg(F.count(F.when(reached, 1)), F.sum(F.when(reached, F.col("most")).otherwise(0)),
                          F.sum(F.when(~reached, F.col("weight")))).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (wanted - now[1]) / now[2]
    return weighed.select("source", "source_size", "documents", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def per_source(states: DataFrame) -> DataFrame:
    """``states`` to join documents to: broadcast up to ``BROADCAST_SOURCES`` rows, so that a large source stays spread."""
    few = states.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(states) if few else states


def in_bucket(docs: DataFrame, states: DataFrame) -> DataFrame:
    """Documents in the bucket where their source reaches its target, but for those beyond all it has room for."""
    inside = F.expr("source <=> _source and size <= room and shiftright(hash, shift) = bucket")
    return docs.join(per_source(states.withColumnRenamed("source", "_source")), inside)


def thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source how often all documents are taken (``times``), and which are taken once more.

    These are the documents of at most ``room`` words whose hash is below
    ``bucket`` after dropping ``shift`` bits, and those in the bucket whose
    hash is among ``chosen``.
    """
    times = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    room = F.col("target") - times * F.col("source_size")
    states = stored(targets.select("source", "source_size", "target", "documents", times.alias("times"), room.alias("room"),
                                   room.alias("left"), F.lit(0).cast("long").alias("bucket"), F.lit(HASH_BITS).alias("shift")))
    while True:
        wide = states.where(f"left > 0 and documents > {2 * FEW_DOCUMENTS} and shift > 0")
        if wide.isEmpty():
            break
        bits = F.least(F.lit(BUCKET_BITS), F.floor(F.log2(F.col("documents") / FEW_DOCUMENTS)).cast("int"))
        wide = wide.withColumn("finer", F.greatest(F.col("shift") - bits, F.lit(0)))
        sums = (in_bucket(docs, wide).groupBy("source", "left", "finer", F.expr("shiftright(hash, finer)").alias("next"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("found")))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("next"))
        reached = (sums.withColumn("so_far", so_far).where("so_far > left").groupBy("source")
                   .agg(F.min(F.struct("next", "so_far", "words", "found")).alias("at")).withColumnRenamed("source", "_source"))
        narrowed = wide.join(reached, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", F.coalesce("at.found", F.lit(0)).alias("documents"), "times", "room",
            F.coalesce(F.col("left") - F.col("at.so_far") + F.col("at.words"), F.lit(0.0)).alias("left"),
            F.coalesce("at.next", F.col("bucket") + 1).alias("bucket"),
            F.when(F.col("at").isNull(), F.col("shift")).otherwise(F.col("finer")).alias("shift"))
        states = stored(states.join(wide.select(F.col("source").alias("_source")), F.expr("source <=> _source"), "left_anti").unionByName(narrowed))
    groups = in_bucket(docs, states.where("left > 0")).groupBy("source", "left", "hash").agg(F.sum("size").alias("words"))
    fitting = F.expr("""aggregate(items, struct(left as room, cast(array() as array<bigint>) as hashes),
        (taken, item) -> if(item.words <= taken.room,
                            struct(taken.room - item.words as room, array_append(taken.hashes, item.hash) as hashes), taken)).hashes""")
    chosen = (groups.groupBy("source", "left").agg(F.sort_array(F.collect_list(F.struct("words", "hash")), asc=False).alias("items"))
              .select(F.col("source").alias("_source"), fitting.alias("chosen")))
    return stored(states.join(chosen, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))


def mix_sources(docs: DataFrame, weights: Sequence[int], share: float = 1.5, most_repeats: int = 2, seed: int = 42,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes every document.

    Returns the id, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target``, ``times`` and ``taken`` (words times repeats)
    per row; other columns are left out.  A null source is a source of its
    own.  Rows with equal ids and texts share their hash and so their fate.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 64 - HASH_BITS)
    sized = stored(docs.select(F.col(id_column), F.col(source_column).alias("source"),
                               F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), hashed.alias("hash")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    taken = thresholds(sized, source_targets(sizes, weights, share, most_repeats)).withColumnRenamed("source", "_source")
    place = F.expr("shiftright(hash, shift)")
    once_more = (F.col("size") <= F.col("room")) & ((place < F.col("bucket")) | ((place == F.col("bucket")) & F.expr("array_contains(chosen, hash)")))
    times = F.col("times") + F.when(once_more, 1).otherwise(0)
    return (sized.join(per_source(taken), F.col("source").eqNullSafe(F.col("_source")))
            .select(id_column, "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes of each, with sources weighing 5, 2 and 1 in turn."""
    return mix_sources(scan_table(spark, root, "documents"), (5, 2, 1)).select("doc_id", "size", "source_size", "target", "taken")
