"""Fill-in-the-middle examples: a text is cut in three and its middle moved to the end.

Cuts fall between units, a unit being a word with the white space before it,
or the white space that ends a text.  A white-space byte is always one
character in UTF-8, so unit ends are found eight bytes at a time: the texts of
a batch are read as 64-bit numbers, every unit-ending byte is marked by
arithmetic on whole numbers, the marks are counted with a population count, and
the n-th mark is found by a search over the running counts and a select within
one number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import text_slices
from wardline.sources.tables import scan_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
EACH, HIGH, LOW = (np.uint64(int(byte * 8, 16)) for byte in ("01", "80", "7f"))
CUTS = "n long, prefix_end long, middle_end long"


def unit_end_marks(words: np.ndarray) -> np.ndarray:
    """Bit 7 of every byte that is no white space and stands before white space.

    ``words`` holds text bytes as little-endian 64-bit numbers.  Adding
    ``128 - n`` to the low seven bits of a byte sets its top bit exactly when
    they are ``n`` or more, and never carries into the next byte.
    """
    low = words & LOW

    def from_(n: int) -> np.ndarray:
        return low + EACH * np.uint64(128 - n)

    space = (from_(9) & ~from_(14) | from_(32) & ~from_(33)) & ~words & HIGH
    following = space >> np.uint64(8)
    following[:-1] |= space[1:] << np.uint64(56)
    return ~space & following


class UnitEnds:
    """Counts and finds the unit ends of texts that lie one after the other in ``data``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
        padded[:len(data)] = data
        self.marks = unit_end_marks(padded.view("<u8"))
        self.marks.view(np.uint8)[bounds[1:][np.diff(bounds) > 0] - 1] = 128
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.marks), dtype=np.int64)))

    def up_to(self, at: np.ndarray) -> np.ndarray:
        """How many units end before byte ``at``."""
        inside = (np.uint64(1) << (at % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[at // 8] + np.bitwise_count(self.marks[at // 8] & inside)

    def after(self, number: np.ndarray) -> np.ndarray:
        """The byte after the unit end with this number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        counts = (self.marks[word] >> np.uint64(7)) * EACH
        reached = (counts | HIGH) - (number - self.before[word]).astype(np.uint64) * EACH & HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def cut_texts(texts: pa.Array, draws: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Units of every text, and the bytes before its two cuts; ``draws`` choose the units they follow."""
    found = []
    for rows, data, bounds in text_slices(texts):
        ends = UnitEnds(data, bounds)
        done = ends.up_to(bounds[:-1])
        units = ends.up_to(bounds[1:]) - done
        chosen = np.sort([draw[rows] % (units + 1) for draw in draws], axis=0)
        cuts = [np.where(c > 0, ends.after(np.maximum(done + c, 1)) - bounds[:-1], 0) for c in chosen]
        found.append([units, *cuts])
    return [np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, np.int64)] * 3


def text_cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """:func:`cut_texts` as one struct column."""
    cuts = cut_texts(text, (one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in cuts], ["n", "prefix_end", "middle_end"])


def fill_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42,
                moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One example per row: the id, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts, the choice to move the middle at all and the order of the parts
    follow from ``seed`` and the id.  ``form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it is, also when
    it is empty or null or holds a mark itself.  Rows with equal ids and texts
    give equal examples, a null id counts as an empty one, and other columns
    are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *drawn)
    rows = rows.withColumn("cuts", F.arrow_udf(text_cuts, CUTS)("text", "draw0", "draw1"))
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (F.col("draw2") % 100 >= moved_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    data, first, second = F.col("text").cast("binary"), F.col("cuts.prefix_end").cast("int"), F.col("cuts.middle_end").cast("int")
    parts = rows.select(
        id_column, "text", F.col("cuts.n").alias("n"), form.alias("form"),
        F.substring(data, F.lit(1), first).cast("string").alias("prefix"),
        F.substring(data, first + 1, second - first).cast("string").alias("middle"),
        F.substring(data, second + 1, F.octet_length("text") - second).cast("string").alias("suffix"))
    moved = F.col("form") != "plain"
    before, after = F.concat(F.lit(PREFIX), "prefix"), F.concat(F.lit(SUFFIX), "suffix")
    output = (F.when(~moved, F.col("text")).when(F.col("form") == "psm", F.concat(before, after, F.lit(MIDDLE), "middle"))
              .otherwise(F.concat(after, before, F.lit(MIDDLE), "middle")))
    return parts.select(id_column, "n", "form", F.when(moved, F.length("prefix").cast("long")).alias("prefix_chars"),
                        F.when(moved, F.length("middle").cast("long")).alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, ANY_MARK)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def run_fill_middle(spark: SparkSession, root: str) -> DataFrame:
    """Examples of all documents, with digests of each output and of the text read back from it."""
    found = fill_middle(scan_table(spark, root, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
