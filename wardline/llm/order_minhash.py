"""Document fingerprints by Order MinHash, in SQL expressions only.

A text's word k-mers are numbered by occurrence, so repeats stay apart, and
hashed.  The hash range is cut into equal parts; in each part the few smallest
k-mers are chosen, put back into text order and hashed together.  Two texts
agree in a part only when the same k-mers come in the same order, so the share
of agreeing parts follows edit distance, not just shared vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 3
PARTS_BITS = 6
CHOSEN = 2
POSITION_BITS = 24
POSITIONS = (1 << POSITION_BITS) - 1
LONG = 32
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
BLANKS = r"[\s\p{Z}\x{85}]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_position(number: Column, position: Column) -> Column:
    return number.bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(POSITIONS)))


def _kmer(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, (at + n).cast("int")) for n in range(WORDS)])


def _numbered(kmers: Column) -> Column:
    """Hashes of k-mer and occurrence number, with positions, from sorted k-mers."""
    value = lambda x: F.shiftright(x, POSITION_BITS)
    starts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), lambda i: (i == 0) | (
        value(F.get(kmers, i)) != value(F.get(kmers, F.greatest(i - 1, F.lit(0))))))
    count = lambda s: F.flatten(F.transform(s, lambda a, j: F.sequence(
        F.lit(0), F.coalesce(F.get(s, j + 1), F.size(kmers)) - a - 1)))
    return _let(_let(starts, count), lambda nth: F.transform(
        kmers, lambda x, i: _with_position(F.xxhash64(value(x), F.get(nth, i)), x)))


def _signature(words: Column, hashes: Column) -> Column:
    part = lambda x: F.shiftrightunsigned(x, 64 - PARTS_BITS)
    smallest = F.filter(hashes, lambda x, i: (i < CHOSEN) | (part(F.get(hashes, F.greatest(i - CHOSEN, F.lit(0)))) != part(x)))

    def component(chosen: Column, n: Column) -> Column:
        places = F.array_sort(F.transform(F.filter(chosen, lambda x: part(x) == n), lambda x: x.bitwiseAND(F.lit(POSITIONS))))
        return _let(places, lambda p: F.when(F.size(p) == 0, F.lit(0).cast("long")).otherwise(F.greatest(
            F.xxhash64(F.transform(p, lambda at: _kmer(words, at))).bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(1).cast("long"))))

    return _let(smallest, lambda chosen: F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit((1 << PARTS_BITS) - 1).cast("long")), lambda n: component(chosen, n)))


def _words(text: Column) -> Column:
    """What white space separates; words over ``LONG`` characters or in unspaced scripts fall into characters."""
    words = F.split(text, BLANKS)
    spelt = F.flatten(F.transform(words, lambda w: F.when(
        (F.length(w) > LONG) | w.rlike(UNSPACED), F.split(w, "")).otherwise(F.array(w))))
    return F.when(text.rlike(rf"{UNSPACED}|[^\s\p{{Z}}\x{{85}}]{{{LONG + 1}}}"), spelt).otherwise(words)


def fingerprint(text: Column) -> Column:
    """Signature of a whole text: one number for each part of the hash range, 0 where it is empty.

    Words are what white space of any kind and length separates; very long ones
    and those of scripts without spaces are read character by character.  Equal
    texts have equal signatures; null counts as empty, and an empty text has one
    k-mer of its own.  Words after the first 16 million share position numbers,
    which only affects ties in order.
    """
    words = _words(F.coalesce(text.cast("string"), F.lit("")))
    return _let(words, lambda w: _let(
        F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - WORDS, F.lit(0))),
                                 lambda i: _with_position(_kmer(w, i), i))),
        lambda kmers: _let(F.sort_array(_numbered(kmers)), lambda hashes: _signature(w, hashes))))


def likeness(left: Column, right: Column) -> Column:
    """Share (0 to 1) of the parts filled in either signature on which both agree."""
    same = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a == b) & (a != 0)), lambda x: x))
    filled = F.size(F.filter(F.zip_with(left, right, lambda a, b: (a != 0) | (b != 0)), lambda x: x))
    return same / F.greatest(filled, F.lit(1))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
