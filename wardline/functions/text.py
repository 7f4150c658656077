"""Text helpers.

The source system compares text without regard to case and ignores trailing
spaces in equality tests.  ``text_key`` is that comparison form; every
"matches ignoring case and trailing spaces" test in the library goes through
these helpers so the rule lives in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Lower-case, trailing spaces removed: the form used for equality."""
    return F.lower(F.rtrim(col_(c)))


def _key(value: str) -> str:
    return value.rstrip(" ").lower()


def text_is(c: Column | str, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces (NULL stays NULL)."""
    return text_key(c) == F.lit(_key(value))


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c IN (values)`` ignoring case and trailing spaces."""
    return text_key(c).isin([_key(v) for v in values])


def text_contains(c: Column | str, part: str) -> Column:
    """Substring test ignoring case (``LIKE '%part%'``)."""
    return F.lower(col_(c)).contains(part.lower())


def text_is_not(c: Column | str, value: str) -> Column:
    """Negated equality; NULL fails (it is neither equal nor unequal)."""
    return ~text_is(c, value)


def normalize_code(c: Column | str) -> Column:
    """Upper-case with every space removed, e.g. for postcodes."""
    return F.upper(F.regexp_replace(col_(c), " ", ""))


def flatten_newlines(c: Column | str) -> Column:
    """Replace every line feed with a vertical bar."""
    return F.regexp_replace(col_(c), "\n", "|")


def concat_strict(*cols: Column | str) -> Column:
    """Concatenation where any NULL part makes the result NULL."""
    return F.concat(*[col_(c) for c in cols])


def concat_lenient(*cols: Column | str) -> Column:
    """Concatenation where a NULL part counts as the empty string."""
    return F.concat_ws("", *[col_(c) for c in cols])


def replace_chain(c: Column | str, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply substring replacements in the given order, whatever the case of the text."""
    out = col_(c)
    for old, new in pairs:
        out = F.regexp_replace(out, "(?iu)" + re.escape(old), re.sub(r"([\\$])", r"\\\1", new))
    return out


def first_non_null(*cols: Column | str) -> Column:
    return F.coalesce(*[col_(c) for c in cols])
