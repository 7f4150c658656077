"""Splitting and recoding of coded text values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import col_


def split_outcome_reason(c: Column | str) -> tuple[Column, Column]:
    """Split ``'Outcome - Reason'`` at the first hyphen.

    The outcome is the text before the hyphen less its last character (the
    space before the hyphen) and the reason starts two characters after the
    hyphen.  These offsets are kept exactly as the source system applies them,
    so ``'AB-CD'`` gives ``('A', 'D')`` and ``'-Early'`` gives ``('', 'arly')``.
    Text without a hyphen is the outcome with a NULL reason.
    """
    text = col_(c)
    pos = F.instr(text, "-")
    has = pos > 0
    outcome = F.when(has, F.substring(text, F.lit(1), F.greatest(pos - 2, F.lit(0))))\
        .otherwise(text)
    reason = F.when(has, F.substring(text, pos + 2, F.greatest(F.length(text) - pos - 1, F.lit(0))))
    return outcome, reason


def split_location_team(c: Column | str) -> tuple[Column, Column]:
    """Split ``'Location - Team'`` at the first space-hyphen.

    Location is the trimmed text before it; team is the rest after the space
    with every ``'- '`` removed, trimmed.  Without the delimiter both parts
    are the whole text.
    """
    text = col_(c)
    pos = F.instr(text, " -")
    has = pos > 0
    location = F.when(has, F.trim(F.substring(text, F.lit(1), pos - 1))).otherwise(text)
    rest = F.substring(text, pos + 1, F.length(text))
    team = F.when(has, F.trim(F.replace(rest, F.lit("- "), F.lit("")))).otherwise(text)
    return location, team


def recode_values(c: Column | str, mapping: Mapping[str, str], key=None) -> Column:
    """Map labels to codes; unmapped labels pass through unchanged.

    ``key`` normalises both the column and the mapping keys (for example
    ``lambda x: lower(trim(x))``); the mapping is a literal map, so no join.
    """
    value = col_(c)
    probe = key(value) if key else value
    pairs = []
    for label, code in mapping.items():
        pairs += [F.lit(label), F.lit(code)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, probe), value)


def fallback_code(cols: Iterable[Column | str], invalid: Iterable[str], sentinel: str) -> Column:
    """First non-NULL code; a blank or invalid pick becomes ``sentinel``.

    Later columns are not retried when the first non-NULL one is unusable.
    """
    picked = F.coalesce(*[col_(c) for c in cols])
    bad = picked.isNull() | (F.trim(picked) == "")
    invalid = list(invalid)
    if invalid:
        bad = bad | picked.isin(invalid)
    return F.when(bad, F.lit(sentinel)).otherwise(picked)
