"""Ordered first-match rule coding.

Rules are data: each has a priority, tests that must all hold, and the code
it assigns.  ``classify_rules`` takes a list with any kind of field tests and
turns it into one ``CASE WHEN`` chain; ``match_rules`` joins to a rule table
that names the values it asks for.  Field tests ignore case and trailing
spaces; a NULL field fails every test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import text_contains, text_in, text_is, text_key

Test = tuple[str, str, object]


@dataclass(frozen=True)
class Rule:
    priority: int
    tests: Sequence[Test] = field(default_factory=tuple)
    code: str = ""


def test_column(test: Test) -> Column:
    """One field test: ``is``, ``in``, ``contains``, ``not_contains``, ``is_null``, ``not_null``."""
    name, op, value = test
    c = F.col(name)
    if op == "is":
        return text_is(c, value)
    if op == "in":
        return text_in(c, value)
    if op == "contains":
        return text_contains(c, value)
    if op == "not_contains":
        return ~text_contains(c, value)
    if op == "is_null":
        return c.isNull()
    if op == "not_null":
        return c.isNotNull()
    raise ValueError(f"unknown rule test {op!r}")


def rule_condition(rule: Rule) -> Column:
    cond = F.lit(True)
    for t in rule.tests:
        cond = cond & F.coalesce(test_column(t), F.lit(False))
    return cond


def classify_rules(rules: Sequence[Rule], default: str | None) -> tuple[Column, Column]:
    """Return (code, priority) columns of the first matching rule by priority."""
    ordered = sorted(rules, key=lambda r: r.priority)
    code, prio = None, None
    for r in ordered:
        cond = rule_condition(r)
        code = F.when(cond, F.lit(r.code)) if code is None else code.when(cond, F.lit(r.code))
        prio = F.when(cond, F.lit(r.priority)) if prio is None else prio.when(cond, F.lit(r.priority))
    if code is None:
        return F.lit(default), F.lit(None).cast("int")
    return code.otherwise(F.lit(default)), prio.cast("int")


def match_rules(df: DataFrame, rules: DataFrame, fields: Sequence[str], code: str = "code",
                priority: str = "priority") -> DataFrame:
    """Add ``code`` of the first rule that each row meets, NULL where there is none.

    ``rules`` has the same ``fields`` with the values a rule asks for (NULL
    matches anything), its ``priority`` (lowest first; the smallest code on
    ties) and its ``code``.  The rules are matched once per combination of
    values that occurs, by an equality join: a combination is looked up with
    every choice of its fields left open.
    """
    keys = [f"_{f}_key" for f in fields]
    keyed = df.withColumns({k: text_key(f) for k, f in zip(keys, fields)})
    seen = keyed.select(*keys).distinct()
    looked_up = [F.struct(*[F.when(F.lit(asked), F.col(k)).alias(k) for asked, k in zip(choice, keys)])
                 for choice in product((True, False), repeat=len(keys))]
    first = (rules.groupBy(F.struct(*[text_key(f).alias(k) for k, f in zip(keys, fields)]).alias("_asked"))
             .agg(F.min(F.struct(priority, code)).alias("_first")))
    coded = (seen.withColumn("_asked", F.explode(F.array(*looked_up))).join(first, "_asked")
             .groupBy(*keys).agg(F.min("_first")[code].alias("_code"))
             .select(*[F.col(k).alias(f"{k}_") for k in keys], "_code"))
    same = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return keyed.join(coded, same, "left").select(*[c for c in df.columns if c != code], F.col("_code").alias(code))
