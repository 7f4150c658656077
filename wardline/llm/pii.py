"""Personal data: candidate spans, boosted trees, and redaction.

Strict rules find well-formed e-mail and IP addresses, payment cards and phone
numbers.  Generous generators then propose further, overlapping spans, such as
a phone number run together with other digits, or a long key.  Boosted trees
learn from the candidates that a check can confirm (a check digit, a complete
address, a name such as ``token`` in front of a key) what confirmed ones look
like and where they stand, without seeing the check itself; candidates that
score above their kind's calibrated threshold join the strict spans.

Candidates stay rows of a DataFrame throughout.  The trees are trained on the
counts of their few-valued features over all candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.llm.common import stored
from wardline.sources.tables import scan_table

KINDS = ("email", "ip", "card", "phone", "secret")
#: Strict patterns; what they find must also pass the check of its kind.  Repeats never give
#: back what they took, and a match starts where its first run of characters starts or the last
#: match ended, so that a run of any length is read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Between two digits of a phone number: one separator at most, and brackets.
_GAP = r"\)?[\x20\xA0\x{202F}./-]?\(?"
#: Where a run of digits may start: not inside a number, and not at or inside an IP address.
_RUN = r"(?<![0-9])(?<![0-9]\.)(?![0-9]{1,3}(\.[0-9]{1,3}){3}(?!\.?[0-9]))(\+|\b|(?=\())\(?[0-9]"
#: Where it ends: not inside a number or a key; an extension may follow.
_END = r"(?![0-9]|(?!x|ext)[A-Za-z]+[0-9])"
#: Generous patterns; the trees decide on what they find.  Phone numbers are runs of 7 to 11
#: or 12 to 15 digits, so that one followed by another number is proposed by itself too.
GENEROUS = [
    ("email", r"(?:\G|(?<![\p{L}0-9._%+-]))[\p{L}0-9._%+-]++@[\p{L}0-9-]++(\.[\p{L}0-9-]++)*+"),
    ("ip", r"[0-9]{1,3}(\.[0-9]{1,3}){3}"),
    ("card", r"[0-9]{4}([\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,4}"),
    ("phone", r"(\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}"),
    ("phone", rf"{_RUN}({_GAP}[0-9]){{6,10}}{_END}"),
    ("phone", rf"{_RUN}({_GAP}[0-9]){{11,14}}{_END}"),
    ("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"),
]
#: A text without one of these holds no candidate of the kind, and its patterns are not tried.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"[0-9][^0-9]{0,3}[0-9]", "secret": "[A-Za-z0-9+/_-]{20}"}
#: The same for the strict patterns, whose phone numbers may have longer gaps.
STRICT_NEEDED = NEEDED | {"phone": r"\+[0-9]"}
OCTETS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
NAMED = r"(?i)(token|key|secret|passw|auth|credential)\w*\W{0,4}$"
CONTEXT = 24
PRECISION = 0.7
FEATURES = ("kind", "digits", "marks", "letters", "opens", "before", "after", "dense")


def _luhn(digits: Column) -> Column:
    """True when the check digit of a digit string of at most 19 is right."""
    doubled = F.array(*[F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    places = F.split(F.reverse(digits), "")
    total = F.aggregate(F.transform(places, lambda d, i: F.when(
        i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int"))), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _confirmed(kind: Column, found: Column, before: Column) -> Column:
    """Whether the check of its kind confirms a span."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    count = F.length(digits)
    return (F.when(kind == "email", found.rlike("^" + STRICT["email"] + "$"))
            .when(kind == "ip", found.rlike(OCTETS))
            .when(kind == "card", F.when(count.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", found.startswith("+") & count.between(9, 15))
            .otherwise(before.rlike(NAMED)))


def _matches(text: Column, pattern: str, needed: str) -> Column:
    """Matches of one pattern with the length and the edges of the text between them."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    follows = F.slice(F.transform(between, lambda t: F.substring(t, 1, 1)), F.lit(2), F.size(found))
    gaps = F.slice(F.transform(between, lambda t: F.struct(F.length(t).alias("gap"), F.right(t, F.lit(CONTEXT)).alias("before"))),
                   F.lit(1), F.size(found))
    return F.when(text.rlike(needed), F.arrays_zip(found.alias("found"), gaps.alias("gaps"), follows.alias("after")))


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every strict match and every proposed span of every whole text.

    Returns the id, ``version`` (a hash of the text, so rows that share an id
    are told apart), ``kind``, ``strict``, ``start`` and ``end`` in code
    points, the features, and ``confirmed``.
    """
    text = F.col("_text")
    sources = [(True, k, p, STRICT_NEEDED[k]) for k, p in STRICT.items()] + [(False, k, p, NEEDED[k]) for k, p in GENEROUS]
    listed = F.array(*[F.struct(F.lit(s).alias("strict"), F.lit(k).alias("kind"), F.lit(i).alias("source"),
                                _matches(text, p, needed).alias("spans")) for i, (s, k, p, needed) in enumerate(sources)])
    rows = (docs.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
            .where(text.rlike("[0-9@]|[A-Za-z0-9+/_-]{20}"))
            .select(id_column, F.xxhash64("_text").alias("version"), F.explode(listed).alias("s"))
            .select(id_column, "version", "s.strict", "s.kind", "s.source", "s.spans")
            .select(id_column, "version", "strict", "kind", "source", F.posexplode("spans").alias("n", "m"))
            .select(id_column, "version", "strict", "kind", "source", "n", "m.found", "m.gaps.gap", "m.gaps.before", "m.after")
            .dropDuplicates([id_column, "version", "source", "n"]))
    so_far = Window.partitionBy(id_column, "version", "source").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    size, found = F.length("found"), F.col("found")
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    shown = F.when(F.col("kind") == "phone", F.regexp_replace(found, r"^\+", "")).otherwise(found)  # a plus is the check
    marks = F.length(F.regexp_replace(shown, "[0-9A-Za-z]", ""))
    edge = lambda c: (F.when(F.length(c) == 0, 0).when(c.rlike(r"\s"), 1).when(c.rlike(r"[0-9]"), 2)
                      .when(c.rlike(r"\p{L}"), 3).when(c.rlike("[\"'=:]"), 4).otherwise(5))
    return (rows.withColumn("end", F.sum(F.col("gap") + size).over(so_far))
            .withColumn("start", F.col("end") - size)
            .select(id_column, "version", "strict", "start", "end", F.col("kind").alias("name"),
                    _confirmed(F.col("kind"), found, F.col("before")).alias("confirmed"),
                    F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("kind"),
                    F.least(digits, F.lit(20)).alias("digits"), F.least(marks, F.lit(6)).alias("marks"),
                    F.least(F.length(shown) - digits - marks, F.lit(6)).alias("letters"),
                    shown.rlike(r"^[+(]").cast("int").alias("opens"),
                    edge(F.right(F.col("before"), F.lit(1))).alias("before"), edge(F.col("after")).alias("after"),
                    (found.rlike("[0-9]") & found.rlike("[a-z]|[A-Z]") & (digits * 8 > size)).cast("int").alias("dense")))


@dataclass(frozen=True)
class SpanModel:
    """Boosted two-level trees over ``FEATURES`` and the threshold of each kind."""

    trees: list[tuple]
    thresholds: dict[int, float]

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of rows of features."""
        total = np.zeros(len(features))
        for (f, t), *sides in self.trees:
            for side, ((g, u), low, high) in zip((features[:, f] <= t, features[:, f] > t), sides):
                total += np.where(side, np.where(features[:, g] <= u, low, high), 0.0)
        return total

    def accepts(self) -> Column:
        """The same decision as a column expression over the features."""
        total = F.lit(0.0)
        for (f, t), (left, a, b), (right, c, d) in self.trees:
            total += F.when(F.col(FEATURES[f]) <= t, F.when(F.col(FEATURES[left[0]]) <= left[1], a).otherwise(b)).otherwise(
                F.when(F.col(FEATURES[right[0]]) <= right[1], c).otherwise(d))
        limit = F.lit(float("inf"))
        for kind, threshold in self.thresholds.items():
            limit = F.when(F.col("kind") == kind, F.lit(threshold)).otherwise(limit)
        return total >= limit


def _best_split(x: np.ndarray, residual: np.ndarray, weight: np.ndarray) -> tuple[tuple[int, int], float, float]:
    """The feature and value that part the residuals best, with a Newton step for each side."""
    best = (-1.0, (0, 0), 0.0, 0.0)
    for f in range(x.shape[1]):
        for value in np.unique(x[:, f]):
            low = x[:, f] <= value
            g, h = (residual[low].sum(), residual[~low].sum()), (weight[low].sum() + 1, weight[~low].sum() + 1)
            gain = g[0] ** 2 / h[0] + g[1] ** 2 / h[1]
            if gain > best[0]:
                best = (gain, (f, int(value)), 0.3 * g[0] / h[0], 0.3 * g[1] / h[1])
    return best[1:]


def fit(features: np.ndarray, positive: np.ndarray, negative: np.ndarray, trees: int = 40) -> SpanModel:
    """Boost trees on counted feature rows, then choose each kind's threshold.

    The threshold is the lowest score from which on at least ``PRECISION`` of
    the counted candidates are confirmed; a kind without such a score accepts
    nothing.
    """
    model, total = SpanModel([], {}), positive + negative
    for _ in range(trees if len(features) else 0):
        chance = 1 / (1 + np.exp(-model.margin(features)))
        residual, weight = positive - total * chance, total * chance * (1 - chance)
        first, _, _ = _best_split(features, residual, weight)
        low = features[:, first[0]] <= first[1]
        sides = [_best_split(features[s], residual[s], weight[s]) if s.any() else ((0, 0), 0.0, 0.0) for s in (low, ~low)]
        model.trees.append((first, *[(split, float(a), float(b)) for split, a, b in sides]))
    margin = model.margin(features)
    for kind in np.unique(features[:, 0]) if len(features) else ():
        rows = np.flatnonzero(features[:, 0] == kind)
        rows = rows[np.argsort(-margin[rows], kind="stable")]
        right = np.cumsum(positive[rows]) >= PRECISION * np.cumsum(total[rows])
        ends = np.append(margin[rows][1:] < margin[rows][:-1] - 1e-9, True)
        if (right & ends).any():
            model.thresholds[int(kind)] = float(margin[rows][np.flatnonzero(right & ends)[-1]] - 1e-9)
    return model


def fit_candidates(found: DataFrame) -> SpanModel:
    """Train on the feature counts of all proposed spans.

    The features take few values each, so the counts are a small table at any
    corpus size.
    """
    counts = found.where(~F.col("strict")).groupBy(*FEATURES).agg(
        F.sum(F.col("confirmed").cast("long")).alias("yes"), F.sum((~F.col("confirmed")).cast("long")).alias("no")).collect()
    table = np.array([tuple(r) for r in counts], float).reshape(-1, len(FEATURES) + 2)
    return fit(table[:, :-2].astype(int), table[:, -2], table[:, -1])


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All personal data of every text that has any.

    Returns the id, ``version`` and ``spans``: an array of ``start``, ``rank``
    (place of the kind in ``KINDS``), ``name``, ``end`` and ``strict``, sorted.
    An accepted candidate inside a strict span of its kind is not repeated.
    """
    found = stored(candidates(docs, id_column, text_column))
    accepted = fit_candidates(found).accepts()
    taken = found.where(F.when(F.col("strict"), F.col("confirmed")).otherwise(accepted))
    key = [id_column, "version"]
    span = F.struct("start", F.col("kind").alias("rank"), "name", "end", "strict")
    reach = Window.partitionBy(*key, "kind").orderBy("start", F.desc("strict"), F.desc("end")).rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.when(F.col("strict"), F.col("end"))).over(reach) >= F.col("end"), F.lit(False))
    return (taken.withColumn("_covered", covered).where(F.col("strict") | ~F.col("_covered"))
            .groupBy(*key).agg(F.sort_array(F.collect_set(span)).alias("spans")))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans become one, named after the first.  All other columns
    stay; a null or clean text stays as it is.
    """
    spans = find_spans(docs).toDF("_id", "_of", "_found")
    texts = docs.withColumn("_version", F.xxhash64(F.col("text").cast("string")))
    joined = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_of")), "left")
    start = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<string>").alias("parts"))
    step = lambda a, s: F.when(s["end"] <= a["end"], a).otherwise(F.struct(
        s["end"].alias("end"), F.when(s["start"] < a["end"], a["parts"]).otherwise(F.concat(a["parts"], F.array(
            F.substring(F.col("text"), (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")),
            F.concat(F.lit("["), F.upper(s["name"]), F.lit("]"))))).alias("parts")))
    clean = F.aggregate("_found", start, step, lambda a: F.concat(
        F.array_join(a["parts"], ""), F.substring(F.col("text"), (a["end"] + 1).cast("int"), F.length("text"))))
    return joined.withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: strict counts and digest, and all spans."""
    docs = scan_table(spark, root, "documents")
    found = docs.select("doc_id").join(find_spans(docs), "doc_id", "left")
    strict = F.filter("spans", lambda s: s["strict"])
    shown = lambda a: F.coalesce(F.array_join(F.transform(
        a, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ","), F.lit(""))
    names = F.transform(strict, lambda s: s["name"])
    counts = [F.coalesce(F.size(names) - F.size(F.array_remove(names, k)), F.lit(0)).cast("long").alias(f"n_{k}")
              for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(shown(strict), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
