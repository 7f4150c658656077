"""Personal data against a plain Python reading of the same rules.  All personal data here is made up."""

import hashlib
import os
import re

import numpy as np
import pytest

from wardline.llm import pii
from wardline.sources.tables import scan_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def strict(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), rank, kind, m.end()))
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


TEXTS = [
    "write to ann.b+c@mail.example.com or x@y, now", "é😀 call +1 (555) 010-9999 then 10.0.0.255 or 10.0.0.256",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "a@b.c_x@d.e.f+1@g.h", "+12 3", "001.02.3.4.5.6.7.8", "", None,
    "+1 (555) 010-9999 190.1.2.3", "token = 9c8b45435718dcc700c184a7e303cdc6", "1" * 40, "+1(555)0109999+1(555)0109998 x" * 3,
    "ring +33 1 23 45 67 89 now",
]


@pytest.fixture(scope="module")
def spans(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "kept")],
                                 "doc_id long, text string, spans string")
    return {r.doc_id: r.spans for r in pii.find_spans(docs).collect()}


def test_strict_spans_match_plain_rules(spans):
    for i, text in enumerate(TEXTS):
        got = ",".join(f"{s.name}:{s.start}:{s.end}" for s in spans.get(i) or [] if s.strict)
        assert got == strict(text), text


def test_documents_match_plain_rules(spark, sf001):
    texts = {r.doc_id: r.text for r in scan_table(spark, sf001, "documents").select("doc_id", "text").collect()}
    rows = pii.run_personal_data(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        base = strict(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.n_email == base.count("email") and r.n_card == base.count("card")
        assert r.n_ip == base.count("ip") and r.n_phone == base.count("phone")
        assert not base or set(base.split(",")) <= set(r.spans.split(","))


def test_runs_of_any_length_are_read(spark):
    many = 300_000
    domain = "x@" + "a." * 20_000 + "com"
    want = {"1" * many: "", "a" * many + "@": "", domain: f"email:0:{len(domain)}", "@" + "b" * many: "", "+1" + " " * many + "2": "",
            "1." * 40_000: ",".join(f"ip:{i}:{i + 7}" for i in range(0, 80_000, 8)), "0" * many + ".1.1.1": f"ip:0:{many + 6}",
            "-".join("1" * many): "", "(" * many + "1": "", "1 (" * 100_000: ""}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in pii.find_spans(docs).collect()}
    for i, text in enumerate(want):
        assert ",".join(f"{s.name}:{s.start}:{s.end}" for s in spans.get(i) or [] if s.strict) == want[text], text[:20]


def test_boosted_trees_find_named_keys_and_joined_phones(spark, sf001):
    spans = [r.spans for r in pii.run_personal_data(spark, sf001).collect()]
    assert sum("secret" in s for s in spans) >= 10


def test_phones_without_plus_are_proposed_and_redacted(spark):
    numbers = ["06 12 34 56 78", "030 1234567", "612 345 678", "020 7946 0958", "(030) 123-4567"]
    rows = [(i, f"ring {n} now") for i, n in enumerate(numbers)] + [(i, f"ring +1 (555) 010-{i} now") for i in range(1000, 1060)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    proposed = {(r.doc_id, r.start, r.end) for r in pii.candidates(docs).where("name = 'phone' and not strict").collect()}
    assert {(i, 5, 5 + len(n)) for i, n in enumerate(numbers)} <= proposed
    assert {r.text for r in pii.redact(docs).collect()} == {"ring [PHONE] now"}


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, "to a@b.example, bye", "x"), (2, None, "y"), (3, "clean", "z"), (3, "clean", "z")],
                                 "doc_id long, text string, spans string")
    got = sorted(tuple(r) for r in pii.redact(docs).collect() if r.text)
    assert got == [(1, "to [EMAIL], bye", "x"), (3, "clean", "z"), (3, "clean", "z")]
    assert pii.redact(docs.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, "to a@b.example, bye")], "doc_id long, text string")
    assert pii.redact(unnamed).first().text == "to [EMAIL], bye"


def test_column_and_driver_scores_agree(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, (60, len(pii.FEATURES)))
    model = pii.fit(x, (x[:, 2] > 2) * 9.0, (x[:, 2] <= 2) * 9.0)
    rows = spark.createDataFrame([tuple(map(int, r)) for r in x], list(pii.FEATURES))
    limit = np.array([model.thresholds.get(int(k), np.inf) for k in x[:, 0]])
    assert [r[0] for r in rows.select(model.accepts()).collect()] == (model.margin(x) >= limit).tolist()
