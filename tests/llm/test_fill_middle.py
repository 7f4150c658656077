"""Fill-in-the-middle examples against a character-by-character version."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from wardline.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_a_plain_version(spark):
    rng = random.Random(5)
    letters = ["a", "Zb", " ", "  ", "\t", "\n", "\x0b", "\r\n", "é", "ß", "漢字", "😀", " ", " ", "\x1c", "\x00", "<", "<P", "S>", "."]
    rows = [(i, "".join(rng.choices(letters, k=rng.randint(0, 40)))) for i in range(1500)]
    rows += [(None, None), (None, "one two three "), (7, ""), (7, " "), (8, "x"), (8, "x"), (9, "has <M> inside"), (10, "long wörd " * 200_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, output string, n int")
    made = fill_middle.fill_middle(docs).withColumn("restored", fill_middle.original_text(F.col("output"), F.col("form"))).collect()
    got = [(r.doc_id, tuple(r)[1:6], r.restored) for r in made]
    want = [(key, plain_example(key, text), text or "") for key, text in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r.form for r in made} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_middle.fill_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
