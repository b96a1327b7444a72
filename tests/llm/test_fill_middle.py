"""Fill-in-the-middle outputs against the rule written out in Python, on texts made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from cellspark.llm import fill_middle

TEXTS = ["", None, "one", "one two", "Ünïcode 𝔘nits 😀😀 a\nb\r\n end.", "$1 \\back\\ {2} (.*) $", "has <P> inside", "<S<S>", "<<>>",
         "a" * 50_000, "a b" * 100_000, "é😀" * 30_000, " \t\n"]


def by_hand(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_rule_and_restore(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "own", -1) for i in range(10 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, n int")
    made = fill_middle.transform(docs).withColumn("back", fill_middle.restore(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in made.collect()}
    for i, text, *_ in rows:
        assert (got[i].n, got[i].form, got[i].prefix_chars, got[i].middle_chars, got[i].output) == by_hand(i, text)
        assert got[i].back == (text or "")
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "some text here"), (7, "twice"), (7, "twice")], "doc_id long, text string")
    got = fill_middle.transform(docs, epoch=3).collect()
    assert len(got) == 3 and got[1] == got[2]
    assert fill_middle.transform(docs.limit(0)).count() == 0
