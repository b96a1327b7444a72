"""Repeated lines against a brute-force count, on texts made up for the test."""

import random
from collections import defaultdict

import pytest

from cellspark.llm import line_dedup

SCHEMA = "doc_id long, text string, n_dropped string, pos int"
SPACES = " \t\n\x0b\f\r"


def by_hand(rows):
    holders = defaultdict(set)
    small = str.maketrans(line_dedup.CAPITALS, line_dedup.SMALL)
    keys = [[line.strip(SPACES).translate(small) for line in (text or "").split("\n")] for _, text in rows]
    for (i, _), own in zip(rows, keys):
        for k in own:
            holders[k].add(i)
    last = {k: max(ids, key=lambda i: -1 if i is None else i) for k, ids in holders.items() if len(k) >= 40 and len(ids) >= 5}
    out = []
    for (i, text), own in zip(rows, keys):
        kept = [line for line, k in zip((text or "").split("\n"), own) if last.get(k, i) == i]
        out.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


def made_rows():
    draw = random.Random(4)
    pool = [f"Line {k} É " + "x" * 32 + str(k) for k in range(60)] + ["é" * 40, "é" * 39, "short", "", "  \t "]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 30)))) for i in range(60)]
    licence = "  PERMISSION is granted to everyone, free of any charge "
    rows += [(i, f"{licence}\n own {i}\n{licence.upper()}\r") for i in range(100, 400)]
    rows += [(500, None), (501, ""), (502, "\n\n"), (None, licence), (None, "other\n" + pool[0]), (3, "same id\n" + pool[1]), rows[4], rows[4]]
    rows += [(600, "\n".join(f"{i % 700} " + "y" * 40 for i in range(3000)))]
    return rows + [(601 + i, "\n".join(f"{k * 7} " + "y" * 40 for k in range(100))) for i in range(5)]


@pytest.mark.parametrize("hot_share", [1000, 1, 5])
def test_kept_lines_equal_brute_force(spark, monkeypatch, hot_share):
    # Other shares send more or fewer lines through the separate count of frequent lines.
    monkeypatch.setattr(line_dedup, "HOT_SHARE", hot_share)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA).repartition(5)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "pos", "n_lines", "n_dropped"]
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()], key=str) == by_hand(rows)


def test_one_shuffle_orders_the_lines(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = line_dedup.keep_bitmaps(docs)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("rangepartitioning(hash") == 1 and "hashpartitioning(hash#" not in plan


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
