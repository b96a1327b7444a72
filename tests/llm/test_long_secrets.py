"""The secret scan on very long strings and many hits, all made up for the test."""

import random
import string
import time

from pyspark.sql import functions as F

from cellspark.llm import secrets


def scan(spark, text):
    began = time.time()
    spans = secrets.find_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    return spans, time.time() - began


def test_long_texts_take_seconds(spark):
    draw = random.Random(2)
    assert scan(spark, "/ab" * 100_000)[0] == []
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=300_000))
    spans, seconds = scan(spark, key)
    assert [(s.start, s.end) for s in spans] == [(0, len(key))] and seconds < 60
    spans, seconds = scan(spark, "token=abcdefgh1 " * 50_000)
    assert [s.start for s in spans] == list(range(0, 16 * 50_000, 16)) and seconds < 60


def test_windows_at_the_edges_of_pieces_count(spark):
    random_part = "q7Rz9LmX2vKp4TnW8sBy"
    for at in (970, 981, 990, 1000, 1950):
        value = "a" * at + random_part + "a" * 900
        alone, within = (spark.range(1).select(secrets.highest_entropy(F.lit(v))).first()[0] for v in (random_part, value))
        assert alone == within
