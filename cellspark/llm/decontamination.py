"""Find benchmark passages in a corpus, and take contaminated documents out."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.phrase_search import PhraseIndex
from cellspark.llm.text import ALPHANUMERIC, words_of
from cellspark.session import shared_dir, ship_package

WINDOW_WORDS = 13
BLOCK_CHARS = 8_000_000
PASSAGE_TYPE = "array<struct<item: string, start: int, end: int>>"
_PASSAGES = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[tuple[list, list]]:
    names, texts, size = [], [], 0
    rows = benchmark.where(F.length(text_col) > 0).select(F.col(item_col).cast("string"), text_col)
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text)
        if size >= limit:
            yield names, texts
            names, texts, size = [], [], 0
    if names:
        yield names, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add ``n_words`` and ``passages`` (item, first word, word after the last) to every row.

    Words are runs of letters and digits after lower-casing A-Z. A passage is a
    stretch of words covered by windows of ``window`` consecutive words of an
    item; an item with fewer words is a single window. Benchmarks are searched
    in blocks of about ``block_chars`` characters, so the tables that tasks hold
    are bounded whatever the benchmark's size.

    Null and empty texts have no words and no passages; items without words are
    found nowhere; an item without an id keeps its passages, with a null item.
    Repeated rows get the same result each. Columns of the input named like the
    two new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = docs.drop("n_words", "passages")
    out = (kept.withColumn("n_words", F.lit(None).cast("long"))
           .withColumn("passages", F.array().cast(PASSAGE_TYPE)))
    blocks = _blocks(benchmark, item_col, item_text_col, block_chars)
    names, texts = next(blocks, ([], []))
    while True:
        out = _search(out, text_col, spark.sparkContext.broadcast(PhraseIndex(names, texts, window)))
        names, texts = next(blocks, (None, None))
        if names is None:
            return out
        shared_dir(spark)
        out = out.checkpoint()


def _search(docs: DataFrame, text_col: str, index) -> DataFrame:
    def run(batches):
        for batch in batches:
            counts, found = [], []
            for _, _, words in words_of(batch[text_col], ALPHANUMERIC):
                counts += (words.bounds[1:] - words.bounds[:-1]).tolist()
                found += index.value.passages(words)
            before = batch["passages"].to_pylist()
            columns = {name: batch[name] for name in batch.schema.names}
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["passages"] = pa.array([a + b for a, b in zip(before, found)], _PASSAGES)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, docs.schema)


def covered_words(passages) -> F.Column:
    """Number of words inside at least one passage."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"))))
    return F.aggregate(
        spans, state,
        lambda s, p: F.struct((s["n"] + F.greatest(F.lit(0), p["end"] - F.greatest(p["start"], s["end"]))).alias("n"),
                              F.greatest(s["end"], p["end"]).alias("end")),
        lambda s: s["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **options) -> DataFrame:
    """``find_passages`` with ``n_hit``, the sorted ``items`` found, and ``contaminated``.

    A document is contaminated if it has words inside passages and they make up
    at least one in ``one_in`` of its words.
    """
    found = find_passages(docs.drop("n_hit", "items", "contaminated"), benchmark, **options)
    return (found.withColumn("n_hit", covered_words(F.col("passages")))
            .withColumn("items", F.array_sort(F.array_distinct(F.array_compact(F.col("passages.item")))))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))
