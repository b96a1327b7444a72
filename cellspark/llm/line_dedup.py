"""Boilerplate lines: long lines that many documents share stay in one document only.

No line text is shuffled. Every long line becomes a 128-bit hash with its
document and place; the hashes are range-partitioned and sorted by document and
place, so that one pass over each partition sees a line's first occurrence
before the others. What comes out is a bitmap of the lines to keep for each
document that loses any. Lines so frequent that a single range would be too
large are few by definition, and are counted by partial aggregates instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellspark.session import fresh_path

SPACES = " \t\n\x0b\f\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A line is handled apart if it makes up more than one in so many long lines; there can be no more such lines than that.
HOT_SHARE = 1000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _long_lines(docs: DataFrame, key: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per long line: document, hash of its text, place, and two independent hashes of the line's key."""
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text_col).alias("version"), F.posexplode(_lines(F.col(text_col))))
    stripped = F.btrim("col", F.lit(SPACES))
    rows = rows.where(F.length("col") >= min_chars).select("doc", "version", "pos", stripped.alias("line"))
    line = F.translate("line", CAPITALS, SMALL)
    return rows.where(F.length("line") >= min_chars).select(
        "doc", "version", "pos", F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("hash2"))


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                 min_docs: int = 5) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    Lines are compared without outer white space and with A-Z as a-z. A line of at
    least ``min_chars`` characters found in at least ``min_docs`` documents stays
    only in the one with the largest key. Returns ``doc``, ``version`` (hash of
    the text), ``n_dropped`` and ``keep``, a map from a block of 64 lines to the
    bits of those kept; blocks that keep all their lines are left out.

    Rows with equal keys count as one document, with a bitmap for each different
    text; a null key counts as a document below all others. Null and empty texts
    have no long line. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "line-hashes")
    _long_lines(docs, key, text_col, min_chars).write.parquet(path)
    lines = spark.read.parquet(path)

    # The sketch only chooses the way of counting; both ways are exact.
    sketch = lines.agg(F.expr(f"approx_top_k(hash, {HOT_SHARE}, {16 * HOT_SHARE})").alias("top"), F.count(F.lit(1)).alias("n"))
    hot = sketch.select("n", F.inline("top")).where(F.col("count") * HOT_SHARE > F.col("n")).select(F.col("item").alias("hash"))
    hot_hashes = [row[0] for row in hot.collect()]   # at most HOT_SHARE numbers
    is_hot = F.col("hash").isin(hot_hashes) if hot_hashes else F.lit(False)

    totals = (lines.where(is_hot).groupBy("hash", "hash2")
              .agg(F.count_distinct(F.struct("doc")).alias("docs"), F.max("doc").alias("last")).where(F.col("docs") >= min_docs))
    frequent = lines.where(is_hot).join(F.broadcast(totals), ["hash", "hash2"]).select("doc", "version", "pos", "last")

    by_line = Window.partitionBy("hash", "hash2")
    from_last = by_line.orderBy(F.desc("doc"))
    others = (lines.where(~is_hot).repartitionByRange("hash", "hash2")
              .sortWithinPartitions("hash", "hash2", F.desc("doc"), "pos")
              .withColumns({"last": F.first("doc").over(from_last), "nth": F.dense_rank().over(from_last)})
              .withColumn("docs", F.max("nth").over(by_line)).where(F.col("docs") >= min_docs)
              .select("doc", "version", "pos", "last"))

    dropped = frequent.unionByName(others).where(~F.col("doc").eqNullSafe(F.col("last")))
    bit = F.expr("shiftleft(1L, pos % 64)")
    blocks = dropped.groupBy("doc", "version", F.expr("pos div 64").alias("block")).agg(F.bit_or(bit).alias("gone"))
    return blocks.groupBy("doc", "version").agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("gone")))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_docs: int = 5) -> DataFrame:
    """The documents without the lines that ``keep_bitmaps`` rules out; adds ``n_lines`` (before) and ``n_dropped``.

    Every row stays, also if it loses all its lines. A null text becomes an empty
    one, with one line. Input columns with an added name are replaced.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = keep_bitmaps(docs, key, text_col, min_chars, min_docs)
    rows = docs.select(F.struct(F.lit(0), *[F.col(c) for c in names if c != text_col]).alias("row"), F.col(key).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(text_col).alias("hash"))
    joined = rows.join(bitmaps, F.col("id").eqNullSafe(F.col("doc")) & (F.col("hash") == F.col("version")), "left")
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda _, i: F.getbit(F.coalesce(F.col("keep")[F.floor(i / 64).cast("long")], F.lit(-1)), i % 64) == 1)
    text = F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names],
                         F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
