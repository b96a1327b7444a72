"""Fuzzy passages that documents share, by collinear chaining of common seeds.

Seeds are runs of a few words, thinned out so that every stretch of text keeps
some. All occurrences of a seed are matched with its first document only, so the
matches grow with the text and not with the square of a passage's popularity.
The text from each seed to the end of the next is matched in the same way: where
known lines are joined, it leads to the first document that joins them too.
Matches in the same order in both documents are chained, with a cost for gaps;
the words between and around a chain's seeds are then aligned. A chain can run on
through text that hardly agrees, so it is cut into the stretches that agree well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellspark.llm import blocks
from cellspark.llm.text import NON_SPACE, sequence_hashes, words_of
from cellspark.session import ship_package

SEED_WORDS = 6
# Of so many neighbouring seeds at least one is kept.
SEED_WINDOW = 12
# Low bits of a hash that hold the distance of two seeds, which is at most the window; 0 for a single seed.
_DISTANCE = np.uint64(15)
MIN_WORDS = 50
MIN_SHARE = 0.8
# Shorter pieces count where they overlap others to a passage's length.
PIECE_WORDS = 12
MAX_GAP = 24
GAP_COST = 0.1
# Words around a group of matches that are aligned with it. Text that agrees for
# longer has a seed of its own there.
CONTEXT_WORDS = 64
FLUSH_ITEMS = 1_000_000
PASSAGE_SCHEMA = ("doc_id long, start int, end int, source_id long, source_start int, source_end int, "
                  "n_matched int")


def seeds(hashes: np.ndarray, window: int = SEED_WINDOW) -> np.ndarray:
    """Positions of the smallest hash, the leftmost of equals, in each run of ``window`` hashes."""
    if len(hashes) <= window:
        return np.array([hashes.argmin()]) if len(hashes) else np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(runs.argmin(1) + np.arange(len(runs)))


def joints(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the text from each seed to the end of the next; its low bits hold the distance of the two."""
    first, then = at[:-1], at[1:]
    between = np.maximum(first, then - SEED_WORDS)  # these words and both seeds leave no gap
    hashes = sequence_hashes(np.stack([runs[first], runs[between], runs[then]], 1).ravel(), 3)[::3]
    return hashes & ~_DISTANCE | (then - first).astype(np.uint64)


def chain(x: np.ndarray, y: np.ndarray, weight: int = SEED_WORDS) -> list[np.ndarray]:
    """Split matches (x ascending) into chains that ascend in both documents.

    A match adds its weight to the best chain that ends before it in both, less
    a cost for the words skipped. Since the cost is linear, the best predecessor
    is a prefix maximum over y, kept in a Fenwick tree.
    """
    rank = np.unique(y, return_inverse=True)[1] + 1
    size = int(rank.max())
    tree, best, came = [(-1e18, -1)] * (size + 1), np.zeros(len(x)), np.full(len(x), -1)
    waiting = []
    for i, (a, b, r) in enumerate(zip(x.tolist(), y.tolist(), rank.tolist())):
        while waiting and x[waiting[0]] < a:  # matches at the same x don't follow each other
            j = waiting.pop(0)
            entry, k = (best[j] + GAP_COST * (x[j] + y[j]), j), int(rank[j])
            while k <= size:
                tree[k] = max(tree[k], entry)
                k += k & -k
        value, k, j = -1e18, r - 1, -1
        while k > 0:
            if tree[k][0] > value:
                value, j = tree[k]
            k -= k & -k
        gain = value - GAP_COST * (a + b)
        if j >= 0 and gain > 0 and a - x[j] <= MAX_GAP + weight and b - y[j] <= MAX_GAP + weight:
            best[i], came[i] = weight + gain, j
        else:
            best[i] = weight
        waiting.append(i)
    chains, free = [], np.ones(len(x), bool)
    for i in np.argsort(-best, kind="stable").tolist():
        own = []
        while i >= 0 and free[i]:
            free[i] = False
            own.append(i)
            i = int(came[i])
        if own:
            chains.append(np.array(own[::-1]))
    return chains


def chains(x: np.ndarray, y: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Chain the matches of each band of diagonals on its own, so that a passage's repeats stay apart."""
    order = np.argsort(y - x, kind="stable")
    out = []
    for own in np.split(order, np.flatnonzero(np.diff((y - x)[order]) > MAX_GAP) + 1):
        own = np.sort(own)
        out += [(x[own[c]], y[own[c]]) for c in chain(x[own], y[own])]
    return out


def common_words(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Places of a longest common subsequence in both texts, found with one bit for each word of ``a``."""
    if np.array_equal(a, b):
        return list(range(len(a))), list(range(len(b)))
    places = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    rows = [full]
    for word in b.tolist():
        hit = rows[-1] & places.get(word, 0)
        rows.append(((rows[-1] + hit) | (rows[-1] - hit)) & full)
    # A cleared bit i of row j: word i adds to what the first j words of b have in common with a.
    i, j, x, y = len(a), len(b), [], []
    while i and j:
        if rows[j] >> (i - 1) & 1:
            i -= 1
        elif not rows[j - 1] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            x.append(i)
            y.append(j)
    return x[::-1], y[::-1]


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How far two texts agree from their beginning, with single differing words allowed between agreeing ones."""
    n = min(len(a), len(b))
    if not n:
        return 0
    differ = np.flatnonzero(a[:n] != b[:n])
    stop = np.flatnonzero(np.diff(differ) <= 3)
    end = int(differ[stop[0]]) if len(stop) else n
    while end and a[end - 1] != b[end - 1]:
        end -= 1
    return end


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both documents of the words that agree, in order, along a chain and around it."""
    last = (int(x[-1]) + SEED_WORDS, int(y[-1]) + SEED_WORDS)
    before, after = _reach(a[:x[0]][::-1], b[:y[0]][::-1]), _reach(a[last[0]:], b[last[1]:])
    at, to = int(x[0]) - before, int(y[0]) - before
    if np.array_equal(a[at:last[0] + after], b[to:last[1] + after]):
        same = np.arange(last[0] + after - at)
        return at + same, to + same
    same = np.flatnonzero(a[at:x[0]] == b[to:y[0]])
    own, other = [at + same], [to + same]
    at, to = int(x[0]), int(y[0])
    for i, j in zip(x.tolist(), y.tolist()):
        if i > at and j > to:
            left, right = common_words(a[at:i], b[to:j])
            own.append(at + np.array(left, np.int64))
            other.append(to + np.array(right, np.int64))
        seed = np.arange(min(max(0, at - i, to - j), SEED_WORDS), SEED_WORDS)
        own.append(i + seed)
        other.append(j + seed)
        at, to = max(at, i + SEED_WORDS), max(to, j + SEED_WORDS)
    same = np.flatnonzero(a[last[0]:last[0] + after] == b[last[1]:last[1] + after])
    return np.concatenate([*own, last[0] + same]), np.concatenate([*other, last[1] + same])


def stretches(places: np.ndarray, min_share: float = MIN_SHARE) -> list[tuple[int, int]]:
    """Ranges of agreeing words, the longest first, of which each covers a stretch that agrees well enough.

    ``places`` ascend. At least ``min_share`` of the words from a range's first place
    to its last agree. Words that agree without a gap are never parted, since a
    range that took only some of them could grow.
    """
    out, open_ranges = [], [(0, len(places))]
    while open_ranges:
        first, last = open_ranges.pop()
        if last - first < min_share * PIECE_WORDS:
            continue
        own = places[first:last]
        if last - first >= min_share * (own[-1] - own[0] + 1):
            out.append((first, last))
            continue
        # Words i to j agree well enough if ends[j] >= begins[i].
        begins = np.arange(len(own)) - min_share * own
        ends = begins + 1 - min_share + 1e-9
        highest = np.maximum.accumulate(ends[::-1])[::-1]
        far = np.searchsorted(-highest, -begins, "right") - 1
        i = int((own[far] - own).argmax())
        j = int(far[i])
        out.append((first + i, first + j + 1))
        open_ranges += [(first, first + i), (first + j + 1, last)]
    return out


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    One row for each: where it lies in both documents (word numbers, the end
    exclusive) and how many words agree, in order; at least ``min_share`` of them
    do. A passage whose parts come first in different documents gives a row for
    each part; the parts overlap. Words are split at white space after lower-casing A-Z. ``source_id`` is the
    smallest id that holds one of the passage's seeds, so a passage of many
    documents gives a row for each but the first.

    Null and short texts share nothing; rows without an id are passed over; rows
    that share an id count as one document, of which one text is aligned. Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    parts = blocks.partitions(docs.sparkSession)

    def send(batches):
        items, ids, places = [], [], []
        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for first, _, words in words_of(batch["text"], NON_SPACE):
                runs = sequence_hashes(words.hashes(), SEED_WORDS)
                for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    at = seeds(runs[a:max(a, b - SEED_WORDS + 1)])
                    items += [runs[a + at] & ~_DISTANCE, joints(runs, a + at)]
                    places += [at, at[:-1]]
                    ids.append(np.full(len(items[-2]) + len(items[-1]), names[first + row]))
            if sum(map(len, items)) >= FLUSH_ITEMS:
                yield blocks.pack_each(items, ids, places, parts)
                items, ids, places = [], [], []
        if sum(map(len, items)):
            yield blocks.pack_each(items, ids, places, parts)

    def match(batches):
        items, ids, places = blocks.unpack(batches)
        order = np.lexsort((places, ids, items))
        items, ids, places = items[order], ids[order], places[order]
        begins = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else np.empty(0, int)
        first = np.repeat(begins, np.diff(np.append(begins, len(items))))
        own = np.flatnonzero(ids != ids[first])
        for a in range(0, len(own), 100_000):
            rows = own[a:a + 100_000]
            step = (items[rows] & _DISTANCE).astype(np.int32)
            # Two seeds that were matched together are a match each.
            both, step = np.append(rows, rows[step > 0]), np.append(np.zeros_like(step), step[step > 0])
            yield pa.RecordBatch.from_arrays([pa.array(ids[both]), pa.array(places[both] + step),
                                              pa.array(ids[first[both]]), pa.array(places[first[both]] + step)],
                                             names=["doc_id", "x", "source_id", "y"])

    def read(batches):
        for batch in batches:
            for first, last, words in words_of(batch["text"], NON_SPACE):
                hashes = words.hashes().astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:last],
                    pa.array([hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])],
                             pa.binary())], names=["doc_id", "words"])

    def find(batches):
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                x, y = np.array([(m["x"], m["y"]) for m in row["matches"]]).T
                a, b = np.frombuffer(row["words"], np.uint16), np.frombuffer(row["source_words"], np.uint16)
                low, source_low, end = row["low"], row["source_low"], -1
                pieces = []
                for own in chains(x - low, y - source_low):
                    at, to = align(a, b, *own)
                    pieces += [(int(at[i]), int(at[j - 1]) + 1, int(to[i]), int(to[j - 1]) + 1, j - i)
                               for i, j in stretches(at, min_share)]
                for start, stop, other, finish, matched in sorted(pieces):
                    if stop - start >= PIECE_WORDS and stop > end:
                        out.append((row["doc_id"], start + low, stop + low, row["source_id"], other + source_low,
                                    finish + source_low, matched))
                        end = stop
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 7, (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                names=["doc_id", "start", "end", "source_id", "source_start", "source_end", "n_matched"])

    found = blocks.exchange(docs.mapInArrow(send, blocks.SCHEMA)).mapInArrow(
        match, "doc_id long, x int, source_id long, y int")
    words = docs.mapInArrow(read, "doc_id long, words binary").dropDuplicates(["doc_id"])
    sources = words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words"))
    both = (_match_groups(found, min_words).join(words, "doc_id")
            .withColumn("words", _excerpt("words", "low", "high")).join(sources, "source_id")
            .withColumn("source_words", _excerpt("source_words", "source_low", "source_high")))
    return _long_enough(both.mapInArrow(find, PASSAGE_SCHEMA), min_words)


def _runs(matches: DataFrame, name: str, keys: list[str], order: str, gap: int) -> DataFrame:
    """Number the runs of rows, in order, whose neighbours are at most ``gap`` apart."""
    own = Window.partitionBy(*keys).orderBy(order)
    return (matches.withColumn("jump", (F.col(order) - F.lag(order).over(own) > gap).cast("int"))
            .withColumn(name, F.coalesce(F.sum("jump").over(own), F.lit(0))).drop("jump"))


def _match_groups(found: DataFrame, min_words: int) -> DataFrame:
    """Matches that may form a chain, with the word ranges around them in both documents.

    Seeds of a passage spread over it, whichever documents they are matched with,
    so matches that stand alone are left out before any text is fetched.
    """
    reach = MAX_GAP + SEED_WORDS
    stretch = Window.partitionBy("doc_id", "stretch")
    spread = F.max("x").over(stretch) - F.min("x").over(stretch)
    near = (_runs(found, "stretch", ["doc_id"], "x", reach).withColumn("spread", spread)
            .where(F.col("spread") >= min_words - SEED_WORDS - 2 * (SEED_WINDOW - 1))
            .select("doc_id", "source_id", "x", "y", (F.col("y") - F.col("x")).alias("diagonal")))
    pair = ["doc_id", "source_id"]
    grouped = _runs(_runs(near, "band", pair, "diagonal", MAX_GAP), "part", [*pair, "band"], "x", reach)
    low = lambda c: F.greatest(F.min(c) - CONTEXT_WORDS, F.lit(0))
    high = lambda c: F.max(c) + SEED_WORDS + CONTEXT_WORDS
    return (grouped.groupBy(*pair, "band", "part")
            .agg(F.sort_array(F.collect_set(F.struct("x", "y"))).alias("matches"), low("x").alias("low"),
                 high("x").alias("high"), low("y").alias("source_low"), high("y").alias("source_high"))
            .drop("band", "part"))


def _excerpt(words: str, low: str, high: str) -> Column:
    """Words ``low`` to ``high`` of a text stored with two bytes a word."""
    return F.expr(f"substring({words}, 2 * {low} + 1, 2 * ({high} - {low}))")


def _long_enough(pieces: DataFrame, min_words: int) -> DataFrame:
    """Pieces that, together with those they overlap, cover ``min_words`` words of their document."""
    own = Window.partitionBy("doc_id").orderBy("start", "end", "source_id", "source_start")
    before = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") < F.col("before"), 0).otherwise(1)).over(own)
    whole = Window.partitionBy("doc_id", "island")
    return (pieces.withColumn("before", before).withColumn("island", island)
            .withColumn("covered", F.max("end").over(whole) - F.min("start").over(whole))
            .where(F.col("covered") >= min_words).select(*pieces.columns))
