"""Pack token streams into training sequences by order-preserving dynamic programming."""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.token_ids import encoder
from cellspark.llm.token_store import END_ID, NO_ID, in_order
from cellspark.session import ship_package

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 2_000_000
# What a cut costs, in padding tokens: none between documents, little between
# sentences, more inside one. Each sequence costs a little too, so that short
# ones are no free way out.
SENTENCE_CUT = 4
WORD_CUT = 12
SEQUENCE_COST = 8
# Inside a sentence, cuts are offered this many tokens apart.
WORD_CUT_STEP = 32
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                "offset long")


def choose_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest set of ``places`` to cut a stream at, in order.

    ``places`` ascend from 0, by at most ``capacity`` a step; the last is the
    stream's end. A window costs its padding up to ``capacity`` (none if its
    length is a power of two), and what its right cut costs. The padding part
    of every earlier cut differs by a constant only, so the best one within
    reach is the front of a monotone queue.
    """
    places, costs = places.tolist(), costs.tolist()
    at = {place: i for i, place in enumerate(places)}
    powers = [1 << k for k in range(capacity.bit_length()) if 1 << k < capacity]
    best, came = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - capacity:
            queue.popleft()
        value, i = queue[0]
        value += capacity - place
        for power in powers:
            k = at.get(place - power)
            if k is not None and best[k] < value:
                value, i = best[k], k
        value += costs[j] + SEQUENCE_COST
        best[j], came[j] = value, i
        key = value + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = came[j]
    return np.array(cuts[::-1], np.int64)


def _places(ends: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and at what cost."""
    marks = np.union1d(np.append(0, ends), sentences)
    gaps = np.diff(marks)
    inner = (gaps - 1) // WORD_CUT_STEP
    words = (np.repeat(marks[:-1], inner)
             + (np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner) + 1) * WORD_CUT_STEP)
    places = np.union1d(marks, words)
    costs = np.full(len(places), WORD_CUT)
    costs[np.searchsorted(places, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(places, np.append(0, ends))] = 0
    return places, costs


def pack_block(names: list, ids: list, starts: list, totals: list, stops: np.ndarray, capacity: int,
               first_sequence: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of a block of documents (or of parts of them), and the number of sequences made."""
    stream = np.concatenate(ids)
    ends = np.cumsum([len(x) for x in ids])
    cuts = choose_cuts(*_places(ends, np.flatnonzero(np.isin(stream, stops)) + 1), capacity)
    right = np.union1d(ends, cuts)
    left = np.append(0, right[:-1])
    doc = np.searchsorted(ends, left, "right")
    sequence = np.searchsorted(cuts, left, "right")
    opens = np.append(0, cuts)
    data = stream.astype("<u4")
    inner = left - np.append(0, ends)[doc] + np.array(starts)[doc]
    return pa.RecordBatch.from_arrays([
        pa.array(np.array(names)[doc]), pa.array(inner), pa.array(right - left),
        pa.array([zlib.crc32(data[a:b]) for a, b in zip(left, right)], pa.int64()),
        pa.array(np.array(totals)[doc]), pa.array(sequence + first_sequence), pa.array(left - opens[sequence])],
        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]), len(cuts)


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Cut all documents, in id order, into sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: where it starts in the
    document, its length and checksum, and where it lies in which sequence.
    Cuts fall between documents or sentences where that costs little padding.
    Tasks pack blocks of about ``block_tokens`` tokens, so a very long document
    spreads over several blocks and none is held as a plan of its own.

    A null or empty text is a document of the end id alone; rows that share an
    id are packed each on its own, in no set order; rows without an id come
    first, with a null id. Other columns are ignored; an empty table gives no pieces.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        words = encoder(tokenizer)
        stops = np.unique(np.concatenate([words.encode(mark)[-1:] for mark in (".", "!", "?")]))
        sequence = TaskContext.get().partitionId() << 36
        names, ids, starts, totals, held = [], [], [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.append(words.encode(text.as_py()), np.uint32(end_id))
                for start in range(0, len(own), block_tokens):
                    names.append(name)
                    ids.append(own[start:start + block_tokens])
                    starts.append(start)
                    totals.append(len(own))
                    held += len(ids[-1])
                    if held >= block_tokens:
                        pieces, made = pack_block(names, ids, starts, totals, stops, capacity, sequence)
                        yield pieces
                        sequence += made
                        names, ids, starts, totals, held = [], [], [], [], 0
        if names:
            yield pack_block(names, ids, starts, totals, stops, capacity, sequence)[0]

    return in_order(docs, id_col, text_col).mapInArrow(run, PIECE_SCHEMA).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))
