"""Remove byte strings that already occur earlier in the corpus, by induced suffix sorting.

Only places that may repeat are sorted. In every string of the wanted length the
smallest hash of its short substrings marks an anchor, so equal strings have equal
anchors, at the same distance. Suffixes that begin at anchors found more than once
are sorted with Spark's external sort, each with the length of the prefix it shares
with its neighbour. From those, the order and the shared prefixes of the suffixes
one byte further left follow without comparing any text: they are queued by that
byte, in the order at hand. Repeating this reaches every start of a string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm import blocks
from cellspark.llm.text import byte_hashes, mix, text_buffer
from cellspark.session import ship_package

LENGTH = 100
SEED_BYTES = 32
FLUSH_ITEMS = 1_000_000
SORT_ROWS = 20_000
_PLACE_BITS = np.uint64(26)
_SENT = {"items": np.uint64, "around": np.uint64, "ids": np.int64, "places": np.int32}


def anchors(data: np.ndarray, length: int = LENGTH, seed: int = SEED_BYTES) -> tuple[np.ndarray, ...]:
    """Place and hash of the smallest seed, the leftmost of equals, of every ``length`` bytes of a text.

    Also where the strings that an anchor stands for begin and end.
    """
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = byte_hashes(data, seed)
    mask = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = (hashes & ~mask) | (np.arange(len(hashes), dtype=np.uint64) & mask)
    window, width = length - seed + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = window - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    # The place within the whole text follows from its low bits and the window.
    first = np.arange(len(least))
    at = first + (((least & mask).astype(np.int64) - first) & int(mask))
    begins = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return at[begins], hashes[at[begins]], begins, np.append(begins[1:], len(at)) - 1 + length


def _shortest(shared: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of ``shared`` over each range low..high, by a table of minima over powers of two."""
    table = [shared]
    while 1 << len(table) <= len(shared):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    level = np.log2(high - low + 1).astype(np.int64)
    out = np.empty(len(low), shared.dtype)
    for k in np.unique(level).tolist():
        own = level == k
        out[own] = np.minimum(table[k][low[own]], table[k][high[own] - (1 << k) + 1])
    return out


def repeated_starts(group: np.ndarray, age: np.ndarray, left: np.ndarray, right: np.ndarray, reach: np.ndarray,
                    room: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Which strings around sorted anchor suffixes also start earlier: one row an anchor, one column a step left.

    Rows come sorted by ``group`` and by ``right``, the bytes from the anchor on.
    ``left`` has the bytes before it, nearest first; ``reach`` and ``room`` tell how
    many bytes the text has before and from the anchor; ``age`` ascends with the
    anchor's place in the corpus.
    """
    rows, steps = len(group), left.shape[1] + 1
    found = np.zeros((rows, steps), bool)
    differ = right[1:] != right[:-1]
    shared = np.append(0, np.where(differ.any(1), differ.argmax(1), right.shape[1])).astype(np.int16)
    shared[1:][group[1:] != group[:-1]] = 0
    order = np.arange(rows)
    for step in range(steps):
        if step:
            # One queue for each group and byte; what was in order stays in order.
            key = group[order].astype(np.int64) << 8 | left[order, step - 1]
            queue = np.argsort(key, kind="stable")
            key, low, high = key[queue], queue[:-1] + 1, queue[1:]
            same = key[1:] == key[:-1]
            longer = np.zeros(rows, np.int16)
            longer[1:][same] = _shortest(shared, low[same], high[same]) + 1
            shared, order = longer, order[queue]
        equal = shared >= length
        if not equal.any():
            continue
        strings = np.cumsum(~equal)
        whole = (reach[order] >= step) & (room[order] + step >= length)
        first = np.full(strings[-1] + 1, age.max() + 1)
        np.minimum.at(first, strings[whole], age[order[whole]])
        found[order, step] = whole & (age[order] > first[strings])
    return found


def surroundings(data: np.ndarray, at: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash of all the text that each anchor stands for, and of the anchor's place in it.

    That text is shorter than two strings, so its first and its last string cover it.
    """
    strings = byte_hashes(data, length)
    return mix(mix(strings[begins] + (at - begins).astype(np.uint64)) + strings[ends - length]
               + ((ends - begins).astype(np.uint64) << np.uint64(32)))


def _context(data: np.ndarray, at: int, begin: int, end: int, length: int, seed: int) -> tuple[bytes, bytes]:
    """Bytes from an anchor on, and those before it from near to far, both filled up with zeros."""
    return (data[at:end].tobytes().ljust(length, b"\0"), data[begin:at][::-1].tobytes().ljust(length - seed, b"\0"))


def meeting_anchors(items: np.ndarray, around: np.ndarray, ids: np.ndarray,
                    places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of anchors whose text has to be compared, and rows of those that repeat an earlier one with all around.

    Of equal anchors with equal surroundings only the earliest is compared, and
    only if the anchor has other surroundings too.
    """
    order = np.lexsort((places, ids, around, items))
    items, around, ids, places = items[order], around[order], ids[order], places[order]
    new_item = np.append(True, items[1:] != items[:-1])[:len(items)]
    new_text = new_item | np.append(True, around[1:] != around[:-1])[:len(items)]
    first = np.flatnonzero(new_text)
    earliest = first[np.cumsum(new_text) - 1]
    later = (ids != ids[earliest]) | (places != places[earliest])  # a repeated row is no repeat of its text
    texts = np.add.reduceat(new_text, np.flatnonzero(new_item)) if len(items) else np.empty(0, int)
    compared = new_text & (texts[np.cumsum(new_item) - 1] > 1)
    return order[compared], order[later]


def _merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending spans with those that touch made one."""
    new = np.append(True, begins[1:] > ends[:-1])[:len(begins)]
    return begins[new], ends[np.append(new[1:], True)[:len(begins)]]


def _suffixes(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 7, kinds)],
                                      names=["anchor", "after", "before", "reach", "room", "doc_id", "place"])


def repeated_spans(docs: DataFrame, length: int = LENGTH, seed: int = SEED_BYTES) -> DataFrame:
    """Per document with repeats: doc_id and the byte spans (start, end) of its repeated strings; spans may overlap."""
    parts = blocks.partitions(docs.sparkSession)

    def send(batches):
        held, size = [], 0

        def flush():
            items, around, ids, places = (np.concatenate(column) for column in zip(*held))
            part = blocks.part_of(mix(items), parts)  # anchors are the smallest hashes around: spread them anew
            order = np.lexsort((items, part))
            return blocks.pack_columns(part[order], list(_SENT),
                                       [column[order] for column in (items, around, ids, places)])

        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for name, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                at, hashes, begins, ends = anchors(data[a:b], length, seed)
                if len(at):
                    held.append((hashes, surroundings(data[a:b], at, begins, ends, length), np.full(len(at), name, np.int64),
                                 at.astype(np.int32)))
                    size += len(at)
            if size >= FLUSH_ITEMS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    def meet(batches):
        items, around, ids, places = blocks.unpack_columns(batches, _SENT)
        compared, later = meeting_anchors(items, around, ids, places)
        for rows, known in ((compared, False), (later, True)):
            for a in range(0, len(rows), 100_000):
                own = rows[a:a + 100_000]
                # A place that repeats with all around is told apart by its sign.
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(~places[own] if known else places[own])],
                                                 names=["doc_id", "place"])

    def cut(batches):
        rows = []
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for name, marks, a, b in zip(batch["doc_id"].to_pylist(), batch["marks"], offsets[:-1], offsets[1:]):
                marks = marks.values.to_numpy()
                places, hashes, begins, ends = anchors(data[a:b], length, seed)
                later = np.isin(places, ~marks[marks < 0])
                for begin, end in zip(*(x.tolist() for x in _merged(begins[later], ends[later]))):
                    rows.append((name, None, None, 0, end - begin, name, begin))
                own = np.flatnonzero(np.isin(places, marks[marks >= 0]))
                for anchor, at, begin, end in zip(hashes[own].view(np.int64).tolist(), places[own].tolist(),
                                                  begins[own].tolist(), ends[own].tolist()):
                    rows.append((anchor, *_context(data[a:b], at, begin, end, length, seed), at - begin, end - at, name, at))
                    if len(rows) >= SORT_ROWS:
                        yield _suffixes(rows)
                        rows = []
        yield _suffixes(rows)

    def induce(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            bare = rows.filter(pc.is_null(rows["after"]))
            if len(bare):
                places = bare["place"].to_numpy()
                yield pa.RecordBatch.from_arrays([
                    pa.array(bare["doc_id"].to_numpy()), pa.array(places - bare["reach"].to_numpy()),
                    pa.array(places + bare["room"].to_numpy())], names=["doc_id", "start", "end"])
            rows = rows.filter(pc.is_valid(rows["after"]))
            held = rows if held is None else pa.concat_tables([held, rows])
            if len(held) < SORT_ROWS:
                continue
            last = np.searchsorted(held["anchor"].to_numpy(), held["anchor"][-1].as_py())  # the group that may go on
            if last:
                yield from _spans(held.slice(0, last), length)
                held = held.slice(last)
        if held is not None and len(held):
            yield from _spans(held, length)

    sent = blocks.exchange(docs.mapInArrow(send, "part int, " + ", ".join(f"{name} binary" for name in _SENT)))
    # A document has at most one anchor for each of its bytes.
    marks = (sent.mapInArrow(meet, "doc_id long, place int").groupBy("doc_id")
             .agg(F.collect_list("place").alias("marks")))
    suffixes = docs.join(marks, "doc_id").select("doc_id", "text", "marks").mapInArrow(
        cut, "anchor long, after binary, before binary, reach int, room int, doc_id long, place int")
    return (suffixes.repartition(parts, "anchor").sortWithinPartitions("anchor", "after")
            .mapInArrow(induce, "doc_id long, start int, end int").groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _spans(rows: pa.Table, length: int):
    """Byte spans of the repeated strings around a batch of complete anchor groups."""
    rows = rows.combine_chunks()
    table = lambda name: np.frombuffer(b"".join(rows[name].to_pylist()), np.uint8).reshape(len(rows), -1)
    anchor, ids, places = (rows[name].to_numpy() for name in ("anchor", "doc_id", "place"))
    group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
    order = np.lexsort((places, ids))
    fresh = np.append(False, (np.diff(ids[order]) != 0) | (np.diff(places[order]) != 0))
    age = np.empty(len(rows), np.int64)
    age[order] = np.cumsum(fresh)
    found = repeated_starts(group, age, table("before"), table("after"), rows["reach"].to_numpy(),
                            rows["room"].to_numpy(), length)
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, near = np.nonzero(edges == 1)  # runs of steps to the left
    far = np.nonzero(edges == -1)[1] - 1
    yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array((places[row] - far).astype(np.int32)),
                                      pa.array((places[row] - near + length).astype(np.int32))],
                                     names=["doc_id", "start", "end"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
    in a document with a smaller id, or before in the same one. Strings are judged on
    the input, overlap, and do not cross documents. ``kept`` is binary, since a cut
    can fall inside a character.

    Null and short texts lose nothing. Rows that repeat an id count as one document
    if their texts are equal; rows without an id are returned whole and match
    nothing. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def remove(batches):
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            out = []
            for spans, a, b in zip(batch["spans"].to_pylist(), offsets[:-1], offsets[1:]):
                change = np.zeros(int(b - a) + 1, np.int64)
                if spans:
                    np.add.at(change, [min(s["start"], b - a) for s in spans], 1)
                    np.add.at(change, [min(s["end"], b - a) for s in spans], -1)
                gone = np.cumsum(change)[:-1] > 0
                starts = int((np.diff(np.append(0, gone.astype(np.int8))) == 1).sum())
                out.append((int(b - a), int(gone.sum()), starts, data[a:b][~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Both joins of the texts read the same table, so Spark shuffles them once. In a union it keeps the names
    # that the first table gives its columns, which would make the texts of a join there differ from the other's.
    known = docs.where("doc_id IS NOT NULL")
    found = known.join(repeated_spans(known, length), "doc_id", "left").select("doc_id", "text", "spans")
    nameless = docs.where("doc_id IS NULL").withColumn("spans", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return nameless.unionByName(found).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
