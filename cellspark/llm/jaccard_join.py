"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

Order every document's shingles from rare to frequent. Two documents that share
enough of them then share one within their first few, their prefixes. Documents
with the same prefix and size form a group; groups that share a prefix shingle
are paired, and their members verified.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm import blocks
from cellspark.llm.graph import connected
from cellspark.llm.text import NON_SPACE, mix, sequence_hashes, words_of
from cellspark.session import output_path, ship_package

SHINGLE_WORDS = 5
# Two sets are similar if 100 * |intersection| >= PERCENT * |union|.
PERCENT = 75
FLUSH_ITEMS = 1_000_000


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS):
    """(row, distinct shingle hashes) of each text with words; a text of fewer words is one shingle."""
    for first, _, words in words_of(texts, NON_SPACE):
        hashes = words.hashes()
        whole = sequence_hashes(hashes, width)
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if b - a >= width:
                own = np.sort(whole[a:b - width + 1])
                yield first + i, own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield first + i, sequence_hashes(hashes[a:b], b - a)


def _least_shared(size):
    """Shingles a set must share with a similar one of any size."""
    return -(-size * PERCENT // 100)


def set_sizes(docs: DataFrame) -> DataFrame:
    """Number of distinct shingles of each text."""
    def count(batches):
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            for row, own in shingle_sets(batch["text"]):
                sizes[row] = len(own)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes)], names=["doc_id", "n_shingles"])

    return docs.mapInArrow(count, "doc_id long, n_shingles long")


def candidates(docs: DataFrame) -> DataFrame:
    """Documents that may have a similar one: doc_id, size, shingles, prefix length.

    ``shingles`` are those that occur in another document too, from rare to
    frequent; the rest of the set would come before them and matches nothing. A
    document with more such shingles than its prefix holds has no similar one.
    """
    parts = blocks.partitions(docs.sparkSession)

    def send(batches):
        items, ids, held = [], [], 0

        def flush():
            lengths = np.array([len(x) for x in items])
            joined = np.concatenate(items)
            order = np.argsort(joined)
            return blocks.pack(blocks.part_of(joined[order], parts), joined[order],
                               np.repeat(np.arange(len(ids)), lengths)[order], np.array(ids), lengths)

        for batch in batches:
            names = batch["doc_id"].to_pylist()
            for row, own in shingle_sets(batch["text"]):
                items.append(own)
                ids.append(names[row])
                held += len(own)
                if held >= FLUSH_ITEMS:
                    yield flush()
                    items, ids, held = [], [], 0
        if items:
            yield flush()

    def shared(batches):
        items, ids, sizes = blocks.unpack(batches)
        order = np.argsort(items)
        items, ids, sizes = items[order], ids[order], sizes[order]
        begins = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else np.empty(0, int)
        counts = np.diff(np.append(begins, len(items)))
        again = np.repeat(counts > 1, counts)
        items, ids, sizes, counts = items[again], ids[again], sizes[again], np.repeat(counts, counts)[again]
        # The set's size and the shingle's frequency travel in one number each.
        target = mix(ids.view(np.uint64))
        order = np.argsort(target)
        part = blocks.part_of(target[order], parts)
        for a, b in _runs(part):
            rows = order[a:b]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(part[a])], pa.int32()),
                *(pa.array([x.tobytes()], pa.binary()) for x in (
                    items[rows], np.minimum(counts[rows], 65535).astype(np.uint16), *_grouped(ids[rows], sizes[rows])))],
                names=["part", "items", "counts", "ids", "lengths", "sizes"])

    def gather(batches):
        rows = [r for batch in batches for r in batch.to_pylist()]
        if not rows:
            return
        read = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        lengths = read("lengths", np.int32)
        ids, sizes = np.repeat(read("ids", np.int64), lengths), np.repeat(read("sizes", np.int32), lengths)
        items, counts = read("items", np.uint64), read("counts", np.uint16)
        order = np.lexsort((items, counts, ids))
        ids, sizes, items = ids[order], sizes[order], items[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (items[1:] != items[:-1]))  # a repeated row adds nothing
        ids, sizes, items = ids[new], sizes[new], items[new]
        begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        owned = np.diff(np.append(begins, len(ids)))
        prefix = owned - _least_shared(sizes[begins]) + 1
        kept = prefix > 0
        offsets = np.append(0, np.cumsum(owned[kept])).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[begins][kept]), pa.array(sizes[begins][kept]),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(items[np.repeat(kept, owned)].view(np.int64))),
            pa.array(prefix[kept].astype(np.int32))], names=["doc_id", "size", "shingles", "prefix"])

    sent = blocks.exchange(docs.where("doc_id IS NOT NULL").mapInArrow(send, blocks.SCHEMA))
    told = sent.mapInArrow(shared, "part int, items binary, counts binary, ids binary, lengths binary, sizes binary")
    return blocks.exchange(told).mapInArrow(gather, "doc_id long, size int, shingles array<long>, prefix int")


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of equal neighbours."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return list(zip([0, *cuts], [*cuts, len(values)])) if len(values) else []


def _grouped(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal neighbouring ids once each, with how often they come and their size."""
    begins = np.array([a for a, _ in _runs(ids)], int)
    return ids[begins], np.diff(np.append(begins, len(ids))).astype(np.int32), sizes[begins]


def _store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, since several steps use it."""
    path = output_path(df.sparkSession, f"jaccard-{uuid.uuid4().hex}", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _near_in_size(a: str, b: str) -> str:
    return f"{a} * 100 >= {PERCENT} * {b} AND {b} * 100 >= {PERCENT} * {a}"


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of each pair (a, b), and whether it is similar enough to link."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("shingles").alias("set_b"))
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", overlap.alias("overlap"))
            .withColumn("linked", F.expr(f"100 * overlap >= {PERCENT} * (size_a + size_b - overlap)"))
            .drop("size_a", "size_b"))


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join every pair of similar sets, directly or over others.

    ``sets`` are distinct. Sets of equal size and prefix form a group with its
    smallest id as head. For each prefix shingle, the group with the largest share
    of common shingles is the hub, and the members of all groups there are compared
    with it: a number of pairs that grows with the groups, not with their square.
    What a hub joins needs no further comparing. Of the pairs left over, which share
    a prefix shingle and lie in different components, only those are compared that
    can be similar: what two sets have in common is at most the smaller of their
    overlaps with the hub plus what they share outside it. For most pairs the first
    part is too little, so they have to meet at a shingle that the hub lacks.
    """
    prefix = F.slice("shingles", 1, F.col("prefix"))
    keyed = sets.select("doc_id", "size", F.size("shingles").alias("common"), prefix.alias("head_shingles"),
                        F.xxhash64(prefix).alias("key"))
    heads = keyed.groupBy("size", "key").agg(F.min("doc_id").alias("head"))
    members = _store(keyed.join(heads, ["size", "key"]).drop("key"), "members")
    places = members.select("doc_id", "head", "size", "common", F.explode("head_shingles").alias("shingle"))
    groups = places.where("doc_id = head")
    hubs = (groups.groupBy("shingle").agg(F.min(F.struct((-F.col("common") / F.col("size")).alias("share"),
                                                         F.col("head").alias("hub"), F.col("size").alias("hub_size")))
                                          .alias("best")).select("shingle", "best.hub", "best.hub_size"))
    group_pairs = (groups.join(hubs, "shingle").where(_near_in_size("size", "hub_size"))
                   .select("hub", "head").distinct())
    pairs = (group_pairs.join(members.select("head", "doc_id"), "head").where("hub <> doc_id")
             .union(members.where("doc_id <> head").select("head", F.col("head").alias("hub"), "doc_id"))
             .select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct())
    compared = _store(_verify(pairs, sets), "compared")
    links = compared.where("linked").select("a", "b")
    labels = connected(links)

    labelled = (places.join(labels, places.doc_id == labels.node, "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    inside = F.when(F.col("doc_id") == F.col("hub"), F.col("common")).otherwise(F.col("overlap"))
    open_places = _store(labelled.join(mixed, "shingle").join(hubs, "shingle")
                         .join(compared.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "overlap"),
                               ["hub", "doc_id"], "left")
                         .select("shingle", "hub", "doc_id", "size", "common", "component", inside.alias("inside")), "open")
    rest = _within_hub(open_places).union(_outside_hub(open_places, sets)).distinct()
    return links.union(_verify(rest, sets).where("linked").select("a", "b"))


def _across(left_size: str, right_size: str, most: str) -> str:
    """Whether sets of two components that share at most ``most`` shingles may be similar."""
    return (f"x.component < y.component AND {_near_in_size(left_size, right_size)}"
            f" AND {100 + PERCENT} * ({most}) >= {PERCENT} * ({left_size} + {right_size})")


def _within_hub(places: DataFrame) -> DataFrame:
    """Open pairs that may be similar by what they share with their hub alone, or that no hub of their size tells apart."""
    most = "coalesce(least(x.inside, y.inside), least(x.common, y.common))"
    own = places.select("shingle", "doc_id", "size", "common", "component", "inside")
    return (own.alias("x").join(own.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                                & F.expr(_across("x.size", "y.size", most)))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))


def _outside_hub(places: DataFrame, sets: DataFrame) -> DataFrame:
    """Open pairs that are similar only if they share a shingle that their hub lacks: they meet at those shingles."""
    apart = places.where("inside < common").select("hub", "doc_id", "size", "common", "component", "inside").distinct()
    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    own = (apart.join(sets.select("doc_id", "shingles"), "doc_id").join(hub_sets, "hub")
           .withColumn("extra", F.explode(F.array_except("shingles", "hub_shingles"))).drop("shingles", "hub_shingles"))
    own = _store(own, "outside")
    most = "least(x.inside, y.inside) + least(x.common - x.inside, y.common - y.inside)"
    return (own.alias("x").join(own.alias("y"), (F.col("x.hub") == F.col("y.hub")) & (F.col("x.extra") == F.col("y.extra"))
                                & F.expr(_across("x.size", "y.size", most)))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))


def components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: doc_id, n_shingles (its distinct runs of five words) and component_id.

    ``component_id`` is the smallest id reachable over pairs whose shingle sets
    have a Jaccard similarity of 0.75 or more. Words are split at white space after
    lower-casing A-Z. A text of one to four words is a single shingle; a null or
    blank one has none and is its own component.

    Ids identify documents: rows that repeat an id with the same text get the same
    result, and differing texts under one id count as one document. A row without
    an id is returned with a null component. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = _store(candidates(docs), "candidates")
    # Copies have all their shingles in common with each other: one stands for all.
    whole = F.size("shingles") == F.col("size")
    keyed = found.withColumns({"own": F.when(whole, F.lit(-1)).otherwise(F.col("doc_id")), "is_whole": whole,
                               "key": F.xxhash64("shingles"), "check": F.hash("shingles")})
    keys = ["size", "is_whole", "own", "key", "check"]
    classes = _store(keyed.select("doc_id", *keys).groupBy(*keys).agg(F.min("doc_id").alias("first")), "classes")
    copies = keyed.select("doc_id", *keys).join(classes, keys).select("doc_id", "first")
    sets = _store(found.join(classes.select(F.col("first").alias("doc_id")), "doc_id"), "sets")
    labels = connected(similar_links(sets)).withColumnRenamed("node", "first")
    joined = (copies.join(labels, "first", "left")
              .select("doc_id", F.coalesce("component", "first").alias("component_id")))
    return (set_sizes(docs).join(joined, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
