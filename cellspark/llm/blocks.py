"""Rows that carry many hashed items at once, addressed to a partition.

Millions of small records cost more as rows than as arrays. A task packs what it
sends to one partition into a few binary columns; the receiving task works on
all of them with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "part int, items binary, owners binary, ids binary, sizes binary"
_NAMES = ["part", "items", "owners", "ids", "sizes"]


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exchange(packed: DataFrame) -> DataFrame:
    """Bring every row to the partition that its ``part`` names."""
    return packed.repartitionById(partitions(packed.sparkSession), "part")


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash: equal ranges of its upper 32 bits, so it ascends with the hash."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int32)


def _planes(items: np.ndarray) -> bytes:
    """Bytes of equal significance together: those of sorted items compress well."""
    return np.ascontiguousarray(items.view(np.uint8).reshape(-1, items.itemsize).T).tobytes()


def _items(planes: bytes, kind: type = np.uint64) -> np.ndarray:
    raw = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(raw.T).view(kind).ravel()


def pack(part: np.ndarray, items: np.ndarray, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row a partition. ``part`` ascends; ``owner`` points into ``ids`` and ``sizes``."""
    columns = [[] for _ in _NAMES]
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)]):
        if a == b:
            continue
        own, places = np.unique(owner[a:b], return_inverse=True)
        kind = np.uint16 if len(own) <= 1 << 16 else np.uint32
        for column, value in zip(columns, (int(part[a]), _planes(items[a:b]), places.astype(kind).tobytes(),
                                           _planes(ids[own].astype(np.int64)), sizes[own].astype(np.int32).tobytes())):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                      names=_NAMES)


def pack_each(items: list, ids: list, places: list, parts: int) -> pa.RecordBatch:
    """Address items to their partitions, each with the id of its document and its place there."""
    joined = np.concatenate(items)
    order = np.argsort(joined)
    return pack(part_of(joined[order], parts), joined[order], order, np.concatenate(ids), np.concatenate(places))


def pack_columns(part: np.ndarray, names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row a partition with the values of each column. ``part`` ascends."""
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    spans = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array([int(part[a]) for a, _ in spans], pa.int32()),
         *(pa.array([_planes(c[a:b]) for a, b in spans], pa.binary()) for c in columns)], names=["part", *names])


def unpack_columns(batches, kinds: dict[str, type]) -> list[np.ndarray]:
    """Columns of all rows of a partition, each of its given kind."""
    found = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            found[name] += [_items(value, kind) for value in batch[name].to_pylist()]
    return [np.concatenate(values) for values in found.values()]


def unpack(batches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items, owner ids and owner sizes of all rows of a partition."""
    items, ids, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for batch in batches:
        for row in batch.to_pylist():
            own = _items(row["items"])
            places = np.frombuffer(row["owners"], np.uint16)
            if len(places) != len(own):
                places = np.frombuffer(row["owners"], np.uint32)
            items.append(own)
            ids.append(_items(row["ids"]).view(np.int64)[places])
            sizes.append(np.frombuffer(row["sizes"], np.int32)[places])
    return np.concatenate(items), np.concatenate(ids), np.concatenate(sizes)
