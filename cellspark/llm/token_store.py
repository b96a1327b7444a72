"""Token-id shards with Elias-Fano encoded document boundaries.

A shard holds the ids of consecutive documents in one array, and where each
document ends as an Elias-Fano sequence: the low bits of every end packed side
by side, the high bits as unary gaps in a bit vector. That takes about
2 + log2(ids per document) bits for each document, and a directory over the bit
vector finds any document's offset without decoding the others.

A store is a Parquet table with one shard a row, written and read by Spark, so
it can lie wherever Spark can write.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellspark.llm.token_ids import encoder
from cellspark.session import ship_package

SHARD_IDS = 4_000_000
END_ID = 1
# Stands for a missing document id inside a shard.
NO_ID = -(1 << 63)
_DIRECTORY_STEP = 256


@dataclass
class EliasFano:
    """A non-decreasing sequence of unsigned integers in near-minimal space."""

    size: int
    low_bits: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel())
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high).tobytes())

    def __post_init__(self):
        counts = np.unpackbits(np.frombuffer(self.high, np.uint8)).reshape(-1, 8).sum(1, dtype=np.int64)
        self._ranks = np.cumsum(counts)  # ones up to and including each byte
        self._directory = np.searchsorted(self._ranks, np.arange(0, self.size, _DIRECTORY_STEP), "right")

    def select(self, i: int) -> int:
        """The i-th value, found through the directory."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        byte = int(self._directory[i // _DIRECTORY_STEP])
        while self._ranks[byte] <= i:
            byte += 1
        before = int(self._ranks[byte - 1]) if byte else 0
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high[byte:byte + 1], np.uint8)))
        top = byte * 8 + int(ones[i - before]) - i
        at = i * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low[at // 8:(at + self.low_bits + 7) // 8], np.uint8))
        own = bits[at % 8:at % 8 + self.low_bits]
        return (top << self.low_bits) | sum(int(b) << k for k, b in enumerate(own))

    def decode(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))[:self.size]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8))[:self.size * self.low_bits]
        low = (bits.reshape(self.size, self.low_bits).astype(np.uint64)
               << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((ones - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)) | low


SHARD_SCHEMA = ("part int, number int, n_ids long, n_docs int, doc_ids binary, low_bits int, low binary, "
                "high binary, id_bytes int, ids binary")


def _shard_row(part: int, number: int, names: list, ids: list) -> dict:
    joined = np.concatenate(ids)
    width = 2 if not len(joined) or joined.max() < 1 << 16 else 4
    ends = EliasFano.encode(np.cumsum([len(x) for x in ids]))
    return {"part": part, "number": number, "n_ids": len(joined), "n_docs": len(ids),
            "doc_ids": np.array(names, "<i8").tobytes(), "low_bits": ends.low_bits, "low": ends.low,
            "high": ends.high, "id_bytes": width, "ids": joined.astype(f"<u{width}").tobytes()}


def in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts in ascending id order over partitions of about equal size; NO_ID for a null id."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col(text_col).alias("text"))
            .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))


def write_store(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> str:
    """Encode every whole text, end it with ``end_id`` and write the shards to ``path``.

    Documents lie in ascending order of their integer id. A null or empty text
    is a document of the end id alone; rows that share an id are documents of
    their own, in no set order; rows without an id come first and keep a null id.
    Other columns are ignored. An empty table gives an empty store.
    """
    ship_package(docs.sparkSession)
    schema = docs.sparkSession.createDataFrame([], SHARD_SCHEMA).schema
    fields = pa.schema([(f.name, {"binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64()}
                         [f.dataType.simpleString()]) for f in schema])

    def encode(batches):
        encode_text, part, number = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        names, ids, held = [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.append(encode_text(text.as_py()), end)
                names.append(name)
                ids.append(own)
                held += len(own)
                if held >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard_row(part, number, names, ids)], fields)
                    names, ids, held, number = [], [], 0, number + 1
        if names:
            yield pa.RecordBatch.from_pylist([_shard_row(part, number, names, ids)], fields)

    in_order(docs, id_col, text_col).mapInArrow(encode, schema).write.mode("errorifexists").parquet(path)
    return path


def read_shard(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document ids, boundaries with a leading 0, token ids) of one shard."""
    ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"])
    return (np.frombuffer(row["doc_ids"], "<i8"), np.append(np.uint64(0), ends.decode()).astype(np.int64),
            np.frombuffer(row["ids"], f"<u{row['id_bytes']}"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    ship_package(spark)
    shards = spark.read.parquet(path)
    # Few rows: one for each shard of millions of ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                names, bounds, ids = read_shard(row)
                ids = ids.astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(names), pa.array(bounds[:-1] + row["first"]), pa.array(np.diff(bounds)),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.join(firsts, ["part", "number"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
