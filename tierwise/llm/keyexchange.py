"""Finding keys that recur across a corpus without sending rows per key.

Documents are dealt into batches by a hash of their id. A batch sends each of its
distinct keys once, sorted, delta-coded and compressed, to the bucket that owns the
key's range; the bucket sends back to each batch the keys that other batches hold
too, with one combined value. So a key held by a third of all documents costs one
entry per batch, and no task ever gathers a key's documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.storage import ship_package

BATCH_BYTES = 8 << 20
BUCKET_KEYS = 2 << 20

PACKED = "bucket int, batch long, n int, keys binary, vals binary"
ANSWER = "batch long, n int, keys binary, vals binary"


class Corpus(NamedTuple):
    """Documents with their batch number, and the size that sets batches and buckets."""

    docs: DataFrame
    text_bytes: int

    @property
    def buckets(self) -> int:
        """Ranges of keys, a power of two, of about two million words each."""
        return 1 << max(0, math.ceil(math.log2(max(1, self.text_bytes / 6 / BUCKET_KEYS))))

    @property
    def short_bits(self) -> int:
        """Bits at which about one key in thirty shares its value with another one."""
        return max(24, math.ceil(math.log2(max(1, self.text_bytes / 6))) + 5)


def batched(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Corpus:
    """Deal documents into batches of about eight megabytes of text by a hash of their id."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, math.ceil(size / BATCH_BYTES))
    dealt = docs.select(F.pmod(F.xxhash64(id_col), F.lit(n)).alias("batch"),
                        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return Corpus(dealt.repartition(n, "batch"), size)


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values by byte position, leaving out the positions all zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    top = int(values.max()) if len(values) else 0
    used = (top.bit_length() + 7) // 8
    body = pa.compress(planes[:used].tobytes(), codec="zstd", asbytes=True) if used else b""
    return bytes([used]) + body


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.zeros((n, 8), np.uint8)
    if used := data[0]:
        body = pa.decompress(data[1:], used * n, codec="zstd", asbytes=True)
        planes[:, :used] = np.frombuffer(body, np.uint8).reshape(used, n).T
    return planes.view("<u8").reshape(n)


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumsum(unpack(data, n), dtype=np.uint64)


def send(batch: int, keys: np.ndarray, vals: np.ndarray | None, bits: int, buckets: int) -> pa.Table:
    """A batch's sorted distinct keys of ``bits`` bits, one row for each bucket."""
    shift = bits - int(math.log2(buckets))
    borders = [k << shift for k in range(1, buckets)]
    cuts = np.concatenate([[0], np.searchsorted(keys, np.array(borders, np.uint64)), [len(keys)]])
    rows = [(k, batch, int(b - a), pack_sorted(keys[a:b]), None if vals is None else pack(vals[a:b]))
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return table(PACKED, rows)


def table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string(),
             "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.table([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)],
                    names=[name for name, _ in fields])


def combine(how: str) -> Callable[[pa.Table], pa.Table]:
    """Of one bucket: per batch, its keys that other batches hold, with their sum or minimum."""

    def answer(group: pa.Table) -> pa.Table:
        sizes = group.column("n").to_numpy()
        keys = np.concatenate([unpack_sorted(k.as_py(), n) for k, n in zip(group.column("keys"), sizes)])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        sender = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(keys)))
        shared = np.repeat(counts > 1, counts)
        values = None
        if how != "none":
            vals = np.concatenate([unpack(v.as_py(), n) for v, n in zip(group.column("vals"), sizes)])[order]
            total = (np.add if how == "sum" else np.minimum).reduceat(vals, starts)
            values = np.repeat(total, counts)[shared]
        keys, sender = keys[shared], sender[shared]
        by = np.argsort(sender, kind="stable")
        cuts = np.searchsorted(sender[by], np.arange(len(sizes) + 1))
        ids = group.column("batch").to_pylist()
        return table(ANSWER, [
            (ids[i], int(b - a), pack_sorted(keys[by[a:b]]), None if values is None else pack(values[by[a:b]]))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a])

    return answer


def exchange(sent: DataFrame, corpus: Corpus, how: str) -> DataFrame:
    """Answers for every batch: the keys it shares with others, combined by ``how``."""
    return (sent.repartition(corpus.buckets, "bucket").groupBy("bucket")
            .applyInArrow(combine(how), ANSWER))


def received(group: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
    """A batch's answers as sorted keys and their values."""
    sizes = group.column("n").to_pylist()
    if not sizes:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    keys = np.concatenate([unpack_sorted(k.as_py(), n) for k, n in zip(group.column("keys"), sizes)])
    order = np.argsort(keys)
    first = group.column("vals")[0].as_py()
    if first is None:
        return keys[order], None
    vals = np.concatenate([unpack(v.as_py(), n) for v, n in zip(group.column("vals"), sizes)])
    return keys[order], vals[order]


def member(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted keys."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.searchsorted(sorted_keys, values)
    return sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == values
