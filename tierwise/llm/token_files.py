"""Token ids in flat binary files that can be memory-mapped.

A corpus is a folder of parts. Part p has ``p.ids``, unsigned integers of 16 bits, or of 32
for a vocabulary that needs them, and ``p.offsets``, unsigned 64-bit integers: where each
document starts in the whole corpus, and the part's end. Both are little-endian. Parts
follow each other in document order, and each one's base is the number of ids in the parts
before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.llm.words import small_batches
from tierwise.storage import cut_lineage, new_table_path, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
_FIRST_ID = np.iinfo(np.int64).min
PART_BYTES = 16 << 20
_KEPT_CHUNKS = 1_500_000
# A text can be cut before a lone space that a visible character follows: the
# vocabulary's split pattern always starts a new token there.
_CHUNK = re.compile(r"(?<! )(?= \S)")


class ChunkEncoder:
    """Encodes texts chunk by chunk with the tokenizer, keeping the ids of chunks met before."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        flat, sizes = [self.flat], []
        for begin in range(0, len(chunks), 20_000):
            coded = self.tokenizer.encode_batch_fast(chunks[begin:begin + 20_000], add_special_tokens=False)
            ids = [c.ids for c in coded]
            sizes += map(len, ids)
            flat.append(np.fromiter((i for own in ids for i in own), np.uint32))
        self.flat = np.concatenate(flat)
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, each followed by ``end_id``, and their number for each text."""
        if len(self.known) > _KEPT_CHUNKS:
            self._forget()
        known, fresh, found, counts = self.known, [], [], []
        for text in texts:
            chunks = cut_text(text)
            counts.append(len(chunks))
            try:
                found.append(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)))
            except KeyError:
                for c in chunks:
                    if c not in known:
                        known[c] = len(known)
                        fresh.append(c)
                found.append(np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks)))
        if fresh:
            self._learn(fresh)
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        width = self.at[flat + 1] - self.at[flat]
        ends = np.cumsum(width)
        ids = self.flat[np.repeat(self.at[flat] - (ends - width), width) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return np.insert(ids, cuts[1:], end_id).astype("<u4"), np.diff(cuts) + 1


def cut_text(text: str) -> list[str]:
    """Chunks whose ids, one after the other, are the ids of the whole text."""
    if not text:
        return []
    parts = text.split(" ")
    if all(p and not p[0].isspace() for p in parts[1:]):
        return [*parts[:1], *[" " + p for p in parts[1:]]] if parts[0] else [" " + p for p in parts[1:]]
    return [c for c in _CHUNK.split(text) if c]


@lru_cache(maxsize=2)
def _encoder(name: str) -> ChunkEncoder:
    return ChunkEncoder(SparkFiles.get(name))


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder's URI, and its path there; a plain path is local."""
    return pafs.FileSystem.from_uri(folder) if re.match(r"\w+:", folder) else (pafs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                      part_bytes: int = PART_BYTES) -> DataFrame:
    """Encode every whole text and write the corpus to ``folder``; returns its parts.

    Documents are in ascending order of doc_id, a null id first; each one's ids end with
    ``end_id``, so a null or empty text has that one only. ``tokenizer`` is the path of a
    tokenizer file on the driver, by default in the folder named by TOKENIZER_DIR.
    ``folder`` is a new folder that all executors reach. Texts are encoded where they lie;
    only ids are shuffled, in 16 bits each if the vocabulary allows, and written in order.
    Once all sizes are known, prefix sums give the bases, and the offsets follow. A file's
    name and content depend on the documents alone, so a task that runs again after losing
    its executor writes the same files. Returns part, base, n_docs, n_ids and doc_ids (the
    documents' ids in order).
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark.sparkContext.addFile(path)
    ship_package(spark)
    model = os.path.basename(path)
    width = 2 if max(ChunkEncoder(path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    store, root = _store(folder)
    store.create_dir(root, recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in small_batches(batches, "text", 2 << 20):
            ids, counts = encoder.encode([t or "" for t in batch.column(1).to_pylist()], end_id)
            at = np.concatenate([[0], np.cumsum(counts)]) * width
            packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                None, pa.py_buffer(at.astype(np.int64).tobytes()), pa.py_buffer(ids.astype(f"<u{width}").tobytes())])
            part = np.searchsorted(borders, batch.column(0).fill_null(_FIRST_ID).to_numpy(), "right")
            yield pa.record_batch([batch.column(0), packed.cast(pa.binary()), pa.array(part, pa.int32())], names=["doc_id", "ids", "part"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    # Spark's own range shuffle would encode all texts once more to find these borders.
    borders = np.array(texts.approxQuantile("doc_id", [p / parts for p in range(1, parts)], 0.1 / parts) if parts > 1 else [], np.int64)

    def write_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for k, batch in enumerate(b for b in batches if b.num_rows):
            part, own = batch.column(2)[0].as_py(), batch.column(1).to_pylist()
            with store.open_output_stream(f"{root}/{part:06d}-{k:06d}.ids") as out:
                out.write(b"".join(own))
            counts = [len(x) // width for x in own]
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([k], pa.int32()), pa.array([sum(counts)], pa.int64()),
                                   pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64()))],
                                  names=["part", "piece", "n_ids", "doc_ids", "counts"])

    coded = cut_lineage(
        texts.mapInArrow(encode, "doc_id long, ids binary, part int").repartitionById(parts, F.col("part")).sortWithinPartitions("doc_id", "ids")
        .mapInArrow(write_ids, "part int, piece int, n_ids long, doc_ids array<long>, counts array<long>"), "coded")
    # Parts are few, one for each PART_BYTES of text; pieces are summed within their part.
    parts_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces_before = Window.partitionBy("part").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (coded.groupBy("part").agg(F.sum("n_ids").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(parts_before), F.lit(0)).alias("first")))
    placed = coded.join(firsts, "part").withColumn(
        "base", F.col("first") + F.coalesce(F.sum("n_ids").over(pieces_before), F.lit(0)))

    def write_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            names = [f"{p:06d}-{k:06d}" for p, k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            for name, base, counts in zip(names, batch.column(2).to_pylist(), batch.column(5)):
                offsets = base + np.concatenate([[0], np.cumsum(counts.values.to_numpy())])
                with store.open_output_stream(f"{root}/{name}.offsets") as out:
                    out.write(offsets.astype("<u8").tobytes())
            yield pa.record_batch([pa.array(names), batch.column(2), pc.list_value_length(batch.column(5)).cast(pa.int64()),
                                   batch.column(3), batch.column(4)], names=["part", "base", "n_docs", "n_ids", "doc_ids"])

    return cut_lineage(placed.select("part", "piece", "base", "n_ids", "doc_ids", "counts").mapInArrow(
        write_offsets, "part string, base long, n_docs long, n_ids long, doc_ids array<long>"), "parts")


def read_token_files(parts: DataFrame, folder: str) -> DataFrame:
    """Each document's place and ids from the files: doc_id, start, n_tokens, ids (binary).

    Local files are memory-mapped; others are read through the store's own reader.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)

        def load(name: str, kind: str) -> np.ndarray:
            if isinstance(store, pafs.LocalFileSystem):
                return np.memmap(f"{root}/{name}", kind, "r")
            with store.open_input_file(f"{root}/{name}") as file:
                return np.frombuffer(file.read(), kind)

        for batch in batches:
            for part, doc_ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                offsets, ids = load(f"{part}.offsets", "<u8").astype(np.int64), load(f"{part}.ids", "<u1")
                ids = ids.view(f"<u{len(ids) // (offsets[-1] - offsets[0])}").astype("<u4")
                at = (offsets - offsets[0]) * 4
                packed = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [
                    None, pa.py_buffer(at.tobytes()), pa.py_buffer(ids.tobytes())])
                yield pa.record_batch([doc_ids.values, pa.array(offsets[:-1]), pa.array(np.diff(offsets)),
                                       packed.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return parts.select("part", "doc_ids").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files; per document, its place and a checksum of its ids."""
    folder = new_table_path(spark, "token-files")
    parts = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return read_token_files(parts, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
