"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pieces, and each piece starts as one symbol for every byte. The
symbols form a doubly linked list. A priority queue holds the merge rank and place of
every pair of neighbours; the best leftmost pair merges first, and entries whose pair has
changed since are skipped. So a piece of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.words import small_batches
from tierwise.storage import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
ENCODED = "doc_id long, ids binary, decoded string"
_KEPT_PIECES = 600_000
_LONGEST_KEPT = 100
# The split pattern of byte-level vocabularies with "use_regex".
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters past the Latin, Greek and Cyrillic blocks, which are complete.
_FURTHER = re.compile("[^\0-\u052f]")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for 256 and up.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def _unassigned() -> re.Pattern:
    """Characters on which two versions of Unicode may disagree: those without a category here."""
    codes = np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], codes, [False]]).astype(np.int8)))
    return re.compile("[" + "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist()) + "]")


class BytePairs(dict):
    """One vocabulary; as a dict, the packed ids of the pieces met so far."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary: dict[str, int] = stored["model"]["vocab"]
        self.letters = [vocabulary[c] for c in byte_letters()]
        self.size = 1 + max(vocabulary.values())
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.rank = {vocabulary[a] * self.size + vocabulary[b]: r for r, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        byte = {ord(c): b for b, c in enumerate(byte_letters())}
        self.shown = {i: bytes(map(byte.__getitem__, map(ord, t))) for t, i in vocabulary.items()}
        self.shown |= {i: t.encode() for t, i in self.special.items()}
        self.splitter = Tokenizer.from_file(path).pre_tokenizer

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge([self.letters[b] for b in piece.encode()]), "<u4").tobytes()
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= _KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, symbols: list[int]) -> list[int]:
        """The symbols left once no neighbours merge; ``symbols`` is used up."""
        size, rank_of, end = self.size, self.rank.get, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        # The rank of the pair that starts at each place, -1 where there is none.
        ranks = [rank_of(a * size + b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        queue = [r << 32 | at for at, r in enumerate(ranks) if r >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            if ranks[at] != rank:
                continue
            gone = after[at]
            symbols[at], symbols[gone], ranks[gone] = self.merged[rank], -1, -1
            right = after[at] = after[gone]
            if right < end:
                before[right] = at
                ranks[at] = rank = rank_of(symbols[at] * size + symbols[right], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | at)
            else:
                ranks[at] = -1
            left = before[at]
            if left >= 0:
                ranks[left] = rank = rank_of(symbols[left] * size + symbols[at], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | left)
        return [s for s in symbols if s >= 0]

    def pieces(self, text: str) -> Iterator[str]:
        further = _FURTHER.search(text)
        if not further or not _unassigned().search(text, further.start()):
            return (m[0] for m in _PIECE.finditer(text))
        return (text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text))

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers.

        A special token's own string in the text is that token.
        """
        out = []
        for k, part in enumerate(self.specials.split(text) if self.special else [text]):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            pieces = self.pieces(part)
            while some := b"".join(map(self.__getitem__, islice(pieces, 1 << 18))):
                out.append(some)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings for the ids, one after the other, read as UTF-8."""
        return b"".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(name: str) -> BytePairs:
    """One coder for each worker process; the vocabulary comes with the job's files."""
    return BytePairs(SparkFiles.get(name))


def encode_bytes(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Ids of every whole text and the text they decode to: doc_id, ids, decoded.

    ``docs`` has doc_id and text; other columns are dropped, whatever their names.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the driver, by default
    in the folder named by TOKENIZER_DIR; Spark hands it to the executors. ``ids`` holds
    little-endian unsigned 32-bit integers without begin or end ids. There is one row for
    each input row. A null or empty text has no ids and decodes to an empty text.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    ship_package(docs.sparkSession)
    name = os.path.basename(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(name)
        for batch in small_batches(batches, "text"):
            ids = [coder.encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, ENCODED)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of byte-level BPE ids and digests of the ids and of the decoded text."""
    coded = encode_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
