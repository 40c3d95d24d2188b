"""Subword encoding and decoding with a SentencePiece BPE vocabulary.

Merges run in vectorised rounds over a flat numpy array of symbols. In each round
every word finds its best pair and merges its leftmost places at once; words without
a pair left are taken out of the arrays. The rounds end when no pair remains.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.words import small_batches, text_buffer
from tierwise.storage import ship_package

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
ENCODED = "doc_id long, ids binary, decoded string"
_NONE = np.int32(2**31 - 1)
_KEPT_WORDS = 400_000


class Vocabulary:
    """Pieces, merge ranks and byte pieces of one model, as arrays."""

    def __init__(self, path: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        n = sp.get_piece_size()
        self.begin, self.end, self.unknown = sp.bos_id(), sp.eos_id(), sp.unk_id()
        special = {i for i in range(n) if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)}
        self.byte = np.full(256, self.unknown, np.int32)
        self.piece: dict[str, int] = {}
        shown = []
        for i in range(n):
            text = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte[int(text[3:5], 16)] = i
                shown.append(bytes([int(text[3:5], 16)]))
            elif i in special:
                shown.append(b"")
            else:
                self.piece[text] = i
                shown.append(text.replace(SPACE, " ").encode())
        scores = {i: sp.get_score(i) for i in self.piece.values()}
        rank = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.char = np.full(0x110000, -1, np.int32)
        pairs = {}
        for text, i in self.piece.items():
            if len(text) == 1:
                self.char[ord(text)] = i
            for cut in range(1, len(text)):
                a, b = self.piece.get(text[:cut]), self.piece.get(text[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = (rank[scores[i]], i)
        keys = np.array(sorted(pairs), np.int64)
        self.size = 1 << int(np.ceil(np.log2(max(2, 4 * len(keys)))))
        self.keys, self.ranks, self.merged = self._slots(keys, pairs)
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_at = np.concatenate([[0], np.cumsum([len(x) for x in shown])])

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (x >> np.uint64(64 - int(np.log2(self.size)))).astype(np.int64)

    def _slots(self, keys: np.ndarray, pairs: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An open-addressed table: each key in the first free slot from its hash on."""
        slots = np.full(self.size + 64, -1, np.int64)
        ranks = np.full(self.size + 64, _NONE, np.int32)
        merged = np.zeros(self.size + 64, np.int32)
        self.steps = 1
        for key, at in zip(keys.tolist(), self._hash(keys).tolist()):
            step = 0
            while slots[at + step] >= 0:
                step += 1
            slots[at + step], (ranks[at + step], merged[at + step]) = key, pairs[key]
            self.steps = max(self.steps, step + 1)
        return slots, ranks, merged

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; the largest rank where there is none."""
        keys = left.astype(np.int64) << 32 | right
        at = self._hash(keys)
        ranks = np.full(len(keys), _NONE, np.int32)
        merged = np.zeros(len(keys), np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        for _ in range(self.steps):
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[at[open_[hit]]]
            merged[open_[hit]] = self.merged[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
            if not len(open_):
                break
            at[open_] += 1
        return ranks, merged


def merge_rounds(v: Vocabulary, symbols: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge pairs until none is left; returns symbols with their word numbers.

    ``symbols`` holds pieces (negative: characters without one) in order and ``word``
    the ascending word number of each. A round merges, in every word, the places of
    its best-ranked pair from the left on. A merge may open a pair ranked as well or
    better; then that word's places to the right wait for the next round, as merging
    one pair at a time would do.
    """
    done, done_word = [], []

    def ranked(s: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ranks, merged = v.look_up(s[:-1], s[1:])
        ranks[w[:-1] != w[1:]] = _NONE
        return np.append(ranks, _NONE), np.append(merged, np.int32(0))

    if len(symbols):
        ranks, merged = ranked(symbols, word)
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(starts, len(symbols)))
        best = np.minimum.reduceat(ranks, starts)
        over = best == _NONE
        if over.any():
            out = np.repeat(over, sizes)
            done.append(symbols[out])
            done_word.append(word[out])
            stay = ~out
            symbols, word, ranks, merged = symbols[stay], word[stay], ranks[stay], merged[stay]
            starts, sizes, best = None, sizes[~over], best[~over]
            if not len(symbols):
                break
        hit = np.flatnonzero(ranks == np.repeat(best, sizes))
        # In a run of overlapping places (as in "aaaa") every second one merges.
        run = np.concatenate([[True], np.diff(hit) != 1])
        first = np.maximum.accumulate(np.where(run, hit, 0))
        hit = hit[(hit - first) % 2 == 0]
        hit = _until_better(v, symbols, word, ranks, merged, hit)
        symbols[hit] = merged[hit]
        keep = np.ones(len(symbols), bool)
        keep[hit + 1] = False
        place = np.cumsum(keep) - 1
        new = place[hit]
        symbols, word, ranks, merged = symbols[keep], word[keep], ranks[keep], merged[keep]
        touched = np.unique(np.concatenate([new, new[new > 0] - 1]))
        ranks[touched] = _NONE
        touched = touched[touched < len(symbols) - 1]
        touched = touched[word[touched] == word[touched + 1]]
        ranks[touched], merged[touched] = v.look_up(symbols[touched], symbols[touched + 1])
    if not done:
        return symbols, word
    symbols, word = np.concatenate(done), np.concatenate(done_word)
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


def _until_better(v: Vocabulary, symbols: np.ndarray, word: np.ndarray, ranks: np.ndarray,
                  merged: np.ndarray, hit: np.ndarray) -> np.ndarray:
    """Of each word's places, those up to the first whose merge opens a pair as good."""
    many = np.concatenate([word[hit][1:] == word[hit][:-1], [False]])
    check = np.flatnonzero(many)
    if not len(check):
        return hit
    at = hit[check]
    left = np.maximum(at - 1, 0)
    right = np.minimum(at + 2, len(symbols) - 1)
    before = np.where((at > 0) & (word[left] == word[at]), symbols[left], -1)
    after = np.where((right == at + 2) & (word[right] == word[at]), symbols[right], -1)
    opened = np.minimum(v.look_up(before, merged[at])[0], v.look_up(merged[at], after)[0])
    stop = np.zeros(len(hit), bool)
    stop[check] = opened <= ranks[at]
    # Two merges side by side join into a pair that neither old neighbour shows.
    follow = np.minimum(check + 1, len(hit) - 1)
    beside = hit[follow] == at + 2
    joined = v.look_up(merged[at], merged[hit[follow]])[0]
    stop[check] |= beside & (joined <= ranks[at])
    if not stop.any():
        return hit
    stops = np.cumsum(stop) - stop
    begins = np.concatenate([[True], ~many[:-1]])
    base = np.maximum.accumulate(np.where(begins, stops, 0))
    return hit[stops == base]


class Encoder:
    """Encodes texts word by word, keeping the pieces of words already met."""

    def __init__(self, path: str):
        self.v = Vocabulary(path)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.flat = np.zeros(0, np.int32)
        self.at = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words together and append their pieces to the table."""
        for begin in range(0, len(words), 50_000):
            part = words[begin:begin + 50_000]
            text = "".join(part)
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
            word = np.repeat(np.arange(len(part), dtype=np.int32), [len(w) for w in part])
            symbols = self.v.char[codes]
            missing = symbols < 0
            # A character without a piece stands as a negative code, and later as bytes.
            symbols = np.where(missing, -codes - 1, symbols).astype(np.int64)
            symbols, word = merge_rounds(self.v, symbols, word, len(part))
            unknown = np.flatnonzero(symbols < 0)
            if len(unknown):
                chars = [chr(-int(c) - 1).encode() for c in symbols[unknown]]
                width = np.ones(len(symbols), np.int64)
                width[unknown] = [len(c) for c in chars]
                start = np.cumsum(width) - width
                symbols, word = np.repeat(symbols, width), np.repeat(word, width)
                places = np.repeat(start[unknown], width[unknown]) + _inner(width[unknown])
                symbols[places] = self.v.byte[np.frombuffer(b"".join(chars), np.uint8)]
            self.ids.append(symbols.astype(np.int32))
            self.sizes.append(np.bincount(word, minlength=len(part)))
        self.flat = np.concatenate([self.flat, *self.ids])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(np.concatenate(self.sizes))])
        self.ids, self.sizes = [], []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, with begin and end ids, and the number of ids of each text."""
        if len(self.known) > _KEPT_WORDS:
            self._forget()
        known, fresh, found, counts = self.known, [], [], []
        for text in texts:
            words = split_words(text)
            counts.append(len(words))
            try:
                found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            except KeyError:
                for w in words:
                    if w not in known:
                        known[w] = len(known)
                        fresh.append(w)
                found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
        if fresh:
            self._learn(fresh)
        flat = np.concatenate(found) if found else np.zeros(0, np.int64)
        width = self.at[flat + 1] - self.at[flat]
        ends = np.cumsum(width)
        source = np.repeat(self.at[flat] - (ends - width), width) + np.arange(ends[-1] if len(ends) else 0)
        ids = self.flat[source]
        of = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        sizes = np.diff(of)
        out = np.empty(len(ids) + 2 * len(texts), np.int32)
        begins = of[:-1] + 2 * np.arange(len(texts))
        out[begins], out[begins + sizes + 1] = self.v.begin, self.v.end
        inner = np.ones(len(out), bool)
        inner[begins] = inner[begins + sizes + 1] = False
        out[inner] = ids
        return out, sizes + 2

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that the ids stand for, each without the space put before it."""
        v = self.v
        width = (v.shown_at[1:] - v.shown_at[:-1])[ids]
        ends = np.cumsum(width)
        source = np.repeat(v.shown_at[ids] - (ends - width), width) + np.arange(ends[-1] if len(ends) else 0)
        data = v.shown[source].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a + (data[a:a + 1] == b" " and b > a):b].decode("utf-8", "replace")
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _inner(widths: np.ndarray) -> np.ndarray:
    """0 .. width - 1 for each width in turn."""
    ends = np.cumsum(widths)
    return np.arange(ends[-1]) - np.repeat(ends - widths, widths)


def split_words(text: str) -> list[str]:
    """Words with the spaces before them; no piece joins a character with a later space."""
    if not text:
        return []
    parts = (" " + text).replace(" ", SPACE).split(SPACE)
    if "" not in parts[1:]:
        return [SPACE + p for p in parts[1:]]
    words, spaces = [], 0
    for p in parts[1:]:
        spaces += 1
        if p:
            words.append(SPACE * spaces + p)
            spaces = 0
    return [*words, SPACE * spaces] if spaces else words


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    """One encoder for each worker process; the model comes with the job's files."""
    return Encoder(SparkFiles.get(name))


def encode_text(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Ids of every whole text, with begin and end ids, and the text they decode to.

    ``model`` is the path of a SentencePiece BPE model on the driver, by default in the
    folder named by TOKENIZER_DIR; Spark hands it to the executors. Returns doc_id, ids
    (little-endian unsigned 32-bit integers) and decoded, one row for each input row.
    A null or empty text has the begin and end ids only. Of the other columns, those in ``keep`` stay.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    ship_package(docs.sparkSession)
    name = os.path.basename(path)
    kept = ENCODED + "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in small_batches(batches, "text", 2 << 20):
            ids, counts = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            at = np.concatenate([[0], np.cumsum(counts)]) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                None, pa.py_buffer(at.astype(np.int64).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())])
            yield pa.record_batch([batch.column(0), packed.cast(pa.binary()),
                                   pa.array(encoder.decode(ids, counts), pa.string()), *batch.columns[2:]],
                                  names=["doc_id", "ids", "decoded", *keep])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"), *keep).mapInArrow(run, kept)


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the number of ids and digests of the ids and of the decoded text."""
    coded = encode_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
