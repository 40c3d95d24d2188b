"""Removing passages that an earlier document already holds.

Repeated windows are found by level-wise doubling. At the first level every window
of a few words is compared by a short hash; a window of up to twice that length can
only repeat where the windows it starts and ends with both do, so only those places
go on to the next level. It goes on until the asked length is reached or no place is
left. The last level compares full 64-bit hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import keyexchange as kx
from tierwise.llm import words as W

WINDOW = 13
RESULT = "doc_id long, text string, n_words long, n_removed long"
_LAST = np.int64(2**63 - 1)


def levels(window: int, first: int = 7) -> list[int]:
    """Window lengths from the first level to ``window``, each at most twice the last."""
    found = [window]
    while found[0] > first:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _ids(docs: pa.Table) -> np.ndarray:
    """Document ids; a missing id counts as later than all others."""
    return docs.column("doc_id").combine_chunks().fill_null(int(_LAST)).to_numpy(zero_copy_only=False).astype(np.int64)


def _words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return W.word_hashes(*W.text_buffer(docs.column("text")))


def _short(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> np.uint64(64 - bits)


def _repeated_within(keys: np.ndarray) -> np.ndarray:
    """The sorted keys that occur at two or more places of this batch."""
    keys = np.sort(keys)
    return np.unique(keys[1:][keys[1:] == keys[:-1]])


def _first_level(length: int, bits: int, buckets: int):
    def send(docs: pa.Table) -> pa.Table:
        h, counts = _words(docs)
        w = W.window_hashes(h, length)
        keys = np.unique(_short(w[W.inside_row(counts, length)[:len(w)]], bits))
        return kx.send(docs.column("batch")[0].as_py(), keys, None, bits, buckets)

    return send


def _survivors(docs: pa.Table, shared: np.ndarray, length: int, longer: int, bits: int):
    """Places whose window of ``longer`` words starts and ends with repeated windows."""
    h, counts = _words(docs)
    short = _short(W.window_hashes(h, length), bits)
    inside = W.inside_row(counts, length)[:len(short)]
    repeated = kx.member(np.union1d(shared, _repeated_within(short[inside])), short) & inside
    w = W.window_hashes(h, longer)
    step = longer - length
    alive = W.inside_row(counts, longer)[:len(w)] & repeated[:len(w)] & repeated[step:step + len(w)]
    return w[alive], W.rows_of(counts)[:len(w)][alive]


def _next_level(length: int, longer: int, bits: int, buckets: int, last: bool):
    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return kx.table(kx.PACKED, [])
        shared, _ = kx.received(answers)
        w, rows = _survivors(docs, shared, length, longer, bits)
        batch = docs.column("batch")[0].as_py()
        if not last:
            return kx.send(batch, np.unique(_short(w, bits)), None, bits, buckets)
        ids = _ids(docs)[rows]
        order = np.lexsort((ids, w))
        w, ids = w[order], ids[order]
        new = np.concatenate([[True], w[1:] != w[:-1]])[:len(w)]
        return kx.send(batch, w[new], _unsigned(ids[new]), 64, buckets)

    return send


def _unsigned(ids: np.ndarray) -> np.ndarray:
    """Signed ids as unsigned values in the same order."""
    return ids.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63)


def _remove(window: int):
    def clean(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return kx.table(RESULT, [])
        shared, earliest = kx.received(answers)
        h, counts = _words(docs)
        w = W.window_hashes(h, window)
        inside = np.flatnonzero(W.inside_row(counts, window)[:len(w)])
        w, ids = w[inside], _unsigned(_ids(docs))[W.rows_of(counts)[inside]]
        order = np.argsort(w, kind="stable")
        w, inside, ids = w[order], inside[order], ids[order]
        covered = np.zeros(len(h) + 1, np.int32)
        if len(w):
            starts = np.flatnonzero(np.concatenate([[True], w[1:] != w[:-1]]))
            first = np.minimum.reduceat(ids, starts)
            if len(shared):
                at = np.minimum(np.searchsorted(shared, w[starts]), len(shared) - 1)
                there = shared[at] == w[starts]
                first = np.where(there, np.minimum(first, earliest[at]), first)
            hit = inside[np.repeat(first, np.diff(np.append(starts, len(w)))) < ids]
            np.add.at(covered, hit, 1)
            np.add.at(covered, hit + window, -1)
        kept = np.cumsum(covered)[:-1] == 0
        ends = np.cumsum(counts)
        texts, removed = [], []
        for text, a, b in zip(docs.column("text"), ends - counts, ends):
            parts = (text.as_py() or "").encode().split()
            keep = kept[a:b]
            n = int(b - a - np.count_nonzero(keep))
            texts.append(b" ".join(parts if not n else compress(parts, keep)).decode())
            removed.append(n)
        return pa.table({"doc_id": docs.column("doc_id"), "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return clean


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words that windows repeated from earlier documents cover.

    A window is ``window`` consecutive words of one document. Each word covered by a
    window that also starts in a document with a smaller ``doc_id`` goes; windows are
    judged on the input, not on what is left. Kept words are joined by one space.

    Returns doc_id, text, n_words (of the input) and n_removed, one row for each input
    row. A null or empty text gives an empty text. Rows with equal ids do not remove
    each other's words; a null id counts as later than all others. Other columns are
    dropped.
    """
    corpus = kx.batched(docs)
    steps, bits, buckets = levels(window), corpus.short_bits, corpus.buckets
    dealt = corpus.docs.groupBy("batch")
    if len(steps) == 1:
        steps = [window, window]
    sent = dealt.applyInArrow(_first_level(steps[0], bits, buckets), kx.PACKED)
    answers = kx.exchange(sent, corpus, "none")
    for k, (length, longer) in enumerate(zip(steps, steps[1:])):
        last = k == len(steps) - 2
        sent = dealt.cogroup(answers.groupBy("batch")).applyInArrow(
            _next_level(length, longer, bits, buckets, last), kx.PACKED)
        answers = kx.exchange(sent, corpus, "min" if last else "none")
    return dealt.cogroup(answers.groupBy("batch")).applyInArrow(_remove(window), RESULT)


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier documents and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
