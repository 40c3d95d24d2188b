"""Quality rules for text: fixed counts and a classifier of hashed word and character n-grams.

The classifier is a logistic regression on hashed word unigrams, word bigrams and byte
trigrams, fitted on a bounded sample of labelled documents. A part of the sample that
the fit does not see turns its scores into probabilities. All documents are then
scored in Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import words as W
from tierwise.storage import ship_package

BITS = 17
SAMPLE_PER_CLASS = 2000
FIT_BYTES = 1 << 20
KEEP_FROM = 0.5
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, quality_p double, kept boolean")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_IN_WORD = ~W._SPACE
_CHARACTER = _IN_WORD & ((np.arange(256) & 0xC0) != 0x80)


class Model(NamedTuple):
    """Weights by n-gram kind and hash, a bias, and the scaling to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _ngrams(text: np.ndarray, offsets: np.ndarray, h: np.ndarray, counts: np.ndarray
            ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Kind, hash bucket of every n-gram in order, and the number of them in each row."""
    yield 0, (h >> np.uint64(64 - BITS)).astype(np.int32), counts
    pairs = W.window_hashes(h, 2)
    yield 1, (pairs[W.inside_row(counts, 2)[:len(pairs)]] >> np.uint64(64 - BITS)).astype(np.int32), np.maximum(counts - 1, 0)
    sizes = np.diff(offsets)
    code = text.astype(np.uint32)
    code = (code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)) * np.uint32(2654435761)
    yield 2, (code[W.inside_row(sizes, 3)[:len(code)]] >> np.uint32(32 - BITS)).astype(np.int32), np.maximum(sizes - 2, 0)


def _scores(model: Model, text: np.ndarray, offsets: np.ndarray, h: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bias plus the mean weight of each kind of n-gram; a row's order does not matter."""
    total = np.full(len(counts), model.bias)
    for kind, bucket, sizes in _ngrams(text, offsets, h, counts):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[kind][bucket], dtype=np.float64)])
        ends = np.cumsum(sizes)
        total += (sums[ends] - sums[ends - sizes]) / np.maximum(sizes, 1)
    return total


def _parts(text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For a few rows at a time: the first row, then row, column and value of every n-gram found.

    Temporary arrays are as large as one part, and a longer text is a part of its own.
    """
    begin = 0
    while begin < len(offsets) - 1:
        end = max(int(np.searchsorted(offsets, offsets[begin] + FIT_BYTES, "right")) - 1, begin + 1)
        part, borders = text[offsets[begin]:offsets[end]], offsets[begin:end + 1] - offsets[begin]
        h, counts = W.word_hashes(part, borders)
        rows, columns, values = [], [], []
        for kind, bucket, sizes in _ngrams(part, borders, h, counts):
            keys, times = np.unique(W.rows_of(sizes) << BITS | bucket, return_counts=True)
            row = keys >> BITS
            rows.append(row.astype(np.int32))
            columns.append(((keys & ((1 << BITS) - 1)) + (kind << BITS)).astype(np.int32))
            values.append(times / sizes[row])
        yield begin, *map(np.concatenate, (rows, columns, values))
        begin = end


def _fit(sample: pa.Table) -> Model:
    """Fit on four of every five rows and calibrate on the fifth."""
    text, offsets = W.text_buffer(sample.column("text"))
    good = sample.column("good").to_numpy().astype(np.float64)
    n = len(good)
    parts = list(_parts(text, offsets))
    held = np.arange(n) % 5 == 4
    # Rare n-grams have tiny values, so each column is scaled to a comparable spread.
    spread = np.sqrt(sum(np.bincount(column, value ** 2, 3 << BITS) for _, _, column, value in parts) / n) + 1e-4
    for _, _, column, value in parts:
        value /= spread[column]
    weight = np.zeros(3 << BITS)
    bias, m, v, mb, vb = 0.0, np.zeros(3 << BITS), np.zeros(3 << BITS), 0.0, 0.0

    def scores() -> np.ndarray:
        z = np.full(n, bias)
        for first, row, column, value in parts:
            found = np.bincount(row, value * weight[column])
            z[first:first + len(found)] += found
        return z

    for step in range(1, 81):
        error = np.where(held, 0.0, 1 / (1 + np.exp(-np.clip(scores(), -50, 50))) - good) / n
        gradient = 1e-5 * weight
        for first, row, column, value in parts:
            gradient += np.bincount(column, value * error[first + row], 3 << BITS)
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        mb, vb = 0.9 * mb + 0.1 * error.sum(), 0.99 * vb + 0.01 * error.sum() ** 2
        rate = 0.01 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        weight -= rate * m / (np.sqrt(v) + 1e-6)
        bias -= rate * mb / (np.sqrt(vb) + 1e-6)
    z = scores()
    use = held if 0 < good[held].sum() < held.sum() else np.ones(n, bool)
    slope, shift = _calibrate(z[use], good[use])
    return Model((weight / spread).reshape(3, -1).astype(np.float32), bias, slope, shift)


def _calibrate(z: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through held-out scores (Platt scaling)."""
    n_good, n_bad = good.sum(), len(good) - good.sum()
    goal = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -50, 50)))
        d, s = p - goal, np.maximum(p * (1 - p), 1e-9)
        gradient = np.array([(d * z).sum() + 1e-3 * (a - 1), d.sum()])
        curve = np.array([[(s * z * z).sum() + 1e-3, (s * z).sum()], [(s * z).sum(), s.sum() + 1e-6]])
        step = np.linalg.solve(curve, gradient)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -5, 5)
    return float(max(a, 1e-3)), float(b)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Model | None:
    """A model from at most ``per_class`` good and as many bad labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same in every
    run. Labels without a quality or a document are ignored. Without documents of both
    kinds there is no model, and the result is None.
    """
    ship_package(docs.sparkSession)
    ids = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") > 0).alias("good"))
    order = F.xxhash64(F.lit(7), "doc_id")
    picked = ids.filter("good").orderBy(order, "doc_id").limit(per_class).union(
        ids.filter("not good").orderBy(order, "doc_id").limit(per_class))
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", "good", F.lit(0).alias("all"))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        good = rows.column("good").to_numpy()
        if good.all() or not good.any():
            return pa.table({"numbers": pa.array([], pa.list_(pa.float64())), "weights": pa.array([], pa.binary())})
        model = _fit(rows)
        return pa.table({"numbers": [[model.bias, model.slope, model.shift]], "weights": [model.weights.tobytes()]})

    found = sample.groupBy("all").applyInArrow(fit, "numbers array<double>, weights binary").collect()
    if not found:
        return None
    return Model(np.frombuffer(found[0].weights, np.float32).reshape(3, -1), *found[0].numbers)


def _repeat_words(h: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each row covered by windows found twice or more in that row."""
    w = W.window_hashes(h, REPEAT_WINDOW)
    at = np.flatnonzero(W.inside_row(counts, REPEAT_WINDOW)[:len(w)])
    with np.errstate(over="ignore"):
        w = w[at] + W.mix(W.rows_of(counts)[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(w)
    same = w[order][1:] == w[order][:-1]
    twice = np.zeros(len(w), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(h) + 1, np.int32)
    covered[at[twice]] += 1
    covered[at[twice] + REPEAT_WINDOW] -= 1
    return _row_sums(np.cumsum(covered)[:-1] > 0, np.concatenate([[0], np.cumsum(counts)]))


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _assess(batch: pa.RecordBatch, model: Model | None, keep_from: float) -> pa.RecordBatch:
    text, offsets = W.text_buffer(batch.column(1))
    h, counts = W.word_hashes(text, offsets)
    data = text.tobytes()
    repeats = _repeat_words(h, counts)
    failed = (counts < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * counts)
    p = model.probability(_scores(model, text, offsets, h, counts)) if model else None
    kept = ~failed & (p >= keep_from) if model else ~failed
    lines = [_repeated_lines(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    columns = [batch.column(0), counts, _row_sums(_CHARACTER[text], offsets), _row_sums(_SYMBOL[text], offsets),
               lines, repeats, failed, p if model else pa.nulls(len(counts), pa.float64()), kept]
    kinds = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.bool_()]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds)],
                           names=[f.split()[0] for f in RESULT.split(", ")])


def quality_rules(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
                  per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Counts, probability of good quality and verdict for every whole text.

    A document fails the base rules with fewer than 20 words, or when more than 30 % of
    its words lie in 8-word windows that it repeats. Others are kept when the classifier
    gives them a probability of at least ``keep_from``. Without labelled rows of both
    kinds, quality_p is null and the base rules decide alone. A null or empty text has
    no words and fails. One row for each input row; other columns are dropped.
    """
    model = fit_quality_model(docs, labels, per_class)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, "text", 2 << 20):
            yield _assess(batch, shared.value, keep_from)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def good_documents(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM,
                   per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """The rows of ``docs`` that ``quality_rules`` keeps, with all their columns.

    Each row is judged where it stands, so null and repeated ids make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels, per_class))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, "text", 2 << 20):
            verdicts = _assess(batch.select(["doc_id", "text"]), shared.value, keep_from)
            yield batch.filter(verdicts.column(verdicts.schema.get_field_index("kept")))

    return docs.mapInArrow(run, docs.schema)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with the labelled rows as examples."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                         spark.read.parquet(f"{sf_dir}/labels.parquet"))
