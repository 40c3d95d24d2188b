"""Ranked lexical search over inverted lists with geometric blocking.

Each task holds some documents as lists of terms with their impact, the points that a term
adds to a document's score. A term's inverted list is clustered into blocks of similar
documents, and a block's summary has the highest impact of every term in it. A query's sum
over a summary is a bound that no document of the block exceeds, so a block is skipped only
when that bound is below the scores already found. The results are those of a full ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.llm.words import rows_of, small_batches, text_buffer, word_hashes
from tierwise.storage import cut_lineage, ship_package

BEST = 10
QUERY_BYTES = 4 << 20
SHARD_TERMS = 2 << 20
VECTORS = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "query int, item_id long, doc_id long, score long"

# Terms consist of ASCII digits and letters and of all characters beyond ASCII.
_GAPS = np.arange(256) < 128
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


def _counted(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Terms of each text: their number, then row, place in the vocabulary and times of each distinct one.

    Without a vocabulary, the texts' own terms in hash order are it. It comes last.
    """
    hashes, n = word_hashes(*text_buffer(texts), lower=True, gaps=_GAPS)
    if vocabulary is None:
        vocabulary = np.unique(hashes)
    rows, size = rows_of(n), max(1, len(vocabulary))
    at = np.searchsorted(vocabulary, hashes)
    known = at < len(vocabulary)
    known[known] = vocabulary[at[known]] == hashes[known]
    keys, times = np.unique(rows[known] * size + at[known], return_counts=True)
    return n, keys // size, keys % size, times, vocabulary


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start up to its end, one span after the other, and where each span begins."""
    width = ends - starts
    begins = np.cumsum(width) - width
    return np.repeat(starts - begins, width) + np.arange(width.sum()), begins


class Queries:
    """The distinct terms of some queries, by query and by term."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, times: np.ndarray, n: int, size: int):
        self.terms, self.times, self.cuts = terms, times, np.searchsorted(rows, np.arange(n + 1))
        order = np.argsort(terms, kind="stable")
        self.holders, self.holder_cuts = rows[order], np.searchsorted(terms[order], np.arange(size + 1))

    def asked_with(self, term: int) -> np.ndarray:
        """Which terms stand in any query that has this one; summaries need no others."""
        together = np.zeros(len(self.holder_cuts) - 1, bool)
        who = self.holders[self.holder_cuts[term]:self.holder_cuts[term + 1]]
        together[self.terms[_spans(self.cuts[who], self.cuts[who + 1])[0]]] = True
        return together


class Blocks(NamedTuple):
    """One term's documents, block after block, and the blocks' summaries one after the other."""

    docs: np.ndarray
    doc_cuts: np.ndarray
    terms: np.ndarray
    highest: np.ndarray
    begins: np.ndarray


class Shard:
    """Some documents' terms and impacts, by document and by term."""

    def __init__(self, ids: np.ndarray, cuts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, queries: Queries):
        self.ids, self.cuts, self.terms, self.impacts, self.queries = ids, cuts, terms, impacts, queries
        self.size = size = len(queries.holder_cuts) - 1
        order = np.argsort(terms, kind="stable")
        self.listed = np.repeat(np.arange(len(ids)), np.diff(cuts))[order]
        self.list_cuts = np.searchsorted(terms[order], np.arange(size + 1))
        self.highest = np.zeros(size, np.int64)
        used = np.flatnonzero(np.diff(self.list_cuts))
        if len(used):
            self.highest[used] = np.maximum.reduceat(impacts[order], self.list_cuts[used])
        self.blocks: dict[int, Blocks] = {}

    def blocked(self, term: int) -> Blocks:
        """The term's documents, each in the block of the seed document it shares most weight with."""
        if term in self.blocks:
            return self.blocks[term]
        docs = self.listed[self.list_cuts[term]:self.list_cuts[term + 1]]
        entries, _ = _spans(self.cuts[docs], self.cuts[docs + 1])
        rows = np.repeat(np.arange(len(docs)), self.cuts[docs + 1] - self.cuts[docs])
        useful = self.queries.asked_with(term)[self.terms[entries]]
        rows, terms, impacts = rows[useful], self.terms[entries[useful]], self.impacts[entries[useful]]
        nearest, closeness = np.zeros(len(docs), np.int64), np.full(len(docs), -1.0)
        # Blocks and the documents in them grow alike with the list.
        seeds = np.linspace(0, len(docs) - 1, math.ceil(math.sqrt(len(docs)) / 4)).astype(np.int64)
        for k, seed in enumerate(seeds if len(seeds) > 1 else []):
            weight = np.zeros(self.size)
            weight[terms[rows == seed]] = impacts[rows == seed]
            near = np.bincount(rows, weight[terms] * impacts, len(docs))
            closer = near > closeness
            nearest[closer], closeness[closer] = k, near[closer]
        keys = nearest[rows] * self.size + terms
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        used, begins = np.unique(keys // self.size, return_index=True)
        by_block = np.argsort(nearest, kind="stable")
        self.blocks[term] = Blocks(docs[by_block], np.append(np.searchsorted(nearest[by_block], used), len(docs)),
                                   keys % self.size, np.maximum.reduceat(impacts[order], first), begins)
        return self.blocks[term]

    def search(self, query: int, best: Best) -> None:
        """Bring the query's ``best`` up to date with this shard's documents.

        Lists are read from the weightiest term on, until what the terms left can add up
        to is below the scores found: no document without an earlier term gets there.
        """
        own = slice(self.queries.cuts[query], self.queries.cuts[query + 1])
        terms, asked = self.queries.terms[own], np.zeros(self.size, np.int64)
        asked[terms] = self.queries.times[own]
        reach = self.highest[terms] * asked[terms]
        rest, seen = int(reach.sum()), np.zeros(len(self.ids), bool)
        for k in np.argsort(-reach, kind="stable"):
            if not reach[k] or rest < best.least:
                break
            rest -= int(reach[k])
            b = self.blocked(int(terms[k]))
            bound = np.add.reduceat(asked[b.terms] * b.highest, b.begins)
            open_ = np.flatnonzero(bound >= best.least)
            docs = b.docs[_spans(b.doc_cuts[open_], b.doc_cuts[open_ + 1])[0]]
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                entries, begins = _spans(self.cuts[docs], self.cuts[docs + 1])
                best.add(self.ids[docs], np.add.reduceat(asked[self.terms[entries]] * self.impacts[entries], begins))


class Best:
    """The best documents so far for one query, the highest score first and ties by smaller id."""

    def __init__(self, k: int):
        self.k, self.least = k, 0
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= max(self.least, 1)
        ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _rank_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """The best documents for some queries, found by each task among its own documents."""
    _, *counted, vocabulary = _counted(pa.array([q.text for q in queries], pa.string()))
    ids, size = [q.item_id for q in queries], len(vocabulary)
    asked = Queries(*counted, len(ids), size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            n, rows, terms, times, _ = _counted(batch.column(1), vocabulary)
            cuts = pa.array(np.searchsorted(rows, np.arange(len(n) + 1)), pa.int32())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), *[
                pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (terms, times)]], names=["doc_id", "n", "terms", "times"])

    vectors = cut_lineage(docs.mapInArrow(count, VECTORS), "term-vectors")
    with_terms, all_terms = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(size, np.int64)
    # At most one row for each term of these queries.
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in ids]
        for batch in batches:
            doc_ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            at = batch.column(2).offsets.to_numpy().astype(np.int64)
            at -= at[0]
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            m = np.repeat(25 + 75 * n * with_terms // all_terms, np.diff(at))
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * m))
            # A shard ends where its documents reach SHARD_TERMS distinct terms.
            borders = np.append(np.flatnonzero(np.diff(at[:-1] // SHARD_TERMS, prepend=-1)), len(n))
            for a, b in zip(borders[:-1], borders[1:]):
                part = slice(at[a], at[b])
                shard = Shard(doc_ids[a:b], at[a:b + 1] - at[a], terms[part], impacts[part], asked)
                for query, found in enumerate(best):
                    shard.search(query, found)
        sizes = [len(b.ids) for b in best]
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(ids)), sizes), pa.int32()),
                               pa.array([i for i, size in zip(ids, sizes) for _ in range(size)], pa.int64()),
                               pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
                              names=["query", "item_id", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = vectors.filter("size(terms) > 0").mapInArrow(search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Each query's ``k`` highest-scoring documents: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored.
    A term's weight falls with the share of documents that hold it; its part of a score
    grows with its occurrences and shrinks with the document's length. Terms that a query
    repeats count as often. Only scores above 0 are returned, and equal ones in order of
    doc_id. A query without terms, or whose terms no document holds, gets no rows. A null
    text has no terms. Documents without an id take no part. Queries that repeat a row are
    answered once; those that share an id alone are ranked one by one.

    The queries are taken in blocks of about ``query_bytes`` of text. Only their own terms
    are sent to the documents, which stay where they are.
    """
    ship_package(docs.sparkSession)
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / query_bytes))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        some = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if some:
            found = found.union(_rank_block(docs, some, k))
    return found


def passage_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark passage."""
    return rank_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
