"""Mining hard negatives: rows of another label that score high for an anchor, but not too high.

Rows are dealt into shards, and every shard is asked for the best rows in a window of
scores. It keeps the angles between its rows and some reference directions. By the triangle
inequality, an anchor's own angles to these directions bound its angle to each row; times
the lengths, that bounds the score. Only blocks of rows whose bounds meet the window are
scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.storage import cut_lineage, ship_package

POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = 50, 95
SCALE = 256
SHARD_ROWS = 16_384
DIRECTIONS = 16
BLOCK_ROWS = 128
ANCHOR_ROWS = 512
# Longer vectors could have scores that do not fit 64 bits.
LONGEST = 2.0**31
NEVER = np.iinfo(np.int64).min
FOUND = "anchor_id long, asked int, vec_id long, score long"


def _angles(v: np.ndarray, lengths: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The angle between each row and each direction; a zero vector gets right angles."""
    return np.arccos(np.clip(v @ directions.T / np.maximum(lengths, 1)[:, None], -1, 1))


class Shard:
    """Rows of one shard in blocks of neighbouring directions, with the angles that each block spans."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray):
        lengths = np.sqrt((v * v).sum(1))
        self.directions = self._spread(v / np.maximum(lengths, 1)[:, None])
        angles = _angles(v, lengths, self.directions)
        order = np.lexsort((angles.min(1), angles.argmin(1)))
        self.ids, self.labels, self.v = ids[order], labels[order], v[order]
        self.begins = np.arange(0, len(ids), BLOCK_ROWS)
        self.nearest, self.farthest = (f.reduceat(angles[order], self.begins) for f in (np.minimum, np.maximum))
        self.shortest, self.longest = (f.reduceat(lengths[order], self.begins) for f in (np.minimum, np.maximum))

    @staticmethod
    def _spread(units: np.ndarray) -> np.ndarray:
        """Reference directions: rows of the shard, each the one farthest from those before it."""
        chosen, closest = [0], units @ units[0]
        for _ in range(min(DIRECTIONS, len(units)) - 1):
            chosen.append(int(np.argmin(closest)))
            closest = np.maximum(closest, units @ units[chosen[-1]])
        return units[chosen]

    def bounds(self, v: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have in each block, rounded outwards."""
        least = np.zeros((len(v), len(self.begins)))
        most = np.full_like(least, np.pi)
        for k, own in enumerate(_angles(v, lengths, self.directions).T):
            near, far, own = self.nearest[:, k], self.farthest[:, k], own[:, None]
            np.maximum(least, np.maximum(near - own, own - far), out=least)
            np.minimum(most, np.minimum(own + far, 2 * np.pi - own - near), out=most)
        high, low = np.cos(least), np.cos(np.maximum(most, least))
        # An angle near zero is known to about 1e-8 only.
        slack = 1 + 1e-7 * lengths[:, None] * self.longest
        return (lengths[:, None] * low * np.where(low < 0, self.longest, self.shortest) - slack,
                lengths[:, None] * high * np.where(high < 0, self.shortest, self.longest) + slack)

    def scores(self, v: np.ndarray, lengths: np.ndarray, rows: slice, longest: float) -> np.ndarray:
        """Exact inner products. No partial sum exceeds the product of the lengths, so doubles hold it up to 2**53."""
        if lengths.max() * longest < 2**52:
            return (v @ self.v[rows].T).astype(np.int64)
        return v.astype(np.int64) @ self.v[rows].T.astype(np.int64)

    def best(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int, same: bool) -> tuple[np.ndarray, ...]:
        """Per anchor and window, the ``k`` best rows of the same label or of others: anchor, window, id, score.

        ``low`` and ``high`` have a column for each window; one where low exceeds high is empty.
        """
        lengths = np.sqrt((v * v).sum(1))
        bottom, top = self.bounds(v, lengths)
        least = low.copy()
        found = [np.zeros((0, 4), np.int64)] * low.shape[1]
        for block in np.argsort(-top.max(0), kind="stable"):
            meets = (top[:, block, None] >= least) & (bottom[:, block, None] <= high) & (low <= high)
            who = np.flatnonzero(meets.any(1))
            if not len(who):
                continue
            rows = slice(self.begins[block], self.begins[block] + BLOCK_ROWS)
            score = self.scores(v[who], lengths[who], rows, self.longest[block])
            fits = (labels[who, None] == self.labels[rows]) == same
            fits &= ids[who, None] != self.ids[rows]
            for w in range(low.shape[1]):
                a, b = np.nonzero(fits & (score >= least[who, w, None]) & (score <= high[who, w, None]))
                if not len(a):
                    continue
                new = np.column_stack([who[a], np.full(len(a), w), self.ids[rows][b], score[a, b]])
                every = np.concatenate([found[w], new])
                every = every[np.lexsort((every[:, 2], -every[:, 3], every[:, 0]))]
                starts = np.searchsorted(every[:, 0], every[:, 0])
                place = np.arange(len(every)) - starts
                found[w] = every[place < k]
                last = every[place == k - 1]
                least[last[:, 0], w] = last[:, 3]
        return tuple(np.concatenate(found).T)


def _vectors(batches: list[pa.RecordBatch]) -> np.ndarray:
    return np.concatenate([b.column("v").flatten().to_numpy().astype(np.float64).reshape(b.num_rows, -1) for b in batches])


def _ask(k: int, same: bool):
    """Answers the questions of each shard, whose own rows come before them in the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, shard = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("shard", "dims", "asks")])
            cuts = np.flatnonzero(np.any(np.diff(keys, axis=0, prepend=-1) != 0, axis=1)).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                if tuple(keys[a, :2]) != now:
                    now, rows, shard = tuple(keys[a, :2]), [], None
                if not keys[a, 2]:
                    rows.append(batch.slice(a, b - a))
                    continue
                if rows and shard is None:
                    ids, labels = (np.concatenate([r.column(c).to_numpy() for r in rows]) for c in ("vec_id", "label"))
                    shard, rows = Shard(ids, labels, _vectors(rows)), []
                for begin in range(a, b if shard else a, ANCHOR_ROWS):
                    some = batch.slice(begin, min(ANCHOR_ROWS, b - begin))
                    low, high = (some.column(c).flatten().to_numpy().reshape(some.num_rows, -1) for c in ("low", "high"))
                    ids = some.column("vec_id").to_numpy()
                    who, asked, found, score = shard.best(ids, some.column("label").to_numpy(), _vectors([some]), low, high, k, same)
                    yield pa.record_batch([ids[who], asked.astype(np.int32), found, score], names=["anchor_id", "asked", "vec_id", "score"])

    return run


def _percent(score: Column, percent: int, rounded) -> Column:
    """``percent`` of a whole number, rounded up or down without leaving 64 bits."""
    rest = F.pmod(score, F.lit(100))
    return F.call_function("div", score - rest, F.lit(100)) * percent + rounded(rest * percent / F.lit(100))


def best_in_windows(rows: DataFrame, anchors: DataFrame, k: int, same: bool, shards: int) -> DataFrame:
    """Each anchor's ``k`` best rows in each of its score windows: anchor_id, asked (the window), vec_id, score, rank.

    Rows are shuffled once and anchors are sent to every shard. A task holds one shard and
    answers its anchors as they stream past.
    """
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"), "asks": F.lit(0)})
    sent = anchors.withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "asks": F.lit(1)})
    found = (dealt.unionByName(sent, allowMissingColumns=True).repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("shard", "dims", "asks").mapInArrow(_ask(k, same), FOUND))
    order = Window.partitionBy("anchor_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Training triples: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors by these.
    Components are multiplied by ``scale`` and rounded down, and a score is the inner product
    of two such vectors. An anchor's positives are its ``positives`` best other rows of the
    same label. For each of them, the ``negatives`` best rows of other labels are returned
    whose score is ``lowest`` to ``highest`` percent of the positive's. Ties go to the smaller
    id; where fewer rows exist, all are taken, and an anchor without any gives no row.

    Rows with a null id, label, vector or component, or a component that is not finite, take
    no part, nor do vectors so long that scores would not fit 64 bits. Vectors meet only
    those of equal length. A repeated id counts once. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = cut_lineage(
        vectors.withColumns({"_v": whole, "asked": F.coalesce(is_anchor, F.lit(False))})
        .filter("vec_id is not null and label is not null and size(embedding) > 0")
        .filter("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
        .filter(F.sqrt(F.aggregate("_v", F.lit(0.0), lambda a, x: a + x * x)) < LONGEST)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                F.col("_v").cast("array<long>").alias("v"), F.size("_v").alias("dims"), "asked").dropDuplicates(["vec_id"]), "whole-vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    anchors, rows = rows.filter("asked").drop("asked"), rows.drop("asked")
    every = anchors.withColumns({"low": F.array(F.lit(int(NEVER) + 1)), "high": F.array(F.lit(-int(NEVER + 1)))})
    near = cut_lineage(best_in_windows(rows, every, positives, True, shards), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near"))
    # An anchor with fewer positives than others leaves windows empty: they end before they begin.
    scores = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda r: F.try_element_at("near", r)["score"])
    asked = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "v", "dims", F.transform(scores, lambda s: F.coalesce(_percent(s, lowest, F.ceil), F.lit(1))).alias("low"),
        F.transform(scores, lambda s: F.coalesce(_percent(s, highest, F.floor), F.lit(0))).alias("high"))
    far = best_in_windows(rows, asked, negatives, False, shards).select(
        "anchor_id", (F.col("asked") + 1).alias("positive_rank"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return near.select("anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"),
                       F.col("score").alias("positive_score")).join(far, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
