"""N-gram Jaccard join of documents: who shares most of their word n-grams with whom.

Every document is the set of its n-grams, ordered from the corpus's rarest to its most
frequent. Two sets can only be similar enough if their first few n-grams (the prefix)
meet, so documents are joined on prefix n-grams alone. Length, positional and suffix
bounds drop most of the pairs found, and each pair left is verified once on the whole
sets. N-grams that one document alone holds link nothing; they count towards a set's
size and come first in its order, but are never stored or sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierwise.llm import keyexchange as kx
from tierwise.llm import words as W
from tierwise.llm.components import components
from tierwise.storage import cut_lineage

N_WORDS = 5
PERCENT = 80
HUBS = 8
OPEN_PAIRS = 2
SKETCH = ["s0", "s1", "s2", "s3"]
SETS = ("doc_id long, n_shingles long, digest_a long, digest_b long, s0 long, s1 long, s2 long, s3 long, "
        "tokens array<long>, n_prefix int")


def _shingles(docs: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each document, sorted by document, and their rows.

    A document with fewer than ``n`` words has all its words as its one n-gram.
    """
    h, counts = W.word_hashes(*W.text_buffer(docs.column("text")), lower=True)
    w = W.window_hashes(h, n)
    inside = np.flatnonzero(W.inside_row(counts, n)[:len(w)])
    w, rows = w[inside], W.rows_of(counts)[inside]
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [W.window_hashes(h[ends[r] - counts[r]:ends[r]], int(counts[r]))[0] for r in short]
        w, rows = np.append(w, np.array(whole, np.uint64)), np.append(rows, short)
    order = np.lexsort((w, rows))
    w, rows = w[order], rows[order]
    new = np.ones(len(w), bool)
    new[1:] = (w[1:] != w[:-1]) | (rows[1:] != rows[:-1])
    return w[new], rows[new]


def _sketches(w: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """256 bits for each set, in four words: bit b tells whether an odd number of n-grams hash to b.

    An n-gram that two sets share changes the same bit in both, so their sketches differ
    in at most as many bits as there are n-grams that only one of them holds.
    """
    place = W.mix(w ^ np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    bit = np.uint64(1) << (place & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.append(np.where(place >> np.uint64(6) == k, bit, np.uint64(0)), np.uint64(0)),
                                    starts[:-1]).view(np.int64) for k in range(len(SKETCH))]


def _count_shingles(n: int, bits: int, buckets: int):
    def send(docs: pa.Table) -> pa.Table:
        w, _ = _shingles(docs, n)
        keys, counts = np.unique(w >> np.uint64(64 - bits), return_counts=True)
        return kx.send(docs.column("batch")[0].as_py(), keys, counts.astype(np.uint64), bits, buckets)

    return send


def _ordered_sets(n: int, percent: int, bits: int):
    """Each document's shared n-grams, rarest first, where it can have a partner at all."""

    def order(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return kx.table(SETS, [])
        shared, total = kx.received(answers)
        w, rows = _shingles(docs, n)
        keys, place, here = np.unique(w >> np.uint64(64 - bits), return_inverse=True, return_counts=True)
        count = here.astype(np.uint64)
        if len(shared):
            at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
            count = np.where(shared[at] == keys, total[at], count)
        count = count[place]
        sizes = np.bincount(rows, minlength=docs.num_rows)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        # The count's order of magnitude leads and the hash breaks ties, in one value.
        rank = np.log2(count.astype(np.float64)).astype(np.uint64)
        token = (rank << np.uint64(57)) | (w >> np.uint64(7))
        with np.errstate(over="ignore"):
            digest_a = np.add.reduceat(np.append(W.mix(w), np.uint64(0)), starts[:-1]) if len(w) else None
            digest_b = np.add.reduceat(np.append(W.mix(w ^ np.uint64(0x5DEECE66D)), np.uint64(0)), starts[:-1]) if len(w) else None
        sketches = _sketches(w, starts)
        out = []
        for i, doc in enumerate(docs.column("doc_id").to_pylist()):
            size = int(sizes[i])
            if not size:
                out.append((doc, 0, *[None] * 7, 0))
                continue
            a, b = starts[i], starts[i + 1]
            mine = np.sort(token[a:b][count[a:b] > 1])
            need = -(-percent * size // 100)
            prefix = len(mine) - need + 1
            digests = (int(digest_a[i].view(np.int64)), int(digest_b[i].view(np.int64)), *(int(s[i]) for s in sketches))
            out.append((doc, size, *digests, mine.view(np.int64) if prefix > 0 else None, max(prefix, 0)))
        return kx.table(SETS, out)

    return order


def ngram_sets(docs: DataFrame, n: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """Set size, digest, ordered shared n-grams and prefix length of each document."""
    corpus = kx.batched(docs)
    dealt = corpus.docs.groupBy("batch")
    bits = corpus.short_bits
    sent = dealt.applyInArrow(_count_shingles(n, bits, corpus.buckets), kx.PACKED)
    counts = kx.exchange(sent, corpus, "sum")
    return dealt.cogroup(counts.groupBy("batch")).applyInArrow(_ordered_sets(n, percent, bits), SETS)


def _least(percent: int):
    """How many n-grams sets of ``n1`` and ``n2`` must share to be similar."""
    return F.ceil((F.col("n1") + F.col("n2")) * percent / F.lit(100 + percent))


def _possible(percent: int):
    """Length, positional and suffix bounds on a pair that meets in one n-gram.

    The pair shares at most that n-gram, what comes before it in both prefixes and
    what comes after it in the shorter rest. The suffix bound also cuts both rests at
    the same n-gram and adds the smaller parts on either side of the cut.
    """
    length = (F.least("n1", "n2") * 100 >= F.greatest("n1", "n2") * percent)
    before = F.least("p1", "p2") + 1
    rest1, rest2 = F.col("r1") - F.col("p1") - 1, F.col("r2") - F.col("p2") - 1
    positional = before + F.least(rest1, rest2) >= _least(percent)
    low = F.least(rest1 - F.col("high1"), rest2 - F.col("high2"))
    return length & positional & (before + low + F.least("high1", "high2") >= _least(percent))


def _postings(sets: DataFrame) -> DataFrame:
    """One row for each prefix n-gram, with no more than the bounds need.

    ``high`` counts the later n-grams from a fixed cut on, which halves the hashes
    within every order of magnitude, alike for all documents. ``previous`` is the
    n-gram just before this one. Every document starts with a label of its own.
    """
    cut = F.expr("transform(tokens, t -> cast((t & 72057594037927936) != 0 as int))")
    rows = (sets.withColumn("halves", cut)
            .select("doc_id", F.col("n_shingles").alias("n"), F.size("tokens").alias("r"),
                    F.expr("aggregate(halves, 0, (a, x) -> a + x)").alias("all_high"),
                    F.expr("slice(tokens, 1, n_prefix)").alias("prefix"),
                    F.expr("slice(halves, 1, n_prefix)").alias("halves"))
            .select("*", F.posexplode("prefix").alias("p", "token")))
    seen = F.expr("aggregate(slice(halves, 1, p + 1), 0, (a, x) -> a + x)")
    return rows.select("token", "doc_id", "n", "p", "r", (F.col("all_high") - seen).alias("high"),
                       F.expr("get(prefix, p - 1)").alias("previous"), F.col("doc_id").alias("label"))


def _side(postings: DataFrame, k: int, more: list[str] = []) -> DataFrame:
    return postings.select("token", F.col("doc_id").alias(f"d{k}"), *(F.col(c).alias(f"{c}_{k}") for c in more),
                           *(F.col(c).alias(f"{c}{k}") for c in ("n", "p", "r", "high", "previous", "label")))


def _of_pairs(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs with these columns of both documents' sets, ending in 1 and 2."""
    for k in (1, 2):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(f"d{k}"), F.col("n_shingles").alias(f"n{k}"),
                                       *(F.col(c).alias(f"{c}_{k}") for c in columns)), f"d{k}")
    return pairs


def _near_enough(percent: int):
    """Whether two sketches differ in few enough bits: so many n-grams at least are not shared."""
    apart = sum((F.bit_count(F.col(f"{s}_1").bitwiseXOR(F.col(f"{s}_2"))) for s in SKETCH), F.lit(0))
    return F.col("n1") + F.col("n2") - apart >= 2 * _least(percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose whole sets reach the similarity."""
    common = F.size(F.array_intersect("tokens_1", "tokens_2"))
    return (_of_pairs(pairs, sets, ["tokens"])
            .filter(common * (100 + percent) >= (F.col("n1") + F.col("n2")) * percent)
            .select(F.col("d1").alias("a"), F.col("d2").alias("b")))


def _labelled(postings: DataFrame, links: DataFrame) -> DataFrame:
    label = components(links).withColumnRenamed("id", "doc_id").withColumnRenamed("component", "label")
    return (postings.drop("label").join(label, "doc_id", "left")
            .withColumn("label", F.coalesce("label", "doc_id")))


def _open_tokens(postings: DataFrame, first: bool) -> DataFrame:
    """Prefix n-grams that meet documents not yet linked, with the pairs still open.

    At first every document has a label of its own, so counting by n-gram is enough.
    """
    each = (postings.select("token", "label", F.lit(1).cast("long").alias("m")) if first
            else postings.groupBy("token", "label").agg(F.count("*").alias("m")))
    return (each.groupBy("token").agg(F.sum("m").alias("m"), F.sum(F.col("m") * F.col("m")).alias("same"),
                                      F.max(F.struct("m", "label")).getField("label").alias("main"))
            .withColumn("pairs", (F.col("m") * F.col("m") - F.col("same")) / 2).filter("pairs > 0"))


def _met_hubs(postings: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each document with the hubs that it meets most often, HUBS at most.

    An n-gram's hubs are the first of its documents by hashes that change every turn, so
    a family of near copies shares its hubs. The first turn has one for each n-gram. What
    it leaves open is mostly far from that one but near other members, so later turns
    offer several.
    """
    def first_by(seed: int):
        return F.min(F.struct(F.xxhash64("doc_id", F.lit(seed)).alias("k"), "doc_id", "n", "p", "r", "high", "label"))

    seeds = [turn * HUBS + i for i in range(HUBS if turn else 1)]
    hubs = (postings.groupBy("token").agg(F.array(*map(first_by, seeds)).alias("hubs"))
            .select("token", F.inline(F.array_distinct(F.transform("hubs", lambda h: h.dropFields("k")))))
            .withColumn("previous", F.lit(None)))
    met = (_side(postings, 1).join(_side(hubs, 2), "token").filter("label1 != label2")
           .filter(_possible(percent)).groupBy("d1", "d2").agg(F.count("*").alias("times")))
    best = Window.partitionBy("d1").orderBy(F.desc("times"), "d2")
    return met.withColumn("k", F.row_number().over(best)).filter(F.col("k") <= HUBS)


def _all_open(postings: DataFrame, tokens: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents with different labels that meet and may be similar.

    The rows still in play carry their sketches here, so that most pairs end in the join.
    """
    rows = (postings.join(tokens.select("token", "main"), "token")
            .join(sets.select("doc_id", *SKETCH), "doc_id"))
    # One side leaves out each n-gram's largest component, so no pair in it is built.
    return (_side(rows.filter("label != main"), 1, SKETCH)
            .join(_side(rows, 2, SKETCH).join(tokens.select("token", "main"), "token"), "token")
            .filter("label1 != label2 and (label2 = main or d1 < d2)")
            # Two documents with the previous n-gram in common have met there already.
            .filter(_possible(percent) & _near_enough(percent)
                    & F.coalesce(F.col("previous1") != F.col("previous2"), F.lit(True))))


def link_similar(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (``a``, ``b``) that join all similar documents of ``sets`` into components.

    Turns first compare each document with up to HUBS others that it meets often,
    the same ones for a whole family of near copies, so a family costs as many pairs as
    it has members. N-grams whose documents are all linked are put aside after each turn.
    Once the meetings of unlinked documents number at most OPEN_PAIRS for each row still
    in play, or a turn has settled less than a quarter of them, all that are left are
    compared. So no similar pair is missed, and pairs inside a known component are
    never built.
    """
    postings = cut_lineage(_postings(sets), "postings")
    links = tried = before = None
    turn = 0
    while True:
        tokens = cut_lineage(_open_tokens(postings, first=turn == 0), "tokens")
        left, size = tokens.agg(F.sum("pairs"), F.sum("m")).first()
        if not left:
            break
        closing = turn > 0 and (left <= OPEN_PAIRS * size or left > 0.75 * before)
        before = left
        if closing:
            met = _all_open(postings, tokens, sets, percent)
        else:
            postings = cut_lineage(postings.join(tokens.select("token"), "token", "left_semi"), "open")
            met = _met_hubs(postings, turn, percent)
        pairs = met.select(F.least("d1", "d2").alias("d1"), F.greatest("d1", "d2").alias("d2")).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["d1", "d2"], "left_anti")
        if not closing:
            pairs = _of_pairs(pairs, sets, SKETCH).filter(_near_enough(percent)).select("d1", "d2")
        pairs = cut_lineage(pairs, "pairs")
        found = cut_lineage(_verified(pairs, sets, percent), "found")
        fresh = not found.isEmpty()
        links = found if links is None else links.union(found)
        if closing:
            break
        tried = pairs if tried is None else tried.union(pairs)
        if fresh:
            postings = cut_lineage(_labelled(postings, links), "postings")
        turn += 1
    return links if links is not None else sets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).limit(0)


def near_duplicate_groups(docs: DataFrame, n: int = N_WORDS, percent: int = PERCENT) -> DataFrame:
    """Which documents are joined by links of n-gram similarity.

    A document's set holds its distinct ``n``-word n-grams, with A-Z lower-cased; with
    fewer words, all its words as one n-gram. Two documents link when 100 times their
    common n-grams reach ``percent`` times those of both. Returns doc_id, n_shingles
    (set size), component_id (the smallest doc_id reachable by links, itself included)
    and n_copies (documents with exactly the same set), one row for each input row.

    A null, empty or blank text has an empty set and links with nothing. Rows that
    repeat an id keep a row each. A null id is not linked. Other columns are dropped.
    """
    sets = cut_lineage(ngram_sets(docs, n, percent).withColumn("row", F.monotonically_increasing_id()), "sets")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = (sets.filter("n_shingles > 0 and doc_id is not null").groupBy(same)
               .agg(F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row"), F.count("*").alias("n_copies")))
    classes = cut_lineage(classes, "classes")
    # Where an id stands for several texts, one of them speaks for it.
    speakers = classes.groupBy("first").agg(F.min("row").alias("row"))
    firsts = sets.filter("n_prefix > 0").join(speakers, "row", "left_semi")
    linked = components(link_similar(cut_lineage(firsts, "firsts"), percent)).withColumnRenamed("id", "first")
    classes = classes.join(linked, "first", "left").select(
        *same, "n_copies", F.coalesce("component", "first").alias("component_id"))
    return (sets.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies")))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
