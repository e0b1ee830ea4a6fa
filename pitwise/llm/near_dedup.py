"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the multiset of its runs of five words; a shingle weighs its count
in the document times its inverse document frequency. Improved consistent
weighted sampling (Ioffe, 2010) draws 144 samples of each document; two documents
share a sample with a probability equal to their weighted Jaccard similarity.
Documents that agree on all six samples of one of 24 bands become candidates:
999 in 1,000 pairs of similarity 0.8, 6 in 1,000 of similarity 0.25. The exact
weighted Jaccard similarity of candidates is then computed from their whole texts.

Sampling works on shingle hashes folded into 32,768 slots. A slot's document
frequency comes from the whole corpus, copies counted once, and all random numbers a slot needs are
tables, so a sample costs one lookup for each shingle. Two shingles that share a
slot can only add candidates; the exact comparison uses 32-bit shingle hashes.

Texts with the same words are compared once, however many copies there are. In
a bucket of a band, all members are first compared with one leader: the one that
shares most bucket places with others, such as the original among edited copies
of it. Where a bucket then still holds several classes, a second leader from
outside the first one's class is compared with the members of other classes. Most
buckets then hold one class. In the others, pairs of different classes are compared,
unless weights alone rule them out: what a text holds and no other text in such
buckets does cannot be shared. Edited copies that are too far from their original
differ from each other even more, and nearly all of their pairs are ruled out so.
Every pair that shares a bucket is thus compared, linked through others or known to
be below the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.components import connected_components
from pitwise.llm.storage import bounded_broadcast, broadcast_if_small, row_address, saved, with_files, without_rows
from pitwise.llm.worker_memory import kept, let_go

SHINGLE_WORDS = 5
SLOTS = 1 << 15
BANDS, BAND_SAMPLES = 24, 6
#: Members of a bucket whose weights meet those of as many others under one key.
PART_MEMBERS = 1024
#: Ratio of the heaviest to the lightest text of a weight class.
WEIGHT_STEP = 1.05


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, word_ends = W.word_hashes(*W.text_bytes(column))
    return words, word_ends, *W.shingle_hashes(words, word_ends, SHINGLE_WORDS)


def _slot_counts(shingles: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text and slot it uses: text number, slot, count."""
    text = np.repeat(np.arange(len(ends) - 1, dtype=np.int64), np.diff(ends))
    both, counts = np.unique(text * SLOTS + (shingles % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
    return both // SLOTS, both % SLOTS, counts


def _contents(words: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """A 128-bit digest of the words of each text."""
    return [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])]


def slot_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """The inverse document frequency of each slot; texts with the same words count once."""

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in W.small_batches(batches, 0, 1 << 20):
            words, word_ends, shingles, ends = _shingles(batch.column(0))
            text, slot, _ = _slot_counts(shingles, ends)
            slot, cuts = slot.astype(np.uint16), np.searchsorted(text, np.arange(len(ends)))
            used = [slot[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(_contents(words, word_ends), pa.binary()), pa.array(used, pa.binary())], ["content", "slots"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for slots in batch.column(0):
                total[np.frombuffer(slots.as_buffer(), np.uint16)] += 1  # no slot is twice in a text
            total[SLOTS] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["slot", "n"])

    distinct = docs.select(F.col(text_col).alias("text")).mapInArrow(use, "content binary, slots binary").dropDuplicates(["content"])
    rows = distinct.select("slots").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect()
    counts = np.ones(SLOTS + 1)
    for slot, n in rows:  # at most SLOTS + 1
        counts[slot] = n
    return np.log1p(counts[SLOTS] / counts[:SLOTS]).astype(np.float32)


class WeightedSampler:
    """Sampling tables for one set of slot weights; the same seed gives the same samples."""

    def __init__(self, weights: np.ndarray, seed: int = 11):
        rng = np.random.Generator(np.random.PCG64(seed))
        shape = (BANDS * BAND_SAMPLES, SLOTS)
        uniform = lambda: 1 - rng.random(SLOTS, np.float32)
        self.log_weight = np.log(weights)
        self.r, self.log_c, self.beta, self.single = (np.empty(shape, np.float32) for _ in range(4))
        for k in range(shape[0]):  # row by row, which needs no large temporary arrays
            self.r[k] = -np.log(uniform() * uniform())
            self.log_c[k] = np.log(-np.log(uniform() * uniform()))
            self.beta[k] = uniform()
            self.single[k] = self._log_a(k, slice(None), self.log_weight)

    def _log_a(self, k: int, slots, log_weight: np.ndarray) -> np.ndarray:
        r, beta = self.r[k, slots], self.beta[k, slots]
        level = np.floor(log_weight / r + beta)
        return self.log_c[k, slots] - r * (level - beta) - r

    def bands(self, shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One bucket number for each text and band; texts without shingles get zeros.

        The smallest value stands for the sample: it follows from slot and level alone.
        """
        text, slot, count = _slot_counts(shingles, ends)
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        out = np.zeros((len(ends) - 1, BANDS), np.uint64)
        if not len(starts):
            return out
        repeated = np.flatnonzero(count > 1)
        log_weight = self.log_weight[slot[repeated]] + np.log(count[repeated]).astype(np.float32)
        for k in range(BANDS * BAND_SAMPLES):
            values = self.single[k][slot]
            if len(repeated):
                values[repeated] = self._log_a(k, slot[repeated], log_weight)
            least = np.minimum.reduceat(values, starts).view(np.uint32).astype(np.uint64)
            band = k // BAND_SAMPLES
            out[text[starts], band] = W.mixed(out[text[starts], band] + least + np.uint64(band + 1 << 32))
        return out


def weighted_jaccard(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> float:
    """Of two sorted arrays of 32-bit shingle hashes, repeats included."""
    (a, na), (b, nb) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    wa, wb = weights[a % SLOTS], weights[b % SLOTS]
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.dot(wa[i], np.minimum(na[i], nb[j])))
    total = float(np.dot(wa, na) + np.dot(wb, nb)) - shared
    return shared / total if total else 1.0


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, class_id, kept, address``.

    Documents linked by a weighted Jaccard similarity of ``threshold`` or more,
    directly or through others, form a class. ``class_id`` is the smallest id in
    it, and that row alone has ``kept``; of rows with equal ids, the first by
    address stays, and a null id comes last. A null text is empty, and texts
    without a word are alike. Other columns are not read. An empty table gives an
    empty result.
    """
    docs = with_files(docs)
    weights = slot_weights(docs, text_col)
    rows = docs.select(
        F.col(text_col).alias("text"), F.col(id_col).alias("id"), row_address(docs).alias("address")
    ).select("text", "id", "address.file", "address.row")
    id_type = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = kept(("sampler", weights.tobytes()), lambda: WeightedSampler(weights))
        for batch in W.small_batches(batches, 0, 1 << 20):
            words, word_ends, shingles, ends = _shingles(batch.column(0))
            bands = pa.array(sampler.bands(shingles, ends).view(np.int64).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * BANDS), bands)
            arrays = [*batch.columns[1:], pa.array(_contents(words, word_ends), pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "file", "row", "content", "bands"])

    signed = saved(rows.mapInArrow(sign, f"id {id_type}, file string, row long, content binary, bands array<long>"), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "file", "row")).alias("first")
    contents = saved(signed.groupBy("content").agg(first, F.first("bands").alias("bands")), "contents")
    roots = _classes(rows, contents, weights, threshold)
    linked = roots.join(contents, roots["node"] == contents["content"]).select("node", "root", "first")
    classes = linked.join(linked.groupBy("root").agg(F.min("first").alias("class_first")), "root").select(
        F.col("node").alias("content"), "class_first"
    )
    final = contents.select("content", "first").join(classes, "content", "left").select(
        "content", F.coalesce("class_first", "first").alias("first")
    )
    return signed.select("id", "file", "row", "content").join(final, "content").select(
        F.col("id").alias("doc_id"),
        F.col("first.id").alias("class_id"),
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"),
        F.struct("file", "row").alias("address"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of ``near_duplicates``, all columns unchanged."""
    docs = with_files(docs)
    found = saved(near_duplicates(docs, threshold, id_col, text_col).where("NOT kept").select("address.*"), "dropped")
    return without_rows(docs, found)


def _classes(rows: DataFrame, contents: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """``(node, root)`` of the contents that are like others."""
    buckets = contents.select("content", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(buckets.join(shared, "bucket").select("bucket", "content", "n"), "shared")
    crowds = members.groupBy("content").agg(F.sum("n").alias("crowd"))
    members = saved(members.join(crowds, "content").select("bucket", "content", "crowd"), "members")
    texts = _candidate_texts(rows, contents, members, weights)
    verified = lambda pairs: _verified(pairs.distinct(), texts, weights, threshold)

    leaders = members.groupBy("bucket").agg(F.max(F.struct("crowd", "content")).alias("l"))
    met = members.join(leaders, "bucket").where("content <> l.content")
    roots = connected_components(verified(_ordered(F.col("content"), F.col("l.content"), met)))

    placed = _mixed(members, roots)
    leaders = placed.groupBy("bucket").agg(F.max(F.struct("crowd", "content", "root")).alias("l"))
    outside = placed.join(leaders.select("bucket", F.col("l.root").alias("leader_root")), "bucket").where("root <> leader_root")
    speakers = outside.groupBy("bucket").agg(F.max(F.struct("crowd", "content", "root")).alias("s"))
    met = placed.join(speakers, "bucket").where("root <> s.root")
    roots = _merged(roots, verified(_ordered(F.col("content"), F.col("s.content"), met)))

    placed = _mixed(placed.drop("root"), roots)
    return _merged(roots, verified(_pairs_between_classes(placed, _reaches(placed, texts, weights, threshold), threshold)))


def _ordered(one: Column, other: Column, pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))


def _mixed(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their ``root``."""
    classes = broadcast_if_small(roots, 64)
    placed = members.join(classes, members["content"] == classes["node"], "left").select(
        "bucket", "content", "crowd", F.coalesce("root", "content").alias("root")
    )
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo <> hi")
    return saved(placed.join(mixed.select("bucket"), "bucket"), "mixed")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` between contents have joined their classes."""
    classes = broadcast_if_small(roots, 64)
    of = lambda end: classes.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    joined = connected_components(between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left")
    # A root is a node of its own class; contents that were alone until now are known to the later links only.
    return saved(
        moved.select("node", F.coalesce("to", "root").alias("root")).unionByName(joined.join(roots.select("node"), "node", "left_anti")),
        "merged",
    )


def _reaches(members: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """``content, weight, limit``: the weight of each text and the most that a text can weigh which is as similar to it as ``threshold``.

    Of two texts that weigh a and b and share s, the similarity is s / (a + b - s).
    Nothing is shared of what only one of the ``members`` holds.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            for key, packed in zip(batch.column(0), batch.column(1)):
                shingles, counts = np.unique(np.frombuffer(packed.as_buffer(), np.uint32), return_counts=True)
                keys = pa.array(np.full(len(shingles), key.as_py()))
                yield pa.RecordBatch.from_arrays([keys, pa.array(shingles.view(np.int32)), pa.array((weights[shingles % SLOTS] * counts).astype(float))], ["key", "shingle", "weight"])

    chosen = texts.join(members.select("content").distinct(), "content", "left_semi").withColumn("key", F.xxhash64("content"))
    held = chosen.select("key", "shingles").mapInArrow(spread, "key long, shingle int, weight double")
    alone = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.max("key").alias("key"), F.max("weight").alias("weight")).where("holders = 1")
    shared = F.col("weight") - F.coalesce("own", F.lit(0.0))
    # Sums of the same weights in another order may differ in the last digits.
    limit = (1 + threshold) / threshold * shared * (1 + 1e-6) - F.col("weight")
    return chosen.join(alone.groupBy("key").agg(F.sum("weight").alias("own")), "key", "left").select("content", "weight", limit.alias("limit"))


def _pairs_between_classes(placed: DataFrame, reaches: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of members of a bucket that are in different classes and may be similar.

    Members meet in classes of weight. A large bucket is cut into parts, and each two
    parts meet under a key of their own, so that no task gets all of it.
    """
    weight_class = lambda weight: F.floor(F.log(weight) / float(np.log(WEIGHT_STEP))).cast("int")
    parts = placed.groupBy("bucket").agg(F.ceil(F.count("*") / PART_MEMBERS).cast("int").alias("parts"))
    able = placed.join(reaches, "content").where(F.col("limit") >= threshold * F.col("weight")).join(parts, "bucket")
    able = able.withColumn("part", F.pmod(F.xxhash64("content"), "parts").cast("int"))
    own = lambda name: F.struct("content", "root", "weight", "limit").alias(name)
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    lighter = able.where("limit >= weight").select("bucket", weight_class(F.col("weight")).alias("class"), F.col("part").alias("i"), others.alias("j"), own("x"))
    lightest, heaviest = threshold * (1 - 1e-6) * F.col("weight"), F.least("limit", "weight")
    heavier = able.select("bucket", F.explode(F.sequence(weight_class(lightest), weight_class(heaviest))).alias("class"), "part", "parts", own("y"))
    heavier = heavier.select("bucket", "class", F.col("part").alias("j"), others.alias("i"), "y")
    may_be_similar = "x.root <> y.root AND x.weight <= y.weight AND y.weight <= x.limit AND x.weight <= y.limit"
    return _ordered(F.col("x.content"), F.col("y.content"), lighter.join(heavier, ["bucket", "class", "i", "j"]).where(may_be_similar))


def _candidate_texts(rows: DataFrame, contents: DataFrame, members: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(content, shingles, weight)`` of the contents in ``members``, read from one row each."""
    wanted = saved(
        contents.join(members.select("content").distinct(), "content", "left_semi").select("content", "first.file", "first.row"),
        "wanted",
    )
    chosen = rows.join(bounded_broadcast(wanted), ["file", "row"]).select("text", "content")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in W.small_batches(batches, 0, 1 << 20):
            _, _, shingles, ends = _shingles(batch.column(0))
            low = shingles.astype(np.uint32)
            packed = [np.sort(low[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            total = [float(weights[low[a:b] % SLOTS].sum(dtype=float)) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(packed, pa.binary()), pa.array(total)], ["content", "shingles", "weight"])

    return saved(chosen.mapInArrow(shingle, "content binary, shingles binary, weight double"), "shingles")


def _verified(pairs: DataFrame, texts: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least ``threshold``."""
    a = texts.select(F.col("content").alias("a"), F.col("shingles").alias("of_a"))
    b = texts.select(F.col("content").alias("b"), F.col("shingles").alias("of_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in batches:
            alike = [
                weighted_jaccard(np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32), weights) >= threshold
                for x, y in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    both = pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b")
    return both.mapInArrow(compare, "a binary, b binary")
