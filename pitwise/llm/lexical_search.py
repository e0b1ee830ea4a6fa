"""The documents that rank highest for each of many queries, by weighted term counts.

All queries are answered together. Queries share words, so most of their sums overlap:
terms that occur in the same queries are added up once, then pairs of partial sums that
several queries need, then pairs of those. What is left of each query is a short sum.
The plan is a small graph made before the corpus is read; each task evaluates it for a
block of documents at a time and passes on the best few documents of each query.

Texts are read once. A document is stored as its length and its counts of query terms,
from which both the statistics and the scores follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwise.llm import word_arrays as W
from pitwise.llm.storage import saved
from pitwise.llm.worker_memory import let_go

#: Queries that share one graph, and terms of all queries that one reading of the corpus looks for.
GRAPH_QUERIES, VOCABULARY_TERMS = 500, 1_000_000
#: Sums held at once, for a block of documents.
BLOCK_SUMS = 1 << 20
_NO_ID = np.iinfo(np.int64).max

_TERM_BYTES = np.full(256, 32, np.uint8)
for _range in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _TERM_BYTES[list(_range)] = list(_range)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of each text, in order, and the ``n + 1`` offsets of the texts.

    A term is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    data, offsets = W.text_bytes(column)
    return W.word_hashes(_TERM_BYTES[data], offsets)


@dataclass(frozen=True)
class SumGraph:
    """Partial sums of terms that lead to the sum of each query.

    Node ``group[t]`` adds up term ``t`` (-1: no query here has it). Each level adds
    nodes made before it; ``steps`` holds their numbers and where each new node's begin.
    The last level makes the queries.
    """

    group: np.ndarray
    groups: int
    steps: list[tuple[np.ndarray, np.ndarray]]
    queries: np.ndarray

    @property
    def nodes(self) -> int:
        return self.groups + sum(len(starts) for _, starts in self.steps)

    @classmethod
    def of(cls, queries: list[np.ndarray], terms: int) -> SumGraph:
        """From the term numbers of each query, each without repeats and not empty."""
        used, place = np.unique(np.concatenate(queries), return_inverse=True)
        has = np.zeros((len(used), len(queries)), bool)
        has[place, np.repeat(np.arange(len(queries)), [len(q) for q in queries])] = True
        patterns, alike = np.unique(has, axis=0, return_inverse=True)
        group = np.full(terms, -1, np.int32)
        group[used] = alike.reshape(-1)

        needed = dict(enumerate(patterns))  # for each node, the queries whose sum still takes it
        children: list[tuple[int, ...]] = [()] * len(needed)
        level = [0] * len(needed)
        shared = [i for i, row in needed.items() if row.sum() > 2]
        rows = np.array([needed[i] for i in shared], np.float32).reshape(len(shared), len(queries))
        together = rows @ rows.T
        np.fill_diagonal(together, 0)
        while len(shared):
            a, b = np.unravel_index(together.argmax(), together.shape)
            if together[a, b] <= 2:  # with two queries, the pair's own sum costs what it saves
                break
            both = rows[a] * rows[b]
            rows[a] -= both
            rows[b] -= both
            children.append((shared[a], shared[b]))
            level.append(1 + max(level[shared[a]], level[shared[b]]))
            shared.append(len(children) - 1)
            rows = np.vstack((rows, both))
            together = np.pad(together, (0, 1))
            for i in (a, b, len(shared) - 1):
                together[i] = together[:, i] = rows @ rows[i]
                together[i, i] = 0
        needed.update(zip(shared, rows > 0))

        last = max(level) + 1
        for q in range(len(queries)):
            children.append(tuple(i for i, row in needed.items() if row[q]))
            level.append(last)
        number, steps = np.zeros(len(children), np.int64), []
        number[: len(patterns)] = np.arange(len(patterns))
        at = len(patterns)
        for depth in range(1, last + 1):
            made = [i for i in range(len(patterns), len(children)) if level[i] == depth]
            number[made] = at + np.arange(len(made))
            at += len(made)
            sizes = [len(children[i]) for i in made]
            steps.append((number[[c for i in made for c in children[i]]], np.concatenate(([0], np.cumsum(sizes[:-1]))).astype(np.int64)))
        return cls(group, len(patterns), steps, number[-len(queries) :])

    def sums(self, term: np.ndarray, doc: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """``[query, document]`` sums of ``value``, whole numbers whose sums stay below 2**53."""
        node = self.group[term]
        found = node >= 0
        made = np.zeros((self.nodes, docs))
        made[: self.groups] = np.bincount(node[found].astype(np.int64) * docs + doc[found], value[found], self.groups * docs).reshape(-1, docs)
        at = self.groups
        for children, starts in self.steps:
            made[at : at + len(starts)] = np.add.reduceat(made[children], starts, axis=0)
            at += len(starts)
        return made[self.queries]


def _query_groups(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and term hashes of queries, in groups that one reading of the corpus answers."""
    whole = items.groupBy(F.col(id_col).alias("id")).agg(F.concat_ws(" ", F.collect_list(text_col)).alias("text"))
    ids, terms, size = [], [], 0
    for row in whole.toLocalIterator():
        own = np.unique(term_hashes(pa.array([row["text"]]))[0])
        if len(own):
            if ids and size + len(own) > VOCABULARY_TERMS:
                yield ids, terms
                ids, terms, size = [], [], 0
            ids.append(row["id"])
            terms.append(own)
            size += len(own)
    if ids:
        yield ids, terms


def _term_counts(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, n, terms, counts`` of each document: all its terms with repeats, and those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in W.small_batches(batches, 0, 1 << 20):
            words, offsets = term_hashes(batch.column(0))
            number = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            text, known = np.repeat(np.arange(batch.num_rows), np.diff(offsets)), vocabulary[number] == words
            both, counts = np.unique(text[known] * len(vocabulary) + number[known], return_counts=True)
            ends = pa.array(np.searchsorted(both, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (both % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.diff(offsets)), *lists], ["id", "n", "terms", "counts"])

    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    return saved(rows.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>"), "term-counts")


def _weights(counted: DataFrame, terms: int, documents: int) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["term", "n"])

    holders = np.zeros(terms, np.int64)
    found = counted.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holders[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, equal scores by document id."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], score[order[first]], doc[order[first]]


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` highest-scoring documents of each item.

    With N documents that hold a term, L terms in all and n in a document, a term's
    weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))`` and its occurrences tf add
    ``weight * (10**9 tf // (1000 tf + 8 m))``, where ``m = 10 + 90 n N // L``. Each term
    of an item counts once. Equal scores go by ascending document id, null last.

    Ids of documents are whole numbers. Only scores above 0 are returned, so an item
    without a term, or a null one, has no rows. Items with equal ids are one item. Each
    row of ``docs`` is a document, repeated ids included. Other columns are not read.
    An empty table on either side gives an empty result.
    """
    spark, id_type = docs.sparkSession, items.schema[item_id_col].dataType
    results = spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    for ids, terms in _query_groups(items, item_id_col, item_text_col):
        vocabulary = np.unique(np.concatenate(terms))
        numbers = [np.searchsorted(vocabulary, own) for own in terms]
        graphs = [SumGraph.of(numbers[i : i + GRAPH_QUERIES], len(vocabulary)) for i in range(0, len(ids), GRAPH_QUERIES)]
        counted = _term_counts(docs, vocabulary, id_col, text_col)
        size = counted.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        if not size["terms"]:
            return results
        best = _scored(counted, graphs, _weights(counted, len(vocabulary), size["documents"]), size["documents"], size["terms"], k)
        # First in parts, since every task sends k documents for each item.
        order = [F.desc("score"), F.asc("doc_id")]
        for keys in (["item", "part"], ["item"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
        named = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {id_type.simpleString()}")
        doc_id = F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id"))
        results = results.unionByName(best.join(F.broadcast(named), "item").select("item_id", "rank", doc_id.alias("doc_id"), "score"))
    return results


def _scored(counted: DataFrame, graphs: list[SumGraph], weights: np.ndarray, documents: int, all_terms: int, k: int) -> DataFrame:
    """``item, score, doc_id, part``: of the documents of each task, the best ``k`` for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        none = np.zeros(0, np.int64)
        kept, part = [(none, none, none)] * len(graphs), 0
        block = max(BLOCK_SUMS // max(g.nodes for g in graphs), 1)
        for whole in batches:
            for batch in (whole.slice(at, block) for at in range(0, whole.num_rows, block)):
                doc_id = batch.column(0).fill_null(_NO_ID).to_numpy()
                part = int(doc_id[0]) % 64
                doc = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                term, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                m = 10 + 90 * batch.column(1).to_numpy() * documents // all_terms
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                for g, graph in enumerate(graphs):
                    sums = graph.sums(term, doc, value, batch.num_rows)
                    query, score, kept_id = kept[g]
                    least = np.ones(len(sums))  # what a document must reach to be among the best
                    full = np.bincount(query, minlength=len(sums)) >= k
                    last = np.searchsorted(query, np.arange(len(sums)), "right") - 1
                    least[full] = score[last[full]]
                    q, d = np.nonzero(sums >= least[:, None])
                    found = (q, sums[q, d].astype(np.int64), doc_id[d])
                    kept[g] = _best(*(np.concatenate(x) for x in zip((query, score, kept_id), found)), k)
        for g, (query, score, doc_id) in enumerate(kept):
            arrays = [pa.array(query + g * GRAPH_QUERIES, pa.int32()), pa.array(score), pa.array(doc_id), pa.array(np.full(len(query), part, np.int32))]
            yield pa.RecordBatch.from_arrays(arrays, ["item", "score", "doc_id", "part"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, "item int, score long, doc_id long, part int")
