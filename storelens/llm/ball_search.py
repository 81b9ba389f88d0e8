"""Rank documents for queries by lexical weight, exactly, with trees of balls.

Documents are sparse vectors of the queries' terms, and a score is an inner
product of integers. Each task reads its documents in runs of bounded size and
builds a tree over each run: a node has the centre of its documents and the
radius around it. By Cauchy-Schwarz, no document in a node can score above
``query * centre + |query| * radius``. A query takes the nodes best first, scores
leaves in integers, and stops when the next bound is below its last place so far.
Bounds are floating-point numbers and rounded up, so they drop no document.

Queries are taken in blocks whose terms fit in memory, whatever their number.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

#: Bytes of UTF-8 text as terms see them: A-Z in lower case, other ASCII but digits and letters as space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = "item int, doc_id long, score long"


def terms_of(text: str | bytes | None) -> list[bytes]:
    if text is None:
        return []
    return (text.encode() if isinstance(text, str) else text).translate(FOLDED).split()


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BallTree:
    """A tree over sparse vectors: document ``i`` has ``values`` at ``terms`` from ``first[i]`` to ``first[i + 1]``.

    Each term's values are divided by the root of its weight, and queries
    multiplied with it. Products stay the same, but balls get tighter.
    """

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray, scale: np.ndarray, leaf: int = 256):
        self.scale, self.n_terms = scale, len(scale)
        self.order = np.arange(len(first) - 1)
        self.first, self.terms, self.values = first, terms, values
        self.children: list[tuple[int, int] | None] = []
        self.ranges: list[tuple[int, int]] = []
        self.radius: list[float] = []
        centres: list[tuple[np.ndarray, np.ndarray]] = []
        todo = [(0, len(self.order), None)]
        while todo:
            a, b, parent = todo.pop()
            node = len(self.ranges)
            if parent is not None:
                self.children[parent] = (*(self.children[parent] or ()), node)
            docs = self.order[a:b]
            size = first[docs + 1] - first[docs]
            at = spans(first[docs], size)
            row, term, value = np.repeat(np.arange(b - a), size), terms[at], values[at] / scale[terms[at]]
            centre = np.bincount(term, value, self.n_terms) / (b - a)
            squares = np.bincount(row, value * value, b - a)
            apart = squares - 2 * np.bincount(row, value * centre[term], b - a) + centre @ centre
            # The slack exceeds what rounding can take away.
            self.radius.append(math.sqrt(max(apart.max(), 0) + 1e-9 * (squares.max() + centre @ centre)))
            held = np.flatnonzero(centre)
            centres.append((held, centre[held]))
            self.ranges.append((a, b))
            self.children.append(None)
            if b - a > leaf:
                # Documents go to the nearer of two that lie far apart; halves are equal, so copies can't unbalance the tree.
                ends = np.zeros((2, self.n_terms))
                far = int(apart.argmax())
                for end in ends:
                    end[term[row == far]] = value[row == far]
                    far = int((squares - 2 * np.bincount(row, value * end[term], b - a)).argmax())
                side = np.bincount(row, value * (ends[0] - ends[1])[term], b - a)
                middle = (b - a) // 2
                self.order[a:b] = docs[np.argpartition(side, middle)]
                todo += [(a, a + middle, node), (a + middle, b, node)]
        self.index(centres)

    def index(self, centres: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Sort centres by term, and leaves by leaf and term, so that a query reads only its own terms."""
        node = np.repeat(np.arange(len(centres)), [len(t) for t, _ in centres])
        term, value = (np.concatenate(x) for x in zip(*centres, strict=True))
        by_term = np.argsort(term, kind="stable")
        self.centre_node, self.centre_value = node[by_term], value[by_term]
        self.centre_first = np.searchsorted(term[by_term], np.arange(self.n_terms + 1))
        size = (self.first[1:] - self.first[:-1])[self.order]
        at = spans(self.first[self.order], size)
        self.doc_at = np.repeat(np.arange(len(self.order)), size)
        leaf_of = np.zeros(len(self.order), np.int64)
        for i, (a, b) in enumerate(self.ranges):
            if self.children[i] is None:
                leaf_of[a:b] = i
        key = leaf_of[self.doc_at] * self.n_terms + self.terms[at]
        by_key = np.argsort(key, kind="stable")
        self.key, self.doc_at, self.values = key[by_key], self.doc_at[by_key], self.values[at][by_key]
        del self.terms, self.first

    def search(self, terms: np.ndarray, times: np.ndarray, ids: list[int | None], best: list[tuple], top: int) -> None:
        """Put the documents that score highest into the heap ``best``, ties by the smallest id, those without one last."""
        first, size = self.centre_first[terms], self.centre_first[terms + 1] - self.centre_first[terms]
        at, query = spans(first, size), times * self.scale[terms]
        bounds = np.bincount(self.centre_node[at], self.centre_value[at] * np.repeat(query, size), len(self.ranges))
        bounds = ((bounds + math.sqrt(query @ query) * np.array(self.radius)) * (1 + 1e-9) + 1).tolist()
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if len(best) == top and -bound < best[0][0]:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            begin, end = (np.searchsorted(self.key, node * self.n_terms + terms, side) for side in ("left", "right"))
            at, (a, b) = spans(begin, end - begin), self.ranges[node]
            scores = np.zeros(b - a, np.int64)
            np.add.at(scores, self.doc_at[at] - a, self.values[at] * np.repeat(times, end - begin))
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == top else 1)).tolist():
                doc_id = ids[self.order[a + i]]
                entry = (int(scores[i]), doc_id is not None, -(doc_id or 0))
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per row its id, the number ``n`` of all its terms, and how often it has those in ``number``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = [], []
            for text in batch.column("text").cast(pa.binary()):
                terms = terms_of(text.as_py())
                n.append(len(terms))
                known = Counter(map(number.get, terms))
                known.pop(None, None)
                found.append(known)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n": pa.array(n, pa.int64()),
                "terms": pa.array([list(x) for x in found], pa.list_(pa.int32())),
                "times": pa.array([list(x.values()) for x in found], pa.list_(pa.int32()))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def search_runs(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int,
                top: int, run_terms: int, leaf: int) -> DataFrame:
    """The best ``top`` documents of each task for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        scale, held = np.sqrt(np.maximum(weights, 1)), []

        def search() -> None:
            ids = [x for part in held for x in part[0]]
            n, sizes, terms, times = (np.concatenate([part[k] for part in held]).astype(np.int64) for k in range(1, 5))
            tf = 1000 * times
            values = weights[terms] * (10**6 * tf // (tf + 12 * np.repeat(75 + 25 * n * n_docs // n_terms, sizes)))
            tree = BallTree(np.concatenate([[0], np.cumsum(sizes)]), terms, values, scale, leaf)
            for heap, (wanted, often) in zip(best, queries, strict=True):
                if len(wanted):
                    tree.search(wanted, often, ids, heap, top)
            held.clear()
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                terms = batch.column("terms")
                held.append((batch.column("doc_id").to_pylist(), batch.column("n").to_numpy(), terms.value_lengths().to_numpy(),
                             terms.flatten().to_numpy(), batch.column("times").flatten().to_numpy()))
            if held and (batch is None or sum(len(part[3]) for part in held) >= run_terms):
                search()
        rows = [(i, -x if has_id else None, score) for i, heap in enumerate(best) for score, has_id, x in heap]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
            zip(*rows, strict=True) if rows else ((),) * 3, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["item", "doc_id", "score"])
    return counted.where("size(terms) > 0").mapInArrow(run, FOUND)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, block_bytes: int = 8 << 20,
                   run_terms: int = 2_000_000, leaf: int = 256) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents that score above 0 for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are left out. Terms are runs of digits, letters and all
    characters beyond ASCII, A-Z in lower case. A term that is in few documents
    weighs more, and each further occurrence adds less, in long documents even
    less. Scores are integers; equal ones rank by ``doc_id``, those without an
    id last. Null and empty texts have no terms and are never found, and items
    without terms find nothing. Repeated rows count each. Empty tables give no
    rows.

    About ``block_bytes`` of items are searched at a time. Trees hold about
    ``run_terms`` pairs of document and term, and leaves up to ``leaf`` documents.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    results = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # of a bounded size
        counts = [Counter(terms_of(r.text)) for r in rows]
        number = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        counted = stored(count_terms(docs, number))
        n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(number), np.int64)
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one per term of the block
            weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
        queries = []
        for x in counts:
            terms = np.array([number[t] for t in x], np.int64)
            queries.append((terms[weights[terms] > 0], np.array(list(x.values()), np.int64)[weights[terms] > 0]))
        found = search_runs(counted, queries, weights, n_docs, n_terms, top, run_terms, leaf)
        best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], "item int, item_id long")
        results.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                       .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to see where the corpus holds what a benchmark asks."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
