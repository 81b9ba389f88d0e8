"""Pack documents into training sequences next to the documents most like them.

Terms are weighted by BM25 with counts over the whole corpus. Documents are
sorted by the terms that weigh most in them, which brings those that share rare
terms together wherever they lay before, and are read in shards of bounded
size. A shard has an inverted index. A seed document asks it for unused
neighbours, best first, and they fill the seed's window; the document that
crosses the window's end is cut there and is the seed of the next one. So
windows are full, and what remains at a shard's end goes into sequences as long
as powers of two.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored
from storelens.llm.tokens import WordBpe, packed, table

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")
#: How many of the terms that weigh most in a document decide where it goes.
LEADING = 3


@dataclass(frozen=True)
class Weights:
    """How rare each term is among all documents, and how long these are on average."""

    rarity: np.ndarray
    mean_length: float
    k: float = 1.2
    b: float = 0.75

    def of(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms, documents and BM25 weights, sorted by term and document; terms that tell nothing are left out."""
        term, doc, times = occurrences(ids)
        lengths = np.array([len(x) for x in ids])
        rare = self.rarity[term]
        weight = rare * times * (self.k + 1) / (times + self.k * (1 - self.b + self.b * lengths[doc] / self.mean_length))
        return term[rare > 0], doc[rare > 0], weight[rare > 0]

    def leading(self, ids: list[np.ndarray]) -> np.ndarray:
        """For each document one number that sorts by the terms that weigh most, most first; 0 stands for no term."""
        term, doc, weight = self.of(ids)
        order = np.lexsort((-weight, doc))  # stable, so equal weights stay sorted by term
        term, doc = term[order], doc[order]
        place = np.arange(len(doc)) - np.searchsorted(doc, doc)
        out = np.zeros((len(ids), LEADING), np.int64)
        first = place < LEADING
        out[doc[first], place[first]] = term[first] + 1
        return out @ (len(self.rarity) + 1) ** np.arange(LEADING - 1, -1, -1)


def occurrences(ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each term and document that has it, with how often, sorted by term and document."""
    n = len(ids)
    pairs, times = np.unique(np.concatenate(ids).astype(np.int64) * n + np.repeat(np.arange(n), [len(x) for x in ids]),
                             return_counts=True)
    return *np.divmod(pairs, n), times


class Index:
    """An inverted index of one shard: for each term the documents that have it, with their weights."""

    def __init__(self, ids: list[np.ndarray], weights: Weights):
        self.n = n = len(ids)
        term, self.doc, self.weight = weights.of(ids)
        self.first = np.searchsorted(term, np.arange(len(weights.rarity) + 1))
        self.terms = term[np.argsort(self.doc, kind="stable")]
        self.terms_from = np.searchsorted(np.sort(self.doc), np.arange(n + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with ``seed``, best first; ties by place."""
        terms = self.terms[self.terms_from[seed]:self.terms_from[seed + 1]]
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        score = np.bincount(self.doc[at], self.weight[at], self.n) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def arrange(ids: list[np.ndarray], window: int, weights: Weights) -> list[int]:
    """The order in which a shard's documents fill windows."""
    index, unused, order, filled, next_seed = Index(ids, weights), np.ones(len(ids), bool), [], 0, 0

    def take(doc: int) -> int:
        unused[doc] = False
        order.append(doc)
        return filled + len(ids[doc])
    while len(order) < len(ids):
        end = filled + window - filled % window
        if filled % window:
            for doc in index.neighbours(order[-1], unused):
                filled = take(int(doc))
                if filled >= end:
                    break
        if filled < end and len(order) < len(ids):
            while not unused[next_seed]:
                next_seed += 1
            filled = take(next_seed)
    return order


def pieces(ids: list[np.ndarray], order: list[int], window: int) -> dict[str, np.ndarray]:
    """Cut the documents, laid end to end in ``order``, at the ends of sequences."""
    lengths = np.array([len(ids[d]) for d in order])
    begin = np.concatenate([[0], np.cumsum(lengths)])
    full, rest = divmod(int(begin[-1]), window)
    sizes = [window] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    windows = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.union1d(begin, windows)
    at, length = cuts[:-1], np.diff(cuts)
    place, sequence = np.searchsorted(begin, at, "right") - 1, np.searchsorted(windows, at, "right") - 1
    return {"doc": np.array(order)[place], "start": at - begin[place], "length": length, "doc_tokens": lengths[place],
            "sequence_id": sequence, "offset": at - windows[sequence], "sequence_tokens": np.array(sizes)[sequence]}


def token_table(docs: DataFrame, tokenizer: str, end: int) -> DataFrame:
    """``doc_id``, token ids as bytes with ``end`` behind them, and their number; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, close = table(WordBpe, tokenizer).encode, packed([end])
        for batch in batches:
            ids = [encode(text.as_py() or b"") + close for text in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": pa.array(ids, pa.binary()),
                                              "doc_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, doc_tokens long")


def arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint32) for x in batch.column("ids")]


def slices(batches: Iterable[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` tokens, since counting terms takes many times the room of the ids."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy(), dtype=np.int64) // (4 * most)
        ends = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
        for a, b in zip(ends, ends[1:], strict=False):
            yield batch.slice(a, b - a)


def corpus_weights(tokens: DataFrame) -> Weights:
    """Weights by the documents of ``tokens`` that have each term; as many numbers as the vocabulary has entries."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in slices(batches):
            new = np.bincount(occurrences(arrays(batch))[0], minlength=len(found))
            new[:len(found)] += found
            found = new
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.int32()), "n": pa.array(found[terms], pa.int64())})
    n, mean = tokens.agg(F.count("*"), F.mean("doc_tokens")).first()
    rows = tokens.select("ids").mapInArrow(run, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(max(rows["term"].to_pylist(), default=0) + 1)
    found[rows["term"].to_numpy()] = rows["n"].to_numpy()
    # A term in half of the documents or more tells nothing and weighs 0, and so does one that no two share.
    rarity = np.where(found > 1, np.maximum(np.log((n - found + 0.5) / (found + 0.5)), 0), 0)
    return Weights(rarity, mean or 1.0)


def by_leading_terms(tokens: DataFrame, weights: Weights, part_tokens: int, sample: int = 100_000) -> DataFrame:
    """``tokens`` sorted by the terms that weigh most, in partitions of about ``part_tokens``.

    About ``sample`` rows decide where partitions end. Documents with the same
    leading terms are split between partitions if they are many.
    """
    n, total = tokens.agg(F.count("*"), F.sum("doc_tokens")).first()
    parts = max(1, min(math.ceil((total or 0) / part_tokens), sample // 5))
    shared = tokens.sparkSession.sparkContext.broadcast(weights)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.leading(arrays(batch)))],
                                             names=[*batch.schema.names, "leading"])
    columns = "doc_id long, ids binary, doc_tokens long, leading long"
    rows = tokens.sample(min(1.0, sample / max(n, 1)), seed=1).mapInArrow(keys, columns).select("leading", "doc_tokens").toArrow().sort_by("leading")
    filled = np.cumsum(rows["doc_tokens"].to_numpy())
    at = np.searchsorted(filled, filled[-1:] * np.arange(1, parts) / parts)
    ends = tokens.sparkSession.sparkContext.broadcast(rows["leading"].to_numpy()[at] if len(filled) else np.zeros(0, np.int64))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in keys(batches):
            leading = batch.column("leading").to_numpy()
            first, last = (np.searchsorted(ends.value, leading, side) for side in ("left", "right"))
            # Several partitions that end with the same terms share the documents that have them.
            mixed = np.array([zlib.crc32(str(x).encode()) for x in batch.column("doc_id").to_pylist()])
            yield batch.append_column("part", pa.array(first + mixed % (last - first + 1), pa.int32()))
    return (tokens.mapInArrow(placed, columns + ", part int").repartitionById(parts, "part")
            .sortWithinPartitions("leading", "doc_id", F.xxhash64("ids")))


def pack_neighbours(docs: DataFrame, tokenizer: str, window: int = 4096, end: int = 2,
                    shard_tokens: int = 2_000_000) -> DataFrame:
    """One row per piece of a document: where it starts, and its sequence and offset there.

    ``docs`` has ``doc_id`` and ``text``. Null and empty texts are packed as the
    closing id alone, repeated rows as documents of their own, and an empty
    table gives no rows. Token ids are written to the shared working folder
    once. ``tokenizer`` is a path that every executor can open.
    """
    tokens = stored(token_table(docs, tokenizer, end))
    weights = corpus_weights(tokens)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
        names, ids, total = [], [], 0
        for batch in batches:
            for name, doc in zip(batch.column("doc_id").to_pylist(), arrays(batch), strict=True):
                names.append(name)
                ids.append(doc)
                total += len(doc)
                if total >= shard_tokens:
                    yield names, ids
                    names, ids, total = [], [], 0
        if names:
            yield names, ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 32
        for names, ids in shards(batches):
            out = pieces(ids, arrange(ids, window, shared.value), window)
            doc = out.pop("doc")
            crc = [zlib.crc32(ids[d][s:s + n].tobytes()) for d, s, n in zip(doc, out["start"], out["length"], strict=True)]
            out["sequence_id"] += sequences
            sequences = int(out["sequence_id"][-1]) + 1
            columns = {"doc_id": pa.array([names[d] for d in doc], pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            columns |= {k: pa.array(v, pa.int64()) for k, v in out.items()}
            yield pa.RecordBatch.from_pydict({k.split()[0]: columns[k.split()[0]] for k in PIECES.split(", ")})
    return by_leading_terms(tokens, weights, 4 * shard_tokens).select("doc_id", "ids").mapInArrow(run, PIECES)


def neighbour_packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens beside their lexical neighbours."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_neighbours(read_table(spark, tables_dir, "documents"), path)
