"""Find near duplicates by SimHash fingerprints that differ in few bits.

The 64 bits are cut into segments of two, and the numbers of set bits in them
embed a fingerprint as a point. The Manhattan distance of two points is at most
the number of differing bits. So if the segments are dealt into ``max_bits + 3``
groups, two fingerprints within ``max_bits`` have equal counts in three groups
at least. Each choice of three groups is a grid over the points; fingerprints
that share a cell in any grid are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from storelens.llm.common import read_table, stored
from storelens.llm.components import components, meetings

SEED = 42
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles, as a signed number: a bit is set if it is in over half of their hashes."""
    from xxhash import xxh64_intdigest
    found = text.lower().split()  # both know ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        shingles = [joined]
    else:
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
        starts = np.concatenate([[0], ends[:-words] + 1])
        shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[words - 1:].tolist(), strict=True)]
    hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in shingles), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 10_000):
        counts += np.unpackbits(hashes[i:i + 10_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def link_groups(group: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between rows of equal ``group``, which lie together; enough of them to connect all that are linked.

    Rows are compared at growing distances, so no list of pairs is made.
    """
    ends = np.searchsorted(group, group, "right")
    prints = prints.view(np.uint64)  # the count of a negative number's bits would be that of its absolute value
    parent, links, at, apart = np.arange(len(group)), [], np.arange(len(group)), 0
    while True:
        apart += 1
        at = at[at + apart < ends[at]]
        if not len(at):
            return links
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= max_bits]
        near = near[parent[near] != parent[near + apart]]
        for i in near.tolist():
            a, b = i, i + apart
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + apart))
        while len(near) and not np.array_equal(parent, parent[parent]):
            parent = parent[parent]


def near_links(prints: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct ``fingerprint`` values that connect all within ``max_bits`` of each other.

    A cell with more than ``block`` fingerprints is cut into blocks, and every
    two of its blocks meet in a task of their own.
    """
    groups = [sum(3 << 2 * s for s in range(g, 32, max_bits + 3)) for g in range(max_bits + 3)]
    grids = [np.uint64(sum(x)).astype(np.int64).item() for x in combinations(groups, 3)]
    high, low = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(LOW_BITS)), F.col("fingerprint").bitwiseAND(F.lit(LOW_BITS))
    counts = high.bitwiseXOR(low).bitwiseOR(F.shiftleft(high.bitwiseAND(low), 1))
    cells = (prints.withColumn("counts", counts)
             .select("fingerprint", F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m)))
                                                        for i, m in enumerate(grids)])).alias("cell")))
    rows = meetings(cells, "fingerprint", block).drop("side").repartition("cell").sortWithinPartitions("cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints = np.array([], np.int64), np.array([], np.int64)
        for batch in chain(batches, [None]):
            if batch is None:
                now = len(cell)
            else:
                cell = np.concatenate([cell, batch.column("cell").to_numpy()])
                prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
                now = np.searchsorted(cell, cell[-1]) if len(cell) else 0  # the last cell may go on
            links = np.array(link_groups(cell[:now], prints[:now], max_bits), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": prints[links[:, 0]], "b": prints[links[:, 1]]})
            cell, prints = cell[now:], prints[now:]
    return rows.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links, for every document.

    ``text_key``, a hash of the text, tells rows without an id apart, and
    ``root`` their components.

    Words are cut at white space with A-Z in lower case; texts of fewer words
    than a shingle are one shingle, null and blank texts have fingerprint 0 and
    are linked like any other. Repeated rows are near duplicates; rows without
    an id get a component but never name it.
    """
    @F.arrow_udf(LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py() or b"", words) for x in texts.cast(pa.binary())], pa.int64())
    rows = stored(docs.select("doc_id", of("text").alias("fingerprint"), F.xxhash64("text").alias("text_key")))
    # Equal fingerprints are one node, so copies are never compared with each other.
    nodes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(near_links(nodes.select("fingerprint"), max_bits))
    placed = (nodes.join(roots, nodes.fingerprint == roots.node, "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(placed.join(named, "root").select("fingerprint", "component_id", "root"))
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key", "root")


def keep_one(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, in the columns of ``docs``.

    Of a group without any id, the one with the smallest text hash stays, and of
    repeated rows one. What goes is settled by ids and hashes alone, and texts
    are read once more to leave it out.
    """
    rows = stored(near_duplicates(docs, words, max_bits).groupBy("root", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
                  .agg((F.count("*") > 1).alias("repeated")))
    first = stored(rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")))
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("key") == F.col("first.key"))
    judged = rows.join(first, "root").withColumn("stays", stays)
    repeated = stored(judged.where("stays and repeated").select("id", "key"))
    gone = stored(judged.where("not stays").select("id", "key").unionByName(repeated))
    texts = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of"), F.xxhash64("text").alias("text_key"))
    same = F.col("of").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return (texts.join(gone, same, "left_anti")
            .unionByName(texts.join(repeated, same, "left_semi").dropDuplicates(["of", "text_key"])).select("doc.*"))


def near_duplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, at most four differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
