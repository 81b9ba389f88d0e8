"""Write documents as rows of a token id matrix with little padding.

Token ids are byte-level, so every text can be read back. Documents longer than
a row are cut into pieces without loss. Pieces go, longest first, to the row
with the least room that still holds them (best fit decreasing); a segment tree
over amounts of room finds it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from storelens.llm.common import read_table
from storelens.llm.tokens import ByteBpe, shards, table

ROWS = ("row_id long, doc_ids array<long>, starts array<long>, segment_ends array<int>, "
        "input_ids array<int>, positions array<int>")


class Rooms:
    """Open rows by room left; a tree over the amounts knows which of them some row has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.some = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self.count(room, 1)

    def count(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.some[at] += by
            at >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``size``, and that room."""
        at = size + self.leaves
        while not self.some[at]:
            while at & 1:  # a right child has no larger neighbour below the same parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.some[2 * at])
        room = at - self.leaves
        self.count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, width: int) -> list[list[int]]:
    """The pieces of each row."""
    rooms, rows = Rooms(width), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = rooms.take(size) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            rooms.put(row, room - size)
    return rows


def pack_matrix(docs: DataFrame, tokenizer: str, width: int = 2048, end: int = 50256,
                shard_tokens: int = 2_000_000) -> DataFrame:
    """Rows of ``width`` token ids, padded with ``end``, with what lies where.

    ``doc_ids`` and ``starts`` name the document of each piece and the number of
    its tokens that lie before the piece, ``segment_ends`` the cumulative
    lengths of the pieces from 0 on, and ``positions`` count from 0 in each
    piece and in the padding. ``docs`` has ``doc_id`` and ``text``; each
    document is closed by ``end``, which is all that null and empty texts
    have. Repeated rows are packed each; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for names, ids in shards(batches, table(ByteBpe, tokenizer).encode, end, shard_tokens):
            cut = [(d, s) for d, x in enumerate(ids) for s in range(0, len(x), width)]
            sizes = np.array([min(width, len(ids[d]) - s) for d, s in cut])
            rows = best_fit(sizes, width)
            for i in range(0, len(rows), 256):
                out = {k.split()[0]: [] for k in ROWS.split(", ")}
                for row in rows[i:i + 256]:
                    ends = np.concatenate([[0], np.cumsum(sizes[row])])
                    bounds = ends if ends[-1] == width else np.append(ends, width)
                    padding = np.full(width - ends[-1], end, np.uint32)
                    out["row_id"].append(number)
                    out["doc_ids"].append([names[cut[p][0]] for p in row])
                    out["starts"].append([cut[p][1] for p in row])
                    out["segment_ends"].append(ends)
                    out["input_ids"].append(np.concatenate([ids[d][s:s + width] for d, s in map(cut.__getitem__, row)] + [padding]))
                    out["positions"].append(np.arange(width) - np.repeat(bounds[:-1], np.diff(bounds)))
                    number += 1
                yield pa.RecordBatch.from_pydict({
                    "row_id": pa.array(out["row_id"], pa.int64()), "doc_ids": pa.array(out["doc_ids"], pa.list_(pa.int64())),
                    "starts": pa.array(out["starts"], pa.list_(pa.int64())),
                    **{k: pa.array([x.astype(np.int32) for x in out[k]], pa.list_(pa.int32()))
                       for k in ("segment_ends", "input_ids", "positions")}})
    return docs.select("doc_id", "text").mapInArrow(run, ROWS)


def matrix_packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2048 byte-level token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_matrix(read_table(spark, tables_dir, "documents"), path)
