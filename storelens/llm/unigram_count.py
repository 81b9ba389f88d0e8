"""Count the pieces into which a unigram tokenizer would cut each text, without cutting it.

An Aho-Corasick automaton finds every vocabulary piece in a text. Dynamic
programming keeps, for each place, the best score and how many pieces reach it.
Of equal scores, the one whose last piece starts first stays, as tokenizers do.
Pieces have the space mark only in front, so words are counted one by one and
each distinct word once.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

MARK = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN = 10.0
MOST_KNOWN = 1_000_000


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a vocabulary file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class Counter(dict):
    """The number of pieces of each word, found when first asked for.

    An unknown character counts as many pieces as it has bytes.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN
        crossing = [p for p in pieces if MARK in p.lstrip(MARK)]
        if crossing:
            raise ValueError(f"pieces may have {MARK} only in front: {crossing[:3]}")

    def __missing__(self, word: str) -> int:
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, found in self.pieces.iter(word):
            ends[end].append(found)
        for end, found in enumerate(ends):
            known = False
            for length, score in sorted(found, reverse=True):
                score_before, n = best[end + 1 - length]
                known |= length == 1
                if best[end + 1] is None or score_before + score > best[end + 1][0]:
                    best[end + 1] = score_before + score, n + 1
            if not known:
                score_before, n = best[end]
                if best[end + 1] is None or score_before + self.unknown > best[end + 1][0]:
                    best[end + 1] = score_before + self.unknown, n + len(word[end].encode())
        if len(self) > MOST_KNOWN:
            self.clear()
        self[word] = best[-1][1]
        return best[-1][1]

    def count(self, text: str) -> int:
        words = text.replace(MARK, " ").split(" ") if text else []
        if "" in words:  # marks that follow each other belong to the word behind them
            words = re.findall(f"{MARK}*[^{MARK}]+|{MARK}+$", MARK + text.replace(" ", MARK))
        else:
            words = [MARK + w for w in words]
        return sum(map(self.__getitem__, words))


_counters: dict[str, Counter] = {}


def count_pieces(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, the length in characters and the number of pieces of every whole text.

    Null and empty texts have 0; repeated rows are counted each. ``vocabulary``
    is a path that every executor can open.
    """
    @F.arrow_udf("long")
    def n_pieces(texts: pa.Array) -> pa.Array:
        if vocabulary not in _counters:
            _counters[vocabulary] = Counter(read_pieces(vocabulary))
        return pa.array([_counters[vocabulary].count(x or "") for x in texts.to_pylist()], pa.int64())
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       n_pieces("text").alias("n_tokens"))


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return count_pieces(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
