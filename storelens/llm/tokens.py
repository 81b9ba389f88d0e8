"""Token ids of whole texts, looked up word by word where that gives the same ids."""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

#: A byte-level word table is emptied when it has more words, which bounds its memory.
MOST_KNOWN = 1_000_000
#: A table of ``WordBpe`` stops growing at this size: frequent words come early, and the
#: table stays in memory between the tasks of a Python worker.
MOST_KEPT = 400_000
#: How the byte-level vocabulary cuts a text before merging.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: How the other vocabulary cuts a word of ASCII characters in lower case.
ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class WordBpe(dict):
    """Ids of words by a vocabulary that drops white space, so a text's ids are those of its words in turn.

    Most words are letters, perhaps with a stop behind them. They are a single
    piece for the tokenizer, and merging its bytes by rank gives its ids. Other
    ASCII words are cut into such pieces; the rest, and words that hold a
    special token, go through the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        # The file writes printable bytes as themselves and the others, in order, from character 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        special = {x.content for x in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = [x.lower().encode() for x in special]
        # 255 is in no UTF-8 text and stands for the end of a word.
        ranks = {bytes(byte[c] for c in re.sub("(?<=.)</w>$", "", token)) + b"\xff" * bool(re.search(".</w>$", token)): rank
                 for token, rank in vocabulary.items() if token not in special}
        self.merge = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.stops = {stop.encode(): packed(self.slow(stop)) for stop in (".", ",")}

    def slow(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def piece(self, letters: bytes) -> bytes:
        return packed(self.merge(letters + b"\xff"))

    def __missing__(self, word: bytes) -> bytes:
        low = word.lower()  # ASCII only
        stop = self.stops.get(low[-1:], b"")
        letters = low[:-1] if stop else low
        if letters.isalpha():
            ids = self.piece(letters) + stop
        elif word.isascii() and not any(x in low for x in self.special):
            ids = b"".join(map(self.piece, ASCII_PIECES.findall(low)))
        else:
            text = letters.decode().lower()
            # The final form of sigma depends on its place for Python only.
            simple = text.isalpha() and is_normalized("NFC", text) and "\u03c2" not in text
            ids = self.piece(text.encode()) + stop if simple else packed(self.slow(word.decode()))
        if len(self) < MOST_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class ByteBpe(dict):
    """Ids by a byte-level vocabulary in rank form; they decode to the exact text.

    A single space belongs to the word behind it, so words are looked up. Where
    white space meets white space, the cut depends on what follows, and the
    text is encoded as a whole.
    """

    def __init__(self, path: str):
        import tiktoken
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.code = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = packed(self.code(" " + word))
        if len(self) > MOST_KNOWN:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        whole = text.decode()
        if re.search(r"\s\s|\s\Z|\A\s", whole):
            return packed(self.code(whole))
        first, *words = whole.split(" ")
        return packed(self.code(first)) + b"".join(map(self.__getitem__, words))


#: Tables by kind and file; they stay while the Python worker lives.
_tables: dict[tuple[type, str], WordBpe | ByteBpe] = {}


def table(kind: type, path: str) -> WordBpe | ByteBpe:
    if (kind, path) not in _tables:
        _tables[kind, path] = kind(path)
    return _tables[kind, path]


def shards(batches: Iterable[pa.RecordBatch], encode: Callable[[bytes], bytes], end: int, most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids and token ids, each document closed by ``end``, in runs of about ``most`` tokens.

    ``batches`` have the columns ``doc_id`` and ``text``; null texts count as empty.
    """
    names, ids, total, close = [], [], 0, packed([end])
    for batch in batches:
        for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            names.append(name)
            ids.append(np.frombuffer(encode(text.as_py() or b"") + close, np.uint32))
            total += len(ids[-1])
            if total >= most:
                yield names, ids
                names, ids, total = [], [], 0
    if names:
        yield names, ids
