"""Score texts with a hierarchical Pitman-Yor model of word pairs.

Each word is a restaurant that seats the words seen behind it, and all of them
share one parent, the restaurant of single words, above a uniform base. How many
tables a word has in a restaurant is sampled by Gibbs: in each sweep the customers
of a word are seated anew, given everyone else's tables. Predictive probabilities
are averaged over the sweeps after the first ones.

Texts are cut into chunks of bounded size. What chunks and restaurants tell each
other travels in compressed arrays, one per chunk and part of the words; no part
holds more than its share of the corpus, and the driver only sees totals. A word
with very many customers has its restaurant spread over all parts. Before each
sweep, the tables in such a restaurant are added up over the parts.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, SETTLING = 6, 2
#: A context with this many customers or more is spread over all parts.
HOT = 2_000_000
PART = "part long, chunk long, data binary"


def pack(*arrays: np.ndarray) -> bytes:
    """The arrays, compressed with the first bytes of all numbers before the second ones."""
    return zstandard.compress(pickle.dumps([(x.dtype.str, np.ascontiguousarray(
        np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T)) for x in arrays], protocol=5), 3)


def unpack(data: bytes) -> list[np.ndarray]:
    return [np.ascontiguousarray(x.T).reshape(-1).view(kind) for kind, x in pickle.loads(zstandard.decompress(data))]


def is_held_out(doc_id: int | None) -> bool:
    return crc32(b"" if doc_id is None else str(doc_id).encode()) % 5 == 1


def encode(docs: DataFrame, chunk_tokens: int) -> DataFrame:
    """Chunks of documents: ids, lengths, the sorted hashes of the chunk's words, and its tokens.

    ``tokens`` holds the words' places among the hashes, and for each token the number of its word.

    The end of a text is a token too, with the hash of the empty word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest
        chunk = TaskContext.get().partitionId() << 32

        def close() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxh64_intdigest, places), np.uint64, len(places))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": pa.array([list(map(len, texts))], pa.list_(pa.int64())),
                "hashes": pa.array([pack(np.diff(hashes[order], prepend=np.uint64(0)))], pa.binary()),
                "tokens": pa.array([pack(place, np.concatenate(texts))], pa.binary())})
        ids, texts, places, total = [], [], defaultdict(), 0
        places.default_factory = places.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                words = (text.as_py() or b"").lower().split() + [b""]
                ids.append(doc_id)
                texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                total += len(words)
                if total >= chunk_tokens:
                    yield close()
                    chunk += 1
                    ids, texts, total = [], [], 0
                    places.clear()
        if ids:
            yield close()
    return docs.select("doc_id", "text").mapInArrow(run, "chunk long, doc_ids array<long>, lengths array<long>, hashes binary, tokens binary")


def sweeps(customers: np.ndarray, prior: np.ndarray, restaurant: np.ndarray, random: np.random.Generator,
           total_of: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tables of each word in its restaurant, and of all words in each restaurant, at first and after each sweep.

    ``total_of`` gives the latter from the number of sweeps made and the former.
    Late customers of a word are seated a few at a time, at most a sixteenth of
    those before them.
    """
    tables = np.minimum(customers, 1)
    many = np.flatnonzero(customers > 1)
    total = total_of(0, tables)
    yield tables, total
    for sweep in range(SWEEPS):
        others, own = total[restaurant[many]] - tables[many], np.ones(len(many))
        seated, left = 1, np.flatnonzero(customers[many] > 1)
        while len(left):
            group = max(1, seated // 16)
            new = (STRENGTH + DISCOUNT * (others[left] + own[left])) * prior[many[left]]
            chance = new / (new + seated - DISCOUNT * own[left])
            own[left] += random.binomial(np.minimum(group, customers[many[left]] - seated), chance)
            seated += group
            left = left[customers[many[left]] > seated]
        tables[many] = own
        total = total_of(sweep + 1, tables)
        yield tables, total


def seat(customers: np.ndarray, prior: np.ndarray, restaurant: np.ndarray, random: np.random.Generator,
         total_of: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The means of what ``sweeps`` gives after the first ones."""
    tables_sum, total_sum = np.zeros(len(customers)), 0.0
    for tables, total in islice(sweeps(customers, prior, restaurant, random, total_of), SETTLING + 1, None):
        tables_sum += tables
        total_sum = total_sum + total
    return tables_sum / (SWEEPS - SETTLING), total_sum / (SWEEPS - SETTLING)


def merged(sent: list[list[np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Contexts and their customers; for each pair its context's place, prior and count; and the place of each pair sent."""
    contexts, first, place = np.unique(np.concatenate([x[0] for x in sent]), return_index=True, return_inverse=True)
    customers = np.concatenate([x[1] for x in sent])[first]
    words, first, word = np.unique(np.concatenate([x[3] for x in sent]), return_index=True, return_inverse=True)
    prior = np.concatenate([x[4] for x in sent])[first].astype(float)
    # A part has millions of pairs, so each array of them takes much of a task's memory.
    pairs = np.repeat(place, np.concatenate([x[2] for x in sent]))
    pairs *= len(words)
    at, words_before = 0, 0
    for x in sent:
        pairs[at:at + len(x[5])] += word[words_before + np.cumsum(x[5])]
        at, words_before = at + len(x[5]), words_before + len(x[3])
    pairs, place = np.unique(pairs, return_inverse=True)
    restaurant, behind = np.divmod(pairs, len(words))
    return contexts, customers, restaurant, prior[behind], np.bincount(place, np.concatenate([x[6] for x in sent])).astype(np.int64), place


def spread_totals(pairs: DataFrame, seed: int) -> dict[int, list[float]]:
    """The tables in each restaurant that is spread over parts, at first and after each sweep.

    ``pairs`` has what the chunks tell each part of those restaurants. Each sweep
    needs the totals of the one before it; earlier ones are repeated with the
    same random numbers.
    """
    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"part": group.column("part")[:1],
                         "data": pa.array([pack(*merged([unpack(x.as_py()) for x in group.column("data")])[:5])], pa.binary())})
    parts = stored(pairs.groupBy("part").applyInArrow(merge, "part long, data binary"))
    totals: dict[int, list[float]] = defaultdict(list)
    for done in range(SWEEPS + 1):
        def count(batches: Iterator[pa.RecordBatch], done: int = done, known: dict = dict(totals)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, data in zip(batch.column("part").to_pylist(), batch.column("data"), strict=True):
                    contexts, _, restaurant, prior, counts = unpack(data.as_py())

                    def total_of(sweep: int, tables: np.ndarray) -> np.ndarray:
                        return (np.array([known[c][sweep] for c in contexts.tolist()]) if sweep < done
                                else np.bincount(restaurant, tables, len(contexts)))
                    *_, (_, total) = islice(sweeps(counts, prior, restaurant, np.random.default_rng([seed, part, 1]), total_of), done + 1)
                    yield pa.RecordBatch.from_pydict({"context": pa.array(contexts, pa.int64()), "tables": pa.array(total, pa.float64())})
        for context, tables in parts.mapInArrow(count, "context long, tables double").groupBy("context").sum("tables").collect():
            totals[context].append(tables)
    return dict(totals)


def split(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places of its rows."""
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    return ((p, order[ends[p]:ends[p + 1]]) for p in range(parts) if ends[p] < ends[p + 1])


def rows_of(batches: Iterator[pa.RecordBatch], run: Callable[[dict], Iterator[tuple]]) -> Iterator[pa.RecordBatch]:
    """The rows of ``PART`` that ``run`` makes of each row."""
    for batch in batches:
        for i in range(batch.num_rows):
            out = list(run(batch.slice(i, 1).to_pylist()[0]))
            yield pa.RecordBatch.from_pydict({"part": pa.array([x[0] for x in out], pa.int64()),
                                              "chunk": pa.array([x[1] for x in out], pa.int64()),
                                              "data": pa.array([x[2] for x in out], pa.binary())})


def count_words(chunks: DataFrame, parts: int, seed: int) -> DataFrame:
    """For each chunk and part, the chunk's words: how often training texts have them, their mean tables and a number.

    Frequent words get small numbers, which take less room from then on.

    The columns ``tokens``, ``types`` and ``tables`` sum up to those of the whole corpus;
    the largest ``most`` is the count of its most frequent word.
    """
    def send(row: dict) -> Iterator[tuple]:
        hashes, (place, tokens) = np.cumsum(unpack(row["hashes"])[0], dtype=np.uint64), unpack(row["tokens"])
        train = np.repeat([not is_held_out(x) for x in row["doc_ids"]], row["lengths"])
        counts = np.bincount(place[tokens[train]], minlength=len(hashes))
        # Parts are ranges of hashes, so what they answer is in the order of the chunk's words.
        for p, at in split(((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), parts):
            yield p, row["chunk"], pack(hashes[at], counts[at])

    def answer(group: pa.Table) -> pa.Table:
        part, sent = group.column("part")[0].as_py(), [unpack(x.as_py()) for x in group.column("data")]
        words, place = np.unique(np.concatenate([x[0] for x in sent]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([x[1] for x in sent])).astype(np.int64)
        types = int((counts > 0).sum())
        # Parts are random samples of the single words, none of which has more than a small share of the tables.
        tables, total = seat(counts, np.full(len(words), 1 / (types * parts + 1)), np.zeros(len(words), np.int64),
                             np.random.default_rng([seed, part]), lambda _, tables: np.array([tables.sum() * parts]))
        numbers = np.empty(len(words), np.int64)
        numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * parts + part
        ends = np.cumsum([len(x[0]) for x in sent])[:-1]
        first = np.arange(len(sent)) == 0
        return pa.table({"part": group.column("part"), "chunk": group.column("chunk"),
                         "data": pa.array([pack(counts[x], tables[x].astype(np.float32), numbers[x]) for x in np.split(place, ends)], pa.binary()),
                         "tokens": first * int(counts.sum()), "types": first * types, "tables": first * (total[0] / parts),
                         "most": first * int(counts.max())})
    return (chunks.mapInArrow(lambda batches: rows_of(batches, send), PART).groupBy("part")
            .applyInArrow(answer, f"{PART}, tokens long, types long, tables double, most long"))


def score_texts(docs: DataFrame, chunk_tokens: int = 1_000_000, seed: int = 5, hot: int = HOT) -> DataFrame:
    """Scores of every whole text, from a model of those whose id isn't held out.

    A-Z count as a-z, and each text ends with a token of its own, which is all
    that null and empty texts have. ``base_score`` is that of single words with
    half a count added; ``score`` is the logarithm to base 10 of the model's
    probability, in which all unknown words are one. Repeated rows are scored
    each; with no training text, every token is unknown. Contexts with ``hot``
    customers or more are spread over all parts.
    """
    chunks = stored(encode(docs, chunk_tokens))
    parts = max(1, chunks.count() // 4)
    words = stored(count_words(chunks, parts, seed))
    n, types, tables, most = (x or 0 for x in words.agg(F.sum("tokens"), F.sum("types"), F.sum("tables"), F.max("most")).first())

    def send(row: dict, only_spread: bool = False) -> Iterator[tuple]:
        """Pairs of words to the parts of their contexts, and to a part of its own what single words tell of each text.

        With ``only_spread``, just the counts of pairs whose contexts are spread.
        """
        lengths, (place, tokens) = np.array(row["lengths"]), unpack(row["tokens"])
        known = [unpack(x["data"]) for x in sorted(row["known"], key=lambda x: x["part"])]
        counts, seats, numbers = (np.concatenate(x) for x in zip(*known, strict=True))
        # In order of their numbers, the words behind a context are told by small steps.
        order = np.argsort(numbers)
        counts, seats, numbers = counts[order], seats[order], numbers[order]
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        tokens = rank[place][tokens]
        prior = (counts - DISCOUNT * seats + (STRENGTH + DISCOUNT * tables) / (types + 1)) / (STRENGTH + n)
        text = np.repeat(np.arange(len(lengths)), lengths)
        base = np.log10((counts + 0.5) / (n + 0.5 * (types + 1)))[tokens]
        if not only_spread:
            yield -1 - row["chunk"], row["chunk"], pack(np.bincount(text, base), np.bincount(text, counts[tokens] > 0))
        ends = np.cumsum(lengths)
        context = np.concatenate([[0], tokens[:-1]])
        context[np.concatenate([[0], ends[:-1]])] = tokens[-1]
        train = np.repeat([not is_held_out(x) for x in row["doc_ids"]], lengths)
        spread = counts[context] >= hot
        mixed = (numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        part = (numbers[context] + spread * mixed[tokens]) % parts
        for p, at in split(np.where(spread, part, parts) if only_spread else part, parts):
            at = at[np.lexsort((tokens[at], context[at]))]
            a, b = context[at], tokens[at]
            new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            pair = np.flatnonzero(new)
            begins = np.flatnonzero(np.concatenate([[True], a[pair][1:] != a[pair][:-1]]))
            behind, word = np.unique(b[pair], return_inverse=True)
            pairs = [
                numbers[a[pair][begins]], counts[a[pair][begins]], np.diff(np.append(begins, len(pair))),
                numbers[behind], prior[behind].astype(np.float32), np.diff(word, prepend=0).astype(np.int32),
                np.add.reduceat(train[at].astype(np.int32), pair)]
            if not only_spread:
                pairs += [np.diff(np.append(pair, len(at))).astype(np.int32), text[at].astype(np.int32), np.array([len(lengths)])]
            yield p, row["chunk"], pack(*pairs)

    def answer(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        if part < 0:
            return group.select(["chunk", "data"]).append_column("is_base", pa.array([True] * len(group)))
        sent = [unpack(x.as_py()) for x in group.column("data")]
        contexts, customers, restaurant, prior, counts, place = merged(sent)
        own, total = np.zeros(len(counts)), np.zeros(len(contexts))
        for spread in (False, True):
            here = np.flatnonzero((customers >= hot) == spread)
            pairs = np.flatnonzero((customers[restaurant] >= hot) == spread)
            if len(here):
                inside = np.searchsorted(here, restaurant[pairs])
                known = np.array([totals[c] for c in contexts[here].tolist()]).T if spread else None
                own[pairs], total[here] = seat(
                    counts[pairs], prior[pairs], inside, np.random.default_rng([seed, part, 1] if spread else [seed, part]),
                    lambda sweep, tables, known=known, inside=inside, n=len(here):
                        np.bincount(inside, tables, n) if known is None else known[sweep])
        score = np.log10((counts - DISCOUNT * own + (STRENGTH + DISCOUNT * total[restaurant]) * prior)
                         / (STRENGTH + customers[restaurant]))
        sums, at = [], 0
        for x in sent:
            mine = score[place[at:at + len(x[6])]]
            at += len(x[6])
            sums.append(pack(np.bincount(x[8], np.repeat(mine, x[7]), x[9][0]).astype(np.float32)))
        return pa.table({"chunk": group.column("chunk"), "data": pa.array(sums, pa.binary()), "is_base": [False] * len(sums)})

    def total(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids, lengths = left.column("doc_ids")[0].as_py(), np.array(left.column("lengths")[0].as_py())
        score = np.zeros(len(ids))
        for is_base, data in zip(right.column("is_base").to_pylist(), right.column("data"), strict=True):
            if is_base:
                base, known = unpack(data.as_py())
            else:
                score += unpack(data.as_py())[0]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "held_out": [is_held_out(x) for x in ids],
                         "n_tokens": lengths.astype(np.int64), "n_known": known.astype(np.int64),
                         "train_tokens": np.full(len(ids), n, np.int64), "base_score": base, "score": score})
    known = words.groupBy("chunk").agg(F.collect_list(F.struct("part", "data")).alias("known"))
    told = chunks.drop("hashes").join(known, "chunk")
    totals = {}
    if most >= hot:
        told = stored(told)  # read twice
        totals = spread_totals(told.mapInArrow(lambda batches: rows_of(batches, lambda row: send(row, only_spread=True)), PART), seed)
    sums = (told.mapInArrow(lambda batches: rows_of(batches, send), PART)
            .groupBy("part").applyInArrow(answer, "chunk long, data binary, is_base boolean"))
    return (chunks.select("chunk", "doc_ids", "lengths").groupBy("chunk").cogroup(sums.groupBy("chunk"))
            .applyInArrow(total, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))


def language_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and model scores of all documents, a fifth of them held out."""
    return score_texts(read_table(spark, tables_dir, "documents"))
