"""Score texts with a weighted backoff automaton.

Every n-gram that occurs twice or more is an arc of the automaton, from the state
of its first words; where a state has no arc for the next word, a failure arc
leads to the state of the shorter context at the price of a backoff weight. A text
is read once from left to right, which carries the state and adds up the logs.

No task needs the whole automaton. Texts lie in blocks, and each block builds the
part that its own texts can reach, from single words to the longest n-grams. For
each size, blocks ask about the n-grams they hold, and get back how often these
occur in all blocks and what the arcs of each state add up to:

- An n-gram is named by the number of its first words and that of its last word,
  both from the answers for shorter ones. Such names take a byte or two.
- It is asked about only if both n-grams one word shorter are known, as it can't
  occur twice otherwise.
- Answers come in the order of the questions, without names.
- Each block asks once, however often an n-gram occurs there, and the n-grams of a
  frequent state are dealt over several tasks, so that no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small
from sitelens.llm.storage import cut, staged_alone

END = b" "  # no word holds a space
LEAST = 2
BLOCK = "ids array<{}>, lengths binary, learnt binary, words binary, tokens binary, n_learnt long, n_tokens long"
ASKED = "bucket int, block long, states binary, fans binary, words binary, own binary, shorter binary"
ANSWERS = "size int, bucket int, block long, n binary, ranks binary, sums binary, n_distinct long"
TYPES = {"size": pa.int32(), "bucket": pa.int32(), "block": pa.int64(), "n_distinct": pa.int64(), "n_learnt": pa.int64(), "n_tokens": pa.int64()}


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 up, compressed with their lowest bytes together, then their second ones, and so on.

    The first byte says how many bytes the largest number takes; the others are left out.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    parts = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8)
    return bytes([width]) + zstandard.compress(b"".join(parts[:, i].tobytes() for i in range(width)), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    parts = np.zeros((planes.shape[1], 8), np.uint8)
    for i, plane in enumerate(planes):
        parts[:, i] = plane
    return parts.view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """Sorted numbers as differences."""
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked_rising(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.cumsum(unpacked(data, kind), dtype=kind)


def joined(arrays: Iterable[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *arrays])


def batch_of(schema: str, rows: Iterable[tuple], types: dict[str, pa.DataType] = TYPES) -> pa.Table:
    """``rows`` as an Arrow table with the columns of ``schema``, in its order."""
    names = [c.split()[0] for c in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, types.get(n, pa.binary())) for n, c in zip(names, columns)})


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and the words of all, with A-Z in lower case."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = found.flatten(), pc.list_parent_indices(found)
    real = pc.not_equal(words, "")
    return np.bincount(text.filter(real).to_numpy(), minlength=len(texts)), words.filter(real).cast(pa.large_binary())


def _block(parts: list[tuple]) -> tuple:
    """A row of ``BLOCK`` but for the ids: words by rising hash, and texts as numbers of words, each with an end."""
    learnt, lengths = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    coded = pa.chunked_array([pa.array([END], pa.large_binary()), *(p[3] for p in parts)]).combine_chunks().dictionary_encode()
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    by_key = np.argsort(keys)
    number = np.empty(len(keys), np.int64)
    number[by_key] = np.arange(len(keys))
    lengths = lengths + 1
    ends = np.zeros(lengths.sum(), bool)
    ends[np.cumsum(lengths) - 1] = True
    tokens = np.full(len(ends), number[0])
    tokens[~ends] = number[coded.indices.to_numpy()[1:]]
    return packed(lengths), packed(learnt), packed_rising(keys[by_key]), packed(tokens), int(lengths[learnt > 0].sum()), len(tokens)


def _blocks(docs: DataFrame, learn_from: Column, block_tokens: int) -> DataFrame:
    """Texts as numbers of words, written in blocks of about ``block_tokens`` tokens; a longer text is a block."""
    schema = BLOCK.format(docs.schema["doc_id"].dataType.simpleString())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0

        def block() -> Iterator[pa.RecordBatch]:
            ids = pa.concat_arrays([p[0] for p in parts])
            yield from batch_of(schema, [(ids.to_pylist(), *_block(parts))], TYPES | {"ids": pa.list_(ids.type)}).to_batches()

        for batch in small(batches):
            ids, texts, learnt = batch.columns
            lengths, words = split_words(texts)
            learnt, ends, a = learnt.cast(pa.int64()).to_numpy(), np.concatenate([[0], np.cumsum(lengths)]), 0
            for b, n in enumerate(lengths.tolist(), 1):
                size += n + 1
                if size >= block_tokens or b == len(lengths):
                    parts.append((ids[a:b], learnt[a:b], lengths[a:b], words[ends[a]:ends[b]]))
                    a = b
                if size >= block_tokens:
                    yield from block()
                    parts, size = [], 0
        if parts:
            yield from block()

    rows = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    return staged_alone(rows.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()), "text_blocks")


class Texts:
    """The texts of a block, one after the other."""

    def __init__(self, row: dict):
        self.lengths, self.tokens = unpacked(row["lengths"]), unpacked(row["tokens"])
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.learnt = unpacked(row["learnt"])[self.text]


def _word_answers(blocks: DataFrame, buckets: int) -> DataFrame:
    """For every block, how often its words occur in the texts to learn from, and numbers for the repeated ones.

    Frequent words have small numbers.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 1):
            for row in batch.to_pylist():
                texts, words = Texts(row), unpacked_rising(row["words"], np.uint64)
                own = np.bincount(texts.tokens, texts.learnt, len(words)).astype(np.int64)
                edges = np.searchsorted(words, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)).tolist()
                yield from batch_of(ASKED, [(i, row["block"], packed_rising(words[a:b]), None, None, packed(own[a:b]), None)
                                            for i, (a, b) in enumerate(zip([0, *edges], [*edges, len(words)])) if a < b]).to_batches()

    def answer(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        keys = [unpacked_rising(r["states"], np.uint64) for r in rows]
        words, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, joined(unpacked(r["own"]) for r in rows)).astype(np.int64)
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(words))
        found, distinct = [], int(np.count_nonzero(n))
        for row, own in zip(rows, np.split(place, np.cumsum([*map(len, keys)])[:-1])):
            found.append((1, row["bucket"], row["block"], packed(n[own]), packed(rank[own][n[own] >= LEAST]), None, 0 if found else distinct))
        return batch_of(ANSWERS, found)

    return staged_alone(blocks.drop("ids").mapInArrow(ask, ASKED).groupBy("bucket").applyInArrow(answer, ANSWERS), "word_totals")


class Known:
    """What a block knows of its n-grams of one size, by rising number.

    ``at`` says which n-gram starts at each token, -1 if none does that is known.
    The last entry of ``n`` and ``ids`` is for that -1. Words have no number if
    they don't occur twice.
    """

    def __init__(self, n: np.ndarray, ids: np.ndarray, at: np.ndarray):
        self.n, self.ids, self.at = np.append(n, 0), np.append(ids, -1), at


def known_words(texts: Texts, answers: list[dict], buckets: int) -> Known:
    # Buckets are ranges of hashes, so all answers together are in the order of the block's words.
    answers = sorted(answers, key=lambda r: r["bucket"])
    counts = [unpacked(r["n"]) for r in answers]
    n, ids = np.concatenate(counts), np.full(sum(map(len, counts)), -1)
    ids[n >= LEAST] = np.concatenate([unpacked(r["ranks"]) * buckets + r["bucket"] for r in answers])
    order = np.argsort(ids)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Known(n[order], ids[order], place[texts.tokens])


class Arcs:
    """The arcs that a block asks about: its n-grams of ``size`` words whose parts are known.

    ``state`` is an arc's n-gram without the last word, ``fail`` the one without the first.
    """

    def __init__(self, texts: Texts, words: Known, shorter: Known, size: int, buckets: int, bucket_keys: int):
        self.texts, self.words, self.shorter, self.buckets = texts, words, shorter, buckets
        many = max(0, len(texts.tokens) - size + 1)
        start = shorter.at[:many]
        asked = (texts.text[:many] == texts.text[size - 1:]) & (shorter.ids[start] >= 0)
        self.tokens = np.flatnonzero(asked & (shorter.ids[shorter.at[1:many + 1]] >= 0))
        names, self.arc = np.unique(start[self.tokens] * len(words.n) + words.at[self.tokens + size - 1], return_inverse=True)
        self.state = names // len(words.n)
        self.word = names - self.state * len(words.n)
        self.fail = np.empty(len(names), np.int64)
        self.fail[self.arc] = shorter.at[self.tokens + 1]
        # A frequent state lies in several buckets, each with some of its arcs.
        spread = np.minimum(1 + shorter.n // bucket_keys, buckets)
        states = np.flatnonzero(np.bincount(start[asked], minlength=len(shorter.n)))
        copies = spread[states]
        part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        states = np.repeat(states, copies)
        self.states = self._dealt(states, (shorter.ids[states] + part) % buckets)
        self.arcs = self._dealt(np.arange(len(names)), (shorter.ids[self.state] + words.ids[self.word] % spread[self.state]) % buckets)

    def _dealt(self, values: np.ndarray, bucket: np.ndarray) -> list[np.ndarray]:
        bucket = bucket.astype(np.min_scalar_type(self.buckets))  # numpy sorts short numbers in one pass
        order = np.argsort(bucket, kind="stable")
        return np.split(values[order], np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])

    def questions(self, block: int) -> Iterator[tuple]:
        own = np.bincount(self.arc, self.texts.learnt[self.tokens], len(self.state)).astype(np.int64)
        for i, (states, arcs) in enumerate(zip(self.states, self.arcs)):
            if len(states):
                fans = np.bincount(np.searchsorted(states, self.state[arcs]), minlength=len(states))
                yield (i, block, packed_rising(self.shorter.ids[states]), packed(fans), packed(self.words.ids[self.word[arcs]]),
                       packed(own[arcs]), packed(self.shorter.n[self.fail[arcs]]))

    def learn(self, answers: list[dict]) -> Known:
        """Keep the arcs that the model has, and what the arcs of each state add up to."""
        n, ids, self.sums = np.zeros(len(self.state), np.int64), np.full(len(self.state), -1), np.zeros((3, len(self.shorter.n)), np.int64)
        for row in answers:
            arcs, states = self.arcs[row["bucket"]], self.states[row["bucket"]]
            n[arcs] = unpacked(row["n"])
            kept = arcs[n[arcs] > 0]
            ids[kept] = unpacked_rising(row["ranks"]) * self.buckets + row["bucket"] if row["ranks"] else kept
            self.sums[:, states] += unpacked(row["sums"]).reshape(3, -1)
        kept = np.flatnonzero(ids >= 0)
        kept = kept[np.argsort(ids[kept])]
        place = np.full(len(ids), -1)
        place[kept] = np.arange(len(kept))
        at = np.full(len(self.texts.tokens), -1)
        at[self.tokens] = place[self.arc]
        self.state, self.word, self.fail = self.state[kept], self.word[kept], self.fail[kept]
        return Known(n[kept], ids[kept], at)


def _answers(asked: DataFrame, size: int, order: int) -> DataFrame:
    """Count each n-gram over all blocks, and answer every block in the order of its questions.

    N-grams that don't occur ``LEAST`` times count 0. ``sums`` holds, for each state,
    its arcs' counts, how many they are, and the counts of the same words in the shorter context.
    """
    def answer(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        states, fans, words = [unpacked_rising(r["states"]) for r in rows], [unpacked(r["fans"]) for r in rows], [unpacked(r["words"]) for r in rows]
        distinct, state = np.unique(np.concatenate(states), return_inverse=True)
        ends, edges, words = np.cumsum([*map(len, states)])[:-1], np.cumsum([*map(len, words)])[:-1], np.concatenate(words)
        width = words.max(initial=0) + 1
        names, place = np.unique(np.repeat(state, np.concatenate(fans)) * width + words, return_inverse=True)
        n = np.bincount(place, joined(unpacked(r["own"]) for r in rows), len(names)).astype(np.int64)
        shorter = np.empty(len(names), np.int64)
        shorter[place] = joined(unpacked(r["shorter"]) for r in rows)
        kept = n >= LEAST
        n, rank = n * kept, np.cumsum(kept) - 1
        sums = np.array([np.bincount(names // width, w, len(distinct)) for w in (n, kept, shorter * kept)]).astype(np.int64)
        return batch_of(ANSWERS, (
            (size, row["bucket"], row["block"], packed(n[arcs]), packed_rising(rank[arcs][kept[arcs]]) if size < order else None,
             packed(sums[:, own]), 0) for row, own, arcs in zip(rows, np.split(state, ends), np.split(place, edges))))

    return staged_alone(asked.groupBy("bucket").applyInArrow(answer, ANSWERS), "ngram_totals")


class Automaton:
    """The states and arcs that the texts of one block can reach.

    A word or n-gram is both the arc that ends with its last word and the state
    after it. Those of each size follow the shorter ones. ``arcs`` holds the
    longest arc that each token can take.
    """

    def __init__(self, words: Known, levels: list[tuple[Arcs, Known]], total: int, discount: float):
        self.arcs, first, below = words.at.copy(), 0, None
        none = np.full(len(words.n), -1)
        self.chance, self.start, self.fail, self.cost = [np.log10(words.n + 1) - np.log10(total)], [none], [none], []
        for size, (arcs, known) in enumerate(levels, 2):
            n, (used, count, lower) = np.maximum(arcs.shorter.n, 1), arcs.sums
            less = (lower + count) / total if below is None else (lower - discount * count) / below
            self.cost.append(np.log10(np.maximum(1 - (used - discount * count) / n, 1e-6) / np.maximum(1 - less, 1e-6)))
            self.chance.append(np.append(np.log10((known.n[:-1] - discount) / n[arcs.state]), 0))
            self.start.append(np.append(first + arcs.state, -1))
            self.fail.append(np.append(first + arcs.fail, -1))
            first, below = first + len(n), np.append(n[arcs.fail], 1)
            at = np.flatnonzero(known.at >= 0)
            self.arcs[at + size - 1] = first + known.at[at]
        self.cost.append(np.zeros(len(self.chance[-1])))
        self.longest = first

    def walk(self, lengths: np.ndarray) -> Iterator[float]:
        """The log-probability of each text, read from left to right.

        From the state so far, failure arcs lead to the one where the next word's arc starts.
        """
        start, fail, cost, chance = map(np.concatenate, (self.start, self.fail, self.cost, self.chance))
        states = np.arange(len(start))
        after = np.where(states < self.longest, states, fail)[self.arcs].tolist()
        starts, chances, fail, cost = start[self.arcs].tolist(), chance[self.arcs].tolist(), fail.tolist(), cost.tolist()
        at = 0
        for end in np.cumsum(lengths).tolist():
            state, total = -1, 0.0
            for home, gain, following in zip(starts[at:end], chances[at:end], after[at:end]):
                while state != home:
                    total += cost[state]
                    state = fail[state]
                total += gain
                state = following
            at = end
            yield total


def score_texts(docs: DataFrame, learn_from: Column, order: int = 3, discount: float = 0.5,
                block_tokens: int = 1 << 18, bucket_keys: int = 1 << 21) -> DataFrame:
    """Score (doc_id, text) with a model learnt from the rows that satisfy ``learn_from``.

    Words are compared without regard to the case of A-Z, and every text ends
    with an end token. An n-gram that occurs in the model has its discounted
    relative frequency. A null or empty text is the end token alone, repeated
    rows count and are scored one by one, and an empty table gives no rows.
    ``block_tokens`` and ``bucket_keys`` bound the memory of a task and don't
    affect the result. Returns doc_id, n_tokens, n_known, train_tokens,
    base_score (single words, add-one smoothing) and score, in log10.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = _blocks(docs, learn_from, block_tokens)
    held = blocks.agg(F.sum("n_learnt").alias("learnt"), F.sum("n_tokens").alias("tokens")).first()
    tokens, buckets = held["learnt"] or 0, 1 + (held["tokens"] or 0) // bucket_keys
    answers = _word_answers(blocks, buckets)
    blocks = cut(blocks, "text_blocks", "words", "n_learnt", "n_tokens")
    total = tokens + (answers.agg(F.sum("n_distinct")).first()[0] or 0) + 1

    def known(texts: Texts, rows: list[dict], size: int) -> tuple[Known, list[tuple[Arcs, Known]]]:
        """A block's words and its n-grams below ``size`` words."""
        words = shorter = known_words(texts, [r for r in rows if r["size"] == 1], buckets)
        levels = []
        for n in range(2, size):
            arcs = Arcs(texts, words, shorter, n, buckets, bucket_keys)
            shorter = arcs.learn([r for r in rows if r["size"] == n])
            levels.append((arcs, shorter))
        return words, levels

    def questions(size: int):
        def ask(block: pa.Table, found: pa.Table) -> pa.Table:
            row = block.to_pylist()[0]
            texts = Texts(row)
            words, levels = known(texts, found.to_pylist(), size)
            return batch_of(ASKED, Arcs(texts, words, levels[-1][1] if levels else words, size, buckets, bucket_keys).questions(row["block"]))
        return ask

    def scores(block: pa.Table, found: pa.Table) -> pa.Table:
        texts = Texts(block.drop_columns("ids").to_pylist()[0])
        words, levels = known(texts, found.to_pylist(), order + 1)
        model = Automaton(words, levels, total, discount)
        n_known, base = (np.bincount(texts.text, w[words.at], len(texts.lengths)) for w in (words.n > 0, model.chance[0]))
        return pa.table({"doc_id": block["ids"].combine_chunks().flatten(), "n_tokens": texts.lengths,
                         "n_known": n_known.astype(np.int64), "base_score": base,
                         "score": pa.array(model.walk(texts.lengths), pa.float64())})

    for size in range(2, order + 1):
        asked = blocks.drop("ids").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(questions(size), ASKED)
        answers = answers.unionByName(_answers(asked, size, order))
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scores, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
