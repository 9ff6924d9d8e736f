"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into pieces of at most one sequence. Which lengths share a
sequence is a cutting-stock problem over the histogram of piece lengths, solved
by column generation: a linear program weighs the patterns known so far, and a
knapsack over its prices finds the next pattern worth having. The rounded
counts of the patterns are dealt to the pieces of each length by rank. Pieces
left over are cut to fill what room the patterns leave, so only the last
sequence is padded.

The plan's size depends on the sequence length alone, never on the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.batches import small
from sitelens.llm.storage import staged
from sitelens.llm.tokens import END_OF_TEXT, encoding, read_ranks

LENGTH = 1024
# A space that has no white space beside it always begins a new token.
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Segments remembered by a task, and the characters that one may have: long ones hardly ever return.
CACHED_SEGMENTS = 200_000
LONGEST_CACHED = 40
OTHER_SPACE = re.compile(r" \s|\s ")


class SegmentIds(dict):
    """Token ids of text between spaces, as little-endian unsigned 32-bit numbers.

    Byte-level BPE never joins text across a space that stands alone, so what
    lies between such spaces can be tokenized by itself and remembered.
    """

    def __init__(self, tokens, lead: str = "", most: int = CACHED_SEGMENTS):
        super().__init__()
        self.encode, self.lead, self.most = tokens.encode_ordinary, lead, most

    def __missing__(self, segment: str) -> bytes:
        value = np.array(self.encode(self.lead + segment), "<u4").tobytes()
        if len(segment) <= LONGEST_CACHED:
            if len(self) >= self.most:
                self.clear()
            self[segment] = value
        return value


def token_bytes(text: str, first: SegmentIds, later: SegmentIds) -> bytes:
    if not text:
        return b""
    segments = INNER_SPACE.split(text) if OTHER_SPACE.search(text) else text.split(" ")
    return b"".join([first[segments[0]], *map(later.__getitem__, segments[1:])])


def tokenize(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``length`` ids: doc_id, doc_tokens, start, length, ids (binary).

    ``vocabulary`` is a tiktoken file, which only the driver reads. Each document ends with ``end_id``. A null text counts as
    empty, and ``<|endoftext|>`` in a text is the special token of that name.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    names = ["doc_id", "doc_tokens", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks.value)
        first, later = SegmentIds(encoder, most=10_000), SegmentIds(encoder, " ")
        end, special = (np.array([i], "<u4").tobytes() for i in (end_id, len(ranks.value)))
        for batch in small(batches):
            row, size, start, ids = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                raw = special.join([token_bytes(part, first, later) for part in (text or "").split(END_OF_TEXT)]) + end
                for at in range(0, len(raw), 4 * length):
                    row.append(i)
                    size.append(len(raw) // 4)
                    start.append(at // 4)
                    ids.append(raw[at:at + 4 * length])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int32())), pa.array(size, pa.int64()),
                 pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, doc_tokens long, start long, length long, ids binary")


def good_patterns(lengths: np.ndarray, prices: np.ndarray, capacity: int,
                  least: float) -> Iterator[np.ndarray]:
    """Patterns worth ``least`` or more, best first: for each length the best one that holds it.

    Dynamic programming finds the most valuable set of pieces for every room up to ``capacity``.
    ``lengths`` is sorted.
    """
    worth = np.flatnonzero(prices > 1e-9)
    sizes, values = lengths[worth], prices[worth]
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room], n = value[room - 1], fitting[room]
        if n:
            options = value[room - sizes[:n]] + values[:n]
            best = options.argmax()
            if options[best] > value[room] + 1e-12:
                value[room], choice[room] = options[best], best
    with_each = value[capacity - sizes] + values
    for i in np.argsort(-with_each, kind="stable"):
        if with_each[i] < least:
            return
        pattern, room = np.zeros(len(lengths)), capacity - sizes[i]
        pattern[worth[i]] = 1
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                pattern[worth[choice[room]]] += 1
                room -= sizes[choice[room]]
        yield pattern


def first_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A pattern for each length, and how often to cut it: always the longest piece left that fits.

    Each pattern is cut until one of its lengths runs out, which no later
    pattern holds. So the patterns can be solved for one another, and make a
    first basis of the linear program.
    """
    left, patterns, amounts = counts.astype(float), np.zeros((len(lengths),) * 2), np.zeros(len(lengths))
    open_ = list(range(len(lengths)))
    while open_:
        room, column = capacity, np.zeros(len(lengths))
        while open_ and (at := bisect_right(open_, room, key=lengths.__getitem__)):
            i = open_[at - 1]
            column[i] += room // lengths[i]
            room %= lengths[i]
        held = np.flatnonzero(column)
        ratios = left[held] / column[held]
        out = int(held[ratios.argmin()])
        patterns[:, out], amounts[out] = column, ratios.min()
        left = np.maximum(left - amounts[out] * column, 0)
        open_.remove(out)
    return patterns, amounts


def cutting_stock(lengths: np.ndarray, counts: np.ndarray, capacity: int, tolerance: float = 0.01,
                  most_rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns: pieces of each length) and how often to cut each, by column generation.

    Stops once the linear program is within ``tolerance`` of its optimum, and
    after ``most_rounds`` knapsacks at the latest. Counts are rounded down.
    """
    patterns, amounts = first_patterns(lengths, counts, capacity)
    inverse = np.linalg.inv(patterns)
    prices = inverse.sum(axis=0)
    for _ in range(most_rounds):
        entered = 0
        for column in good_patterns(lengths, prices, capacity, 1 + tolerance):
            if prices @ column <= 1 + tolerance:
                continue
            held = np.flatnonzero(column)
            step = inverse[:, held] @ column[held]
            positive = np.flatnonzero(step > 1e-9)
            ratios = amounts[positive] / step[positive]
            out, amount = int(positive[ratios.argmin()]), ratios.min()
            amounts = np.maximum(amounts - amount * step, 0)
            amounts[out] = amount
            pivot = inverse[out] / step[out]
            rows, across = np.flatnonzero(step), np.flatnonzero(pivot)
            inverse[np.ix_(rows, across)] -= np.outer(step[rows], pivot[across])
            inverse[out] = pivot
            patterns[:, out] = column
            prices = prices + (1 - step.sum()) * pivot
            entered += 1
        if not entered:
            break
    return patterns.astype(np.int64), np.floor(amounts + 1e-6).astype(np.int64)


@dataclass
class Plan:
    """Where the piece of each length and rank goes. Arrays are sorted by ``first``."""

    capacity: int
    slots: dict[int, tuple[np.ndarray, ...]]
    covered: np.ndarray
    spare_start: np.ndarray
    gap_first: np.ndarray
    gap_width: np.ndarray
    gap_sequence: np.ndarray

    def place(self, length: int, rank: int) -> list[tuple[int, int, int, int]]:
        """(start, length, sequence_id, offset) of each part of a piece."""
        if rank < self.covered[length]:
            first, each, sequence, offset = (a for a in self.slots[length])
            i = int(np.searchsorted(first, rank, side="right")) - 1
            turn, place = divmod(rank - int(first[i]), int(each[i]))
            return [(0, length, int(sequence[i]) + turn, int(offset[i]) + place * length)]
        at, start, parts = int(self.spare_start[length]) + (rank - int(self.covered[length])) * length, 0, []
        while start < length:
            i = int(np.searchsorted(self.gap_first, at, side="right")) - 1
            width = int(self.gap_width[i])
            turn, inside = divmod(at - int(self.gap_first[i]), width)
            size = min(length - start, width - inside)
            parts.append((start, size, int(self.gap_sequence[i]) + turn, self.capacity - width + inside))
            start, at = start + size, at + size
        return parts


def plan(histogram: dict[int, int], capacity: int = LENGTH) -> Plan:
    """Plan sequences for ``histogram[length]`` pieces of each length."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[n] for n in lengths], np.int64)
    patterns, times = cutting_stock(lengths, counts, capacity) if len(lengths) else (np.zeros((0, 0), int), counts)
    gaps = capacity - lengths @ patterns
    spare = int(lengths @ (counts - patterns @ times))
    room = int(gaps @ times)
    for p in np.argsort(-gaps, kind="stable"):
        if room <= spare:
            break
        dropped = min(int(times[p]), -(-(room - spare) // capacity))
        times[p] -= dropped
        room -= dropped * int(gaps[p])
        spare += dropped * int(capacity - gaps[p])
    used = np.flatnonzero(times)
    order = used[np.argsort(gaps[used], kind="stable")]
    sequences = np.concatenate([[0], np.cumsum(times[order])]).astype(np.int64)
    offsets = np.cumsum(lengths[:, None] * patterns[:, order], axis=0) - lengths[:, None] * patterns[:, order]
    covered, spare_start, slots = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64), {}
    total = 0
    for i, length in enumerate(lengths):
        has = np.flatnonzero(patterns[i, order])
        each = patterns[i, order][has]
        ends = np.cumsum(each * times[order][has])
        covered[length] = ends[-1] if len(ends) else 0
        slots[int(length)] = (ends - each * times[order][has], each, sequences[:-1][has], offsets[i][has])
        spare_start[length] = total
        total += int(length) * int(counts[i] - covered[length])
    open_ = np.flatnonzero(gaps[order])
    widths = gaps[order][open_]
    filled = np.concatenate([[0], np.cumsum(widths * times[order][open_])]).astype(np.int64)
    return Plan(capacity, slots, covered, spare_start, filled, np.append(widths, capacity),
                np.append(sequences[:-1][open_], sequences[-1]))


def piece_key() -> Column:
    """The order in which pieces of one length are ranked, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("piece"), 1)


def ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counted from 0 among the pieces of each length, without gathering a length in one task."""
    bits = max(1, pieces.count().bit_length() // 2)
    keyed = pieces.withColumn("_key", piece_key()).withColumn("_part", F.shiftright("_key", 63 - bits))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (keyed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_key", "piece")) - 1
    return (keyed.withColumn("_inside", inside).join(before, ["length", "_part"])
            .withColumn("rank", F.col("_before") + F.col("_inside")).drop("_key", "_part", "_before", "_inside"))


def pack(tokens: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """Give every piece of a written token table its place in a sequence.

    ``tokens`` is what ``tokenize`` returns, with a unique column ``piece``.
    Returns one row for each part that stays together: doc_id, doc_tokens,
    start, length, ids_crc32 (a checksum of its ids), sequence_id, offset.
    """
    narrow = tokens.select("piece", "doc_id", "doc_tokens", "start", "length", F.crc32("ids").alias("ids_crc32"))
    histogram = {r["length"]: r["count"] for r in tokens.groupBy("length").count().collect()}
    layout = tokens.sparkSession.sparkContext.broadcast(plan(histogram, capacity))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            row, parts = [], []
            for i, (length, rank) in enumerate(zip(batch.column("length").to_pylist(), batch.column("rank").to_pylist())):
                placed = layout.value.place(length, rank)
                row += [i] * len(placed)
                parts += placed
            columns = list(zip(*parts)) or [[], [], [], []]
            kept = batch.select([*names, "length"]).take(pa.array(row, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *[pa.array(c, pa.int64()) for c in columns]],
                [*names, "whole", "inner", "part", "sequence_id", "offset"])

    names = ["piece", "doc_id", "doc_tokens", "start", "ids_crc32"]
    ranks = ranked(narrow).select(*names, "length", "rank")
    schema = ", ".join(f"{n} {ranks.schema[n].dataType.simpleString()}" for n in names)
    placed = staged(ranks.mapInArrow(
        run, f"{schema}, whole long, inner long, part long, sequence_id long, offset long"), "packing")
    out = ["doc_id", "doc_tokens", (F.col("start") + F.col("inner")).alias("start"), F.col("part").alias("length"),
           "ids_crc32", "sequence_id", "offset"]
    # Pieces are cut from some rank on, so one key for each length tells which ids are needed.
    cut = placed.filter("part < whole").drop("ids_crc32")
    cut_from = cut.groupBy(F.col("whole").alias("length")).agg(F.min(piece_key()).alias("_from"))
    ids = tokens.join(F.broadcast(cut_from), "length").filter(piece_key() >= F.col("_from")).select("piece", "ids")
    cut = cut.join(ids, "piece")
    part_ids = F.expr("substring(ids, cast(4 * inner + 1 as int), cast(4 * part as int))")
    return placed.filter("part = whole").select(*out).unionByName(
        cut.withColumn("ids_crc32", F.crc32(part_ids)).select(*out))


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = LENGTH) -> DataFrame:
    """Tokenize and pack (doc_id, text); see ``tokenize`` and ``pack``."""
    pieces = tokenize(docs, vocabulary, capacity).withColumn("piece", F.monotonically_increasing_id())
    return pack(staged(pieces, "tokens"), capacity)
