"""Find byte strings that repeat across documents, with suffix arrays over small parts of the corpus.

A suffix array over the whole corpus fits no machine. But equal strings of
``length`` bytes also hold the same 16-byte runs, and so the same smallest hash
of one. Every text is cut into pieces whose strings share that hash, which is
the piece's key; neighbouring pieces overlap, so each string lies in one piece.
Pieces of one key meet in one task, and equal strings with them.

Most keys occur in one document only. They are counted first, and a filter of
fixed size keeps all but a few of their pieces from being sent at all. Keys of
very many documents, too large for one task, are looked up string by string.

A task sorts the suffixes of its pieces and scans the lengths of their common
prefixes with a stack. That gives the tree of intervals: each is a string with
all its occurrences. Those that different bytes precede are the maximal repeats,
and every other repeat lies within one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small
from sitelens.llm.storage import staged

RUN = 16
CHUNK = 1 << 20
FILTER_BITS = 1 << 27
# The most strings in a piece, the bytes of pieces that a task takes at once, the documents whose pieces of one key it
# takes, and about how many suffixes it sorts at once.
PIECE_STRINGS = 64
TASK_BYTES = 1 << 20
KEY_DOCUMENTS = 200_000
SUFFIXES = 100_000
LAST = (1 << 63) - 1


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes that start at each position, for all but the last 15."""
    v = data.astype(np.uint64)
    for size in (1, 2, 4):
        v = v[:-size] | (v[size:] << np.uint64(8 * size))
    v = v[:-8] * np.uint64(0x9E3779B97F4A7C15) + v[8:]
    v = (v ^ (v >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return v ^ (v >> np.uint64(29))


def least_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of each ``count`` neighbouring values."""
    least, size = values, 1
    while 2 * size <= count:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = count - size
    return np.minimum(least[:len(least) - rest], least[rest:])


def cut(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the texts between ``offsets``: (text number, start in data, strings in it, key)."""
    for at in range(0, len(data), CHUNK):
        count = min(CHUNK, len(data) - at)
        part = data[at:at + count + length - 1]
        keys = least_of_next(run_hashes(np.pad(part, (0, count + length - 1 - len(part)))), length - RUN + 1)
        # Texts that reach into this chunk, and where their first and past their last string start.
        near = slice(np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, at + count, "left"))
        first, past = offsets[:-1][near] - at, offsets[1:][near] - at - length + 1
        first, past = first.clip(0, count)[past > first], past.clip(0, count)[past > first]
        inside = np.zeros(count + 1, np.int32)
        np.add.at(inside, first, 1)
        np.add.at(inside, past, -1)
        inside = inside.cumsum()[:count] > 0
        new = inside.copy()
        new[1:] &= (keys[1:] != keys[:-1]) | ~inside[:-1]
        start = np.flatnonzero(new)
        ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
        split = -((start - ends) // PIECE_STRINGS)
        extra = np.arange(split.sum()) - np.repeat(split.cumsum() - split, split)
        key, end, start = (np.repeat(x, split) for x in (keys[start], ends, start))
        start = start + extra * PIECE_STRINGS
        strings = np.minimum(end - start, PIECE_STRINGS)
        yield np.searchsorted(offsets, start + at, "right") - 1, start + at, strings, (key >> np.uint64(32)).astype(np.uint32).view(np.int32)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a binary column in a row, and where each begins; nulls are empty."""
    column = column.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def joined(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The parts of ``data`` that begin at ``start``, as a binary column."""
    offsets = np.concatenate([[0], size.cumsum()])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])])


def intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every interval of suffixes with a common prefix of ``least`` or more.

    ``common[i]`` is the length of the prefix that suffix i shares with the one before it.
    """
    open_intervals = []
    for i, shared in enumerate(np.append(common, 0).tolist()):
        first = i - 1
        while open_intervals and open_intervals[-1][0] > shared:
            length, first = open_intervals.pop()
            yield length, first, i - 1
        if shared >= least and (not open_intervals or open_intervals[-1][0] < shared):
            open_intervals.append((shared, first))


def maximal_repeats(data: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, all start positions) of each maximal repeat of ``least`` bytes, 16 or more, in short texts.

    A repeat is maximal if its occurrences differ in the byte before them, and in the one after.
    """
    count = np.maximum(np.diff(offsets) - least + 1, 0)
    start = np.arange(count.sum()) + np.repeat(offsets[:-1] - (count.cumsum() - count), count)
    end = np.repeat(offsets[1:], count)
    parts = 1 + len(start) // SUFFIXES
    if parts == 1:
        yield from _repeats_of(data, start, end, offsets, least)
        return
    # Suffixes with a common prefix begin with the same run, and so fall into the same part.
    part = run_hashes(data)[start] % np.uint64(parts)
    order = part.argsort(kind="stable")
    for rows in np.split(order, np.searchsorted(part[order], np.arange(1, parts))):
        yield from _repeats_of(data, start[rows], end[rows], offsets, least)


def _repeats_of(data: np.ndarray, start: np.ndarray, end: np.ndarray, offsets: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """The maximal repeats among the suffixes that begin at ``start`` and end with their text."""
    if len(start) < 2:
        return
    left = end - start
    width = int(left.max())
    padded = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    suffixes = padded[start]
    suffixes[np.arange(width) >= left[:, None]] = 0
    order = suffixes.view(f"S{width}").ravel().argsort(kind="stable")
    suffixes, start, left = suffixes[order], start[order], left[order]
    differ = suffixes[1:] != suffixes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.concatenate([[0], np.minimum(shared, np.minimum(left[1:], left[:-1]))])
    # The byte before each suffix; at the start of a text, a number of its own.
    before = np.where(np.isin(start, offsets), -1 - np.arange(len(start)), data[start - 1].astype(np.int64))
    changes = np.concatenate([[0], (before[1:] != before[:-1]).cumsum()])
    # Only suffixes that share a prefix with others, not all after the same byte, are scanned.
    first = np.flatnonzero(common < least)
    last = np.append(first[1:], len(common)) - 1
    wanted = changes[last] > changes[first]
    for a, b in zip(first[wanted].tolist(), last[wanted].tolist()):
        for length, i, j in intervals(common[a:b + 1], least):
            if changes[a + j] > changes[a + i]:
                yield length, start[a + i:a + j + 1]


def covered_parts(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, size) of the runs in each piece that repeats of pieces of a smaller ``first`` document cover."""
    change = np.zeros(len(data) + 1, np.int64)
    for size, starts in maximal_repeats(data, offsets, least):
        docs = first[np.searchsorted(offsets, starts, "right") - 1]
        later = starts[docs > docs.min()]
        np.add.at(change, later, 1)
        np.add.at(change, later + size, -1)
    covered = change.cumsum()[:-1] > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(covered & (edge[:-1] | ~np.append(False, covered[:-1])))
    end = np.flatnonzero(covered & (edge[1:] | ~np.append(covered[1:], False))) + 1
    piece = np.searchsorted(offsets, start, "right") - 1
    return piece, start - offsets[piece], end - start


def _spans(rows: pa.Table, least: int) -> pa.RecordBatch:
    """What the pieces in ``rows`` repeat of smaller documents, once all pieces of their keys are there."""
    texts = rows["text"].combine_chunks().dictionary_encode()
    which, doc, start = texts.indices.to_numpy(), rows["doc"].to_numpy(), rows["start"].to_numpy()
    data, offsets = text_bytes(texts.dictionary)
    first = np.full(len(texts.dictionary), LAST)
    np.minimum.at(first, which, doc)
    piece, at, size = covered_parts(data, offsets, first, least)
    # A later copy of a piece is repeated as a whole, its first copy only where a smaller document has the same.
    copy = np.flatnonzero(doc > first[which])
    original = np.flatnonzero(doc == first[which])
    low, high = np.searchsorted(piece, which[original]), np.searchsorted(piece, which[original], "right")
    runs = np.arange((high - low).sum()) + np.repeat(low - ((high - low).cumsum() - (high - low)), high - low)
    original = np.repeat(original, high - low)
    row = np.concatenate([copy, original])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[row]), rows["hash"].combine_chunks().take(pa.array(row)),
         pa.array(np.concatenate([start[copy], start[original] + at[runs]])),
         pa.array(np.concatenate([np.diff(offsets)[which[copy]], size[runs]]))], names=["doc", "hash", "start", "size"])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key in tables of bounded size that hold all rows of their keys."""
    held, size = [], 0
    for batch in small(batches):
        held.append(batch)
        size += len(text_bytes(batch.column("text"))[0])
        if size >= TASK_BYTES:
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            begin = int(np.searchsorted(keys, keys[-1]))
            yield rows.slice(0, begin)
            held = rows.slice(begin).combine_chunks().to_batches()
            size = 0
    if held:
        yield pa.Table.from_batches(held)


def repeated_spans(docs: DataFrame, length: int = 50, key_documents: int = KEY_DOCUMENTS) -> DataFrame:
    """(doc, hash, start, size): runs of bytes that also stand in a document with a smaller id.

    ``docs`` holds ``doc`` (long, not null), ``hash`` and ``text`` (binary). Every
    string of ``length`` bytes that starts in a smaller ``doc`` lies in some run;
    runs of one document may overlap. Rows that share a ``doc`` aren't compared.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            for text, _, _, key in cut(*text_bytes(batch.column("text")), length):
                # One row per text and key.
                once = np.unique((text.astype(np.int64) << 32) | key.view(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array(once.astype(np.uint32).view(np.int32))], names=["key"])

    shared = staged(docs.select("text").mapInArrow(keys, "key int").groupBy("key").agg(
        F.count(F.lit(1)).alias("documents")).filter("documents > 1"), "repeat_keys")
    # One bit per shared key, in words of 64: at most FILTER_BITS / 64 rows come to the driver.
    words = shared.groupBy(F.shiftright(F.col("key").bitwiseAND(FILTER_BITS - 1), 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, key & 63))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            data, offsets = text_bytes(batch.column("text"))
            for text, start, strings, key in cut(data, offsets, length):
                held = (sent.value[(key & (FILTER_BITS - 1)) >> 6] >> (key & 63)) & 1 == 1
                text, start, size, key = text[held], start[held], strings[held] + length - 1, key[held]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(text)), batch.column("hash").take(pa.array(text)),
                     pa.array(start - offsets[text]), pa.array(key), joined(data, start, size)],
                    names=["doc", "hash", "start", "key", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_keys(batches):
            if rows.num_rows:
                yield _spans(rows, length)

    found = docs.select("doc", "hash", "text").mapInArrow(pieces, "doc long, hash int, start long, key int, text binary")
    common = staged(shared.filter(F.col("documents") > key_documents).select("key"), "common_repeat_keys")
    several = not common.isEmpty()
    rare = found.join(common, "key", "left_anti") if several else found
    spans = rare.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc long, hash int, start long, size long")
    return spans.unionByName(_common_spans(found.join(common, "key", "left_semi"), length)) if several else spans


def _common_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The same for pieces whose key is too common for one task: each string looks up its first document.

    Equal pieces and strings are counted before they are sent.
    """
    distinct = pieces.groupBy("text").agg(F.min("doc").alias("first"))
    strings = distinct.select("text", "first", F.explode(F.sequence(F.lit(1), F.octet_length("text") - length + 1)).alias("at")).withColumn(
        "string", F.substring("text", F.col("at"), F.lit(length)))
    least = strings.groupBy("string").agg(F.min("first").alias("least"))
    runs = strings.join(least, "string").groupBy("text", "first").agg(F.collect_list(F.when(
        F.col("least") < F.col("first"), F.struct((F.col("at") - 1).alias("at"), F.lit(length).alias("size")))).alias("runs"))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.octet_length("text").alias("size")))
    return pieces.join(runs, "text").select(
        "doc", "hash", "start", F.explode(F.when(F.col("doc") > F.col("first"), whole).otherwise(F.col("runs"))).alias("run")).select(
        "doc", "hash", (F.col("start") + F.col("run.at")).alias("start"), F.col("run.size").cast("long").alias("size"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Documents without the bytes that repeat an earlier document: doc_id, n_bytes, removed, kept.

    ``docs`` holds ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored. A byte goes if some string of ``length`` bytes that covers it also
    starts in a document with a smaller id. ``removed`` lists the runs of bytes
    that went as (start, size), and ``kept`` holds the others. Strings are judged
    on the texts as given, as UTF-8.

    A null text is empty. Rows without an id come after all others, and rows that
    share an id, or have none, don't count as earlier than one another. Texts
    shorter than ``length`` stay whole. An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
                       F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).withColumn("hash", F.hash("text"))
    spans = repeated_spans(rows.filter(F.octet_length("text") >= length), length).groupBy("doc", "hash").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in small(batches):
            texts = [codec.compress(t.as_buffer(), asbytes=True) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pc.binary_length(batch.column("text")).cast(pa.int64()),
                                              pa.array(texts, pa.binary())], names=["doc_id", "doc", "hash", "n_bytes", "packed"])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in small(batches):
            removed, kept = [], []
            for size, packed, runs in zip(*(batch.column(c) for c in ("n_bytes", "packed", "spans"))):
                text, gone, parts, end = codec.decompress(packed.as_buffer(), size.as_py(), asbytes=True), [], [], 0
                for start, length in sorted((r["start"], r["size"]) for r in runs.as_py() or ()):
                    if gone and start <= end:
                        end = max(end, start + length)
                        gone[-1]["size"] = end - gone[-1]["start"]
                    else:
                        parts.append(text[end:start])
                        gone.append({"start": start, "size": length})
                        end = start + length
                removed.append(gone)
                kept.append(b"".join([*parts, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("size", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    # Texts travel compressed, which takes half the space of Spark's own compression.
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = rows.select("doc_id", "doc", "hash", "text").mapInArrow(
        pack, f"doc_id {id_type}, doc long, hash int, n_bytes long, packed binary")
    return packed.join(spans, ["doc", "hash"], "left").select("doc_id", "n_bytes", "packed", "spans").mapInArrow(
        take, f"doc_id {id_type}, n_bytes long, removed array<struct<start: bigint, size: bigint>>, kept binary")
