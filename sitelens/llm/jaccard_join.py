"""Exact n-gram Jaccard join over a token-group matrix.

A document is the set of its shingles (runs of five words). Similar documents
are put into groups, and the matrix holds each group's shingles once, whatever
the number of its members. A document is compared with a group first: the
number of shingles that it shares with the whole group bounds what it can share
with any member. Only groups that pass are opened.

Not all shingles are needed for that. In any fixed order of all shingles, two
sets of similarity t or more share some of their first shingles: of the first
``n - ceil(t * n) + s`` in each, at least ``s``. The order is by hash, with the
most common shingles last, so passages found in many documents bring few of
them together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small, values
from sitelens.llm.components import components
from sitelens.llm.storage import staged
from sitelens.llm.words import WordHashes, ngram_hashes

WIDTH = 5
PERCENT = 80
SAMPLED = 16
COMMON = 4
MOST_COMMON = 500_000
SMALL_GROUP = 8
BLOCK = 1000


def shingles(hashes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The sorted set of shingles; a text with fewer words is one shingle, one without has none."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    return np.unique(ngram_hashes(hashes, min(width, len(hashes))) >> np.uint64(1)).view(np.int64)


def shared_at_least(n: int) -> int:
    """How many of their first shingles two linked sets share, if the smaller one has ``n``."""
    return n // 20 + 1


def first_shingles(found: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The first shingles of a set in the common order. Common ones are positive, others negative."""
    n = len(found)
    if not n:
        return found
    is_common = np.zeros(n, bool)
    if len(common):
        at = np.minimum(np.searchsorted(common, found), len(common) - 1)
        is_common = common[at] == found
    ordered = np.concatenate([found[~is_common] - 2 ** 62 - 2 ** 62, found[is_common]])
    return ordered[:n - -(-percent * n // 100) + shared_at_least(n)]


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of many documents, judged by a sample. They only affect the order, never the result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(hashes.of(t)) for t in values(batch.column("text"))]
            if found:
                key, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    counts = sample.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= COMMON).orderBy(F.desc("n"), "key").limit(MOST_COMMON)
    return np.sort(top.toPandas()["key"].to_numpy(np.int64))


def _sets(docs: DataFrame, whole: bool, common=None) -> DataFrame:
    """doc_id, node (a hash of the set, so equal sets share it), n (its size), and its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        hashes = WordHashes()
        for batch in small(batches):
            nodes, sizes, kept = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(hashes.of(text))
                nodes.append(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))
                sizes.append(len(found))
                kept.append(found if whole else first_shingles(found, common.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(kept, pa.list_(pa.int64()))], ["doc_id", "node", "n", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, node long, n long, shingles array<long>")


def _sizes_allow(n: Column, m: Column) -> Column:
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def _enough(shared: Column, n: Column) -> Column:
    """Whether a set of size ``n`` can be linked, if it shares so many of its first shingles."""
    smallest_partner = F.ceil(n * PERCENT / 100)
    return shared >= F.floor(smallest_partner / 20) + 1


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    sides = [sets.select(F.col("node").alias(k), F.col("shingles").alias(f"_{k}")) for k in "ab"]
    shared, total = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .withColumn("_shared", shared)
            .filter(100 * F.col("_shared") >= PERCENT * (total - F.col("_shared"))).select("a", "b"))


def _heads(entries: DataFrame) -> DataFrame:
    """(a, b): each set and the head it shares most with. A shingle's head is the holder with the fewest own shingles."""
    heads = entries.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("head"))
    return staged(entries.join(heads, "key").filter("node != head").groupBy("node", "n", "head")
                  .agg(F.count(F.lit(1)).alias("shared")).filter(_enough(F.col("shared"), F.col("n")))
                  .groupBy("node").agg(F.max_by("head", F.struct("shared", "head")).alias("b"))
                  .withColumnRenamed("node", "a"), "heads")


def _hits(entries: DataFrame, places: DataFrame) -> DataFrame:
    """(node, group): the groups in which a set may have links that aren't known yet.

    Of two groups, the sets of the smaller one look in the larger. In its own
    group, only sets outside the largest linked part need to look.
    """
    placed = entries.join(places.select("node", "group", "size"), "node")
    matrix = placed.select("key", F.col("group").alias("other"), F.col("size").alias("_size")).distinct()
    smaller = F.struct("size", "group") < F.struct("_size", "other")
    others = (placed.join(matrix, "key").filter(smaller).groupBy("node", "n", "other")
              .agg(F.count(F.lit(1)).alias("shared")).filter(_enough(F.col("shared"), F.col("n"))))
    largest = (places.groupBy("group", "linked").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("group").agg(F.max_by("linked", F.struct("_n", "linked")).alias("_largest")))
    own = places.join(largest, "group").filter("linked != _largest")
    return others.select("node", F.col("other").alias("group")).unionByName(own.select("node", "group"))


def links_in_block(members: list[np.ndarray], parts: np.ndarray, query: np.ndarray, part: int,
                   index: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Members linked to ``query``, one for each linked part other than its own.

    ``index`` has the members' shingles, sorted, and whose each is.
    """
    keys, owners = index
    first, last = np.searchsorted(keys, query, "left"), np.searchsorted(keys, query, "right")
    n = last - first
    at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
    shared = np.bincount(owners[at], minlength=len(members))
    sizes = np.fromiter(map(len, members), np.int64, len(members))
    found = np.flatnonzero((100 * shared >= PERCENT * (sizes + len(query) - shared)) & (parts != part))
    return found[np.unique(parts[found], return_index=True)[1]]


def _sets_of(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of a column as arrays that share its memory."""
    column = column.combine_chunks()
    ends = column.value_lengths().to_numpy().cumsum()
    return np.split(column.flatten().to_numpy(), ends[:-1])


def _search_block(held: pa.Table, asked: pa.Table) -> pa.Table:
    links = []
    if len(held) and len(asked):
        members, parts, nodes = _sets_of(held["shingles"]), held["linked"].to_numpy(), held["node"].to_numpy()
        keys, owners = np.concatenate(members), np.repeat(np.arange(len(members)), [len(m) for m in members])
        order = np.argsort(keys, kind="stable")
        index = keys[order], owners[order]
        for node, part, query in zip(asked["_node"].to_pylist(), asked["_linked"].to_pylist(), _sets_of(asked["_shingles"])):
            links += [(node, nodes[i]) for i in links_in_block(members, parts, query, part, index)]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _open(hits: DataFrame, places: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between each set and the groups it hit. In large groups, blocks of members meet blocks of those that ask."""
    hits = staged(hits.join(places.select("group", "size").distinct(), "group").join(places.select("node", "n", "linked"), "node"), "hits")
    members = places.select("group", F.col("node").alias("b"), F.col("n").alias("m"), F.col("linked").alias("_linked"))
    pairs = (hits.filter(F.col("size") <= SMALL_GROUP).join(members, "group")
             .filter((F.col("linked") != F.col("_linked")) & _sizes_allow(F.col("n"), F.col("m"))))
    few = _linked(pairs.select(F.col("node").alias("a"), "b"), sets)

    blocks = F.floor(F.col("size") / BLOCK).cast("int")
    large = hits.filter(F.col("size") > SMALL_GROUP)
    asking = large.groupBy("group").agg(F.floor(F.count(F.lit(1)) / BLOCK).cast("int").alias("_last"))
    held = (places.join(asking, "group").join(sets, "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), blocks + 1).cast("int"))
            .withColumn("asking", F.explode(F.sequence(F.lit(0), "_last"))))
    asked = (large.join(asking, "group").withColumn("asking", F.pmod(F.xxhash64("node"), F.col("_last") + 1).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks))).join(sets, "node"))
    columns = ["group", "block", "asking", "node", "linked", "shingles"]
    asked = asked.select(*[F.col(c).alias(f"_{c}") for c in columns])
    many = (held.select(columns).groupBy("group", "block", "asking")
            .cogroup(asked.groupBy("_group", "_block", "_asking"))
            .applyInArrow(_search_block, "a long, b long"))
    return staged(few.unionByName(many), "links")


def similar_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of (doc_id, text).

    Two rows are linked if their sets have a Jaccard similarity of 0.8 or more.
    ``component_id`` is the smallest doc_id that links lead to. Null, empty and
    blank texts have no shingles and no links.
    """
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))
    signatures = staged(_sets(docs, False, common), "signatures")
    members = signatures.select("doc_id", "node", "n")

    # A shingle that a single set holds can't link it to another.
    distinct = signatures.filter("n > 0").select("node", "n", "shingles").dropDuplicates(["node"])
    entries = distinct.select("node", "n", F.explode("shingles").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("key")
    entries = staged(entries.join(shared, "key"), "shared_shingles")
    hopeful = (entries.groupBy("node", "n").agg(F.count(F.lit(1)).alias("_shared"))
               .filter(_enough(F.col("_shared"), F.col("n")))
               .select("node", (F.col("_shared") / F.col("n")).alias("weight")))
    entries = staged(entries.join(hopeful, "node"), "matrix")
    shown_by = members.join(hopeful, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sets = staged(_sets(docs.join(shown_by.select("doc_id").distinct(), "doc_id"), True)
                  .select("node", "shingles").dropDuplicates(["node"]), "shingle_sets")

    heads = _heads(entries)
    links = staged(_linked(heads, sets), "links")
    places = (entries.select("node", "n").distinct()
              .join(components(heads).withColumnRenamed("component", "group"), "node", "left")
              .join(components(links).withColumnRenamed("component", "linked"), "node", "left"))
    places = staged(places.select("node", "n", F.coalesce("group", "node").alias("group"),
                                  F.coalesce("linked", "node").alias("linked")), "groups")
    sizes = places.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    places = staged(places.join(sizes, "group"), "groups")
    links = links.unionByName(_open(_hits(entries, places), places, sets))

    nodes = (members.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("_first"))
             .join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = nodes.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = nodes.join(named, "component").select("node", "component_id")
    return members.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
