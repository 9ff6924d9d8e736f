"""Compress vectors to one byte a part, with codebooks fitted over metric trees.

Vectors are cut into equal parts, and each part position has a codebook that
k-means fits. Every block of vectors gets one tree of balls per part, built
middle-out by the anchors hierarchy and written once: first about the square
root of its points become anchors, which take over the points nearest to them;
then anchors are merged pairwise into the balls above, and large anchors are
divided the same way below. Balls cache the sum and count of their points.

A round walks the trees down from the root. Each ball inherits the codebook
entries that may still be nearest to some of its points, and drops those that
another entry beats everywhere in the ball. With one entry left the ball is
wholly owned: its cached sums count at once, and none of its points is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.batches import small
from sitelens.llm.storage import staged
from sitelens.llm.vectors import matrix, numbered_sums, whole_vectors

BLOCK = 4096
LEAF = 48

TREE = pa.struct([("order", pa.list_(pa.int32())), ("points", pa.list_(pa.int64())), ("child", pa.list_(pa.int32())),
                  ("first", pa.list_(pa.int32())), ("count", pa.list_(pa.int32())), ("radius", pa.list_(pa.float64())),
                  ("total", pa.list_(pa.int64()))])
TREE_SQL = ("array<struct<order: array<int>, points: array<bigint>, child: array<int>, first: array<int>, "
            "count: array<int>, radius: array<double>, total: array<bigint>>>")


class Ball:
    """Points around their mean, or two smaller balls."""

    def __init__(self, total, count, radius, rows=None, inner=()):
        self.total, self.count, self.radius, self.rows, self.inner = total, count, radius, rows, inner

    @property
    def centre(self) -> np.ndarray:
        return self.total / self.count


def _around(points: np.ndarray, rows: np.ndarray) -> Ball:
    total = points[rows].sum(axis=0)
    return Ball(total, len(rows), np.sqrt(((points[rows] - total / len(rows)) ** 2).sum(axis=1).max()), rows)


def _anchors(points: np.ndarray, most: int) -> np.ndarray:
    """The anchor that owns each point; every new anchor is the point farthest from its own."""
    distance = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    owner, anchors = np.zeros(len(points), int), [0]
    while len(anchors) < most and distance.max() > 0:
        new = int(distance.argmax())
        apart = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        # A point nearer to its anchor than half the way to the new one stays.
        asked = np.flatnonzero(distance > apart[owner] / 2)
        reach = np.sqrt(((points[asked] - points[new]) ** 2).sum(axis=1))
        taken = reach < distance[asked]
        owner[asked[taken]], distance[asked[taken]] = len(anchors), reach[taken]
        anchors.append(new)
    return owner


def _merged(balls: list[Ball]) -> Ball:
    """Join the two balls whose common ball is smallest, until one is left."""
    centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    counts, alive = np.array([b.count for b in balls], float), np.ones(len(balls), bool)

    def joint(i: int) -> np.ndarray:
        apart = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1))
        share = counts / (counts + counts[i])
        size = np.maximum(apart * share + radii[i], apart * (1 - share) + radii)
        return np.where(alive & (np.arange(len(balls)) != i), size, np.inf)

    cost = np.array([joint(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = np.unravel_index(cost.argmin(), cost.shape)
        a, b = balls[i], balls[j]
        balls[i] = Ball(a.total + b.total, a.count + b.count, cost[i, j], inner=(a, b))
        alive[j], cost[j], cost[:, j] = False, np.inf, np.inf
        centres[i], radii[i], counts[i] = balls[i].centre, balls[i].radius, balls[i].count
        cost[i] = cost[:, i] = joint(i)
    return balls[int(alive.argmax())]


def _grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    ball = _around(points, rows)
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    owner = _anchors(points[rows], int(np.ceil(np.sqrt(len(rows)))))
    return _merged([_grow(points, rows[owner == a]) for a in np.unique(owner)])


def plant(points: np.ndarray) -> dict:
    """The tree over ``points`` as arrays; the points of a ball are consecutive in ``order``."""
    balls, order, first, child = [_grow(points, np.arange(len(points)))], [], [], []
    starts = {0: 0}
    for at, ball in enumerate(balls):
        first.append(starts[at])
        child.append(len(balls) if ball.inner else -1)
        if ball.inner:
            starts[len(balls)], starts[len(balls) + 1] = starts[at], starts[at] + ball.inner[0].count
            balls.extend(ball.inner)
        else:
            order.append((starts[at], ball.rows))
    order = np.concatenate([rows for _, rows in sorted(order, key=lambda x: x[0])])
    return {"order": order, "points": points[order].ravel(), "child": child, "first": first,
            "count": [b.count for b in balls], "radius": [b.radius for b in balls],
            "total": np.concatenate([b.total for b in balls])}


def owners(tree: dict, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (ties to the lower index), and the entries' sums and counts."""
    size = entries.shape[1]
    points, totals = tree["points"].reshape(-1, size), tree["total"].reshape(-1, size)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    nearest = np.empty(len(points), np.int64)
    between = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2))
    possible = np.zeros((1, len(entries)), bool)
    possible[0, np.unique(entries, axis=0, return_index=True)[1]] = True
    balls = np.zeros(1, int)
    while len(balls):
        centres = totals[balls] / tree["count"][balls][:, None]
        distance = np.where(possible, ((centres[:, None] - entries[None]) ** 2).sum(axis=2), np.inf)
        best = distance.argmin(axis=1)
        closest = distance[np.arange(len(balls)), best][:, None]
        # How much nearer the best entry is at the point of the ball where that is least so; the last term covers rounding.
        lead = distance - closest - 2 * tree["radius"][balls][:, None] * between[best]
        possible &= ~(lead > 1e-9 * (1 + closest + between[best] ** 2))
        single = possible.sum(axis=1) == 1
        for ball, entry in zip(balls[single], best[single]):
            nearest[tree["first"][ball]:tree["first"][ball] + tree["count"][ball]] = entry
        np.add.at(sums, best[single], totals[balls[single]])
        np.add.at(counts, best[single], tree["count"][balls[single]])
        leaf = tree["child"][balls] < 0
        for ball, mask in zip(balls[leaf & ~single], possible[leaf & ~single]):
            rows, left = slice(tree["first"][ball], tree["first"][ball] + tree["count"][ball]), np.flatnonzero(mask)
            nearest[rows] = left[((points[rows, None] - entries[None, left]) ** 2).sum(axis=2).argmin(axis=1)]
            np.add.at(sums, nearest[rows], points[rows])
            counts += np.bincount(nearest[rows], minlength=len(entries))
        inner = ~leaf & ~single
        balls = np.concatenate([tree["child"][balls[inner]], tree["child"][balls[inner]] + 1])
        possible = np.concatenate([possible[inner], possible[inner]])
    return nearest, sums, counts


def _trees(row: pa.StructArray) -> Iterator[dict]:
    """The trees of one block, in part order."""
    names = [f.name for f in TREE]
    for part in range(len(row)):
        yield {name: row.field(name)[part].values.to_numpy(zero_copy_only=False) for name in names}


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             scale: float = 256.0) -> tuple[DataFrame, np.ndarray]:
    """(rows with ``codes`` and ``error``, codebooks): each vector as one byte per part, an index into a codebook.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components become ``floor(scale * x)``, exact below 2**24. A
    codebook begins as that part of the vectors with the smallest ids; each
    round moves every entry to the floor of its parts' mean, and unused entries
    stay. ``error`` is the squared distance between a vector and its entries.

    Rows whose vector is null or holds a null or non-finite component are left
    out. A null id sorts last; repeated rows each count and each return. What
    shorter vectors lack counts as zero. Codebooks have the shape (parts,
    entries, components); with fewer vectors they have fewer entries, and an
    empty table gives no rows and no entries.
    """
    usable, width = whole_vectors(vectors, lambda x: F.floor(F.lit(float(scale)) * x), parts)
    size = width // parts
    first = usable.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, size).transpose(1, 0, 2)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, BLOCK):
            if batch.num_rows and size:
                points = matrix(batch.column("vector"), width).reshape(-1, parts, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("vec_id")], pa.list_(pa.int64())), pa.array([batch.column("label")], pa.list_(pa.int64())),
                     pa.array([[plant(points[:, p]) for p in range(parts)]], pa.list_(TREE))],
                    names=["vec_id", "label", "trees"])

    blocks = staged(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").mapInArrow(
        build, f"vec_id array<bigint>, label array<bigint>, trees {TREE_SQL}"), "part_trees")

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, codebooks.shape[1], size + 1), np.int64)
        for batch in batches:
            for row in batch.column("trees"):
                for part, tree in enumerate(_trees(row.values)):
                    _, sums, counts = owners(tree, codebooks[part])
                    found[part] += np.column_stack([counts, sums])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["slot", "value"])

    for _ in range(rounds if codebooks.size else 0):
        sums = numbered_sums(blocks.select("trees").mapInArrow(moved, "slot long, value long"))
        total = np.array([sums[i] for i in range(len(sums))], np.int64).reshape(parts, -1, size + 1)
        used = total[:, :, :1] > 0
        codebooks = np.where(used, total[:, :, 1:] // np.where(used, total[:, :, :1], 1), codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*(batch.column(c) for c in ("vec_id", "label", "trees"))):
                codes, error = np.empty((len(ids.values), parts), np.uint8), np.zeros(len(ids.values), np.int64)
                for part, tree in enumerate(_trees(row.values)):
                    nearest, _, _ = owners(tree, codebooks[part])
                    codes[tree["order"], part] = nearest
                    error[tree["order"]] += ((tree["points"].reshape(-1, size) - codebooks[part][nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    names=["vec_id", "label", "codes", "error"])

    return blocks.mapInArrow(assign, "vec_id long, label long, codes binary, error long"), codebooks
