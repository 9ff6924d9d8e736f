"""Quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of whole texts are cut into histogram bins, so that a split is found
from sums per bin. Trees are complete and stored as flat arrays, level by level,
which lets numpy take all rows of a batch down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sitelens.llm.storage import staged
from sitelens.llm.training import MOST_TRAINING_ROWS, by_batch, labelled_sample

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\x0b\f", "\n",
           ".,;:", "!", "?", "|", "#*$%&", "<>{}[]()", "/\\=_@", "\"'"]


def _class_of_byte() -> np.ndarray:
    table = np.full(256, len(CLASSES))
    for i, characters in enumerate(CLASSES):
        table[list(characters.encode())] = i
    table[128:] = len(CLASSES) + 1
    return table


CLASS_OF_BYTE = _class_of_byte()


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of numbers per text; a null text counts as empty."""
    out = np.zeros((len(texts), len(CLASSES) + 2 + 7), np.float32)
    for row, text in zip(out, texts):
        raw = (text or "").encode("utf-8", "replace")
        if not raw:
            continue
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        shares = np.bincount(CLASS_OF_BYTE, counts, len(CLASSES) + 2) / len(raw)
        words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
        n = max(1, len(words))
        row[:len(shares)] = shares
        row[len(shares):] = (len(words), len(raw) / n, len(set(words)) / n, max(map(len, words), default=0),
                             len(lines) / n, len(set(lines)) / max(1, len(lines)),
                             len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2))
    return out


@dataclass
class Trees:
    """Complete trees of one depth: node i has children 2i+1 and 2i+2; leaves are the last level."""

    depth: int
    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
          least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost trees on log loss. Without rows every score is one half."""
    inner, last = 2 ** depth - 1, 2 ** depth
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, last))
    mean = (y.sum() + 1) / (len(y) + 2)
    model = Trees(depth, float(np.log(mean / (1 - mean))), features, limits, leaves)
    if not len(y):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    total, width = np.full(len(y), model.start), x.shape[1]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            place = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(place, np.repeat(slope, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(weight, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, at in enumerate(best):
                f, b = divmod(int(at), bins)
                if gain[i, f, b] > 1e-6 and b < len(edges[f]):
                    features[t, first + i], limits[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[t, node]] > limits[t, node])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, last) / (np.bincount(leaf, weight, last) + ridge)
        total += leaves[t, leaf]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column,
                  most: int = MOST_TRAINING_ROWS) -> DataFrame:
    """doc_id and ``score`` (0 to 1, higher for better texts) of every row of ``docs``.

    Labels are learnt from rows of ``labels`` (doc_id, quality) that satisfy
    ``learn_from``, from ``most`` of them at most. Only the text decides a score.
    """
    facts = staged(by_batch(docs.select("doc_id", "text"), statistics, "text", "facts"), "quality")
    known = labelled_sample(facts, labels, "quality", learn_from, most).select("facts", "label").toPandas()
    x = np.stack(known["facts"]) if len(known) else np.zeros((0, 1), np.float32)
    model = train(x, known["label"].to_numpy(np.float64))

    def run(batches):
        for batch in batches:
            facts = batch.column("facts")
            x = facts.flatten().to_numpy().reshape(len(facts), -1) if len(facts) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return facts.select("doc_id", "facts").mapInArrow(run, f"doc_id {facts.schema['doc_id'].dataType.simpleString()}, score double")
