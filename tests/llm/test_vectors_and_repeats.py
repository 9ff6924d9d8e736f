"""Repeated passages, whitening and vector codes against plain versions, on made-up rows that include odd ones."""

import hashlib
import random

import numpy as np
import pytest

from sitelens.llm import part_codes, repeats, whitening

# Columns named like those that the operators add.
VECTORS = "vec_id long, embedding array<float>, label int, vector string, slot int"
DOCS = "doc_id long, text string, hash string, key string, spans int"


def without_repeats(rows, length):
    """(id, removed bytes, runs, digest of the rest) per row, by looking up every string of ``length`` bytes."""
    texts = [(repeats.LAST if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            first[text[at:at + length]] = min(i, first.get(text[at:at + length], i))
    found = []
    for i, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = True
        rest = np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()
        found.append((i, int(gone.sum()), int((gone & ~np.roll(gone, 1)).sum()), hashlib.sha256(rest).hexdigest()))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    prose = [" ".join(f"word{rng.randrange(300)}" for _ in range(rng.randrange(5, 90))) for _ in range(50)]
    passage = "a passage that many of these made-up documents hold, é included"
    made = prose + [p[:len(p) // 2] + passage + p[len(p) // 2:] for p in prose]
    made += [passage, passage[:49], passage[:50], "", None, "x" * 3000, "y" + "x" * 500, "ab" * 400, "\0" * 70 + "z", "\0" * 60, prose[0]]
    rows = list(enumerate(made))
    rng.shuffle(rows)
    return rows + rows[:3] + [(7, "another text of id 7 " + passage), (None, passage), (None, prose[3])]


@pytest.mark.parametrize("key_documents", [repeats.KEY_DOCUMENTS, 3])
def test_repeats_are_removed(spark, texts, monkeypatch, key_documents):
    monkeypatch.setattr(repeats.repeated_spans, "__defaults__", (50, key_documents))
    docs = spark.createDataFrame([(*r, "h", "k", 1) for r in texts], DOCS).repartition(5)
    found = repeats.remove_repeats(docs).collect()
    assert sorted((repeats.LAST if r.doc_id is None else r.doc_id, sum(x["size"] for x in r.removed), len(r.removed),
                   hashlib.sha256(r.kept).hexdigest()) for r in found) == without_repeats(texts, 50)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_pieces_hold_each_string_once():
    rng = np.random.default_rng(2)
    sizes = np.array([0, 49, 50, 51, 400, 0, 3000, 120])
    data, offsets = rng.integers(97, 100, sizes.sum()).astype(np.uint8), np.append(0, sizes.cumsum())
    for chunk in (64, 1000, repeats.CHUNK):
        repeats.CHUNK, before = chunk, repeats.CHUNK
        held = [(t, s + i) for text, start, strings, _ in repeats.cut(data, offsets, 50)
                for t, s, n in zip(text, start, strings) for i in range(n)]
        repeats.CHUNK = before
        assert sorted(held) == [(t, p) for t, size in enumerate(sizes) for p in range(offsets[t], offsets[t] + size - 49)]


@pytest.mark.parametrize("together", [repeats.SUFFIXES, 2])
def test_maximal_repeats_list_all_occurrences(monkeypatch, together):
    monkeypatch.setattr(repeats, "SUFFIXES", together)
    stem = b"sixteen bytes or"
    texts = [b"x" + stem + b"cdey", b"z" + stem + b"cdew", b"z" + stem + b"q", stem + b"cde"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0] + [len(t) for t in texts])
    found = sorted((size, bytes(data[at[0]:at[0] + size]), len(at)) for size, at in repeats.maximal_repeats(data, offsets, 16))
    assert found == [(16, stem, 4), (17, b"z" + stem, 2), (19, stem + b"cde", 3)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in v], i % 5 or None, "v", 0) for i, v in enumerate(rng.normal(size=(300, 20)) * 0.2)]
    rows += [rows[5], rows[5], (400, rows[7][1], 3, "v", 0), (None, rows[8][1], 1, "v", 0), (401, None, 1, "v", 0),
             (402, [1.0, None] * 10, 1, "v", 0), (403, [float("nan")] * 20, 1, "v", 0), (404, [float("inf")] * 20, 1, "v", 0),
             (405, [0.5] * 7, 1, "v", 0), (406, [], 1, "v", 0)]
    return spark.createDataFrame(rows, VECTORS)


def usable(vectors, scale, width):
    """(ids, whole-number vectors) of the rows that take part."""
    rows = [r for r in vectors.collect() if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return [r.vec_id for r in rows], np.floor(scale * np.array([r.embedding + [0.0] * (width - len(r.embedding)) for r in rows])).astype(int)


def test_whitening(vectors):
    ids, x = usable(vectors, 64, 20)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = whitening.whiten(vectors).toPandas()
    assert len(found) == 16 * len(ids) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9
    assert sorted(found[found["component"] == 1]["deviation"].map(int)) == sorted(((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1))
    for component in (1, 16):
        part = found[found["component"] == component]
        plain = (x - fit.mean(axis=0)) @ axes[:, -component] / np.sqrt(values[-component])
        assert np.allclose(sorted(part["whitened"].abs()), sorted(np.abs(plain)))
        assert np.allclose(part["explained"], values[-component] / values.sum())


def test_whitening_without_variance(vectors):
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.filter("vec_id = 5")).count() == 0
    assert whitening.whiten(vectors.filter("vec_id in (5, 6)")).count() == 4  # three rows of id 5, one component


@pytest.mark.parametrize("values", [np.linspace(1, 2, 30), np.repeat([5.0, 3.0, 1.0], 10), 1 + 1e-9 * np.arange(30),
                                    np.append([1, 1 + 1e-12], np.linspace(0, 0.5, 28)), np.zeros(30)])
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(30, 30)))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.eigenvectors(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.allclose(axes.T @ axes, np.eye(30), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13)


def plain_codes(ids, x, entries, rounds):
    """(codes, errors, codebooks) of k-means that compares every part with every entry."""
    x = x.reshape(len(x), 16, -1)
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, x[i].ravel().tolist()))
    books = x[order[:entries]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part in range(16 if turn < rounds else 0):
            for entry in set(codes[:, part]):
                of = x[codes[:, part] == entry, part]
                books[part, entry] = of.sum(axis=0) // len(of)
    return codes, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("entries", [64, 1000 // 4])
def test_vector_codes(vectors, entries):
    ids, x = usable(vectors, 256, 32)
    codes, errors, books = plain_codes(ids, x, entries, 2)
    found, codebooks = part_codes.compress(vectors.repartition(3), entries=entries)
    assert (codebooks == books).all()
    assert sorted(((r.vec_id, bytes(r.codes), r.error) for r in found.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1])) == sorted(
        ((i, bytes(c.astype(np.uint8)), e) for i, c, e in zip(ids, codes, errors)), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_vector_codes_of_few_vectors(vectors):
    found, codebooks = part_codes.compress(vectors.limit(0))
    assert found.count() == 0 and codebooks.size == 0
    found, codebooks = part_codes.compress(vectors.filter("vec_id < 3"))
    assert {r.error for r in found.collect()} == {0} and codebooks.shape[:2] == (16, 3)
