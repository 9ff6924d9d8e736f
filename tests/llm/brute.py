"""Plain versions of the operators, row by row, to compare results with."""

import hashlib
import re
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_set(text):
    words = WORD.findall(lowered(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def jaccard_components(rows):
    """{doc_id: (set size, smallest linked doc_id)} for rows of unique (doc_id, text)."""
    sets = {i: shingle_set(t) for i, t in rows}
    holders, top = {}, {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in sorted(sets):
        shared = Counter(j for s in sets[i] for j in holders.get(s, ()))
        for j, n in shared.items():
            if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                top[b] = a
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


def backoff_scores(texts, learnt, discount=0.5):
    """log10 of each text's probability, word by word, under a model of the runs of up to 3 words in ``learnt``."""
    split = lambda t: [*WORD.findall(lowered(t)), None]
    counts = Counter(tuple(w[i:i + n]) for w in map(split, learnt) for n in (1, 2, 3) for i in range(len(w) - n + 1))
    singles = [n for gram, n in counts.items() if len(gram) == 1]
    total, arcs, weights = sum(singles) + len(singles) + 1, {}, {}
    for gram, n in counts.items():
        if len(gram) > 1 and n >= 2:
            arcs.setdefault(gram[:-1], {})[gram[-1]] = (n - discount) / counts[gram[:-1]]

    def chance(context, word):
        if not context:
            return (counts[(word,)] + 1) / total
        if word in arcs.get(context, {}):
            return arcs[context][word]
        if context in arcs and context not in weights:
            own = arcs[context]
            weights[context] = max(1 - sum(own.values()), 1e-6) / max(1 - sum(chance(context[1:], w) for w in own), 1e-6)
        return weights.get(context, 1) * chance(context[1:], word)

    return [sum(np.log10(chance(tuple(w[max(0, i - 2):i]), w[i])) for i in range(len(w))) for w in map(split, texts)]


def rule_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def source_targets(sizes, weights=(5, 2, 1)):
    """Share out 150 % of all sizes, again and again, until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        open_ -= full
    return target


def nearest(rows, every, k):
    ids = [i for i, _ in rows]
    vectors = np.array([np.floor(256 * np.asarray(v, float)) for _, v in rows]).astype(int)
    out = []
    for i, v in zip(ids, vectors):
        if i % every == 0:
            best = sorted((-int(s), j) for s, j in zip(vectors @ v, ids) if j != i)[:k]
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(best)]
    return sorted(out)


def base_secrets(text):
    text = text or ""
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A)
        if len(m[2]) >= 8]
    for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text)
                  if m.end() - m.start() >= least]
    return ",".join(x[2] for x in sorted(found))


def turn_digests(turns):
    """(number, digest of turns, learned length, digest of learned text) for (role, text) in order."""
    whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
    learned = "".join(t or "" for r, t in turns if r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha(whole), len(learned), sha(learned)
