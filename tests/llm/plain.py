"""Slow single-process versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def groups(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest id that links lead to, for each id."""
    root = {i: i for i in ids}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts: dict[tuple, int] = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash(docs: list[tuple[int, str | None]]) -> dict[int, tuple[str, int]]:
    codes = {i: fingerprint(t) for i, t in docs}
    ids = sorted(codes)
    values = np.array([codes[i] for i in ids], dtype=np.uint64)
    links = [
        (ids[a], ids[b]) for a in range(len(ids))
        for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 3).tolist() if a < b
    ]
    found = groups(ids, links)
    return {i: (f"{codes[i]:016x}", found[i]) for i in ids}


def repeats(docs: list[tuple[int, str | None]], window: int = 50) -> dict[int, tuple[int, int, str]]:
    """n_words, n_removed and kept words of each document."""
    first: dict[tuple, int] = {}
    done = {}
    for doc_id, text in sorted(docs):
        words = WORD.findall(text or "")
        gone: set[int] = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), doc_id) < doc_id:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(words) if i not in gone]
        done[doc_id] = (len(words), len(gone), " ".join(kept))
    return done


def vectors(rows: list[tuple[int, object, object]], min_cosine: float = 0.98) -> dict[int, tuple[int, int]]:
    """n_links and component of each ``vec_id, label, vector``."""
    sound = [
        (i, label, np.array(v, dtype=np.float64)) for i, label, v in rows
        if label is not None and v is not None and None not in list(v) and np.isfinite(np.array(v, dtype=float)).all() and np.any(v)
    ]
    links = []
    for k, (i, label, v) in enumerate(sound):
        for j, other, w in sound[:k]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= min_cosine:
                links.append((i, j))
    found = groups([r[0] for r in rows], links)
    return {r[0]: (sum(r[0] in link for link in links), found[r[0]]) for r in rows}
