"""Repeated substrings of a short text, by a suffix array that is sorted in two stages."""

from __future__ import annotations


def suffix_array(text: bytes, depth: int) -> list[int]:
    """Starts of all suffixes, ordered by at least their first `depth` bytes.

    Only suffixes smaller than their successors are sorted directly. A scan over
    the buckets of first bytes then puts each other suffix in its place, right
    after the scan has met its successor.
    """
    n = len(text)
    smaller = bytearray(n + 1)
    for k in range(n - 2, -1, -1):
        smaller[k] = text[k] < text[k + 1] or (text[k] == text[k + 1] and smaller[k + 1])
    counts = [0] * 257
    for byte in text:
        counts[byte + 1] += 1
    for byte in range(256):
        counts[byte + 1] += counts[byte]
    order = [-1] * n
    ends = counts[1:]
    for k in sorted((k for k in range(n) if smaller[k]), key=lambda k: text[k : k + depth], reverse=True):
        ends[text[k]] -= 1
        order[ends[text[k]]] = k
    fronts = counts[:256]

    def place(k: int) -> None:
        order[fronts[text[k]]] = k
        fronts[text[k]] += 1

    if n:
        place(n - 1)
    for at in range(n):
        if (k := order[at] - 1) >= 0 and not smaller[k]:
            place(k)
    return order


def repeated_windows(texts: list[bytes], size: int) -> list[list[int]]:
    """For each text, the starts of its windows of `size` bytes that occur elsewhere in it or in another text."""
    joined = b"\n".join(texts)
    owner, begin, at = [], [], 0
    for k, text in enumerate(texts):
        begin.append(at)
        owner += [k] * max(len(text) - size + 1, 0) + [-1] * (min(len(text), size - 1) + 1)
        at += len(text) + 1
    found: list[list[int]] = [[] for _ in texts]
    before, marked = -1, False
    for k in suffix_array(joined, size):
        if owner[k] < 0:
            continue
        same = before >= 0 and joined[before : before + size] == joined[k : k + size]
        if same and not marked:
            found[owner[before]].append(before - begin[owner[before]])
        if same:
            found[owner[k]].append(k - begin[owner[k]])
        before, marked = k, same
    return [sorted(x) for x in found]
