import random

import pytest

from replenish.llm import suffix_dedup
from replenish.llm.suffix_sort import repeated_windows, suffix_array

SIZE = 24


def brute_force(rows, size=SIZE):
    seen = {}
    raw = {k: (t or "").encode() for k, t in rows}
    for k, text in raw.items():
        for at in range(len(text) - size + 1):
            seen.setdefault(text[at : at + size], []).append((k, at))
    gone = {k: bytearray(len(t)) for k, t in raw.items()}
    for places in seen.values():
        for k, at in places if len(places) > 1 else []:
            gone[k][at : at + size] = b"\1" * size
    out = {}
    for k, text in raw.items():
        kept = bytes(b for b, g in zip(text, gone[k]) if not g)
        out[k] = (kept, len(text), sum(gone[k]), len([x for x in bytes(gone[k]).split(b"\0") if x]))
    return out


def rows():
    """Made-up texts with shared passages, periodic stretches, copies and edits."""
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    passages = [text(n) for n in (20, 24, 30, 60, 200)]
    out = [None, "", "short", "ab" * 60, "x" * 23, "y" * 24, "z" * 25, "ab" * 40 + "c"]
    for _ in range(60):
        out.append(text(rng.randint(0, 80)) + rng.choice(passages) + text(rng.randint(0, 50)) + rng.choice(passages)[rng.randint(0, 9) :])
    out += [out[20], out[21][:-3] + "q", out[22][3:]]
    return list(enumerate(out))


def test_suffix_array():
    rng = random.Random(1)
    for n in range(60):
        text = bytes(rng.choice(b"aab\0") for _ in range(n))
        assert suffix_array(text, n + 1) == sorted(range(n), key=lambda k: text[k:])
    assert repeated_windows([b"abcabc", b"xbca"], 3) == [[0, 1, 3], [1]]


@pytest.mark.parametrize(("many", "block"), [(0, 4), (0, 16), (200, 16)])
def test_matches_brute_force(spark, monkeypatch, many, block):
    monkeypatch.setattr(suffix_dedup, "MANY", many)
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    docs = spark.createDataFrame(rows(), "doc_id long, text string").selectExpr("*", "1 AS first", "2 AS anchor").repartition(4)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in suffix_dedup.remove_repeats(docs, SIZE).collect()}
    assert got == brute_force(rows())


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
