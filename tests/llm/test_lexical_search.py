import math
import random
import re
from collections import Counter

import pytest

from replenish.llm import lexical_search
from replenish.llm.lexical_search import search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def corpus():
    """Made-up texts over a vocabulary with common and rare words, many copies, and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcde") for _ in range(min(1 + int(rng.expovariate(0.5)), 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 5, 30, 300]))) for _ in range(500)]
    texts += [texts[3]] * 150 + [None, "", "!!! ,", "Äb a1 É9", "äb A1 é9", "x" * 3000, "common " * 2000]
    rng.shuffle(texts)
    docs = [(k * 7 % 1013, t) for k, t in enumerate(texts)]
    queries = [(k, " ".join(word() for _ in range(rng.choice([1, 3, 40])))) for k in range(30)]
    queries += [(100, None), (101, ""), (102, "Äb a1"), (103, "unknownword"), (104, texts[10]), (105, "common a"), (106, texts[3])]
    return docs, queries


@pytest.mark.parametrize("bucket, block", [(4096, 200_000), (16, 60)])
def test_matches_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs, queries = corpus()
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, terms string").repartition(6)
    found = search(table, spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries)


def test_repeated_rows_and_null_ids(spark):
    docs = [(1, "red fox"), (1, "red fox"), (None, "red"), (2, "blue"), (3, "grey owl")]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(5, "fox"), (5, "red"), (None, "owl")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, [(5, "red fox")])


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
