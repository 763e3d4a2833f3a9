import random
import re

from pyspark.sql import functions as F

from replenish.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    out = {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            g = words(item)
            n = min(window, len(g))
            grams = {tuple(g[k : k + n]) for k in range(len(g) - n + 1)} if g else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in grams:
                    hit |= set(range(k, k + n))
                    found.add(item_id)
        out[doc_id] = (len(w), len(hit), sorted(found))
    return out


def sample():
    rng = random.Random(1)
    vocabulary = ["a", "of", "The", "Ärger", "x1", "straße", "né", "tion"] + [f"w{k}" for k in range(20)]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))
    items = [(k, text(rng.randint(13, 30))) for k in range(8)] + [(8, "of The")]
    docs = [(k, text(rng.randint(0, 40)) + " " + rng.choice(items)[1].title() + "; " + text(rng.randint(0, 200))) for k in range(0, 40) if k % 3]
    docs += [(100, None), (101, ""), (102, "of the"), (103, items[0][1]), (104, "--- a b")]
    return docs, items + [(9, None), (10, "..."), items[0]]


def frames(spark):
    docs, items = sample()
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), docs, items


def test_matches_brute_force(spark):
    docs, items, doc_rows, item_rows = frames(spark)
    found = decontaminate.contamination(docs.withColumn("item_id", F.lit(5)).withColumn("row", F.lit(1)), items).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in found} == brute_force(doc_rows, item_rows)


def test_more_words_than_fit_a_set(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "SET_SIZE", 2)
    monkeypatch.setattr(decontaminate, "BROADCAST_ROWS", 2)
    test_matches_brute_force(spark)


def test_removal(spark):
    docs, items, doc_rows, item_rows = frames(spark)
    expected = brute_force(doc_rows, item_rows)
    kept = {r["doc_id"] for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert kept == {k for k, (n, hit, _) in expected.items() if not (hit and 20 * hit >= n)}
    cut = {r["doc_id"]: r["text"] for r in decontaminate.cut_passages(docs, items).collect()}
    assert cut[100] is None and cut[104] == "--- a b"
    assert {k: len(words(t)) for k, t in cut.items()} == {k: n - hit for k, (n, hit, _) in expected.items()}


def test_empty_tables(spark):
    docs, items, doc_rows, _ = frames(spark)
    assert decontaminate.contamination(docs.limit(0), items).count() == 0
    assert {r["n_hit"] for r in decontaminate.contamination(docs, items.limit(0)).collect()} == {0}
