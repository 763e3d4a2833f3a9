import random
import re

from pyspark.sql import functions as F

from replenish.llm.components import connected_components
from replenish.llm.jaccard_join import keep_one, near_duplicates


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def brute_force(rows):
    sets = {k: shingle_set(t) for k, t in rows}
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in sets}


def rows():
    """Made-up texts: families of edited copies, a passage that many share, short and empty texts."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + rng.choice("aeiou") + rng.choice("klmnop")
    texts, passage = [None, "", " \n", "one", "ONE", "one  two", "one two", "Été", "été"], [word() for _ in range(40)]
    for size in (8, 20, 60, 60, 150, 400):
        base = [word() for _ in range(size)]
        for copy in range(25):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                text[rng.randrange(size)] = word()
            texts.append(" ".join(text[: size - rng.randint(0, size // 10)]).title())
    for k in range(40):
        texts.append(" ".join([word() for _ in range(k)] + passage))
    rng.shuffle(texts)
    return [(k * 7 % 1009, t) for k, t in enumerate(texts)]


def test_matches_brute_force(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string").withColumn("node", F.lit("x")).withColumn("n", F.lit(0)).repartition(5)
    want = brute_force(rows())
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == want
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in want.values()})


def test_repeated_rows_and_null_ids(spark):
    long = "a b c d e f g h i j k l m n o p q r s t"
    rows = [(1, long), (1, long), (None, long + " u"), (2, "one two"), (None, "alone here"), (None, "Alone  here"), (3, "x y"), (3, "other"), (4, None), (4, ""), (None, "")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, _node long").withColumnRenamed("_node", "n")
    got = sorted((str(r["doc_id"]), (r["text"] or "").lower().split()) for r in keep_one(docs).collect())
    want = [(1, long), (2, "one two"), (None, "alone here"), (3, "x y"), (3, "other"), (4, ""), (4, ""), (None, "")]
    assert got == sorted((str(i), t.split()) for i, t in want)
    near = [(r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()]
    assert near.count((1, 1)) == 2 and (None, 1) in near and near.count((None, None)) == 3


def test_texts_whose_sums_agree_stay_apart(spark):
    # Two words of 2048 letters that a polynomial modulo 2**64 can't tell apart, whatever its base.
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    docs = spark.createDataFrame([(1, one), (2, other), (3, other)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 2}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chain_and_star(spark):
    edges = [(k, k + 1) for k in range(60)] + [(1000, 1000 + k) for k in range(50)] + [(5, 5), (2000, 2001), (2001, 2000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).groupBy("component").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    assert sorted(r["nodes"] for r in found.collect()) == [list(range(61)), list(range(1000, 1050)), [2000, 2001]]
