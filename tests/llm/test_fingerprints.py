import random

import numpy as np
import pandas as pd

from replenish.llm.fingerprints import add_fingerprints, alike, fit_lexicon, likeness


def corpus(n=400):
    """Made-up texts of very different length over a common vocabulary, with copies and odd rows."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioubcdfg") for _ in range(4))
    texts = [" ".join(["the"] + [word() for _ in range(rng.choice([20, 100, 1000]))]) for _ in range(n)]
    return texts + [texts[0]] * 100 + [None, "", "?!", "a", "ÄÖ 1"]


def edit(text, other):
    """The last quarter replaced by the start of another text."""
    return text[: len(text) - len(text) // 4] + other[: len(text) // 4]


def test_edited_texts_stay_alike_and_others_do_not(spark):
    texts = corpus()
    rows = [(k, t, edit(t or "", texts[k - 1] or ""), "x", 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, fingerprint string, n int").repartition(7)
    lexicon = fit_lexicon(docs)
    found = add_fingerprints(add_fingerprints(docs, lexicon), lexicon, "edited", "other").withColumn("near", likeness("fingerprint", "other"))
    assert sorted(found.columns) == sorted([*docs.columns, "other", "near"])
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(texts) and {got[k]["text"] for k in got} == set(texts)
    by_text = {}
    for r in got.values():
        assert by_text.setdefault(r["text"] or "", r["fingerprint"]) == r["fingerprint"]
    assert len(set(by_text.values())) == len(by_text)
    near = np.array([got[k]["near"] for k in range(400)])
    others = alike(pd.Series([got[k]["fingerprint"] for k in range(399)]), pd.Series([got[k + 1]["fingerprint"] for k in range(399)]))
    assert near.mean() > 0.6 and (near > 0.2).mean() > 0.97
    assert others.mean() < 0.05 and (others > 0.2).mean() < 0.03
    assert all(0 <= x <= 1 for x in [*near, *others])


def test_lexicon_is_the_middle_band(spark):
    common = [(k, f"everywhere half{k % 2} tenth{k % 100} rare{k}") for k in range(1000)]
    assert len(fit_lexicon(spark.createDataFrame(common, "doc_id long, text string"))) == 100
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert len(fit_lexicon(empty)) == 0
    assert add_fingerprints(empty, fit_lexicon(empty)).count() == 0
