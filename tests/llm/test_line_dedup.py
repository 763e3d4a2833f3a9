import random
from collections import defaultdict

import pytest

from replenish.llm import line_dedup

SCHEMA = "doc_id long, text string, source string, line string"


def rows():
    """Made-up pages: `footer` on every site, a copied page on every site, `rare` on few sites."""
    out = []
    for k in range(60):
        out.append((k, f"page {k} says {prose(k, 6)}\n footer \n\n" + ("rare" if k % 10 < 3 else "x" * k), f"s{k % 10}", None))
    out += [(100 + k, "a long page copied to every site without a change\nits second line\nfooter", f"s{k % 10}", "x") for k in range(30)]
    out += [(200, None, "s1", None), (201, "", None, None), (202, "footer", None, None), (203, "\n\n", "s2", None), (204, "rare", None, None)]
    return out + [(None, "without an id\nfooter", "s3", None), (1, "with the id of another\nfooter", "s4", None)]


def sequences(lines, judged):
    """Three-word sequences of a text that don't touch the judged line; all words, if they are fewer."""
    words = [(word, line.strip(" ") == judged) for line in lines for word in line.split()]
    runs = [words[k : k + 3] for k in range(max(len(words) - 2, 1))] if words else []
    return {tuple(w for w, _ in run) for run in runs if not any(inside for _, inside in run)}


def on_sites(found, min_sites):
    """Whether `min_sites` sites have a document each, no two of them copies: every pair compared, every choice tried in turn."""
    groups = []
    for site, grams in found:
        same = next((g for g in groups if g[0] == grams or 3 * len(g[0] & grams) > len(g[0] | grams)), None)
        groups.append((grams, {site})) if same is None else same[1].add(site)
    taken = {}

    def place(k, tried):
        for site in groups[k][1] - tried:
            tried.add(site)
            if site not in taken or place(taken[site], tried):
                taken[site] = k
                return True
        return False

    return sum(place(k, set()) for k in range(len(groups))) >= min_sites


def expected(data, min_sites=8):
    uses = defaultdict(list)
    for _, text, site, _ in data:
        lines = (text or "").split("\n")
        for line in {x.strip(" ") for x in lines} - {""} if site else ():
            uses[line].append((site, sequences(lines, line)))
    gone = {line for line, found in uses.items() if on_sites(found, min_sites)}
    return gone, [(k, None if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in gone)) for k, t, _, _ in data]


@pytest.mark.parametrize("set_size", [0, 1000])
def test_matches_exact_counts(spark, monkeypatch, set_size):
    monkeypatch.setattr(line_dedup, "SET_SIZE", set_size)
    gone, texts = expected(rows())
    assert gone == {"footer"}
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = line_dedup.remove_boilerplate(docs)
    assert out.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str) == sorted(texts, key=str)


def prose(seed, n):
    """Made-up text of `n` words."""
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(n))


def gone_from(spark, pages):
    """The lines that are removed from pages (text, source)."""
    docs = spark.createDataFrame([(k, text, site, None) for k, (text, site) in enumerate(pages)], SCHEMA)
    out = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.remove_boilerplate(docs).collect()}
    return {line for k, (text, _) in enumerate(pages) for line in text.split("\n") if line not in out[k]}


@pytest.mark.parametrize("part", [10, 1000])
def test_many_copies_do_not_keep_boilerplate(spark, monkeypatch, part):
    monkeypatch.setattr(line_dedup, "PART", part)
    copies = [(f"{prose('a', 30)}\n{prose('b', 20)}\nfooter", f"s{k % 20}") for k in range(500)]
    # Each near copy has another word in its longest line.
    near = [(f"{prose('c', 15)} new{k} {prose('d', 15)}\n{prose('e', 20)}\nfooter", f"s{k % 20}") for k in range(300)]
    pages = [(f"{prose(k, 12)}\nfooter", f"s{k % 20}") for k in range(300)]
    assert gone_from(spark, copies + near + pages) == {"footer"}
    assert gone_from(spark, copies + near) == set()


def test_one_site_with_most_documents_hides_no_other(spark):
    most = [(f"{prose(k, 12)}\nfooter", "s0") for k in range(3000)]
    others = [(f"{prose(-k, 12)}\nfooter", f"s{k}") for k in range(1, 8)]
    assert gone_from(spark, most + others) == {"footer"}
    assert gone_from(spark, most + others[1:]) == set()


def test_sites_count_once_per_group_of_copies():
    page = lambda k, site: (site, frozenset(range(100 * k, 100 * k + 40)))
    enough = lambda found, n: line_dedup.spread(found, n) is None
    # Eight pages on one site, one of them copied to seven others: two documents on two sites at most.
    one_site = [page(k, "a") for k in range(8)] + [page(0, f"s{k}") for k in range(7)]
    assert enough(one_site, 2) and not enough(one_site, 3)
    # Three pages, each on the same three sites.
    assert enough([page(k, site) for k in range(3) for site in "abc"], 3)


def test_parts_say_all_about_their_documents():
    rng = random.Random(9)
    for _ in range(300):
        n_sites, n_pages = rng.choice([3, 9, 40]), rng.choice([3, 9, 40])
        found = [(f"s{int(n_sites * rng.random() ** 3)}", frozenset([int(n_pages * rng.random() ** 3)])) for _ in range(rng.choice([10, 60, 200]))]
        whole = line_dedup.spread(found, 5)
        parts = [line_dedup.spread(found[k::4], 5) for k in range(4)]
        merged = None if None in parts else line_dedup.spread([x for part in parts for x in part], 5)
        assert (merged is None) == (whole is None)
        assert whole is None or len(whole) <= 2 * 5 * 5


def test_long_boilerplate(spark):
    notices = [prose(word, 60) for word in ("notice", "licence")]
    assert gone_from(spark, [(f"{prose(k, 8)}\n{notices[0]}", f"s{k % 10}") for k in range(40)]) == {notices[0]}
    assert gone_from(spark, [("\n".join([prose(k, 80), *notices]), f"s{k % 10}") for k in range(40)]) == set(notices)


def test_empty_table(spark):
    assert line_dedup.remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0
