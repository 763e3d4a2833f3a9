import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from replenish.llm import pieces, sentence_pieces
from replenish.llm.text_arrays import chunks

SMALL = [("<unk>", 0.0), *((f"<0x{k:02X}>", 0.0) for k in range(256)), ("▁", -5.0), ("a", -3.0), ("b", -3.5), ("ab", -4.0), ("▁a", -4.5), ("ba", -6.0), ("aba", -8.0), ("é", -4.0), ("▁▁", -1e9)]


def all_segmentations(vocabulary, text):
    """Every way to spell `text`, with its score, best first."""
    if not text:
        return [(0.0, ())]
    out = []
    for raw, (k, score) in vocabulary.edges.items():
        if text.startswith(raw):
            out += [(score + s, (k, *rest)) for s, rest in all_segmentations(vocabulary, text[len(raw) :])]
    return sorted(out, key=lambda x: -x[0])


@pytest.mark.parametrize("long", [0, 4, 96])
def test_n_best_of_whole_texts(monkeypatch, long):
    monkeypatch.setattr(pieces, "LONG", long)
    vocabulary = pieces.Vocabulary(SMALL)
    rng = random.Random(2)
    texts = ["", "é", " ", "ab\nab", "▁a"] + ["".join(rng.choice("aab ") for _ in range(rng.randint(1, 9))) for _ in range(40)]
    raw = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    ids, ends, scores, others = vocabulary.segment(np.frombuffer(b"".join(raw), np.uint8), offsets, 4)
    for k, text in enumerate(raw):
        want = all_segmentations(vocabulary, text.replace(b" ", b"\xff"))
        best = tuple(ids[ends[k] : ends[k + 1]])
        assert vocabulary.decode(np.array(best, dtype=int)).tobytes() == text
        got = [(scores[k], best)]
        for score, changes in others[k]:
            new = list(best)
            for first, count, piece_ids in reversed(changes):
                new[first : first + count] = piece_ids
            got.append((score, tuple(new)))
        assert np.allclose([s for s, _ in got], [s for s, _ in want[:4]])
        assert len(set(got)) == len(got) and all(any(g == w and abs(s - t) < 1e-6 for t, w in want) for s, g in got)


def test_documents_round_trip(spark):
    texts = [None, "", "Größe  and\n\ttabs ▁ 日本 🙂", "x" * 5000 + " y", "The quick brown fox. " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = sentence_pieces.read_pieces()
    encoded = sentence_pieces.encode(docs, vocabulary).persist()
    assert all(r["decodes"] for r in encoded.collect())
    assert {r["doc_id"]: r["text"] for r in sentence_pieces.decode(encoded, vocabulary).collect()} == {k: t or "" for k, t in enumerate(texts)}
    assert sentence_pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_memory_follows_the_chunk_and_not_the_batch():
    """Made-up texts, 4 MB in one batch."""
    rng = random.Random(5)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    vocabulary = pieces.Vocabulary(SMALL)
    tracemalloc.start()
    try:
        for _, data, offsets in chunks(batch):
            vocabulary.segment(data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 80e6
    finally:
        tracemalloc.stop()
