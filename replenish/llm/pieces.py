"""Segmentation of text into the pieces of a given SentencePiece vocabulary.

Pieces never reach over a space, so a text falls into units, and each distinct
unit is segmented once. Forward Viterbi scores, computed for all units at once,
give the best segmentation. They are also the exact heuristic of a backward A*
search that lists the next best ones.
"""

from __future__ import annotations

import heapq
from itertools import product

import numpy as np

from replenish.llm.text_arrays import SpanHasher, byte_class

#: Stands for a space inside pieces; no UTF-8 text has this byte.
SPACE = 0xFF
#: Longer units are segmented one by one.
LONG = 96
_BREAK = byte_class((10, 10))


class Vocabulary:
    """Pieces as bytes with their ids and log scores; single bytes stand in for what no piece covers."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.bytes_of: list[bytes] = []
        self.edges: dict[bytes, tuple[int, float]] = {}
        least = min((score for _, score in pieces if score > -1e8), default=0.0)
        fallback = {}
        for k, (piece, score) in enumerate(pieces):
            if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
                raw = bytes([int(piece[3:5], 16)])
                fallback[bytes([SPACE]) if raw == b" " else raw] = (k, least - 10)
            else:
                raw = b"".join(bytes([SPACE]) if c == "▁" else c.encode() for c in piece)
                usual = raw and score > -1e8 and score < 0 and SPACE not in raw[1:] and b"\n" not in raw and b" " not in raw
                if usual:
                    self.edges[raw] = (k, score)
            self.bytes_of.append(raw.replace(bytes([SPACE]), b" "))
        for raw, edge in fallback.items():
            self.edges.setdefault(raw, edge)
        self.lengths = sorted({len(raw) for raw in self.edges})
        self.sizes = np.array([len(raw) for raw in self.bytes_of])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of), dtype=np.uint8)
        self._index()

    def _index(self) -> None:
        """A hash table without collisions: the hash of a piece leads to its id and score."""
        data = np.frombuffer(b"".join(self.edges), dtype=np.uint8)
        ends = np.cumsum([len(raw) for raw in self.edges])
        starts = np.concatenate([[0], ends[:-1]])
        keys = SpanHasher(data)(starts, ends)
        self.bits = 20
        slots = [keys >> np.uint64(64 - self.bits), keys & np.uint64((1 << self.bits) - 1)]
        _, first = np.unique(slots[0], return_index=True)
        second = np.setdiff1d(np.arange(len(keys)), first)
        assert len(np.unique(slots[1][second])) == len(second), "two pieces share both places in the table"
        ids, scores = np.array([k for k, _ in self.edges.values()]), np.array([s for _, s in self.edges.values()])
        self.tables = []
        for slot, own in ((slots[0], first), (slots[1], second)):
            table = np.full(1 << self.bits, -1, dtype=np.int32)
            table[slot[own].astype(np.int64)] = own
            self.tables.append(table)
        self.keys, self.ids, self.scores = np.append(keys, np.uint64(0)), np.append(ids, -1), np.append(scores, -np.inf)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of the piece with each hash, or the last row, which has no score."""
        none = len(self.ids) - 1
        row = self.tables[0][(keys >> np.uint64(64 - self.bits)).astype(np.int64)]
        missing = np.flatnonzero(self.keys[row] != keys)
        other = self.tables[1][(keys[missing] & np.uint64((1 << self.bits) - 1)).astype(np.int64)]
        row[missing] = np.where(self.keys[other] == keys[missing], other, none)
        return np.where(row < 0, none, row)

    def n_best(self, unit: bytes, n: int) -> list[tuple[float, list[int]]]:
        """The `n` best segmentations of a unit, best first, with their scores."""
        edges, lengths = self.edges, self.lengths
        forward, into = [0.0] + [-np.inf] * len(unit), [[] for _ in range(len(unit) + 1)]
        for end in range(1, len(unit) + 1):
            for length in lengths:
                if length > end:
                    break
                if (edge := edges.get(unit[end - length : end])) is not None:
                    into[end].append((end - length, *edge))
                    forward[end] = max(forward[end], forward[end - length] + edge[1])
        # Backwards from the end: what is still to come is known exactly, so only what belongs to a result is opened.
        found, heap, count = [], [(-forward[-1], 0, len(unit), 0.0, None)], 0
        while heap and len(found) < n:
            total, _, at, done, path = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((-total, ids))
                continue
            for start, k, score in into[at]:
                count += 1
                heapq.heappush(heap, (-(forward[start] + score + done), count, start, done + score, (k, path)))
        return found

    def segment(self, data: np.ndarray, offsets: np.ndarray, n: int = 1):
        """Pieces of each text: ids, their offsets, the score, and up to n - 1 next best segmentations.

        Of these, each is (score, [(first, count, ids)]): replace so many pieces of the best one from `first` on.
        """
        data = np.where(data == 32, np.uint8(SPACE), data)
        cut = (data == SPACE) | _BREAK[data]
        cut[1:] |= _BREAK[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hasher = SpanHasher(data)
        _, where, unit_of = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
        ids, counts, scores, gaps = self._best(data, hasher, starts[where], ends[where])
        begin = np.cumsum(counts) - counts
        n_units = counts[unit_of]
        unit_at = np.cumsum(n_units) - n_units
        pieces = ids[np.repeat(begin[unit_of] - unit_at, n_units) + np.arange(n_units.sum())]
        first_unit = np.searchsorted(starts, offsets)
        total = np.concatenate([[0.0], np.cumsum(scores[unit_of])])
        piece_offsets = np.append(unit_at, len(pieces))[first_unit]
        score = total[first_unit[1:]] - total[first_unit[:-1]]
        others, known = [], {}
        for text in range(len(offsets) - 1 if n > 1 else 0):
            low, high = first_unit[text], first_unit[text + 1]
            gap = gaps[unit_of[low:high]]
            # A change outside the n - 1 units that lose least by one cannot be among the n best.
            near = np.argpartition(gap, n - 2)[: n - 1] if len(gap) > n - 1 else np.arange(len(gap))
            options = []
            for k in sorted(near[np.isfinite(gap[near])] + low):
                u = int(unit_of[k])
                if u not in known:
                    known[u] = self.n_best(data[starts[k] : ends[k]].tobytes(), n)
                options.append([(known[u][0][0] - s, None if r == 0 else (int(unit_at[k] - piece_offsets[text]), int(counts[u]), ids_)) for r, (s, ids_) in enumerate(known[u])])
            mixes = sorted(((sum(x[0] for x in mix), [x[1] for x in mix if x[1]]) for mix in product(*options)), key=lambda x: x[0])
            others.append([(float(score[text] - loss), changes) for loss, changes in mixes[1:n]])
        return pieces, piece_offsets, score, others

    def _best(self, data: np.ndarray, hasher: SpanHasher, starts: np.ndarray, ends: np.ndarray):
        """For each unit: the ids of its best segmentation (flat), their number, its score, and the lead over the second."""
        size = ends - starts
        order = np.argsort(-size, kind="stable")
        order = order[size[order] <= LONG]
        start, length = starts[order], size[order]
        most = int(length[0]) if len(length) else 0
        first, second = np.full((2, most + 1, len(order)), -np.inf)
        first[0] = 0
        last = np.full((most + 1, len(order)), -1, dtype=np.int32)
        for end in range(1, most + 1):
            active = int(np.searchsorted(-length, -end, side="right"))
            at = start[:active]
            for piece in self.lengths:
                if piece > end:
                    break
                row = self.find(hasher(at + (end - piece), at + end))
                hit = np.flatnonzero(row < len(self.ids) - 1)
                if not len(hit):
                    continue
                row = row[hit]
                a, b = first[end - piece, hit] + self.scores[row], second[end - piece, hit] + self.scores[row]
                old = first[end, hit]
                second[end, hit] = np.maximum(np.maximum(second[end, hit], b), np.minimum(old, a))
                better = a > old
                first[end, hit] = np.maximum(old, a)
                last[end, hit[better]] = row[better]
        counts, scores, gaps = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts)), np.zeros(len(starts))
        column = np.arange(len(order))
        scores[order], gaps[order] = first[length, column], first[length, column] - second[length, column]
        piece_sizes = np.array([len(raw) for raw in self.edges] + [1])
        steps, at = [], length.copy()
        while len(column):
            row = last[at[column], column]
            steps.append((column, self.ids[row]))
            at[column] -= piece_sizes[row]
            column = column[at[column] > 0]
        for column, _ in steps:
            counts[order[column]] += 1
        singles = {int(k): self.n_best(data[starts[k] : ends[k]].tobytes(), 2) for k in np.flatnonzero(size > LONG)}
        for k, found in singles.items():
            counts[k], scores[k], gaps[k] = len(found[0][1]), found[0][0], found[0][0] - found[1][0] if len(found) > 1 else np.inf
        begin, ids = np.cumsum(counts) - counts, np.zeros(counts.sum(), dtype=np.int32)
        for k, (column, found) in enumerate(steps):
            own = order[column]
            ids[begin[own] + counts[own] - 1 - k] = found
        for k, found in singles.items():
            ids[begin[k] : begin[k] + counts[k]] = found[0][1]
        return ids, counts, scores, gaps

    def decode(self, pieces: np.ndarray) -> np.ndarray:
        """The bytes of the text that these pieces spell."""
        sizes = self.sizes[pieces]
        begin = np.cumsum(sizes) - sizes
        return self.all_bytes[np.repeat(self.begins[pieces] - begin, sizes) + np.arange(sizes.sum())]
