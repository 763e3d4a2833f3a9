"""Suffix-array dedup: removes passages that occur more than once, within a text or in any other.

Each stretch of text is filed under an anchor, the substring in it whose hash is
least, so that equal passages meet under equal anchors wherever they stand.
Stretches that are equal as a whole need no comparison. The few that differ in
part, around the ends of a repeated passage, are compared by suffix arrays, one
for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import broadcast_if_small, documents, stored
from replenish.llm.suffix_sort import repeated_windows
from replenish.llm.text_arrays import SpanHasher, chunks

SIZE = 400
#: Anchors with more different stretches than this are compared by counting digests, so that no task holds them all.
MANY = 200
#: Neighbouring windows that share one digest there, as long as they are all repeated or all unique.
BLOCK = 16
BROADCAST_ROWS = 1_000_000
PIECES = "array<struct<anchor: long, stretch: long, first: long, count: int>>"


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each `width` neighbouring hashes, by their upper halves; the first if there are several."""
    n = len(values) - width + 1
    keys = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(values), dtype=np.uint64)
    rows = np.append(keys, np.full(-len(keys) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(back[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cuts the windows of each text into runs with one anchor: text number, anchor, hash of the run's bytes, first window, windows."""
    none = np.zeros(0, dtype=np.int64)
    if len(data) < size:
        return none, none, none, none, none
    length = size // 2
    hasher = SpanHasher(data)
    starts = np.arange(len(data) - length + 1)
    hashes = hasher(starts, starts + length)
    anchor = sliding_argmin(hashes, size - length + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    window = np.flatnonzero(text[: len(data) - size + 1] == text[size - 1 :])
    if not len(window):
        return none, none, none, none, none
    anchor = anchor[window]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(window)))
    first = window[at]
    # Equal bytes put the anchor at the same place, so the bytes alone tell whether two runs are equal.
    stretch = hasher(first, first + count + size - 1)
    return text[first], hashes[anchor[at]].view(np.int64), stretch.view(np.int64), first - offsets[text[first]], count


def file_stretches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id and its stretches, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                text, *columns = stretches(data, offsets, size)
                names = [("anchor", pa.int64()), ("stretch", pa.int64()), ("first", pa.int64()), ("count", pa.int32())]
                values = pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, names)], fields=[pa.field(*x) for x in names])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(offsets) - 1))])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["doc_id", "pieces"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, pieces {PIECES}")


def end_to_end(frames: Iterator[pd.DataFrame], rows: int = 2000) -> Iterator[tuple[pd.DataFrame, np.ndarray, SpanHasher]]:
    """A few rows at a time, with the place of each row's bytes in all of theirs, and a hasher of these."""
    for frame in frames:
        for part in (frame[k : k + rows] for k in range(0, len(frame), rows)):
            ends = np.cumsum(part["bytes"].str.len().to_numpy(dtype=np.int64))
            yield part, np.concatenate([[0], ends]), SpanHasher(np.frombuffer(b"".join(part["bytes"]), np.uint8))


def crowded_repeats(texts: DataFrame, size: int) -> DataFrame:
    """stretch and range (from, to) of its windows that occur in another place of `texts` (anchor, stretch, bytes).

    Equal windows have their anchor at the same place. Windows are taken in
    blocks by that place. A block is unique if the bytes common to its windows
    are, and repeated if all its bytes are. Only between these two, at the ends
    of a repeated passage, is each window counted by itself.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length = size // 2
        for part, begin, hasher in end_to_end(batches):
            starts = np.arange(begin[-1] - length + 1)
            owner = np.searchsorted(begin, starts, side="right") - 1
            match = np.flatnonzero(hasher(starts, starts + length).view(np.int64) == part["anchor"].to_numpy()[owner])
            row, first = np.unique(owner[match], return_index=True)
            anchor = match[first] - begin[row]
            last = np.diff(begin)[row] - size
            low, high = (anchor - last) // BLOCK, anchor // BLOCK
            count = high - low + 1
            of = np.repeat(np.arange(len(row)), count)
            block = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            late = anchor[of] - block * BLOCK
            early = late - BLOCK + 1
            base, start, end = begin[row[of]], np.maximum(early, 0), np.minimum(late, last[of])
            yield pd.DataFrame({
                "stretch": part["stretch"].to_numpy()[row[of]],
                "core": hasher(base + late, base + early + size).view(np.int64),
                "hull": hasher(base + start, base + end + size).view(np.int64),
                "from": start,
                "to": end + 1,
            })

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, begin, hasher in end_to_end(batches):
            count = (part["to"] - part["from"]).to_numpy()
            of = np.repeat(np.arange(len(part)), count)
            at = part["from"].to_numpy()[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            value = hasher(begin[of] + at, begin[of] + at + size).view(np.int64)
            yield pd.DataFrame({"stretch": part["stretch"].to_numpy()[of], "at": at, "digest": value})

    blocks = texts.select("anchor", "stretch", "bytes").mapInPandas(cut, "stretch long, core long, hull long, from long, to long")
    blocks = stored(blocks, "suffixes")
    hulls = blocks.groupBy("core", "hull").agg(F.count("*").alias("uses"), F.min(F.struct("stretch", "from", "to")).alias("one"))
    hulls = stored(hulls, "suffixes")
    whole = blocks.join(broadcast_if_small(hulls.where("uses > 1").select("core", "hull"), BROADCAST_ROWS), ["core", "hull"])

    mixed = hulls.groupBy("core").agg(F.count("*").alias("hulls")).where("hulls > 1").select("core")
    edges = hulls.join(broadcast_if_small(stored(mixed, "suffixes"), BROADCAST_ROWS), "core").select("one.*")
    edges = texts.select("stretch", "bytes").join(broadcast_if_small(stored(edges, "suffixes"), BROADCAST_ROWS), "stretch")
    windows = stored(edges.mapInPandas(digest, "stretch long, at long, digest long"), "suffixes")
    twice = windows.groupBy("digest").agg(F.count("*").alias("uses")).where("uses > 1").select("digest")
    single = windows.join(broadcast_if_small(stored(twice, "suffixes"), BROADCAST_ROWS), "digest")
    return whole.select("stretch", F.struct("from", "to").alias("range")).union(
        single.select("stretch", F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to")).alias("range"))
    )


def partial_repeats(texts: DataFrame, size: int) -> DataFrame:
    """stretch and ranges (from, to) of its windows that occur in another place of `texts` (anchor, stretch, bytes, many)."""

    def ranges(starts: list[int]) -> list[dict]:
        starts = np.array(starts, dtype=np.int64)
        cut = np.flatnonzero(np.diff(starts) != 1)
        return [{"from": int(a), "to": int(b) + 1} for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, -1)])] if len(starts) else []

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(b["anchor"], b["stretch"], b["bytes"]) for b in batches)
        for _, group in groupby(rows, key=lambda row: row[0]):
            _, names, texts = zip(*group)
            yield from ((name, ranges(found)) for name, found in zip(names, repeated_windows(list(texts), size)))

    def in_frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = compare(batches)
        while part := list(islice(results, 5000)):
            yield pd.DataFrame(part, columns=["stretch", "ranges"])

    schema = "stretch long, ranges array<struct<from: long, to: long>>"
    few = texts.where("NOT many").select("anchor", "stretch", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInPandas(in_frames, schema)
    return few.union(crowded_repeats(texts.where("many"), size).groupBy("stretch").agg(F.collect_list("range").alias("ranges")))


def find_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id and ranges (from, to) of window starts, for the texts with a window of `size` bytes that starts elsewhere too."""
    filed = stored(file_stretches(docs, size), "suffixes").select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*")
    kinds = filed.groupBy("anchor", "stretch").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "first", "count")).alias("at"))
    kinds = stored(kinds, "suffixes")
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("uses").alias("total")).where("total > 1")
    live = stored(kinds.join(broadcast_if_small(anchors, BROADCAST_ROWS), "anchor"), "suffixes")

    # Of each stretch whose anchor has several, one copy of the bytes is fetched.
    wanted = live.where("kinds > 1").select("anchor", "stretch", "at.*", (F.col("kinds") > MANY).alias("many"))
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "stretch", "first", "count", "many")).alias("wanted"))
    raw = docs.select("doc_id", F.col("text").cast("binary").alias("raw")).join(broadcast_if_small(stored(wanted, "suffixes"), BROADCAST_ROWS // 10), "doc_id")
    part = F.transform("wanted", lambda x: F.struct(x["anchor"].alias("anchor"), x["stretch"].alias("stretch"), F.substring("raw", (x["first"] + 1).cast("int"), x["count"] + size - 1).alias("bytes"), x["many"].alias("many")))
    texts = stored(raw.select(part.alias("parts")).select(F.explode("parts").alias("x")).select("x.*"), "suffixes")
    partial = stored(partial_repeats(texts, size), "suffixes").where("size(ranges) > 0")

    whole = live.where("uses > 1").select("stretch", F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("at.count").cast("long").alias("to"))).alias("ranges"))
    repeats = whole.union(partial.join(whole.select("stretch"), "stretch", "left_anti"))
    hits = filed.join(broadcast_if_small(stored(repeats, "suffixes"), BROADCAST_ROWS), "stretch")
    moved = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("first")).alias("from"), (r["to"] + F.col("first")).alias("to")))
    return hits.select("doc_id", moved.alias("ranges")).groupBy("doc_id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def remove_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, kept (the bytes left), n_bytes, n_removed and n_spans for every row of `docs` (doc_id, text).

    A byte goes if any `size` bytes around it also start at another place, in
    the same text or another. All copies go, judged on the texts as given. Null
    texts are empty. doc_id must be unique.
    """
    both = docs.select("doc_id", "text").join(find_repeats(docs, size), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                found = rows.column("ranges")
                lists = found.flatten()
                if len(lists):
                    counts = np.diff(np.concatenate([[0], np.cumsum([0 if x is None else x for x in pc.list_value_length(found).to_pylist()])]))
                    begin = np.repeat(offsets[:-1], counts)
                    np.add.at(depth, lists.field("from").to_numpy() + begin, 1)
                    np.add.at(depth, lists.field("to").to_numpy() + begin + size - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out = []
                for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                    own = gone[a:b]
                    out.append((doc_id, data[a:b][~own].tobytes(), int(b - a), int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())))
                columns = list(zip(*out))
                types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return both.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur twice, as text and as a digest of its bytes."""
    left = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")  # A cut can part the bytes of a character.
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), left)
