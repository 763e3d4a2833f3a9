"""Line dedup: removes boilerplate, the lines that many sites share.

HyperLogLog sketches per line hash estimate on how many sites a line occurs. They
merge by aggregation, so a line that every document has costs one row per task.
Lines near the threshold or above it are then counted exactly, over one document
of each group of copies, so that a document copied to many sites keeps its lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import broadcast_if_small, documents, stored
from replenish.llm.text_arrays import NOT_SPACE, SpanHasher, chunks, shingles, word_spans

#: Relative error of the sketches; lines from half the threshold on are counted exactly.
ERROR = 0.07
#: Documents are compared by so many of their three-word sequences, those with the lowest hashes in the whole text.
SAMPLE = 48
#: A line's documents are counted in parts of about so many, and the parts' results by so many at once.
PART, MERGED = 1000, 10
#: So many boilerplate lines are looked up in a set inside the scan; with more, by a join.
SET_SIZE = 50_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_of(line: str) -> str:
    """The hash of a line without spaces at its ends, as SQL over the name of the line; null if it is blank."""
    return f"CASE WHEN trim({line}) != '' THEN xxhash64(trim({line})) END"


def sample_sequences(texts: DataFrame) -> DataFrame:
    """line, site and sample for each of the lines `hits` of `texts` (site, text, lines, hits).

    The sample has the lowest hashes of three-word sequences in the whole text but
    for those that touch the line. `lines` has the hash of every line of the text,
    in order. Rows that a task has given already are not repeated.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                n = len(offsets) - 1
                starts, ends, docs = word_spans(data, offsets, NOT_SPACE)
                values, of = shingles(SpanHasher(data)(starts, ends), docs, n, 3)
                first_word = np.concatenate([[0], np.cumsum(np.bincount(docs, minlength=n))])
                begin = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))])
                breaks = np.concatenate([[0], np.cumsum(data == 10)])
                line_of = breaks[starts] - breaks[offsets[:-1]][docs]
                out: tuple[list, list, list] = ([], [], [])
                for k, (site, lines, hits) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("site", "lines", "hits")))):
                    own = values[begin[k] : begin[k + 1]]
                    order = np.argsort(own, kind="stable")
                    words = np.array([x or 0 for x in lines], dtype=np.int64)[line_of[first_word[k] : first_word[k + 1]]]
                    touched = [words[np.minimum(order + step, len(words) - 1)] for step in range(3)] if len(words) else [words] * 3
                    for line in hits:
                        left = own[order[(touched[0] != line) & (touched[1] != line) & (touched[2] != line)]]
                        new = np.ones(len(left), dtype=bool)
                        new[1:] = left[1:] != left[:-1]
                        lowest = left[new][:SAMPLE].view(np.int64)
                        if (key := hash((line, site, lowest.tobytes()))) not in seen:
                            seen.add(key)
                            for column, value in zip(out, (line, site, lowest)):
                                column.append(value)
                kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(out, kinds)], names=["line", "site", "sample"])

    return texts.select("site", "text", "lines", "hits").mapInArrow(sample, "line long, site string, sample array<long>")


def are_copies(one: frozenset[int], other: frozenset[int]) -> bool:
    """Whether two documents share more than half of their word sequences, by their samples."""
    if one == other:
        return True
    if 3 * len(one & other) <= min(SAMPLE, len(one | other)):
        return False
    lowest = sorted(one | other, key=lambda x: x % (1 << 64))[:SAMPLE]
    return 3 * sum(x in one and x in other for x in lowest) > len(lowest)


def spread(found: list[tuple[str, frozenset[int]]], min_sites: int) -> list[tuple[str, frozenset[int]]] | None:
    """None if `min_sites` sites have a document each, no two of them copies, among `found` (site, sample).

    Otherwise the few documents that say all about `found` when it is joined with
    others: a group of copies that is on `min_sites` sites already, or a site with
    so many groups, can always be given a partner, so its further ones don't matter.
    """
    groups: list[frozenset[int]] = []
    sites_of: list[list[str]] = []
    groups_on: dict[str, int] = {}
    known: dict[frozenset[int], int] = {}
    holder: dict[str, int] = {}

    def place(group: int, tried: set[str]) -> bool:
        """Gives the group a site of its own, and moves others to their further sites for it."""
        for site in sites_of[group]:
            if site not in tried:
                tried.add(site)
                if site not in holder or place(holder[site], tried):
                    holder[site] = group
                    return True
        return False

    for site, sample in found:
        group = known.get(sample)
        if group is None:
            group = next((k for k, other in enumerate(groups) if are_copies(sample, other)), None)
        if group is None:
            if groups_on.get(site, 0) >= min_sites:
                continue
            group = len(groups)
            groups.append(sample)
            sites_of.append([])
        known[sample] = group
        if site not in sites_of[group] and len(sites_of[group]) < min_sites and groups_on.get(site, 0) < min_sites:
            sites_of[group].append(site)
            groups_on[site] = groups_on.get(site, 0) + 1
            if group not in holder.values() and place(group, set()) and len(holder) >= min_sites:
                return None
    # Sites found later may have made room for a group that had none.
    for group in set(range(len(groups))) - set(holder.values()):
        if place(group, set()) and len(holder) >= min_sites:
            return None
    return [(site, groups[group]) for group in range(len(groups)) for site in sites_of[group]]


def boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """line, the hashes of lines on `min_sites` or more sites, counted over one document of each group of copies.

    Copies of one document on many sites, with small changes or without, therefore
    don't make its lines boilerplate, and don't keep lines that other documents
    share. What two documents have besides the judged line decides whether they
    are copies. A null site is no site.
    """
    hashes = F.expr(f"transform(split(text, '\\n'), x -> {_hash_of('x')})").alias("lines")
    texts = docs.select("text", F.col(site).cast("string").alias("site"), F.xxhash64("text").alias("kind"), hashes).where("text is not null and site is not null")
    each = F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    sketched = texts.select("site", "kind", each).groupBy("line").agg(
        F.approx_count_distinct("site", ERROR).alias("sites"), F.approx_count_distinct("kind", ERROR).alias("kinds"), F.count("*").alias("docs")
    )
    possible = stored(sketched.where((F.col("sites") * 2 >= min_sites) & (F.col("kinds") * 2 >= min_sites)).select("line", "docs"), "lines")
    few = [r["line"] for r in possible.select("line").limit(SET_SIZE + 1).collect()]
    if len(few) <= SET_SIZE:
        listed = f"x IN ({', '.join(f'{h}L' for h in few)})" if few else "false"
        near = texts.withColumn("hits", F.expr(f"filter(array_distinct(array_compact(lines)), x -> {listed})")).where("size(hits) > 0")
    else:
        near = texts.select("site", "text", "lines", each).join(broadcast_if_small(possible.select("line"), 1_000_000), "line").withColumn("hits", F.array("line"))
    part = F.pmod(F.xxhash64("sample", "site"), F.ceil(F.col("docs") / PART))
    left = sample_sequences(near).join(broadcast_if_small(possible, 1_000_000), "line").withColumn("part", part)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        line, part = group["line"].iloc[0], group["part"].iloc[0]
        found = None
        if group["site"].notna().all():
            rows = sorted({(tuple(x.tolist()), s) for s, x in zip(group["site"], group["sample"])})
            found = spread([(s, frozenset(x)) for x, s in rows], min_sites)
        rows = [(line, part, None, [])] if found is None else [(line, part, s, sorted(x)) for s, x in found]
        return pd.DataFrame(rows, columns=["line", "part", "site", "sample"])

    parts = -(-(possible.agg(F.max("docs")).first()[0] or 0) // PART)
    while True:
        # A row without a site says that the line is on enough of them.
        left = stored(left.groupBy("line", "part").applyInPandas(count, "line long, part long, site string, sample array<long>"), "lines")
        if parts <= 1:
            return left.where("site is null").select("line").distinct()
        left, parts = left.withColumn("part", F.floor(F.col("part") / MERGED)), -(-parts // MERGED)


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, without the lines whose hash is in `lines`; also _n_removed.

    Blank lines, null texts and texts without such a line stay as they are.
    """
    columns = docs.columns
    few = [r["line"] for r in lines.limit(SET_SIZE + 1).collect()]
    if len(few) <= SET_SIZE:
        listed = f"coalesce({_hash_of('x')} IN ({', '.join(f'{h}L' for h in few)}), false)" if few else "false"
        kept = docs.withColumn("_kept", F.expr(f"filter(split(text, '\\n'), x -> NOT {listed})"))
    else:
        # What goes follows from the text alone, so rows with the same id, or without one, are told apart by it.
        docs = docs.withColumn("_text", F.xxhash64("text"))
        hashed = docs.where("text is not null").select("_text", F.explode(F.expr(f"array_compact(transform(split(text, '\\n'), x -> {_hash_of('x')}))")).alias("line"))
        found = hashed.join(lines, "line").groupBy("_text").agg(F.collect_set("line").alias("_found"))
        kept = docs.join(found, "_text", "left").withColumn(
            "_kept", F.expr(f"filter(split(text, '\\n'), x -> NOT coalesce(array_contains(_found, {_hash_of('x')}), false))")
        )
    before = F.size(_lines(F.col("text")))
    return kept.select(
        *(F.when(F.col("text").isNotNull(), F.array_join("_kept", "\n")).alias("text") if c == "text" else F.col(f"`{c}`") for c in columns),
        F.when(F.col("text").isNull(), 0).otherwise(before - F.size("_kept")).alias("_n_removed"),
    )


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 8) -> DataFrame:
    """The rows of `docs` without boilerplate lines; a document of nothing else becomes an empty text."""
    return remove_lines(docs, boilerplate(docs, site, min_sites)).drop("_n_removed")


def remove_boilerplate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, the text without lines that eight or more sources share, and the number of lines removed."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    return remove_lines(docs, boilerplate(docs)).select("doc_id", "text", F.col("_n_removed").alias("n_lines_removed"))
