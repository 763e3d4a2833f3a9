"""N-gram Jaccard join: groups the documents whose sets of word n-grams overlap by a given share.

The join is exact. N-grams have one global order, rare ones first, which is cut
into fragments; the overlap of a pair is counted in each fragment separately and
summed. Which pairs are counted follows from the order: two sets that overlap
enough share an n-gram near the start of both. Documents with equal sets are one
node, and once a group is known to hang together, no pair inside it is counted,
so a group of many copies costs about as many pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from replenish.llm.components import connected_components
from replenish.llm.frames import broadcast_if_small, documents, stored
from replenish.llm.text_arrays import LOWER, NOT_SPACE, chunks, mix, shingles, word_hashes, word_spans

WORDS = 5
#: Two documents link if 100 * intersection >= PERCENT * union.
PERCENT = 75
#: A document is looked at closely if this share of its n-grams, and more than any linked one lacks, occur elsewhere.
SURPLUS = 0.1
BROADCAST_ROWS = 3_000_000


def _needed(n: Column) -> Column:
    """The least overlap of a set of `n` with any set that it links with."""
    return F.ceil(n * PERCENT / 100)


def _sets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs_of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Distinct n-grams of `n` texts from their word spans, the text of each, the sizes of the sets, and a hash of each set (null if empty)."""
    values, of = shingles(word_hashes(LOWER[data], starts, ends), docs_of, n, WORDS)
    order = np.lexsort((values, of))
    values, of = values[order], of[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
    values, of = values[new], of[new]
    sizes = np.bincount(of, minlength=n)
    begin = np.cumsum(sizes) - sizes
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    node = mix(sums[begin + sizes] - sums[begin] + sizes.astype(np.uint64)).view(np.int64)
    return values, of, sizes, pa.array(node, mask=sizes == 0)


def shingle_sets(docs: DataFrame, whole: bool) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set; null if empty) and the set's hashes in ascending order.

    Unless `whole`, only the lowest hashes are given, enough to hold a surplus
    of those shared with any linked set, and only once for equal sets in a task.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                n = len(offsets) - 1
                starts, ends, docs_of = word_spans(data, offsets, NOT_SPACE)
                values, of, sizes, node = _sets(data, starts, ends, docs_of, n)
                begin = np.cumsum(sizes) - sizes
                take = sizes
                if not whole:
                    take = np.minimum(sizes, sizes - -(-sizes * PERCENT // 100) + np.maximum(np.ceil(SURPLUS * sizes), 1).astype(np.int64))
                    fresh = np.array([not (k in seen or seen.add(k)) for k in node.to_pylist()], dtype=bool)
                    take = np.where(fresh, take, 0)
                rank = np.arange(len(values)) - begin[of]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(take)]), pa.int32()), pa.array(values[rank < take[of]].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), node, lists], names=["doc_id", "n", "node", "grams"]
                )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n long, node long, grams array<long>")


def _with_uses(grams: DataFrame) -> DataFrame:
    """The rows of `grams` (node, gram and more) whose gram other nodes have too, and `sets`, the number of rows with it.

    The rows are dealt by n-gram once; counting and joining both read them from there.
    """
    dealt = grams.repartition("gram")
    uses = dealt.groupBy("gram").agg(F.count("*").alias("sets"), F.min("node").alias("a"), F.max("node").alias("b"))
    return dealt.join(uses.where("a != b").select("gram", "sets").hint("shuffle_hash"), "gram")


def _candidates(sets: DataFrame) -> DataFrame:
    """node of each set that shares enough of its lowest n-grams with other sets to link with any."""
    low = sets.where(F.size("grams") > 0)
    hits = _with_uses(low.select("node", F.explode("grams").alias("gram"))).groupBy("node").count()
    # Tasks that met the same set each gave its n-grams.
    nodes = low.groupBy("node", "n").agg(F.count("*").alias("copies"))
    return nodes.join(hits, "node").where(F.col("count") >= F.col("copies") * F.greatest(F.ceil(SURPLUS * F.col("n")), F.lit(1))).select("node")


def _ordered(sets: DataFrame) -> DataFrame:
    """node, n, and the n-grams of each set that other sets have too, in the global order: rare ones first (sets, gram)."""
    used = _with_uses(sets.select("node", "n", F.explode("grams").alias("gram")))
    return used.groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("grams"))


def _may_link(n_a: Column, place_a: Column, n_b: Column, place_b: Column) -> Column:
    """Whether sets of these sizes can link if their first common n-gram is at these places."""
    sizes = (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b))
    return sizes & ((100 + PERCENT) * F.least(n_a - place_a, n_b - place_b) >= PERCENT * (n_a + n_b))


def _linked(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs (a, b) that link, by the sum of their overlaps in each fragment."""
    side = lambda x: segments.select(F.col("node").alias(x), "fragment", F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
    partial = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("overlap").alias("overlap"))
    return total.where((100 + PERCENT) * F.col("overlap") >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def link_sets(sets: DataFrame) -> DataFrame:
    """node and component of every node of `sets` (node, n, grams) that links with another."""
    ordered = stored(_ordered(sets), "jaccard")
    fragment = lambda g: F.floor(F.log2(g["sets"])).cast("int")
    segments = ordered.select("node", "n", "grams", F.explode(F.array_distinct(F.transform("grams", fragment))).alias("fragment"))
    segments = segments.withColumn("grams", F.transform(F.filter("grams", lambda g: fragment(g) == F.col("fragment")), lambda g: g["gram"]))
    # N-grams that no other set has come first in a set's order, so the common ones start behind them.
    alone = F.col("n") - F.size("grams")
    weight = F.greatest(F.col("n") - _needed(F.col("n")) + 1 - alone, F.lit(0)).cast("int")
    starts = ordered.select("node", "n", weight.alias("weight"), alone.alias("alone"), F.posexplode(F.slice("grams", F.lit(1), weight)).alias("at", "g"))
    starts = stored(starts.select("node", "n", "weight", F.col("g.gram").alias("gram"), (F.col("at") + F.col("alone")).alias("place")), "jaccard")

    # First, each set is compared with one other for each n-gram: the set with the most common n-grams at its start.
    centre = starts.groupBy("gram").agg(F.max(F.struct("weight", "node", "n", "place")).alias("c"))
    near = (F.col("node") != F.col("c.node")) & _may_link(F.col("n"), F.col("place"), F.col("c.n"), F.col("c.place"))
    stars = starts.join(centre, "gram").where(near).select(F.col("c.node").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_linked(stars, segments), "jaccard")

    # Then, sets that may link but aren't yet in one group.
    groups = connected_components(links)
    named = starts.join(groups, "node", "left").select("gram", "node", "n", "place", F.coalesce("component", "node").alias("group"))
    named = stored(named, "jaccard")
    kinds = named.groupBy("gram", "group").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("place")).alias("left"))
    x, y = kinds.alias("x"), kinds.alias("y")
    close = (100 * F.col("x.high") >= PERCENT * F.col("y.low")) & (100 * F.col("y.high") >= PERCENT * F.col("x.low"))
    enough = (100 + PERCENT) * F.least("x.left", "y.left") >= PERCENT * (F.col("x.low") + F.col("y.low"))
    meeting = x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group")) & close & enough)
    meeting = meeting.select("x.gram", F.col("x.group").alias("group"), F.col("y.group").alias("other"))
    first = named.join(meeting, ["gram", "group"]).select("gram", "other", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    second = named.select("gram", F.col("group").alias("other"), F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    rest = first.join(second, ["gram", "other"]).where(_may_link(F.col("n_a"), F.col("place_a"), F.col("n_b"), F.col("place_b")))
    return connected_components(links.union(_linked(rest.select("a", "b").distinct(), segments)))


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, n, node, component and least, the least doc_id of the component, for every row of `docs`."""
    sets = stored(shingle_sets(docs, whole=False), "jaccard")
    # Rows without an id can't be picked by it, so all of them are looked at closely.
    chosen = sets.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(_candidates(sets), "node", "left_semi").select("doc_id")
    close = docs.join(broadcast_if_small(stored(chosen, "jaccard"), BROADCAST_ROWS), "doc_id", "left_semi")
    whole = shingle_sets(close.select("doc_id", "text").union(docs.where("doc_id is null").select("doc_id", "text")), whole=True)
    groups = link_sets(stored(whole.where("node is not null").dropDuplicates(["node"]), "jaccard"))
    found = sets.select("doc_id", "n", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return found.join(least, "component", "left").select("doc_id", "n", "node", "component", "least")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id that links lead to, for every row of `docs` (doc_id, text).

    Words are what ASCII white space separates, with A to Z in lower case. A
    shorter text is one n-gram; a text that is null or has no words links with
    nothing. Sets are compared by 64-bit hashes of their n-grams. Rows with the
    same id are documents of their own, and so are rows without one, whose group
    is named by the others in it, or null.
    """
    return _grouped(docs).select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def _with_node(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, and the hash of their set in `_node`; null without words."""

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch):
                starts, ends, docs_of = word_spans(data, offsets, NOT_SPACE)
                node = _sets(data, starts, ends, docs_of, len(rows))[3]
                yield pa.RecordBatch.from_arrays([*rows.columns, node], names=[*rows.schema.names, "_node"])

    return docs.mapInArrow(tag, StructType([*docs.schema.fields, StructField("_node", LongType())]))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, but only one of each group: the one with the least doc_id.

    Of repeated rows one stays, and a row without an id stays only where its group
    has none with one. Rows without words are in no group, so all of them stay.
    """
    found = stored(_grouped(docs), "jaccard")
    small = lambda ids: broadcast_if_small(stored(ids.distinct(), "jaccard"), BROADCAST_ROWS)
    repeated = stored(found.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "jaccard")
    rest = small(found.where("doc_id != least").select("doc_id").union(repeated))
    plain = docs.join(rest, "doc_id", "left_anti").where("doc_id is not null").select(docs.columns)
    if repeated.isEmpty():
        return plain
    # Rows that their id doesn't tell apart are told by their sets.
    odd = small(repeated.where("doc_id is not null"))
    unsure = _with_node(docs.join(odd, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null")))
    named = found.where("node is not null").groupBy(F.col("node").alias("_node")).agg(F.first("component").alias("_component"), F.first("least").alias("_least"))
    told = unsure.join(named, "_node", "left").join(odd.select(F.col("doc_id").alias("_least"), F.lit(True).alias("_open")), "_least", "left")
    place = F.row_number().over(Window.partitionBy("_component").orderBy(F.col("doc_id").asc_nulls_last(), "_node"))
    first = told.where(F.col("_node").isNotNull() & (F.col("_least").isNull() | F.col("_open"))).withColumn("_place", place).where("_place = 1")
    return plain.union(first.select(docs.columns)).union(told.where("_node is null").select(docs.columns))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents that share three quarters of their five-word sequences."""
    return near_duplicates(documents(spark, data_dir))
