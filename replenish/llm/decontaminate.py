"""Benchmark decontamination: finds passages of test items in documents and removes them or the documents.

The normalised word n-grams of the test items form a broadcast hash set. Every
n-gram is filed under its longest word; the scan stops only at words that some
n-gram is filed under, looks the n-gram up and verifies it word by word. Only
DataFrame functions are used, and the text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import broadcast_if_small, documents, stored

WINDOW = 13
#: ASCII characters that separate words: all but digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: So many words fit into a set inside the scan; with more, every word is looked up by a join.
SET_SIZE = 20_000
#: So many test n-grams are sent to all executors; with more, both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; none if it is null."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BREAK + "+"), "")


def _let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def item_ngrams(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """item_id, gram (its words joined by spaces), gram_words, and its longest word with the word's place, from 1.

    An item of fewer than `window` words is one n-gram; an item without words has none.
    """
    parts = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    grams = parts.select("item_id", F.explode(F.transform(starts, lambda k: F.slice("w", k, window))).alias("g"))
    longest = F.array_max(F.transform("g", lambda word, k: F.struct(F.length(word), -k, word.alias("word"))))
    return grams.select(
        "item_id", F.array_join("g", " ").alias("gram"), F.size("g").alias("gram_words"), longest["word"].alias("anchor"),
        F.array_position("g", longest["word"]).cast("int").alias("place"),
    ).distinct()


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of `docs` (doc_id, text): n_words, spans (start, length) of test n-grams in words, and item_ids.

    `items` has item_id and text. Null texts have no words. Repeated rows are
    judged one by one; other columns are not used.
    """
    grams = item_ngrams(items, window)
    anchors = [r["anchor"] for r in grams.select("anchor").distinct().limit(SET_SIZE + 1).collect()]
    wanted = (lambda word: word.isin(anchors)) if len(anchors) <= SET_SIZE else (lambda word: word.isNotNull())

    def stops(w: Column) -> Column:
        """Each word to look up, with its neighbourhood, which is enough to verify any n-gram around it."""
        where = F.filter(F.sequence(F.lit(1), F.size(w)), lambda k: (k <= F.size(w)) & wanted(F.get(w, k - 1)))
        first = lambda k: F.greatest(k - (window - 1), F.lit(1))
        near = lambda k: F.slice(w, first(k), 2 * window - 1)
        found = F.transform(where, lambda k: F.struct(k.alias("at"), F.get(w, k - 1).alias("word"), first(k).alias("first"), near(k).alias("near")))
        return F.struct(F.size(w).alias("n_words"), found.alias("found"))

    scanned = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _let(words(F.col("text")), stops).alias("s"))
    places = scanned.select("row", "doc_id", F.col("s.n_words").alias("n_words"), F.explode_outer("s.found").alias("x"))
    start = F.col("x.at") - F.col("place") + 1
    window_text = F.array_join(F.slice("x.near", F.greatest(start - F.col("x.first") + 1, F.lit(1)), F.col("gram_words")), " ")
    verified = (F.col("x.word") == F.col("anchor")) & (start >= 1) & (window_text == F.col("gram"))
    hits = places.join(broadcast_if_small(grams, BROADCAST_ROWS), verified, "left")
    span = F.when(F.col("gram").isNotNull(), F.struct(start.alias("start"), F.col("gram_words").alias("length")))
    return hits.groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.collect_set(span)).alias("spans"), F.collect_set("item_id").alias("item_ids")
    ).drop("row")


def covered(spans: Column) -> Column:
    """How many words sorted spans cover, overlaps counted once."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(span["start"] + span["length"], so_far["end"])
        return F.struct(end.alias("end"), (so_far["total"] + end - F.greatest(span["start"], so_far["end"])).alias("total"))

    return F.aggregate(spans, zero, add)["total"].cast("long")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, least_share: int = 20) -> DataFrame:
    """`find_items` with n_hit, the words inside test n-grams, and whether they are one in `least_share` or more."""
    found = find_items(docs, items, window).withColumn("n_hit", covered(F.col("spans")))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs`, with all their columns, whose doc_id is not that of a contaminated document."""
    bad = contamination(docs, items).where("contaminated and doc_id is not null").select("doc_id").distinct()
    return docs.join(broadcast_if_small(stored(bad, "decontaminate"), BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def cut_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` without the words inside test n-grams; each goes with the separators before it."""
    spans = find_items(docs, items).where("size(spans) > 0 and doc_id is not null").groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    pieces = F.regexp_extract_all("text", F.lit(f"{BREAK}*[^{BREAK[1:]}+"), F.lit(0))
    inside = lambda k: F.exists("_spans", lambda s: (k + 1 >= s["start"]) & (k + 1 < s["start"] + s["length"]))
    left = F.concat(F.array_join(F.filter(pieces, lambda _, k: ~inside(k)), ""), F.regexp_extract("text", f"{BREAK}*$", 0))
    joined = docs.join(spans, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(left)).select(docs.columns)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document against every benchmark item."""
    ids = F.array_sort(F.transform("item_ids", lambda x: x.cast("string")))
    return contamination(documents(spark, data_dir), documents(spark, data_dir, "benchmark")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), "contaminated",
    )
