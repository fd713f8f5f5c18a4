"""Benchmark passages in training documents, by a positional inverted index.

The index holds, for each rare benchmark term, where it stands in every
document. Subtracting a term's place in a benchmark item gives the place where
the item would begin; an exact phrase is where the two rarest terms of a
window agree on it, and its words are then compared one by one. Terms that
agree only roughly give proximity matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import written

#: Consecutive words of an item that count as a copied passage.
WINDOW = 13
#: Rarest terms of a window whose places must agree.
ANCHORS = 2
#: Benchmark terms up to which their table is broadcast; beyond it they are joined by shuffle.
BROADCAST_TERMS = 500_000
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of letters a-z, digits and non-ASCII characters."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, _BREAKS), ""), F.array().cast("array<string>"))


def _items(benchmark: DataFrame) -> DataFrame:
    """Distinct non-empty items: item, item_id, words."""
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words(F.col("text")).alias("words"))
            .where(F.size("words") > 0).distinct()
            .withColumn("item", F.xxhash64("item_id", "words")))


def _anchors(terms: DataFrame, found: DataFrame) -> DataFrame:
    """The rarest terms of every window of every item: item, place, term, mates.

    ``mates`` are the places of all rarest terms that share a window with this
    one, its own included. Windows with a term that no document has cannot occur and get no anchors.
    """
    ranked = (terms.join(found, "term", "left").groupBy("item")
              .agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"),
                                                        "term"))).alias("all")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW + 1, F.lit(1)))

    def rarest(start: Column) -> Column:
        window = F.transform(F.slice("all", start, WINDOW),
                             lambda t: F.struct(t["n"].alias("n"), t["place"].alias("place"),
                                                t["term"].alias("term")))
        ordered = F.array_sort(window)
        return F.when(ordered[0]["n"] > 0, F.slice(ordered, 1, ANCHORS))
    return (ranked.select("item", F.explode(F.transform(starts, rarest)).alias("some"))
            .select("item", F.col("some.place").alias("mates"), F.explode("some").alias("t"))
            .groupBy("item", F.col("t.place").alias("place"), F.col("t.term").alias("term"))
            .agg(F.array_distinct(F.flatten(F.collect_set("mates"))).alias("mates")))


def _standing() -> Column:
    """The terms met at one start: their places in the item and in the document."""
    return F.transform("met", lambda t: F.struct(t["place"].alias("place"),
                                                 (F.col("start") + t["place"]).alias("at")))


def _mates_near() -> Column:
    """Whether a term met here has a mate around it, each being a word of its own."""
    return F.exists("met", lambda t: F.exists("others", lambda o: (
        F.array_contains(t["mates"], o["place"]) & (o["place"] != t["place"])
        & (o["at"] != F.col("start") + t["place"]))))


def _sized(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= BROADCAST_TERMS else side


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, columns: list[str], *,
                      slack: int = 5) -> DataFrame:
    """``columns`` of ``docs`` with n_words and what each row shares with ``benchmark``.

    ``n_hit`` counts the document's words inside any copied window of 13 item
    words (a shorter item is one window); ``item_ids`` lists the items with such
    windows, sorted as strings; ``near_ids`` the items without an exact phrase of
    which two rare terms of one window, or four of any, stand within ``slack``
    words of their places, or two of any exactly at them. Null
    texts have no words; items without words are never found; repeated rows get
    equal answers. Nothing is cut short, however long a text is.
    """
    keys = [F.xxhash64("doc_id", "text").alias("_k1"), F.xxhash64("text", "doc_id").alias("_k2")]
    items = written(_items(benchmark), "benchmark-items")
    terms = items.select("item", F.posexplode("words").alias("place", "term"))
    vocabulary = terms.select("term").distinct()
    n_terms = terms.count()
    # First pass: how often each benchmark term occurs in the whole corpus.
    found = (docs.select(F.explode(words(F.col("text"))).alias("term"))
             .join(_sized(vocabulary, n_terms), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    anchors = written(_anchors(terms, found), "benchmark-anchors")
    # Second pass: the postings of the rare terms, shifted to where the item would begin.
    postings = (docs.select(*keys, F.posexplode(words(F.col("text"))).alias("at", "term"))
                .join(_sized(anchors, n_terms), "term")
                .groupBy("_k1", "_k2", "item", (F.col("at") - F.col("place")).alias("start"))
                # A set, as repeated rows list each place again.
                .agg(F.collect_set(F.struct("place", "mates")).alias("met")).withColumn("terms", F.size("met"))
                .join(items.select("item", "item_id", "words"), "item"))
    need = F.least(F.lit(ANCHORS), F.size("words"))
    near = Window.partitionBy("_k1", "_k2", "item").orderBy("start").rangeBetween(-slack, slack)
    # Most rare terms stand alone; only the others are compared with those around them.
    places = (postings.withColumn("around", F.sum("terms").over(near))
              .where((F.col("terms") >= need) | (F.col("around") >= ANCHORS))
              .withColumn("others", F.flatten(F.collect_list(_standing()).over(near)))
              .where((F.col("terms") >= need) | (F.col("around") >= 2 * ANCHORS) | _mates_near())
              .groupBy("_k1", "_k2")
              .agg(F.collect_list(F.struct("item_id", "start", (F.col("terms") >= need).alias("exact"),
                                           F.when(F.col("terms") >= need, F.col("words"))
                                           .alias("words"))).alias("places")))
    new = {"n_words", "n_hit", "item_ids", "near_ids"}
    return _compared(docs.select(*keys, F.col("text").alias("_text"), *[c for c in columns if c not in new]),
                     places.withColumnRenamed("places", "_places"))


def _compared(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Compare item windows with the document's words at the places found."""
    def windows(place: Column) -> Column:
        width = F.least(F.lit(WINDOW), F.size(place["words"]))
        offsets = F.sequence(F.lit(0), F.size(place["words"]) - width)

        def same(k: Column) -> Column:
            begin = place["start"] + k
            return (begin >= 0) & (F.slice("_words", F.greatest(begin + 1, F.lit(1)), width)
                                   == F.slice(place["words"], k + 1, width))
        hit = F.flatten(F.transform(F.filter(offsets, same), lambda k: F.sequence(
            place["start"] + k, place["start"] + k + width - 1)))
        return F.struct(place["item_id"].alias("item_id"),
                        F.when(place["exact"], hit).otherwise(F.array().cast("array<int>")).alias("hit"))

    def ids(matches: Column) -> Column:
        return F.array_sort(F.array_distinct(F.transform(
            matches, lambda m: F.coalesce(m["item_id"], F.lit("")))))
    none = F.array().cast("array<string>")
    kept = [c for c in docs.columns if c not in ("_k1", "_k2", "_text")]
    # The places found grow with the corpus, so they are never broadcast.
    matched = (docs.join(places.hint("merge"), ["_k1", "_k2"], "left")
               .select(*kept, words(F.col("_text")).alias("_words"), "_places")
               .withColumn("_matches", F.transform("_places", windows)))
    exact = F.filter("_matches", lambda m: F.size(m["hit"]) > 0)
    hits = F.size(F.array_distinct(F.flatten(F.transform(exact, lambda m: m["hit"]))))
    found = F.coalesce(ids(exact), none)
    return matched.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.when(F.col("_matches").isNull(), 0).otherwise(hits).cast("long").alias("n_hit"),
        found.alias("item_ids"),
        F.array_except(F.coalesce(ids(F.col("_matches")), none), found).alias("near_ids"))


def contaminated() -> Column:
    """Whether copied windows hold at least a twentieth of the document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
