"""Benchmark items that stand in training documents, found by spaced seeds.

A seed hashes some of the words in a short window and ignores the others, so it still
matches when an ignored word was replaced.  Seeds that a document shares with an item line
the two up, and their words are compared in place.  A line-up counts if it holds a stretch
in which equal words clearly outweigh the others.  An inserted or missing word shifts the
rest of a copy, so neighbouring line-ups of one item are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plancast.llm.tables import saved

#: 1: the word counts; 0: any word may stand there.  All begin with a pair of words.  One of
#: them fits wherever at most 4 of 15 words were replaced.
MASKS = ("11011", "11100001")
SPAN = min(map(len, MASKS))
#: Share of an item's words that must stand in a copy, and their least number.
SHARE, LEAST = 0.6, 8
#: By so much the equal words of a stretch outweigh the others: to count, and to be a leak alone.
SOLID, QUOTED = 5, 16
#: Line-ups of one copy start within so many words of each other.
SHIFT = 12
#: Up to so many benchmark seeds are compared inside the scan of the documents; beyond
#: it every seed of the documents goes through the join, with the same result.
MOST_LISTED = 200_000


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _pair(words: Column, at: Column) -> Column:
    return F.xxhash64(F.get(words, at), F.get(words, at + 1))


def _seeds(words: Column, starts: Column) -> Column:
    """Place and hash of every mask at every start; one that reaches past the end has none."""
    return F.flatten(F.transform(starts, lambda at: F.array(*(
        F.struct(
            at.alias("at"),
            F.when(
                at + len(mask) <= F.size(words),
                F.xxhash64(F.lit(k), *(F.get(words, at + i) for i, used in enumerate(mask) if used == "1")),
            ).alias("seed"),
        )
        for k, mask in enumerate(MASKS)
    ))))


def _starts(words: Column) -> Column:
    last = F.size(words) - SPAN
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _weight(equal: Column) -> Column:
    """By how much equal places outweigh the others in the best stretch of all."""
    step = lambda acc, same: F.struct(
        F.greatest(acc["now"] + F.when(same, 1).otherwise(-1), F.lit(0)).alias("now"),
        F.greatest(acc["best"], acc["now"] + F.when(same, 1).otherwise(-1)).alias("best"),
    )
    return F.aggregate(equal, F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), step, lambda acc: acc["best"])


def _leaks(documents: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_id: str, item_text: str) -> DataFrame:
    """One row per copy of an item in a document: ``id, mark, item, word, matched, words``,
    where ``mark`` is a hash of the document's text."""
    items = benchmark.select(F.col(item_id).alias("item"), _words(F.col(item_text)).alias("item_words")).distinct()
    items = saved(items.where(F.size("item_words") >= LEAST).withColumn("number", F.monotonically_increasing_id()), "items")
    seeds = items.select("number", F.explode(_seeds(F.col("item_words"), _starts(F.col("item_words")))).alias("s"))
    seeds = seeds.select("number", F.col("s.at").alias("item_at"), "s.seed").where("seed is not null")

    text = F.col(text_column)
    words = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), _words(text).alias("words")
    )
    listed = [str(r[0]) for r in seeds.select("seed").distinct().limit(MOST_LISTED + 1).collect()]
    words = words.withColumn("starts", _starts(F.col("words")))
    if 0 < len(listed) <= MOST_LISTED:
        pairs = items.select(F.explode(F.transform(_starts(F.col("item_words")), lambda at: _pair(F.col("item_words"), at))))
        pairs = ", ".join(str(r[0]) for r in pairs.distinct().collect())
        # As SQL text: thousands of numbers are slow to hand over one by one.
        words = words.withColumn("starts", F.expr(f"filter(starts, at -> xxhash64(words[at], words[at + 1]) IN ({pairs}))"))
    words = words.withColumn("hits", _seeds(F.col("words"), F.col("starts"))).drop("starts")
    if 0 < len(listed) <= MOST_LISTED:
        words = words.withColumn("hits", F.expr(f"filter(hits, x -> x.seed IN ({', '.join(listed)}))"))
    hits = saved(words.where(F.size("hits") > 0), "seed-hits")

    lined_up = (
        hits.select("row", F.explode("hits").alias("hit"))
        .join(seeds, F.col("hit.seed") == seeds.seed)
        .select("row", "number", (F.col("hit.at") - F.col("item_at")).alias("word"))
        .distinct()
    )
    # Each document's words are joined once and cut to the stretches that the line-ups need.
    stretch = lambda x: F.struct(
        x["number"].alias("number"), x["word"].alias("word"),
        F.slice("words", F.greatest(x["word"], F.lit(0)) + 1, x["length"] + F.least(x["word"], F.lit(0))).alias("there"),
    )
    lengths = items.select("number", F.size("item_words").alias("length"))
    per_row = lined_up.join(lengths, "number").groupBy("row").agg(F.collect_list(F.struct("number", "word", "length")).alias("all"))
    cut = per_row.join(hits.select("row", "id", "mark", "words"), "row")
    cut = cut.select("row", "id", "mark", F.explode(F.transform("all", stretch)).alias("x")).select("row", "id", "mark", "x.*")
    compared = cut.join(items, "number")
    before = F.greatest(-F.col("word"), F.lit(0))  # words of the item that lie ahead of the text
    equal = F.transform("item_words", lambda w, k: F.coalesce(F.when(k >= before, F.get("there", F.greatest(k - before, F.lit(0))) == w), F.lit(False)))
    compared = compared.withColumn("equal", equal).withColumn("weight", _weight(F.col("equal"))).where(F.col("weight") >= SOLID)
    places = F.filter(F.transform("equal", lambda same, k: F.when(same, k)), lambda k: k.isNotNull())
    compared = compared.select("row", "id", "mark", "number", "item", "word", "weight", places.alias("places"), F.size("item_words").alias("words"))

    ordered = Window.partitionBy("row", "number").orderBy("word")
    begins = (F.col("word") - F.lag("word").over(ordered) > SHIFT).cast("int")
    copies = compared.withColumn("begins", F.coalesce(begins, F.lit(0))).withColumn("copy", F.sum("begins").over(ordered))
    copies = copies.groupBy("row", "id", "mark", "number", "item", "words", "copy").agg(
        F.min_by("word", F.struct(-F.col("weight"), "word")).alias("word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("matched"),
        F.max("weight").alias("weight"),
    )
    enough = (F.col("matched") >= F.greatest(F.lit(LEAST), SHARE * F.col("words"))) | (F.col("weight") >= QUOTED)
    return copies.where(enough).select("id", "mark", "item", "word", "matched", "words")


def contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The benchmark items that documents hold, whole, edited or quoted at length.

    Returns ``<id>, <item id>, word, matched, words``, a row per copy: the word of the document
    where the item begins (it can lie before the text if the item's start is missing), how many
    of the item's words stand in place, and how many it has.  Items of fewer than ``LEAST``
    words are too short to tell a leak from common speech and are passed over, as are null
    texts.  Items and documents without an id count like others, and so do repeated ones.
    """
    found = _leaks(documents, benchmark, id_column, text_column, item_id, item_text)
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_id), "word", "matched", "words")


def without_leaks(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The documents that hold no benchmark item.

    Rows go by their text: of two that share an id, only the one with the item does.
    """
    found = _leaks(documents, benchmark, id_column, text_column, item_id, item_text)
    leaks = saved(found.select(F.col("id").alias("leaked_id"), "mark").distinct(), "leaks")
    same = documents[id_column].eqNullSafe(leaks["leaked_id"]) & (F.xxhash64(documents[text_column]) == leaks["mark"])
    return documents.join(leaks, same, "left_anti")
