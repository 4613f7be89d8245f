"""Licence notices in texts, by a positional index of rare licence words.

The templates are short and fixed.  Each file's words that occur in any template are
kept with their positions.  How many files hold a word tells how rare it is; a
template is looked up by its rarest words only, each of which proposes a place where
the template would begin.  The file's other words are then compared by position, and a
licence counts when its mandatory phrase is complete.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.llm.tables import saved

#: Label, notice, and the first word and length of its mandatory phrase.  The first
#: three are the phrases of short notices, the others begin the full licence texts.
TEMPLATES = (
    ("mit", "under the mit license", 0, 4),
    ("apache-2", "apache license version 2", 0, 4),
    ("cc-by-nc", "cc by nc", 0, 3),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 0, 7),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 0, 8),
    ("gpl", "gnu general public license", 0, 4),
    ("lgpl", "gnu lesser general public license", 0, 5),
    ("mpl", "mozilla public license", 0, 3),
    ("cc-by-sa", "cc by sa", 0, 3),
    ("cc0", "no rights reserved cc0", 3, 1),
)
SHORT = 3

WORDS = [notice.split() for _, notice, _, _ in TEMPLATES]
VOCABULARY = sorted({word for words in WORDS for word in words})
#: Everything in ASCII but letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A posting is position * 128 + the word's place in the vocabulary.
_SCALE = 128


def _words(text: Column) -> Column:
    """Lower-cased words of letters, digits and characters beyond ASCII."""
    # Lower case would turn the Kelvin sign into a plain k; any other character beyond ASCII does.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u00b5")))
    return F.array_remove(F.split(plain, SEPARATOR), "")


def _code(position: Column, word: str) -> Column:
    return position * _SCALE + VOCABULARY.index(word)


def _notices(postings: Column, number: int, rarity: dict[str, float]) -> Column:
    """Where one template begins in a file with these postings."""
    template, (_, _, first, length) = WORDS[number], TEMPLATES[number]
    phrase = range(first, first + length)
    weight = sum(rarity[word] for word in template)
    # Every notice has the whole mandatory phrase, so the phrase's rarest word finds them all.
    rarest = max(phrase, key=lambda i: rarity[template[i]])
    is_rarest = lambda x: x % _SCALE == VOCABULARY.index(template[rarest])

    def complete(at: Column) -> Column:
        return F.size(F.array_intersect(F.array(*(_code(at + i, template[i]) for i in phrase)), postings)) == length

    def notice(at: Column) -> Column:
        there = (F.when(F.array_contains(postings, _code(at + i, word)), rarity[word]).otherwise(0.0) for i, word in enumerate(template))
        return F.struct(F.lit(number).alias("template"), at.alias("word"), F.least(sum(there, F.lit(0.0)) / weight, F.lit(1.0)).alias("share"))

    starts = F.transform(F.filter(postings, is_rarest), lambda x: F.floor(x / _SCALE) - rarest)
    none = F.array().cast("array<struct<template:int,word:bigint,share:double>>")
    return F.when(F.exists(postings, is_rarest), F.transform(F.filter(starts, complete), notice)).otherwise(none)


def with_licences(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """Word count and licence notices of every document.

    Returns the columns named in ``keep`` with ``n_words`` and ``notices``: for each, the
    number of its template, the word where it begins (from 0) and the share of the
    template, weighted by rarity, that stands in place.  Null and empty texts have none.
    """
    words = F.col("words")
    marked = F.transform(words, lambda w, i: F.when(
        w.isin(VOCABULARY), i.cast("long") * _SCALE + F.array_position(F.array(*map(F.lit, VOCABULARY)), w) - 1
    ))
    indexed = documents.select(
        F.struct(*keep).alias("kept"), _words(F.col(text_column)).alias("words")
    ).select("kept", F.size("words").cast("long").alias("n_words"), F.filter(marked, lambda x: x.isNotNull()).alias("postings"))
    indexed = saved(indexed, "licence-words")

    number = F.array_distinct(F.transform("postings", lambda x: x % _SCALE))
    files = {r["word"]: r["count"] for r in indexed.select(F.explode(number).alias("word")).groupBy("word").count().collect()}
    total = sum(files.values()) + 1
    rarity = {word: math.log(total / (files.get(k, 0) + 1)) + 0.01 for k, word in enumerate(VOCABULARY)}

    notices = F.concat(*(_notices(F.col("postings"), k, rarity) for k in range(len(TEMPLATES))))
    return indexed.select("kept.*", "n_words", notices.alias("notices"))


def labels(notices: Column) -> Column:
    """Distinct labels of the notices, in order and joined by commas."""
    names = F.array(*(F.lit(label) for label, *_ in TEMPLATES))
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: names[x["template"]]))), ",")
