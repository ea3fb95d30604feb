"""License notices in texts: an exact set-similarity join of text blocks with templates.

A text's words are cut into overlapping blocks, each twice as long as the longest
template, so every notice lies whole within a block. A template matches a block
that holds a given share of its words. Words are ordered by how many documents
have them, rarest first; a block and a template that match must share one of their
first few words in this order, which is what the join looks up, and their sizes and
the places of that word bound what else they can share. Nothing is missed, and only
blocks with a rare template word are ever compared. DataFrame functions do it all.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words; letters, digits and all non-ASCII characters belong to words.
_WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"


class Template(NamedTuple):
    label: str
    text: str
    containment: float = 0.8
    #: Only places where the words stand one after the other count.
    phrase: bool = False


#: Phrases that name a license.
PHRASES = (Template("cc-by", "cc by", 1.0, True), Template("gpl", "general public license", 1.0, True), Template("reserved", "all rights reserved", 1.0, True))
#: Usual sentences of common licenses; short ones must be there in full.
NOTICES = (
    Template("mit", "released under the mit license", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2.0", "licensed under the apache license version 2 0", 1.0),
    Template("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", 1.0),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", 1.0),
    Template("cc-by-sa", "licensed under cc by sa 4 0", 1.0),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def license_notices(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_words, matches``.

    ``matches`` is an array of ``label, phrase, containment, places``: each template that a block matches, with the words
    (from 0) at which a phrase starts. A null or empty text has no words and no matches; repeated rows keep a row each.
    ``templates`` are a short list that is sent with the plan.
    """
    spark = docs.sparkSession
    step = max(len(t.text.split()) for t in templates)
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(_WORD), F.lit(1))

    counted = docs.select(F.explode(F.array_intersect(_strings(vocabulary), words)).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counted.collect()}  # at most a row for each template word
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}

    index, needs = [], []
    for number, t in enumerate(templates):
        own = sorted(set(t.text.split()), key=rank.get)
        need = math.ceil(t.containment * len(own) - 1e-9)
        needs.append(need)
        index += [(w, place, number, t.label, t.phrase, t.text.split(), own, need) for place, w in enumerate(own[:len(own) - need + 1])]
    lookup = spark.createDataFrame(index, "word string, place int, template int, label string, phrase boolean, said array<string>, own array<string>, need int")
    rare = _strings(sorted({row[0] for row in index}, key=rank.get))

    read = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    size = F.size("words")
    block = lambda b: F.struct((b * step).alias("at"), F.slice("words", b * step + 1, 2 * step).alias("words"))
    cut = F.when(F.arrays_overlap("words", rare), F.transform(F.sequence(F.lit(0), F.floor((size - 1) / step).cast("int")), block))
    held = F.filter(cut, lambda b: F.arrays_overlap(b["words"], rare))
    blocks = (read.select("doc_id", "row", size.cast("long").alias("n_words"), F.explode_outer(held).alias("block"))
              .withColumn("known", F.array_intersect(_strings(sorted(vocabulary, key=rank.get)), "block.words")))
    probes = blocks.withColumn("word", F.explode_outer(F.array_intersect(rare, "known")))
    joined = probes.join(F.broadcast(lookup), "word", "left")

    shared = F.array_intersect("own", "known")
    left = F.least(F.size("own") - F.col("place"), F.size("known") - F.array_position("known", F.col("word")).cast("int") + 1)
    fits = (F.size("known") >= F.col("need")) & (left >= F.col("need")) & (F.size(shared) >= F.col("need")) & (F.element_at(shared, 1) == F.col("word"))
    starts = F.filter(F.sequence(F.lit(0), F.least(F.lit(step), F.size("block.words")) - 1),
                      lambda p: F.slice("block.words", p + 1, F.size("said")) == F.col("said"))
    places = F.when(F.col("phrase"), F.transform(starts, lambda p: (p + F.col("block.at")).cast("long"))).otherwise(F.array().cast("array<long>"))
    match = F.when(fits, F.struct("label", "phrase", (F.size(shared) / F.size("own")).alias("containment"), places.alias("places")))
    return (joined.select("row", "doc_id", "n_words", match.alias("match"))
            .groupBy("row", "doc_id", "n_words").agg(F.collect_list("match").alias("matches"))
            .select("doc_id", "n_words", F.filter("matches", lambda m: ~m["phrase"] | (F.size(m["places"]) > 0)).alias("matches")))
