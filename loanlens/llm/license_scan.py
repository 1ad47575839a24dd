"""Find licence notices in texts with a positional index of rare licence words.

The index holds where each content word stands in the notices below. For every notice whose key
phrase a text has, those of the notice's words in the text that fewest documents contain are looked
up. Words that stand as far apart in the text as in the notice point to the same start, and a start
that enough words agree on is a match. Short names of licences are found as phrases. All of it is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import saved

#: Names that count wherever they stand, and their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, key phrase, and wording of common licence notices, in lower case and without punctuation.
NOTICES = [
    ("apache", "apache license",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
     "you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable law or agreed "
     "to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
     "as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("isc", "permission to use copy modify and or distribute",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
     "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
     "publish distribute sublicense and or sell copies of the software"),
    ("mpl", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
     "with this file you can obtain one at http mozilla org mpl 2 0"),
    ("unlicense", "released into the public domain",
     "this is free and unencumbered software released into the public domain"),
]

#: Function words and digits; they are too common to point anywhere.
COMMON = set("0 2 3 4 a all an and any are as at by can either for if in into is it not of on one or that the this to under v was with without you your".split())

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAREST = 12
AGREEING = 0.6


def text_words(text: str | Column) -> Column:
    """Array of the text's words, with A-Z lower-cased: runs of letters, digits and characters beyond ASCII."""
    text = F.coalesce(text, F.lit(""))
    # Beyond ASCII, only the Kelvin sign and the dotted capital I become ASCII letters in lower case. Case plays no part in all others.
    for letter in ("\u212A", "\u0130"):
        text = F.when(text.contains(letter), F.replace(text, F.lit(letter), F.lit("\u00DF"))).otherwise(text)
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _vocabulary() -> list[str]:
    return sorted({w for _, _, wording in NOTICES for w in wording.split()} - COMMON)


def _rarity(words: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each licence word over all texts; one row a word reaches the driver."""
    known = F.array(*[F.lit(w) for w in _vocabulary()])
    seen = words.select(F.explode(F.concat(F.array_intersect("words", known), F.array(F.lit("")))).alias("word"))
    counts = {r["word"]: r["count"] for r in seen.groupBy("word").count().collect()}
    total = counts.get("", 0)
    return {w: float(total + 1) / (counts.get(w, 0) + 1) for w in _vocabulary()}


def _index(spark: SparkSession) -> DataFrame:
    rows = [(w, n, at, label) for n, (label, _, wording) in enumerate(NOTICES) for at, w in enumerate(wording.split()) if w not in COMMON]
    return spark.createDataFrame(rows, "word string, notice int, stands_at int, label string")


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for every row.

    ``n_base`` counts the places of the names in ``NAMES``, whose first and last start are given as
    word numbers from 0, null if there is none. ``labels`` adds those of the notices matched. Labels
    are distinct, sorted and joined by commas. ``score`` is 1 with a name, else the share of a
    notice's looked-up words that agree on a start, else 0. Null texts count as empty, repeated rows
    are each returned, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words"))
    rarity = _rarity(texts.select("words"))
    firsts = {name.split()[0] for name in NAMES}
    wanted = sorted(set(rarity) | firsts)
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.get("words", i).isin(wanted))

    def named(name: str, at: Column) -> Column:
        found = F.lit(True)
        for n, word in enumerate(name.split()):
            found = found & F.coalesce(F.get("words", at + n) == word, F.lit(False))
        return found

    def name_at(at: Column) -> Column:
        return F.coalesce(*[F.when(named(name, at), F.lit(label)) for name, label in NAMES.items()])

    rows = texts.withColumn("places", places)
    hits = F.transform("places", lambda i: F.struct(i.alias("at"), F.get("words", i).alias("word"), name_at(i).alias("name")))
    joined = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    phrases = F.array(*[F.when(F.contains(F.col("joined"), F.lit(f" {key} ")), F.lit(n)) for n, (_, key, _) in enumerate(NOTICES)])
    rows = (
        rows.select("id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"), F.when(F.size("places") > 2, joined).alias("joined"))
        .select("id", "n_words", "hits", phrases.alias("phrases"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rows = saved(rows, "license-words")

    # Each notice has its own rarest words, so that neither other notices nor the rest of a long text crowd them out.
    by_rarity = sorted(rarity, key=lambda w: (-rarity[w], w))
    own_words = F.array(*[F.array(*[F.lit(w) for w in by_rarity if w in wording.split()]) for _, _, wording in NOTICES])
    looked_up = rows.select("row", "hits", F.explode(F.array_compact("phrases")).alias("notice"))
    looked_up = looked_up.withColumn("rarest", F.slice(F.array_intersect(F.get(own_words, F.col("notice")), F.col("hits.word")), 1, RAREST))
    looked_up = looked_up.select("row", "notice", "rarest", F.explode("hits").alias("hit")).filter(F.array_contains("rarest", F.col("hit.word")))
    looked_up = looked_up.select("row", "notice", F.col("hit.word").alias("word"), F.col("hit.at").alias("at"))
    votes = looked_up.join(F.broadcast(_index(spark)), ["notice", "word"])
    starts = votes.groupBy("row", "notice", "label", (F.col("at") - F.col("stands_at")).alias("start")).agg(F.countDistinct("word").alias("agree"))
    sizes = _index(spark).groupBy("notice").agg(F.least(F.countDistinct("word"), F.lit(RAREST)).alias("most"))
    share = F.least(F.col("agree") / F.col("most"), F.lit(1.0))
    matched = starts.join(F.broadcast(sizes), "notice").withColumn("share", share).filter(F.col("share") >= AGREEING)
    matched = matched.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))

    names = F.filter("hits", lambda h: h["name"].isNotNull())
    own = F.array_sort(F.array_distinct("names.name"))
    none = F.array().cast("array<string>")
    return (
        rows.select("row", "id", "n_words", names.alias("names")).join(matched, "row", "left")
        .select(
            F.col("id").alias(id_col), "n_words", F.size("names").cast("long").alias("n_base"),
            F.array_min("names.at").cast("long").alias("first_word"), F.array_max("names.at").cast("long").alias("last_word"),
            F.array_join(own, ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(own, F.coalesce("more", none))), ",").alias("labels"),
            F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
