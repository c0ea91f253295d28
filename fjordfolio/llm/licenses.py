"""Licence notices in documents, by diagonal voting. All of it is DataFrame expressions.

Every pair of neighbouring words of every document is joined, by hash, with the
places where the pair stands in the wording of known notices. A pair votes for
the offset between the two places. A notice quoted word for word has all its
votes on one offset; words added or left out spread them over neighbouring
ones, which are merged before the votes are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence. They count only word for word.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Wording of common notices. These count if most of their word pairs are there.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "mit-notice": "Released under the MIT License",
}

#: Letters, digits and everything beyond ASCII. Java looks characters listed one by one up in a
#: table; ranges take it ten times as long.
WORD = "[^{}]+".format("".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()))


def words(text: Column) -> Column:
    # lower() also changes letters beyond ASCII; they stay in the same words, and notices have none.
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _pairs(rows: DataFrame, *kept: str) -> DataFrame:
    """Each word but the last with the one after it: `at`, `one`, `two` and `pair`, their hash."""
    placed = rows.select(*kept, "words", F.posexplode("words").alias("at", "one"))
    two = F.get("words", F.col("at") + 1)
    return placed.select(*kept, "at", "one", two.alias("two"), F.xxhash64("one", two).alias("pair"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    known = [(label, text, True) for label, text in phrases.items()] + [(x, text, False) for x, text in notices.items()]
    rows = F.array(*(F.struct(*map(F.lit, row)) for row in known))
    table = spark.range(1).select(F.inline(rows).alias("label", "text", "exact")).withColumn("words", words(F.col("text")))
    pairs = _pairs(table.withColumn("pairs", F.size("words") - 1), "label", "exact", "pairs")
    return pairs.filter("two is not null").select(
        "label", "exact", "pairs", F.col("at").alias("place"), F.col("one").alias("t_one"),
        F.col("two").alias("t_two"), F.col("pair").alias("t_pair"),
    )


def license_scan(
    documents: DataFrame,
    *,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    least: float = 0.8,
    most_shift: int = 2,
) -> DataFrame:
    """Licences named or quoted in every whole text of `documents` (doc_id, text).

    `phrases` and `notices` map labels to wordings of 2 words or more. A phrase
    counts where its words stand one after another. A notice counts if at least
    `least` of its word pairs are there, on offsets that are at most
    `most_shift` words apart. Returns doc_id, n_words, n_base (places of
    phrases), first_word and last_word (the first and last place, or NULL),
    base_labels (of phrases), labels (of both), each sorted and joined by
    commas, and score, the largest share of a wording's word pairs found. NULL
    is an empty text. Rows that share a doc_id share their places. Other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    templates = F.broadcast(_templates(documents.sparkSession, phrases, notices))
    pairs = _pairs(documents.select("doc_id", words(F.col("text")).alias("words")), "doc_id")
    same = (F.col("pair") == F.col("t_pair")) & (F.col("one") == F.col("t_one")) & (F.col("two") == F.col("t_two"))
    votes = pairs.join(templates, same).select(
        "doc_id", "label", "exact", "pairs", (F.col("at") - F.col("place")).alias("offset"),
        # One bit for each place, 64 to a number.
        F.expr("place div 64").alias("part"), F.expr("shiftleft(1L, place % 64)").alias("vote"),
    )
    offsets = votes.groupBy("doc_id", "label", "exact", "pairs", "offset", "part").agg(F.bit_or("vote").alias("votes"))
    order = Window.partitionBy("doc_id", "label").orderBy("offset")
    apart = F.col("offset") - F.lag("offset").over(order) > F.when(F.col("exact"), 0).otherwise(most_shift)
    spans = (
        offsets.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("doc_id", "label", "exact", "pairs", "span", "part")
        .agg(F.min("offset").alias("start"), F.bit_count(F.bit_or("votes")).alias("found"))
        .groupBy("doc_id", "label", "exact", "pairs", "span")
        .agg(F.min("start").alias("start"), F.sum("found").alias("found"))
        .withColumn("share", F.col("found") / F.col("pairs"))
    )
    phrase = F.col("exact") & (F.col("found") == F.col("pairs"))
    notice = ~F.col("exact") & (F.col("share") >= least)
    joined = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    found = spans.groupBy(F.col("doc_id").alias("of")).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        joined(phrase).alias("base_labels"),
        joined(phrase | notice).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", counted.alias("n_words")).join(found, F.col("doc_id") == F.col("of"), "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
