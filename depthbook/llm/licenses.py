"""Find licence notices by diagonal voting, in DataFrame operations only.

Every pair of neighbouring words of a text that also occurs in a template votes for the
diagonal "place in the text minus place in the template". A notice copied word by word
puts all its votes on one diagonal; a word left out or added moves the rest to the next
one, so neighbouring diagonals are merged before the votes are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depthbook.llm.tables import written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence: label and words. They must stand in a text as they are.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)
#: Creative Commons licences: label, and how their terms are spelled.
CREATIVE_COMMONS = (
    ("cc-by", ("",)),
    ("cc-by-nc", (" noncommercial", " non commercial")),
    ("cc-by-nc-nd", (" noncommercial noderivatives", " noncommercial no derivatives", " noncommercial noderivs", " noncommercial no derivs", " non commercial no derivatives", " non commercial no derivs", " non commercial noderivatives", " non commercial noderivs")),
    ("cc-by-nc-sa", (" noncommercial sharealike", " noncommercial share alike", " non commercial sharealike", " non commercial share alike")),
    ("cc-by-nd", (" noderivatives", " no derivatives", " noderivs", " no derivs")),
    ("cc-by-sa", (" sharealike", " share alike")),
)
CREATIVE_COMMONS_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: Names of licences that differ in single words, so they too must stand as they are.
NAMES = (
    *((label, f"creative commons attribution{terms}") for label, spellings in CREATIVE_COMMONS for terms in spellings),
    *((label, f"{label.replace('-', ' ')} {version}") for label, _ in CREATIVE_COMMONS for version in CREATIVE_COMMONS_VERSIONS),
)
#: Opening words of common notices, of at most 64 words each: label and words.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    *((label, f"this work is licensed under a creative commons {terms} 4 0 international license") for label, terms in CREATIVE_COMMONS),
)
#: Words left out or added within a notice, at most so many in a row.
MERGED_SHIFT = 2
#: Share of a notice's word pairs that a span must hold.
NOTICE_SHARE = 0.8


def words(text: Column) -> Column:
    """Words of a text in lower case: digits, letters and everything beyond ASCII; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_pairs(listed: Column) -> Column:
    """Array of structs ``0`` and ``1``: each word after the one before it, null at both ends.

    The last struct, at the number of words, is the only one without a ``1``.
    """
    return F.arrays_zip(F.concat(F.array(F.lit(None).cast("string")), listed).alias("0"), listed.alias("1"))


def template_pairs(spark: SparkSession) -> DataFrame:
    """``pair`` (hash), ``template``, ``label``, ``exact``, ``whole``, ``place``, ``pairs``: every word pair of the templates.

    ``exact`` ones are the phrases; ``whole`` ones must stand in a text as they are.
    """
    known = [(*row, True, True) for row in PHRASES] + [(*row, False, True) for row in NAMES] + [(*row, False, False) for row in NOTICES]
    names = ("template", "label", "text", "exact", "whole")
    rows = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, (i, *row)))) for i, row in enumerate(known)))
    templates = spark.range(1).select(F.inline(rows)).withColumn("words", F.split("text", " "))
    templates = templates.withColumn("pairs", F.size("words") - 1)
    placed = templates.select("template", "label", "exact", "whole", "pairs", F.posexplode("words").alias("place", "first"), "words").filter("place < pairs")
    return placed.select(F.xxhash64("first", F.element_at("words", F.col("place") + 2)).alias("pair"), "template", "label", "exact", "whole", "place", "pairs")


def votes_and_ends(docs: DataFrame) -> DataFrame:
    """Every word pair that a template also has, and a row without a template for the end of each text.

    ``at`` is the place of the pair's first word; at the end, it is the number of words.
    """
    # An array of one element names the words, so that they are extracted once.
    pairs = F.element_at(F.transform(F.array(words(F.col("text"))), word_pairs), 1)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(pairs).alias("place_after", "two"))
    rows = rows.select("doc_id", "text_hash", "place_after", F.col("two")["1"].isNull().alias("is_end"), F.xxhash64(F.col("two")["0"], F.col("two")["1"]).alias("pair"))
    # The templates are the constants above, so they are small on any input.
    found = rows.join(F.broadcast(template_pairs(docs.sparkSession)), "pair", "left").filter(F.col("is_end") | F.col("template").isNotNull())
    return found.withColumn("at", F.col("place_after") - F.when(F.col("is_end"), 0).otherwise(1)).drop("pair", "place_after")


def find_notices(votes: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label``, ``exact``, ``first_word``, ``last_word``, ``share`` of every span found.

    ``votes`` comes from :func:`votes_and_ends`. Word positions count from 0. ``share`` is
    the part of the template's word pairs that the span holds: 1 for phrases and names.
    Of notices and names that overlap, the one with the largest share stays, then the
    longest, since many differ in a word only. Repeated rows give each span once.
    """
    votes = votes.filter(~F.col("is_end"))
    text, template = ["doc_id", "text_hash"], ["template", "label", "exact", "whole", "pairs"]
    # One bit for each place in the template: repeated rows vote once.
    diagonals = votes.groupBy(*text, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))).alias("places"), F.min("at").alias("first_word"), (F.max("at") + 1).alias("last_word")
    )
    in_order = Window.partitionBy(*text, "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(in_order)
    starts = F.col("whole") | shift.isNull() | (shift > MERGED_SHIFT)
    spans = diagonals.withColumn("starts", starts.cast("int")).withColumn("span", F.sum("starts").over(in_order))
    spans = spans.groupBy(*text, *template, "span").agg(F.bit_or("places").alias("places"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    spans = spans.withColumn("share", F.bit_count("places") / F.col("pairs"))
    # A span much longer than its notice only shares common words with it.
    close = F.col("last_word") - F.col("first_word") <= F.col("pairs") * (2 - F.lit(NOTICE_SHARE))
    spans = spans.filter(F.when(F.col("whole"), F.col("share") == 1).otherwise((F.col("share") >= NOTICE_SHARE) & close))
    in_text = Window.partitionBy(*text, "exact").orderBy("first_word", "last_word", "template")
    apart = F.col("first_word") > F.coalesce(F.max("last_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    spans = spans.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    # Between equal shares the longer notice decides: it has the terms that the shorter one lacks.
    rank = F.struct("share", "pairs")
    best = F.max(rank).over(Window.partitionBy(*text, "exact", "place"))
    return spans.withColumn("best", F.col("exact") | (rank == best)).filter("best").drop("template", "whole", "pairs", "span", "places", "apart", "place", "best")


def license_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: number of words, places of the phrases, labels and a score.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact
    phrases, ``labels`` of the notices too. ``score`` is the best share of a template
    that was found, 0 without any. Null and empty texts have no words. Other columns are
    ignored.
    """
    exact = F.col("exact")

    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    votes = written(votes_and_ends(docs), "votes")
    found = find_notices(votes).groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    counted = votes.filter("is_end").select("doc_id", "text_hash", F.col("at").cast("long").alias("n_words"))
    same = F.col("text_hash").eqNullSafe(F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
