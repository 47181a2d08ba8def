"""Find license texts in documents by diagonal voting.

All rolling three-word grams of the documents are joined to their places in the
license templates. Grams of one quotation share the difference between the two
places, its diagonal. Votes are counted per diagonal, diagonals a few words
apart are merged, because a quotation may add or drop words, and a template is
found where the merged votes cover enough of it within a span of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.expressions import let, plain_words

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Statements and opening passages of common licenses, with the label each one gives.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]

#: Words in a gram, diagonals that are merged, and the share of a template that must be found.
GRAM, NEIGHBOURS, COVERAGE = 3, 3, 0.7


def _grams(words: Column) -> Column:
    """Every three consecutive words as one string, so that equal grams are equal texts."""
    return F.when(F.size(words) < GRAM, F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size(words) - GRAM), lambda i: F.concat_ws(" ", *(F.get(words, i + k) for k in range(GRAM)))
        )
    )


def _phrase_places(words: Column) -> Column:
    """(label, first word) of every place where a phrase stands."""
    return F.concat(*(_matches(words, phrase.split(), label) for phrase, label in PHRASES.items()))


def _matches(words: Column, phrase: list[str], label: str) -> Column:
    def place(word: Column, i: Column) -> Column:
        equal = word == phrase[0]
        for k in range(1, len(phrase)):
            equal = equal & F.coalesce(F.get(words, i + k) == phrase[k], F.lit(False))
        return F.when(equal, F.struct(F.lit(label).alias("label"), i.cast("long").alias("place")))

    return F.array_compact(F.transform(words, place))


def template_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(doc_id, label, first_word, last_word, coverage) of every template found in a document."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    known = known.select("template", "label", plain_words(F.col("text")).alias("words"))
    known = known.select("template", "label", (F.size("words") - GRAM + 1).alias("grams"), F.posexplode(_grams(F.col("words"))).alias("there", "gram"))
    rolled = docs.where("doc_id is not null").select("doc_id", plain_words(F.col("text")).alias("words"))
    votes = (
        rolled.select("doc_id", F.posexplode(let(F.col("words"), _grams)).alias("here", "gram"))
        .join(F.broadcast(known), "gram")  # a fixed list of templates
        .groupBy("doc_id", "template", "label", "grams", (F.col("here") - F.col("there")).alias("diagonal"))
        .agg(F.collect_set("there").alias("places"), F.min("here").alias("first"), F.max("here").alias("last"))
    )
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS, F.lit(True)).cast("int")
    # A short statement that is repeated at once merges with its copies. A quotation that grows too long so is cut by lengths of the template.
    run, length = Window.partitionBy("doc_id", "template", "quotation"), F.col("grams") + GRAM - 1
    long = F.max("last").over(run) + GRAM - 1 - F.min("first").over(run) >= 2 * (F.col("grams") + GRAM)
    return (
        votes.withColumn("apart", apart)
        .withColumn("quotation", F.sum("apart").over(order))
        .withColumn("part", F.when(long, F.floor((F.col("diagonal") - F.min("diagonal").over(run)) / length)).otherwise(0))
        .groupBy("doc_id", "template", "label", "grams", "quotation", "part")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
            F.min("first").cast("long").alias("first_word"),
            (F.max("last") + GRAM - 1).cast("long").alias("last_word"),
        )
        .withColumn("coverage", F.col("found") / F.col("grams"))
        .where((F.col("coverage") >= COVERAGE) & (F.col("last_word") - F.col("first_word") < 2 * (F.col("grams") + GRAM)))
        .select("doc_id", "label", "first_word", "last_word", "coverage")
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Report the licenses that each document names or quotes.

    Takes (doc_id, text) and any other columns. Returns for each row: doc_id,
    n_words, phrases (label and first word of each place of a known phrase),
    base_labels and labels (sorted; the latter with those of quoted templates)
    and score: 1 where a phrase stands, else the largest share of a template
    that was found, 0 if none was.

    A null text has no words. Rows that repeat a doc_id share the templates
    found in any of them; rows without a doc_id are searched for phrases only.
    """
    quoted = template_matches(docs).groupBy("doc_id").agg(F.collect_set("label").alias("quoted"), F.max("coverage").alias("coverage"))
    counted = let(plain_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _phrase_places(w).alias("phrases")))
    return (
        docs.select("doc_id", counted.alias("c"))
        .select("doc_id", "c.*")
        .join(quoted, "doc_id", "left")
        .withColumn("base_labels", F.sort_array(F.array_distinct("phrases.label")))
        .withColumn("labels", F.sort_array(F.array_union("base_labels", F.coalesce("quoted", F.array().cast("array<string>")))))
        .withColumn("score", F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))))
        .select("doc_id", "n_words", "phrases", "base_labels", "labels", "score")
    )
