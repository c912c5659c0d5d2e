"""Licence scans by diagonal voting.

Every run of three words of a document is hashed and joined to the places where the
same run stands in a licence template. A copied passage matches at many places that
all have the same offset between document and template, a diagonal; stray matches
scatter. Votes are counted per diagonal, neighbouring diagonals are merged so that a
few words put in or left out don't split a passage, and what remains is verified
against the length of the template and the words that make it another licence. Everything runs as DataFrame operations.

Short phrases that name a licence are templates too; they must stand word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.diagonals import merge_near_diagonals, word_places
from salesflow.session import written

GRAM = 3
#: Words by which diagonals of one passage may differ.
DRIFT = 8
#: Share of a template's runs that a passage must hold.
COVERAGE = 0.6

#: Words that make a notice that of another licence, by what they say.
DECIDING = {
    "noncommercial": "nc", "commercial": "nc", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd",
    "sharealike": "sa", "alike": "sa", "lesser": "lesser", "library": "lesser", "affero": "affero", "not": "not",
}
#: Must stand in a passage if it stands in the template: a work is under a licence, a text may be about one.
PLACED = "under"
#: Words from a matching run on that are looked at: more than lie between two runs of a passage.
SEEN = GRAM + 3 * DRIFT

#: Phrases that name a licence, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Notices by which works state their licence, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "licensed under the GNU Affero General Public License": "agpl",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License": "gfdl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
    "Distributed under the Boost Software License, Version 1.0": "boost",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
    "alter it and redistribute it freely": "zlib",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1": "ofl",
}


def scan_words(text: Column) -> Column:
    """Words in lower case: runs of digits, letters a-z and characters beyond ASCII.

    Lower-casing letters beyond A-Z as well changes no word boundary.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(words: str, at: str) -> Column:
    return F.xxhash64(*(F.get(words, F.col(at) + i) for i in range(GRAM)))


def _template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Hashed runs of all templates with their places; as many rows as the templates have words."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    texts = spark.createDataFrame(rows, "template int, notice string, label string, exact boolean")
    words = texts.withColumn("template_words", scan_words(F.col("notice"))).withColumn("runs", F.size("template_words") - GRAM + 1)
    places = words.withColumn("template_at", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)))
    return places.withColumn("run", _runs("template_words", "template_at")).drop("notice")


def _votes(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """For rows of ``key, text``: the matching runs, and one row without a template for each document."""
    templates = _template_runs(docs.sparkSession, phrases, notices)
    words = docs.select("key", scan_words(F.col("text")).alias("words"))
    places = words.select("key", "words", word_places("words", 1).alias("at")).withColumn("run", _runs("words", "at"))
    # templates are arguments of a few hundred words, so all executors can hold them
    votes = places.join(F.broadcast(templates), "run", "left")
    same = F.slice("words", F.col("at") + 1, GRAM) == F.slice("template_words", F.col("template_at") + 1, GRAM)
    n_words = F.size("words")
    is_last = F.col("at") == F.greatest(n_words - 1, F.lit(0))
    # the last run of a document is cut short and matches no template, so its row can stand for the document
    votes = votes.where(F.coalesce(same, F.lit(False)) | is_last)
    return votes.select(
        "key", F.when(is_last, n_words).alias("n_words"), "template", "label", "exact", "runs", "template_at",
        (F.col("at") - F.col("template_at")).alias("diagonal"), "at", "template_words",
        # with the word before the run, where a "not" may stand
        F.when(~F.col("exact"), F.slice("words", F.greatest(F.col("at"), F.lit(1)), SEEN + 1)).alias("seen"),
    )


def _decisions(words: Column) -> Column:
    """What the deciding words among ``words`` say, sorted."""
    said = F.create_map(*(F.lit(x) for pair in DECIDING.items() for x in pair))
    return F.array_sort(F.array_distinct(F.filter(F.transform(words, lambda w: F.element_at(said, w)), lambda x: x.isNotNull())))


def _passages(votes: DataFrame) -> DataFrame:
    by = ["key", "template", "label", "exact", "runs"]
    placed = F.transform("seen", lambda w, i: F.struct((F.greatest(F.col("at") - 1, F.lit(0)) + i).alias("at"), w.alias("word")))
    telling = F.filter(placed, lambda w: w["word"].isin(*DECIDING, PLACED))
    diagonals = votes.where(F.col("template").isNotNull()).withColumn("telling", telling).groupBy(*by, "diagonal").agg(
        F.count_distinct("template_at").alias("votes"), F.min("at").alias("first"), F.max("at").alias("last"),
        F.array_distinct(F.flatten(F.collect_set("telling"))).alias("telling"), F.first("template_words").alias("template_words"))
    whole = diagonals.where(F.col("exact") & (F.col("votes") == F.col("runs")))
    whole = whole.select("key", "label", "exact", F.col("diagonal").alias("start"), F.lit(1.0).alias("score"))
    near = merge_near_diagonals(diagonals.where(~F.col("exact")), ["key", "template"], DRIFT)
    passages = near.groupBy(*by, "passage").agg(
        F.sum("votes").alias("votes"), F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("start"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_list("telling")).alias("telling"),
        F.first("template_words").alias("template_words"))
    passages = passages.withColumn("score", F.least(F.lit(1.0), F.col("votes") / F.col("runs"))).where(F.col("score") >= COVERAGE)
    inside = F.filter("telling", lambda w: w["at"].between(F.col("first") - 1, F.col("last") + GRAM - 1))
    passages = passages.withColumn("inside", F.transform(inside, lambda w: w["word"]))
    is_placed = F.array_contains("inside", PLACED) | ~F.array_contains("template_words", PLACED)
    passages = passages.where(is_placed & (_decisions(F.col("inside")) == _decisions(F.col("template_words"))))
    return whole.unionByName(passages.select("key", "label", "exact", F.greatest("start", F.lit(0)).alias("start"), "score"))


def licence_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Passages of ``docs`` (``key, text``) that match a template: ``key, label, exact, start, score``.

    ``start`` counts words from 0. Keys should tell different texts apart; rows with
    equal key and text count once. Templates need at least three words each.
    """
    return _passages(_votes(docs, phrases, notices))


def licence_scan(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licences named or quoted in every row of ``docs``.

    Returns ``doc_id``, ``n_words``; for the exact phrases ``n_base`` (places),
    ``first_word``, ``last_word`` (first and last start, words from 0, null without
    any) and ``base_labels``; ``labels`` with those of quoted notices added; and
    ``score``, the best match between 0 and 1. Labels are distinct, sorted and joined
    by commas. A null or empty text has no words and no labels. Repeated rows each
    give a row, null ids included.
    """
    key = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    votes = written(_votes(docs.select(key.alias("key"), F.col(text_col).alias("text")), phrases, notices), "licence-votes")
    exact = F.col("exact")
    names = lambda column: F.array_join(F.array_sort(F.collect_set(column)), ",")
    found = _passages(votes).groupBy("key").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"), names(F.when(exact, F.col("label"))).alias("base_labels"),
        names(F.col("label")).alias("labels"), F.max("score").alias("score"),
    )
    every = votes.where(F.col("n_words").isNotNull())
    return every.join(found, every["key"].eqNullSafe(found["key"]), "left").select(
        every["key"]["doc_id"].alias("doc_id"), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
