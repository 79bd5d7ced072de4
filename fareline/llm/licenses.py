"""Find license notices in texts by the shingles that both hold.

Texts and templates are compared by shingles of five words; those that no
template holds are left out first.  MinHash bands over overlapping windows of a
text retrieve the notices it may hold.  Windows come in several lengths, and a
notice is looked up among those that fit it, so that a longer notice beside it
fills no more than part of its window.  How many of a retrieved notice's
shingles lie close together then gives its exact containment.  Long templates
are cut into pieces.

A piece of n shingles is sought in windows of 5/4 L shingles, L the next power
of two, one of which covers it whole.  Even where other notices fill the rest,
four fifths of the piece are at least 0.8 n / (1.25 L) > 0.32 of all shingles in
the window and the piece.  A band agrees with that chance, so all 32 bands miss
the piece with a chance below 0.68 ** 32, 5 in a million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.rows import KEYS, with_row_keys
from fareline.sources.store import materialize
from fareline.sources.tables import read_table

SHINGLE = 5
STEP = 64  # windows of two steps, one step apart
CONTAINMENT = 0.8
BANDS = 32
LENGTHS = [1, 2, 4, 8, 16, 32, 64]  # shingles in a piece, rounded up

# License identifiers and the notices by which texts declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed"
     " under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF"
     " ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
     " software and associated documentation files (the \"Software\"), to deal in the Software"
     " without restriction, including without limitation the rights to use, copy, modify, merge,"
     " publish, distribute, sublicense, and/or sell copies of the Software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "you can redistribute it and/or modify it under the terms of the GNU General Public"
     " License as published by the Free Software Foundation, either version 3 of the License, or"
     " (at your option) any later version."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International"
     " License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without"
     " modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
     " without fee is hereby granted"),
]


def words_of(text: Column) -> Column:
    """Lower-case words of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def shingles_of(words: Column) -> Column:
    """Hash of the five words from each position on."""
    def hashed(own: Column) -> Column:
        starts = F.when(F.size(own) >= SHINGLE, F.sequence(F.lit(1), F.size(own) - SHINGLE + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, SHINGLE)))

    # The outer lambda binds the words, which are then split once per text.
    return F.flatten(F.filter(F.transform(F.array(words), hashed), lambda x: x.isNotNull()))


def template_shingles(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Every shingle of each notice, with the piece that holds it.

    Notices of fewer than five words have no shingle and are never found.
    """
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text"))
            for i, (name, text) in enumerate(notices)]
    whole = spark.range(1).select(F.inline(F.array(*rows))).select(
        "notice", "license", F.array_distinct(shingles_of(words_of(F.col("text")))).alias("all"))
    return whole.select("notice", "license", F.size("all").alias("notice_size"), F.posexplode("all").alias(
        "pos", "shingle")).withColumn("piece", F.floor(F.col("pos") / STEP)).drop("pos")


def band_values() -> Column:
    """MinHash of a group's shingles in each band, with one hash function a band."""
    return F.array(*[F.min(F.xxhash64("shingle", F.lit(band))) for band in range(BANDS)])


def covering_windows(at: Column) -> Column:
    """All windows (length, number) that cover a position."""
    def of_length(length: int) -> list[Column]:
        step = max(length // 4, 1)
        return [F.struct(F.lit(length).alias("length"), (F.floor(at / step) - back).alias("number"))
                for back in range(length // step + 1)]

    return F.array(*[window for length in LENGTHS for window in of_length(length)])


def retrieve(found: DataFrame, index: DataFrame) -> DataFrame:
    """Keys of texts with the pieces of notices that share a band with one of their windows."""
    rounded = F.element_at(F.filter(F.array(*map(F.lit, LENGTHS)), lambda x: x >= F.col("size")), 1)
    pieces = index.groupBy("notice", "piece").agg(F.count("*").alias("size"), band_values().alias("values")).select(
        "notice", "piece", rounded.alias("length"), F.posexplode("values").alias("band", "value"))
    windows = found.select(*KEYS, "shingle", F.inline(covering_windows(F.col("at")))).groupBy(
        *KEYS, "length", "number").agg(band_values().alias("values"))
    return windows.select(*KEYS, "length", F.posexplode("values").alias("band", "value")).join(
        pieces, ["length", "band", "value"]).select(*KEYS, "notice", "piece").distinct()


def find_licenses(spark: SparkSession, docs: DataFrame,
                  notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """License notices that texts hold, with at least ``CONTAINMENT`` of their shingles.

    Returns, per text and license, the columns other than the text with
    ``license``, ``containment`` (of the best notice) and ``word_at`` (where the
    window that holds it starts).  Null and empty texts hold none.  Rows that
    repeat id and text are reported once.
    """
    index = materialize(spark, template_shingles(spark, notices or NOTICES), "license-shingles")
    # The notices are a fixed list of short texts, so their shingles are few.
    known = [row[0] for row in index.select("shingle").distinct().collect()]
    kept = [c for c in docs.columns if c != "text"]
    keyed = with_row_keys(docs.drop("license", "containment", "word_at"))
    own = F.struct(*[c for c in kept if c in keyed.columns]).alias("own")
    found = materialize(spark, keyed.select(*KEYS, own, F.posexplode(shingles_of(words_of(F.col("text")))).alias(
        "at", "shingle")).where(F.col("shingle").isin(known)), "license-parts")
    last = F.floor(F.col("at") / STEP)
    verified = found.join(index, "shingle").join(
        retrieve(found, index), [*KEYS, "notice", "piece"], "left_semi").withColumn("window", F.explode(F.array(last - 1, last))).groupBy(
        *KEYS, "license", "notice", "notice_size", "piece", "window").agg(
        F.size(F.collect_set("shingle")).alias("same"), F.first("own").alias("own"))
    best = verified.groupBy(*KEYS, "license", "notice", "notice_size", "piece").agg(
        F.max(F.struct("same", -F.col("window"))).alias("best"), F.first("own").alias("own"))
    whole = best.groupBy(*KEYS, "license", "notice", "notice_size").agg(
        F.sum("best.same").alias("same"), F.min(-F.col("best.col2")).alias("window"),
        F.first("own").alias("own")).withColumn("containment", F.col("same") / F.col("notice_size"))
    return whole.where(F.col("containment") >= CONTAINMENT).groupBy(*KEYS, "license").agg(
        F.max("containment").alias("containment"),
        F.greatest(F.min("window") * STEP, F.lit(0)).alias("word_at"), F.first("own").alias("own")).select(
        "own.*", "license", "containment", "word_at")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that declare a license, one row per document and license."""
    return find_licenses(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"))
