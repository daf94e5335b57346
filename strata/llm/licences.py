"""Find licence notices and licence texts inside documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.containment import SHINGLE_WORDS, bin_load, contained, short_texts, sketch
from strata.llm.licence_texts import FULL_TEXTS
from strata.llm.text import saved, shingles, words
from strata.operators.joins import bounded_broadcast

#: Common notices, how long licences begin, and short ones in full, by SPDX identifier.  Where licences
#: differ in a word or a version, the text is so short that it does not match without them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
] + [
    (licence, f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License")
    for licence, name, version in [
        ("GPL-2.0-or-later", "General Public License", "2"), ("GPL-3.0-or-later", "General Public License", "3"),
        ("LGPL-2.1-or-later", "Lesser General Public License", "2.1"), ("LGPL-3.0-or-later", "Lesser General Public License", "3"),
        ("AGPL-3.0-or-later", "Affero General Public License", "3")]
] + [
    ("GPL-2.0-only", "under the GNU General Public License, version 2"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
] + FULL_TEXTS

#: How many times as many shingles the longest template of a size class may have as the shortest.
CLASS_WIDTH = 8


def _plain(text: Column) -> Column:
    """Letters and digits in lower case: comment marks, quotes and line wrapping do not matter."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " ")


def templates(spark) -> DataFrame:
    """``licence``, ``template`` (number), ``text`` of the known notices."""
    return spark.createDataFrame([(name, i, text) for i, (name, text) in enumerate(TEMPLATES)],
                                 "licence string, template int, text string")


@dataclass(frozen=True)
class SizeClass:
    """Templates of similar length, which are looked for in windows of one size."""

    size_class: int
    fewest: int  # shingles of its shortest template
    most: int

    @property
    def half(self) -> int:
        """Half a window, as long as the longest template."""
        return self.most + SHINGLE_WORDS

    @property
    def load(self) -> float:
        """Shingles per bin of a window's sketch."""
        return bin_load(self.fewest)


def size_classes(shorts: DataFrame) -> list[SizeClass]:
    """The size classes of the templates' shingles: one for every power of :data:`CLASS_WIDTH`, so only a few."""
    sizes = shorts.groupBy("size_class").agg(F.min("shingles").alias("fewest"), F.max("shingles").alias("most"))
    return [SizeClass(*row) for row in sizes.orderBy("size_class").collect()]


def window_sketches(hashed: DataFrame, classes: list[SizeClass]) -> DataFrame:
    """``doc_id``, ``size_class``, ``first_word``, ``hash``: the sketch of every window of texts given as ``hashes`` of their shingles."""
    length = F.size("hashes")
    starts = F.concat(*[F.transform(F.sequence(F.lit(0), F.greatest(length - c.half - 1, F.lit(0)), F.lit(c.half)), lambda at: F.struct(
        F.lit(c.size_class).alias("size_class"), F.lit(c.half).alias("half"), F.lit(c.load).alias("load"), at.alias("first_word"))) for c in classes])
    windows = hashed.select("doc_id", "hashes", F.explode(starts).alias("window")).select("doc_id", "hashes", "window.*")
    cut = windows.select("doc_id", "size_class", "first_word", "load", F.slice("hashes", F.col("first_word") + 1, 2 * F.col("half")).alias("hashes"))
    return sketch(cut, F.col("load")).drop("load")


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``template``, ``licence``, ``first_word``, ``containment``: the templates of ``known`` found.

    Documents are searched in windows twice as long as the longest template of a size
    class, each starting half a window after the one before, so every notice lies whole in
    one of them.  Each class has sketches as dense as its shortest template needs, so that
    short notices don't make the search for long texts dense too.  ``first_word`` (from 0) is where the
    window with the first match starts.  A match has at least 0.8 of the template's five-word shingles,
    in lower case and without punctuation, which is not counted as words either.

    A text that is part of another is reported with it.  Documents without an id are
    left out; without words, documents and templates match nothing.
    """
    shorts = short_texts(known.withColumn("text", _plain(F.col("text"))), "template")
    shorts = saved(shorts.withColumn("size_class", F.floor(F.log(float(CLASS_WIDTH), "shingles") + 1e-9).cast("int")))
    classes = size_classes(shorts) or [SizeClass(0, 1, 1)]
    hashes = shorts.select("size_class", shingles(F.split("shingle", " "), SHINGLE_WORDS)[0].alias("hash")).distinct()
    named = documents.where("doc_id is not null").select("doc_id", words(_plain(F.col("text").cast("string"))).alias("words"))
    hashed = named.select("doc_id", shingles(F.col("words"), SHINGLE_WORDS).alias("hashes"))
    candidates = saved(window_sketches(hashed, classes).join(bounded_broadcast(hashes), ["size_class", "hash"], "left_semi")
                       .select("doc_id", "size_class", "first_word").distinct())
    window = F.element_at(F.create_map(*[F.lit(x) for c in classes for x in (c.size_class, 2 * c.half + SHINGLE_WORDS - 1)]), F.col("size_class"))
    pieces = named.join(bounded_broadcast(candidates), "doc_id").select(
        "doc_id", F.col("size_class").alias("window_class"), "first_word", F.slice("words", F.col("first_word") + 1, window).alias("words"))
    named_templates = known.join(shorts.select("template", "size_class").distinct(), "template").select("template", "licence", "size_class")
    found = contained(pieces, shorts, "template").join(bounded_broadcast(named_templates), "template")
    return found.where("window_class = size_class").groupBy("doc_id", "template", "licence").agg(
        F.min("first_word").alias("first_word"), F.max("containment").alias("containment"))
