"""Licence notices found in documents by a trained paragraph classifier.

A multinomial logistic regression over sparse counts of single words and word
pairs tells the licence families apart from ordinary text, its unknown class.
Terms that too few training rows hold carry no weight and are not counted.
It is trained on the notices below, each in many copies with words left out, and
on paragraphs drawn from the corpus itself, without those that speak of licences
or repeat a notice or a part of one. A part of those paragraphs is held out: the
probability that a notice needs is set so that at most one in a thousand of them
would pass. A predicted paragraph is confirmed if it holds most
of the word pairs of one of its family's notices.

Everything runs as DataFrame operations in the JVM. Scoring reads each document
once and shuffles nothing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.sampling import lowest_hashes
from decanter.session import checkpoint_root

UNKNOWN = "unknown"

# Notices by which works state their licence, by family.
NOTICES = {
    "All rights reserved": [
        "All rights reserved.",
        "Copyright by the authors. All rights reserved.",
        "Copyright (c) 2020 by the publisher, all rights reserved worldwide.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is dedicated to the public domain under the CC0 1.0 Universal Public Domain Dedication.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "SPDX-License-Identifier: ISC",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ],
    "Mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}

# Sentences that speak of licences and rights without stating any terms.
OTHER_SENTENCES = [
    "A driving licence is required to rent a car.",
    "The restaurant lost its license to serve alcohol last year.",
    "The general public was free to visit the work of the foundation.",
    "Permission to use the hall is granted by the school.",
    "The new version 2.0 of the software was released in May.",
    "All seats in the first row are reserved for guests.",
    "The rights of all workers were the theme of the day.",
]

# Training rows: copies of each notice and sentence, and documents and paragraphs
# drawn from the corpus.
COPIES = 40
DROPPED_PERCENT = 10
SAMPLE_DOCUMENTS = 500
SAMPLE_PARAGRAPHS = 5_000

# Training rows that must hold a term for the model to weigh it.
LEAST_ROWS = 4

HELD_OUT_PASSES = 0.001
LEAST_PROBABILITY = 0.5
LEAST_OVERLAP = 0.8

# A line of a wrapped notice has this share of its own word pairs from the notice,
# and at least so many of them.
LEAST_LINE_SHARE = 0.4
LEAST_LINE_PAIRS = 3


# A line break that ends a paragraph: the next line doesn't go on in lower case, after
# marks that start a comment. In comments, a line that breaks off after a word goes on too.
PARAGRAPH_END = r"\n(?![ \t#*/;%-]*+\p{Ll})(?!(?<=[\p{L},]\n)[ \t]*+[#*/;%-]++[ \t]*+\p{Lu})"


def words_of(text: Column) -> Column:
    """Lower-case words and numbers of a paragraph."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def terms_of(words: Column) -> Column:
    """The words, then every pair of neighbouring words joined by a space."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(firsts, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, pairs)


def pairs_of(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def pairs_shared(notice: str) -> tuple[Column, int]:
    """How many of a notice's different word pairs are in ``terms``, and how many it has."""
    pairs = sorted(set(pairs_of(notice)))
    return F.size(F.array_intersect("terms", F.array(*map(F.lit, pairs)))), len(pairs)


def repeats_notice() -> Column:
    """Whether a paragraph holds most of a notice, or is itself mostly a part of one."""
    own = F.size("words") - 1
    found = F.lit(False)
    for notice in (n for notices in NOTICES.values() for n in notices):
        shared, size = pairs_shared(notice)
        found = found | (shared >= LEAST_OVERLAP * size) | ((shared >= LEAST_LINE_PAIRS) & (shared >= LEAST_LINE_SHARE * own))
    return found


def paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, paragraph, text, words, terms) for every paragraph with a word, numbered from 0.

    Each line is a paragraph, but the lines of a wrapped sentence belong together.
    """
    lines = docs.select(F.col(id_column).alias("doc_id"), F.posexplode(F.split(text_column, PARAGRAPH_END)).alias("paragraph", "text"))
    spoken = lines.where(F.col("text").rlike(r"[\p{L}\p{N}]")).withColumn("words", words_of(F.col("text")))
    return spoken.withColumn("terms", terms_of(F.col("words")))


def training_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(terms, family, held_out): the notices with words left out, and drawn paragraphs."""
    spark = docs.sparkSession
    known = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(UNKNOWN, text) for text in OTHER_SENTENCES]
    copies = spark.createDataFrame(known, "family string, text string").crossJoin(spark.range(COPIES).withColumnRenamed("id", "copy"))

    def keep(word: Column, place: Column) -> Column:
        return (F.col("copy") == 0) | (F.pmod(F.xxhash64(word, place, "copy"), F.lit(100)) >= DROPPED_PERCENT)

    kept = copies.withColumn("words", F.filter(words_of(F.col("text")), keep))
    notices = kept.select(terms_of(F.col("words")).alias("terms"), "family", F.lit(False).alias("held_out"))
    drawn = lowest_hashes(docs, id_column, SAMPLE_DOCUMENTS)
    spoken = F.lower("text").rlike("licen[sc]")
    ordinary = paragraphs(drawn, id_column, text_column).where(~spoken & ~repeats_notice()).orderBy(F.xxhash64("text"), "text").limit(SAMPLE_PARAGRAPHS)
    return notices.unionByName(ordinary.select("terms", F.lit(UNKNOWN).alias("family"), (F.pmod(F.hash("text"), F.lit(4)) == 0).alias("held_out")))


def licence_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each paragraph predicted to be a licence notice.

    Columns: doc_id, paragraph (from 0, wrapped lines counting as one), licence, probability,
    overlap (largest share of a notice's word pairs found) and confirmed. Null
    and empty texts have no paragraphs. Repeated rows each give their own; an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    families = [UNKNOWN, *sorted(NOTICES)]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = training_rows(docs, id_column, text_column).withColumn("label", label.cast("double")).coalesce(1).checkpoint()
    features = Pipeline(
        stages=[
            CountVectorizer(inputCol="terms", outputCol="features", minDF=LEAST_ROWS),
            LogisticRegression(family="multinomial", regParam=0.001, maxIter=40),
        ]
    )
    model = features.fit(rows.where(~F.col("held_out")))

    def scored(paragraphs: DataFrame) -> DataFrame:
        chances = F.slice(vector_to_array("probability"), 2, len(families) - 1)
        return model.transform(paragraphs).withColumn("chances", chances).withColumn("probability", F.array_max("chances"))

    held_out = scored(rows.where("held_out")).agg(F.percentile_approx("probability", 1 - HELD_OUT_PASSES, 10_000)).first()[0]
    least = max(LEAST_PROBABILITY, held_out or 0.0)
    licence = F.get(F.array(*map(F.lit, families[1:])), (F.array_position("chances", F.col("probability")) - 1).cast("int"))
    found = scored(paragraphs(docs, id_column, text_column)).where(F.col("probability") > least).withColumn("licence", licence)
    overlap = F.lit(0.0)
    for family, notices in NOTICES.items():
        shares = [shared / size for shared, size in map(pairs_shared, notices)]
        overlap = F.when(F.col("licence") == family, F.greatest(*shares)).otherwise(overlap)
    return found.select("doc_id", "paragraph", "licence", "probability", overlap.alias("overlap")).withColumn("confirmed", F.col("overlap") >= LEAST_OVERLAP)
