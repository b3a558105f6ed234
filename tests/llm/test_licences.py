"""The licence classifier on notices and sentences that it wasn't trained on."""

from __future__ import annotations

from pyspark.sql import functions as F

from decanter.llm.licences import licence_paragraphs, training_rows

SCHEMA = "doc_id long, text string, words string, label int"

# Made up for the test.
NOTICES = {
    "** Licensed under the Apache License, Version 2.0 **": "Apache",
    "All of it is released under the MIT License!": "MIT",
    "This book is licensed under the GNU General Public License, version 3": "GPL",
    "Text licensed under CC BY-NC 4.0": "Creative Commons",
    "All rights reserved.": "All rights reserved",
    "(c) 1998 Hill Press. ALL RIGHTS RESERVED": "All rights reserved",
}
ORDINARY = ["The licence of the old inn was on the wall.", "She walked to the river and read the news.", "Version 7 of the map is out.", "All rooms were reserved."]


def test_notices_and_ordinary_text(spark):
    filler = [f"day {i} was a long day\nthe {i} birds flew to the {i % 7} trees of the hill\nand the rain fell" for i in range(300)]
    texts = [None, "", *filler, *[f"A first line.\n\n{n}\nA last line." for n in NOTICES], *ORDINARY]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = licence_paragraphs(docs).where("confirmed").collect()
    first = 2 + len(filler)
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in got) == [(first + i, 2, family) for i, family in enumerate(NOTICES.values())]


def test_empty_table(spark):
    assert licence_paragraphs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_wrapped_notices_are_not_ordinary_text(spark):
    # Made up for the test: code headers whose lines don't speak of a licence.
    lines = [
        "Redistribution and use in source and binary forms, with or without",
        "modification, are permitted provided that the following conditions are met:",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "of this software and associated documentation files (the 'Software'), to deal",
    ]
    texts = ["\n".join([f"module {i} reads the file", *lines, f"and {i} writes it to the disk"]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    drawn = training_rows(docs, "doc_id", "text").where("family = 'unknown'").select(F.explode("terms").alias("term")).distinct()
    kept = {r.term for r in drawn.collect()}
    assert "reads the" in kept and not kept & {"binary forms", "following conditions", "hereby granted", "associated documentation"}
    whole = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    docs = spark.createDataFrame([(i, f"{t}\n{whole}", "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    assert licence_paragraphs(docs).where("confirmed and licence = 'BSD' and paragraph = 3").count() == len(texts)


def test_wrapped_notices_are_found(spark):
    # Headers of public licences, wrapped as in source files.
    headers = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights",
        "GPL": "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or",
        "LGPL": " * This library is free software; you can redistribute it and/or\n"
        " * modify it under the terms of the GNU Lesser General Public\n"
        " * License as published by the Free Software Foundation; either",
        "BSD": "// Redistribution and use in source and binary forms, with or without\n"
        "// modification, are permitted provided that the following conditions are met:",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\n"
        "purpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.",
        "CC0": "To the extent possible under law, the author has waived all copyright\nand related or neighboring rights to this work.",
    }
    filler = [f"Day {i} was a long day.\nThe {i} birds flew to the {i % 7} trees of the hill\nand the rain fell on {i * 7} roofs." for i in range(300)]
    texts = [*(f"Hill Press\n\n{header}\n\nimport os" for header in headers.values()), *filler]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.licence) for r in licence_paragraphs(docs).where("confirmed").collect()}
    assert got == set(enumerate(headers))
