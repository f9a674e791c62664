"""Licence notices in documents: a paragraph classifier whose predictions templates confirm.

Lines that a paragraph was wrapped into are joined first. A paragraph is then
described by those of its word pairs that the examples have, so ordinary text
around a notice doesn't hide it. Logistic regression over these pairs learns
from licence names in sentences that grant a licence (``GRANTS``). The unknown
class has the same names in sentences that only speak of them (``MENTIONS``),
and a bounded sample of the corpus's own paragraphs. A paragraph counts as
licensed only if a family is more likely than in nearly all ordinary paragraphs
and if one of the family's ``NOTICES`` stands in it, most of its words or, for
a heading, all of them.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SAMPLE_DOCS = 2000  # documents whose paragraphs the unknown class is drawn from
ORDINARY = 0.2  # paragraphs with a smaller share of every notice are ordinary text
# Customary notices of each licence family, long enough that a licence's bare name is less than 0.6 of one.
# ^ and $ stand for a paragraph's start and end; a notice with one of them must stand there whole.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Code licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "^ Apache License Version 2.0",
        "^ Apache License $",
        "^ Apache 2.0 $",
        "^ License: Apache 2.0",
        "^ License: Apache License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD License.",
        "Code licensed under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "^ BSD 3-Clause License",
        "^ BSD License $",
        "^ The BSD License $",
        "^ License: BSD",
    ],
    "cc": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 3.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "^ Creative Commons Attribution",
        "^ CC BY 4.0 $",
        "^ CC BY-SA 4.0 $",
        "^ License: CC BY 4.0",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 3.",
        "This is licensed under the GNU General Public License.",
        "Released under the GNU GPL, version 2 or later.",
        "Licensed under the GNU GPL.",
        "Licensed under the GPL.",
        "SPDX-License-Identifier: GPL-3.0",
        "^ GNU General Public License",
        "^ GPLv3+ $",
        "^ License: GPL",
        "^ License: GPLv3",
        "^ License: GNU GPL",
        "^ License: GNU General Public License",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "SPDX-License-Identifier: MIT",
        "^ MIT License $",
        "^ The MIT License $",
        "^ The MIT License (MIT) $",
        "^ License: MIT $",
        "^ License: MIT License $",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Code released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "^ Mozilla Public License",
        "^ MPL 2.0 $",
        "^ License: MPL 2.0",
        "^ License: Mozilla Public License",
    ],
    "reserved": [
        "All rights reserved.",
    ],
}
FAMILIES = [UNKNOWN, *sorted(NOTICES)]
# How sentences name each family.
NAMES = {
    "apache": ["the Apache License, Version 2.0", "the Apache License", "Apache 2.0", "the Apache 2.0 license"],
    "bsd": ["the BSD License", "the BSD 2-Clause License", "the 3-Clause BSD License", "a BSD-style license", "the New BSD license"],
    "cc": ["CC BY 4.0", "CC BY-SA 3.0", "CC BY-NC 4.0", "a Creative Commons license", "the Creative Commons Attribution License"],
    "gpl": ["the GNU General Public License", "the GNU GPL", "the GPL", "GPLv3", "GPL version 2", "the GPLv2"],
    "mit": ["the MIT License", "MIT", "an MIT license", "the MIT/X11 license"],
    "mozilla": ["the Mozilla Public License", "MPL 2.0", "the MPL"],
    "reserved": [],
}
# Sentences that grant a licence; with each verb and name they are also notices, as far as the name.
VERBS = ["licensed", "released", "available", "distributed", "published", "provided"]
GRANTS = [*(f"This is {verb} under {{}}." for verb in VERBS), "Licensed under the terms of {}.", "License: {}", "The code is under {}, see the file LICENSE.", "{}"]
# Sentences that name a licence without granting it.
MENTIONS = ["We compared {} with others.", "A short history of {} and its authors.", "Is {} right for my project?", "They wrote about {} last year.", "Many firms avoid {}.", "The talk covers {} and patents.", "{} was drafted by lawyers.", "{} is older than many projects."]


def _pairs(text: str, marks: str = "") -> list[str]:
    """What ``word_pairs`` finds, without the paragraph's ends unless the text or ``marks`` has them."""
    found = re.findall(r"[^\W\d_]+|[\^$]", f"{marks[:1]} {text.lower()} {marks[1:]}")
    return sorted({f"{a} {b}" for a, b in zip(found, found[1:])})


PAIRS = {k: [_pairs(x) for x in [*v, *(f"{verb} under {name}" for verb in VERBS for name in NAMES[k])]] for k, v in NOTICES.items()}
NOTICE_PAIRS = sorted({x for notices in PAIRS.values() for notice in notices for x in notice})
# Pairs that only one family's notices have; "licensed under the" alone names no licence.
OWN_PAIRS = {k: [x for x in NOTICE_PAIRS if all((k == other) == any(x in n for n in v) for other, v in PAIRS.items())] for k in PAIRS}
EXAMPLES = [(k, _pairs(x, "^$")) for k, v in NOTICES.items() for x in [*v, *(grant.format(name) for grant in GRANTS for name in NAMES[k])]]
EXAMPLES += [(UNKNOWN, _pairs(mention.format(name), "^$")) for mention in MENTIONS for names in NAMES.values() for name in names]
KNOWN_PAIRS = sorted({x for _, pairs in EXAMPLES for x in pairs}.union(NOTICE_PAIRS))


def word_pairs(text: Column) -> Column:
    """Adjacent lower-cased runs of letters, from ^ to $; version numbers and punctuation don't tell families apart."""
    found = F.concat(F.array(F.lit("^")), F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)), F.array(F.lit("$")))

    def adjacent(x: Column) -> Column:
        n = F.greatest(F.size(x) - 1, F.lit(0))
        return F.zip_with(F.slice(x, 1, n), F.slice(x, 2, n), lambda a, b: F.concat_ws(" ", a, b))

    return F.transform(F.array(found), adjacent)[0]  # one element, so the words are found once


def _strings(values: list[str]) -> Column:
    """A constant array; one literal that Spark splits while planning makes far smaller plans than one for each value."""
    return F.split(F.lit("\n".join(values)), "\n") if values else F.array().cast("array<string>")


def _line_kind(line: Column, number: Column) -> Column:
    """0 without a letter, 2 at the end of a sentence, else 1; so is a blank line below the heading "License"."""
    below = F.get("all_lines", number - 1).rlike(r"(?i)^\P{L}*licen[sc](e|ing)\P{L}*$")
    blank = F.when(F.coalesce(below, F.lit(False)), 1).otherwise(0)
    return F.when(~line.rlike(r"\p{L}"), blank).when(line.rlike(r"[.!?][^\p{L}\p{N}]*$"), 2).otherwise(1)


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``first_line`` (from 0), ``lines`` and ``pairs`` (those that examples have) of each paragraph; null texts have none.

    A paragraph goes on in the next line until a line ends a sentence or has no letter.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.split(text_col, "\n").alias("all_lines"))
    rows = rows.select("doc_id", "all_lines", F.transform("all_lines", _line_kind).alias("kinds"))
    starts = F.filter(F.sequence(F.lit(0), F.size("kinds") - 1), lambda i: (i == 0) | (F.get("kinds", i) == 0) | (F.get("kinds", i - 1) != 1))
    rows = rows.where("all_lines IS NOT NULL").select("doc_id", "all_lines", starts.alias("starts"))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("all_lines")))
    cut = F.zip_with("starts", ends, lambda a, b: F.struct(a.alias("first_line"), F.slice("all_lines", a + 1, b - a).alias("lines")))
    found = F.array_intersect(word_pairs(F.concat_ws("\n", "lines")), _strings(KNOWN_PAIRS))
    return rows.select("doc_id", F.inline(cut)).withColumn("pairs", found)


def sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, those with the smallest hashes, wherever they are stored."""
    key = F.xxhash64(*docs.columns)
    last = docs.select(key.alias("key")).orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    return docs.where(key <= F.lit(last))


def train(parts: DataFrame, sample_rows: int = 2000, features: int = 1 << 14):
    """Classifier of ``pairs`` learned from ``EXAMPLES`` and at most ``sample_rows`` corpus paragraphs.

    They are chosen by a hash. Those that hold part of a notice are left out of
    the unknown class.
    """
    spark = parts.sparkSession
    examples = [(float(FAMILIES.index(k)), pairs, 20.0) for k, pairs in EXAMPLES]
    known = spark.createDataFrame(examples, "label double, pairs array<string>, weight double")
    other = parts.orderBy(F.xxhash64("doc_id", "first_line")).limit(sample_rows).where(F.array_max(_likeness()) < ORDINARY).select(F.lit(0.0).alias("label"), "pairs", F.lit(1.0).alias("weight"))
    hashing = HashingTF(inputCol="pairs", outputCol="features", numFeatures=features, binary=True)
    fit = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=40, family="multinomial")
    return Pipeline(stages=[hashing, fit]).fit(known.unionByName(other).coalesce(1).checkpoint())


def _likeness() -> Column:
    """For each family, the largest share of a notice's pairs that the paragraph has.

    The share must hold both for the pairs that name the family and for the
    others, which grant the licence. Notices with a paragraph's start or end
    count only as a whole.
    """
    def share(pairs: Column) -> Column:
        return F.try_divide(F.size(F.array_intersect("pairs", pairs)), F.size(pairs))  # null without pairs

    def nearest(family: str) -> Column:
        own = set(OWN_PAIRS[family])
        notices = [(sorted(set(x) - own), sorted(own & set(x)), any(mark in pair for pair in x for mark in "^$")) for x in PAIRS[family] if own & set(x)]
        table = F.array(*(F.struct(_strings(grant).alias("grant"), _strings(name).alias("name"), F.lit(whole).alias("whole")) for grant, name, whole in notices))

        def near(notice: Column) -> Column:
            found = F.least(share(notice["grant"]), share(notice["name"]))
            return F.when(notice["whole"], F.floor(found).cast("double")).otherwise(found)

        return F.array_max(F.transform(table, near))

    names_one = F.arrays_overlap("pairs", _strings(sorted(x for own in OWN_PAIRS.values() for x in own)))
    return F.when(names_one, F.array(*map(nearest, FAMILIES[1:]))).otherwise(F.array(*[F.lit(0.0)] * len(PAIRS)))


def _main_line(family: Column) -> Column:
    """The line with most of the pairs that name the family; of several the first."""
    own = F.element_at(F.create_map(*[x for k, v in OWN_PAIRS.items() for x in (F.lit(k), _strings(v))]), family)
    sizes = F.transform("lines", lambda x: F.size(F.array_intersect(word_pairs(x), own)))
    return (F.col("first_line") + F.array_position(sizes, F.array_max(sizes)) - 1).cast("int")


def find_notices(docs: DataFrame, model=None, id_col: str = "doc_id", text_col: str = "text", alike: float = 0.6, false_share: float = 0.001) -> DataFrame:
    """One row per paragraph and licence family with a confirmed notice.

    Columns: ``doc_id``, ``paragraph`` (number of the line, from 0, that holds
    most of the notice), ``family``, ``probability`` (of the family against
    ordinary text) and ``likeness``, the share of the family's nearest notice
    that stands in the paragraph. The least probability that counts is the one
    that at most ``false_share`` of ordinary paragraphs reach. Null, empty and
    unlicensed texts give no row; repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = model or train(paragraphs(sample(texts, SAMPLE_DOCS)))
    chances = model.transform(paragraphs(texts)).withColumn("chances", vector_to_array("probability")).withColumn("alike", _likeness())
    odds = F.transform(F.slice("chances", 2, len(PAIRS)), lambda x: x / (x + F.get("chances", F.lit(0))))
    rows = chances.select("doc_id", "first_line", "lines", "alike", odds.alias("odds"), F.array_max("alike").alias("most"))
    candidate = F.col("most") >= alike
    # One pass over the texts; of paragraphs without a notice only a number is kept.
    seen = rows.select(
        F.when(F.col("most") < ORDINARY, F.array_max("odds")).alias("ordinary"),
        F.when(candidate, F.struct("doc_id", "first_line", "lines", "alike", "odds")).alias("found"),
    ).checkpoint()
    least = seen.agg(F.percentile_approx("ordinary", F.lit(1 - false_share), F.lit(100_000))).first()[0] or 0.0
    each = F.arrays_zip(_strings(FAMILIES[1:]).alias("family"), F.col("odds").alias("probability"), F.col("alike").alias("likeness"))
    likely = seen.where("found IS NOT NULL").select("found.*").select("doc_id", "first_line", "lines", F.inline(each))
    confirmed = likely.where((F.col("likeness") >= alike) & (F.col("probability") > max(least, 1 / len(FAMILIES))))
    return confirmed.select("doc_id", _main_line(F.col("family")).alias("paragraph"), "family", "probability", "likeness")
