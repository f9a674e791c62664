"""Licence notices in wordings that the classifier didn't learn from, and sentences that only speak of licences (all made up)."""

from sluice.llm import licenses

NOTICES = {
    "apache": ["It is distributed under the Apache 2.0 license.", "Apache License\nVersion 2.0, January 2004"],
    "bsd": ["The tool is available under the BSD 2-Clause License", "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "cc": ["This text is available under CC BY 4.0", "All content here is released under CC BY-SA 4.0."],
    "gpl": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPLv3+", "License: GPLv3+", "Parts are licensed under GPLv3."],
    "mit": ["The MIT License (MIT)", "License: MIT", "License\nMIT", "## License\n\nMIT", "MIT License\n\nCopyright 2020 Jane Doe"],
    "mozilla": ["Licensed under MPL 2.0", "This file is available under the MPL."],
}
ORDINARY = [
    "We compared the MIT License with the GPL.", "She studied at MIT and flew an Apache helicopter.", "The GNU General Public License was written in 1989.", "MIT",
    "Her driver's license was released under pressure.", "He prefers the MIT License.", "Which is better, Apache 2.0 or GPLv3?", "License plates are distributed under a new law.",
]


def test_new_wordings_are_found_and_mentions_are_not(spark, data_root):
    corpus = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    texts = [(family, x) for family, wordings in NOTICES.items() for x in wordings] + [(None, x) for x in ORDINARY]
    rows = spark.createDataFrame([(-i - 1, x) for i, (_, x) in enumerate(texts)], corpus.schema)
    found = {}
    for x in licenses.find_notices(corpus.unionByName(rows)).where("doc_id < 0").collect():
        found.setdefault(texts[-x.doc_id - 1][1], set()).add(x.family)
    assert found == {x: {family} for family, x in texts if family}
