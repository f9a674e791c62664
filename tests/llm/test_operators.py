"""Each corpus operator against a plain reading of what it promises, on made-up rows with odd cases."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sluice.llm import components, decontaminate, exact_dedup, html_blocks, licenses, phrases, pieces, ppm, range_coder, simhash, token_files, toxicity

SCHEMA = "doc_id long, text string, keep_id string, score double"


def words(n, start=0):
    return " ".join(f"w{i * i % 97}x{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, shared passages, nulls, blanks, odd characters, one long text."""
    shared, long = words(30), words(3000, 500)
    return {
        1: shared, 2: None, 3: "", 4: " \t\n", 5: shared.replace(" ", "\n"), 6: f"Intro {shared} and more", 7: "a " * 40, 8: "Ärger  über   ①▁x\0y ",
        9: long, 10: long + " tail", 11: f"{words(5, 90)} {words(25, 5)}", 12: "one", 13: "A1-b2", 14: shared, 15: "<|endoftext|> it's  42\n\n done",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like columns the operators make."""
    return spark.createDataFrame([(k, v, "x", 0.5) for k, v in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_hold_under_a_weak_hash(docs, texts, nothing):
    groups = defaultdict(list)
    for k, v in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", v or "")].append((-len(v or ""), k))
    want = {k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, k in g}
    for content_hash in (exact_dedup.hash_128, lambda text: F.length(text) % 2):
        found = exact_dedup.duplicate_groups(docs, content_hash=content_hash).collect()
        assert {x[0]: tuple(x)[1:] for x in found} == want and len(found) == len(want)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {x.doc_id for x in kept.collect()} == {k for k, v in want.items() if v[2]}
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_the_smallest_long_is_an_id_like_any_other(spark):
    least = -(2**63)
    docs = spark.createDataFrame([(least, "a b"), (5, "a  b"), (7, "ab"), (least + 1, "ab")], "doc_id long, text string")
    assert {x.doc_id: x.keep_id for x in exact_dedup.duplicate_groups(docs).collect()} == dict.fromkeys((least, 5, 7, least + 1), 5)
    assert exact_dedup.drop_duplicates(docs.where("doc_id <> 5")).collect()[0].doc_id == least


def test_components_of_a_chain_a_ring_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 103), (103, 101), (101, 100)] + [(7, 7), (9, 9), (None, 3), (300, 200), (200, 300)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.root for x in found} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100, 103: 100, 200: 200, 300: 200}


def test_group_totals_of_one_large_group(spark):
    rows = spark.range(3000).selectExpr("if(id % 100 = 0, id, -1) AS k", "id AS v", "1 AS n").checkpoint()
    found = components.with_group(rows, "k", "v", least=(F.min, "v"), total=(F.sum, "n")).collect()
    assert sorted((x.v, x.least, x.total) for x in found) == [(v, *((v, 1) if v % 100 == 0 else (1, 2970))) for v in range(3000)]


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = simhash.covering_masks(4), np.random.default_rng(3)
    for _ in range(3000):
        apart = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(not apart & m for m in masks)


@pytest.mark.parametrize("crowd", [4096, 3])
def test_links_join_what_is_within_the_radius(spark, crowd):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 12).tolist()
    bits = sorted({c ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for c in centres for _ in range(12)})
    signed = [b - (b >> 63 << 64) for b in bits]
    root = {b: b for b in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & 2**64 - 1).bit_count() <= 4 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    links = simhash.close_links(spark.createDataFrame([(b,) for b in signed], "bits long"), 4, crowd=crowd)
    found = {x.node: x.root for x in components.connected_components(links).collect()}
    assert {b: found.get(b, b) for b in signed} == root


def test_fingerprints_and_near_duplicates(docs, texts, nothing):
    want = {}
    for k, v in texts.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", (v or "").encode().lower())
        hashes = [xxh64_intdigest(b" ".join(w[i : i + 4]), 42) for i in range(max(len(w) - 3, 1))] if w else [0]
        want[k] = f"{sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)):016x}"
    found = {x.doc_id: x for x in simhash.near_duplicates(docs, 4, 4).collect()}
    assert {k: x.fingerprint for k, x in found.items()} == want
    assert {found[k].component_id for k in (1, 5, 14)} == {1} and {found[k].component_id for k in (2, 3, 4)} == {2}
    assert found[9].component_id == found[10].component_id == 9
    kept = {x.doc_id for x in simhash.keep_one_of_each(docs, 4, 4).collect()}
    assert kept == {x.component_id for x in found.values()}
    assert simhash.near_duplicates(nothing, 4, 4).count() == 0


def test_toxicity_learns_insults(spark, nothing):
    rng = np.random.default_rng(1)  # made-up texts; "gronk" stands for an insult
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 300, 30)) + (" you gronk!" if i % 5 == 0 else " you all."), int(i % 5 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame([*rows, (9001, None, 0), (9002, "gronk", None)], "doc_id long, text string, toxic int")
    weights = toxicity.train(labelled.where("doc_id % 4 <> 1"))
    found = {x.doc_id: x.score for x in toxicity.score(labelled, weights).collect()}
    held = [r for r in rows if r[0] % 4 == 1]
    assert sum((found[i] >= 0.5) == bool(y) for i, _, y in held) >= 0.98 * len(held)
    assert 0 <= found[9001] < 0.5 <= found[9002]
    assert {x.doc_id for x in toxicity.drop_toxic(labelled, weights).collect()} == {k for k, v in found.items() if v < 0.5}
    untrained = toxicity.train(labelled.where("false"))
    assert {x.score for x in toxicity.score(labelled, untrained).collect()} == {0.5}
    assert toxicity.score(nothing, weights).count() == 0


@pytest.mark.parametrize("shard_chars", [4_000_000, 120])
def test_leaks_match_every_window(spark, docs, texts, nothing, shard_chars):
    items = [(1, words(14, 3)), (2, words(12, 10)), (3, "A1 b2"), (4, "ONE"), (5, None), (None, words(11, 600)), (6, "--"), (7, "a a a"), (2, words(12, 10))]
    pattern, windows = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", defaultdict(set)
    for name, text in items:
        w = re.findall(pattern, (text or "").encode().lower())
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(name))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {x.doc_id: x for x in decontaminate.find_leaks(docs, table, shard_chars=shard_chars).collect()}
    for k, v in texts.items():
        w, hit, names = re.findall(pattern, (v or "").encode().lower()), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    names |= owners - {"None"}
        spans = {i for s in found[k].spans for i in range(s.start, s.end)}
        assert (found[k].n_words, spans, found[k].item_ids) == (len(w), hit, sorted(names))
    clean = decontaminate.remove_leaks(docs, table)
    rest = {x.doc_id: x.text for x in clean.collect()}
    assert clean.columns == docs.columns and rest[2] is None and rest[8] == texts[8] and 13 not in rest and 1 not in rest
    assert decontaminate.find_leaks(clean, table).where("size(spans) > 0").count() == 0
    assert decontaminate.find_leaks(nothing, table).count() == 0
    assert decontaminate.find_leaks(docs, table.where("false")).where("size(spans) > 0").count() == 0


def test_pieces_equal_the_library(docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), pieces.model_bytes(path)
    for found in (pieces.decode(pieces.encode(docs, model), model), pieces.encode(docs, model, decoded=True)):
        rows = found.collect()
        assert len(rows) == len(texts)
        for x in rows:
            want = [*library.encode(texts[x.doc_id] or ""), library.eos_id()]
            assert (x.ids, x.text) == (want, library.decode(want))
    assert pieces.encode(nothing, model).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [3] * 9000, list(range(500)) * 20, np.random.default_rng(2).integers(0, 60000, 9000).tolist()])
def test_range_coder_returns_what_it_got(ids):
    flat = np.array(ids, np.int32)
    model = range_coder.Frequencies.of(flat) if ids else range_coder.Frequencies(flat, flat)
    data = range_coder.encode(flat, model)
    assert range_coder.decode(data, len(flat), model).tolist() == ids
    assert len(data) == -(-len(ids) // range_coder.BLOCK_IDS)


def test_words_encoded_together_equal_whole_texts():
    """Made-up texts full of white space, special tokens and signs that could shift a word's border."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encoder, library = token_files.WordEncoder(tokenizer, 2), Tokenizer.from_str(tokenizer)
    parts = ["a", "the", "'s", "12", "!", "é", "漢", "🙂", "Ġ", "\0", "<|endoftext|>", "\n", "\t", "\r\n", "\x1c", "\u00a0", "  ", *[" "] * 8]
    draw = random.Random(5)
    for _ in range(30):
        texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(100)]
        ids, ends = encoder.ids(texts)
        for text, start, end in zip(texts, ends, ends[1:]):
            assert ids[start:end].tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_a_word_is_encoded_once_whatever_stands_beside_it():
    """Made-up texts: the same words between changing signs and line breaks, and white space beyond ASCII."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    encoder, library = token_files.WordEncoder(tokenizer, 2), Tokenizer.from_str(tokenizer)
    draw = random.Random(8)
    names, signs = [f"{a}{b}ing" for a in "bcdfg" for b in "aeiou"], [" ", ", ", ".\n", ". ", " (", ") ", "; ", "-", "\n\n", "  ", "42 "]
    spaces = ["\u00a0", "\u0085", "\u2003", "\u3000", "\u1680", "\v", "\x1f", "\n", "\t", " ", " ", " ", "“", "”", "é", "слово", "ー", "漢", "'", "'s", "'re", "x", "7", "."]
    plain = ["".join(draw.choice(names) + draw.choice(signs) for _ in range(300)) for _ in range(20)]
    encoder.ids(plain)
    assert len(encoder.table.rows) < 3 * len(names)  # with and without a blank before it, and the signs
    odd = ["".join(draw.choices(spaces, k=draw.randrange(12))) for _ in range(5000)]
    for texts in (plain, odd):
        ids, ends = encoder.ids(texts)
        for text, start, end in zip(texts, ends, ends[1:]):
            assert ids[start:end].tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_token_files_equal_the_library_and_notice_damage(spark, docs, texts, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library, path = Tokenizer.from_str(tokenizer), str(scratch / "ids")
    token_files.write(docs, path, tokenizer, 2, files=3)
    found = {x.doc_id: x for x in token_files.read(spark, path).collect()}
    summed = token_files.checksums(spark, path).collect()
    assert {x.doc_id: (x.start, x.n_tokens) for x in summed} == {k: (x.start, len(x.ids)) for k, x in found.items()} and len(summed) == len(found)
    sums = {x.doc_id: x.ids_crc32 for x in summed}
    start = 0
    for k in sorted(texts):
        want = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        assert (found[k].start, found[k].ids, sums[k]) == (start, want, zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    broken = spark.read.parquet(path).withColumn("blocks", F.transform("blocks", lambda b: F.struct((b["crc"] + 1).alias("crc"), b["data"].alias("data"))))
    broken.write.parquet(str(scratch / "broken"))
    with pytest.raises(Exception, match="damaged"):
        token_files.read(spark, str(scratch / "broken")).collect()


def test_repeats_are_cut_after_their_first_place(docs, texts, nothing):
    for block_chars in (4_000_000, 3000):
        found = {x.doc_id: x for x in phrases.remove_repeats(docs, block_chars=block_chars).collect()}
        seen = set()
        for k in sorted(texts):
            w, gone = re.findall(rb"[^\x20\x09-\x0D]+", (texts[k] or "").encode()), set()
            for i in range(len(w) - 19):
                window = tuple(w[i : i + 20])
                gone |= {*range(i, i + 20)} if window in seen else set()
                seen.add(window)
            kept = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
            assert (found[k].n_words, found[k].n_removed, found[k].kept) == (len(w), len(gone), kept)
    assert phrases.remove_repeats(nothing).count() == 0


def test_context_probabilities_add_up():
    keys, counts = np.unique(np.concatenate([ppm.grams(x) for x in (b"abracadabra", b"abab xyz", b"")]), return_counts=True)
    trie = ppm.ContextTrie(keys, counts)
    for context in (bytes(5), b"\0\0\0ab", b"zzzzz", b"adabr", b"qqaba"):
        every = np.array([int.from_bytes(context, "big") * 256 + b for b in range(256)], np.uint64)
        assert abs((10 ** trie.log10(every)).sum() - 1) < 1e-6


def _plain_ppm(learned):
    """Log10 probability of a text, byte by byte, with escapes and exclusion by sets."""
    seen = defaultdict(lambda: defaultdict(int))
    for text in learned:
        line = bytes(5) + ppm.plain(text) + b"\0"
        for i in range(5, len(line)):
            for order in range(6):
                seen[line[i - order : i]][line[i]] += 1

    def log10(text):
        line, total = bytes(5) + ppm.plain(text) + b"\0", 0.0
        for i in range(5, len(line)):
            out = set()
            for order in range(5, -1, -1):
                here = {s: n for s, n in seen[line[i - order : i]].items() if s not in out} if line[i - order : i] in seen else {}
                whole = sum(here.values()) + len(here)
                if line[i] in here:
                    total += np.log10(here[line[i]] / whole)
                    break
                total += np.log10(len(here) / whole) if here else 0
                out |= set(here)
            else:
                total -= np.log10(256 - len(out))
        return total

    return log10


def test_language_model_scores(docs, texts, nothing):
    learned = F.col("doc_id") % 3 != 0
    tokens = {k: [*re.findall(rb"[^\x20\x09-\x0D]+", (v or "").encode().lower()), None] for k, v in texts.items()}
    counts = defaultdict(int)
    for k, v in tokens.items():
        for w in v if k % 3 else ():
            counts[w] += 1
    total = sum(counts.values())
    log10 = _plain_ppm([(v or "").encode() for k, v in texts.items() if k % 3])
    scored = [x for common in (4_000_000, 60) for x in ppm.score(docs, learned, common_grams=common, common_words=10).collect()]
    assert len(scored) == 2 * len(texts)
    for x in scored:
        own = tokens[x.doc_id]
        assert x.score == pytest.approx(log10((texts[x.doc_id] or "").encode()), rel=1e-5)
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (x.n_tokens, x.n_known, x.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert x.base_score == pytest.approx(base) and x.score < 0
    assert ppm.score(nothing, learned).count() == 0 and ppm.score(docs, F.lit(False)).count() == len(texts)


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
      <header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Tom &amp; Jerry</h1><p>First <b>bold</b>\n line.<p>Yes.</p><div class="ad">Buy now</div><p>See <a href="/x">this page</a> for more.</p>
      <section id="comments"><p>I think this long comment by a reader is not part of the article at all.</p></section></article>
      <aside><p>Related things to read.</p></aside><form><label>Name</label></form><footer>&copy; Us</footer></body>"""
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<p>cut <b")], "page_id long, url string, html string")
    found = {x.page_id: x.text for x in html_blocks.extract(rows).collect()}
    assert found[1] == "Tom & Jerry\nFirst bold line.\nYes.\nSee this page for more."
    assert found[2] == found[3] == "" and len(found) == 4


def test_licence_notices(spark, nothing):
    notices = {1: ("apache", "Licensed under the Apache License, Version 2.0."), 2: ("mit", "Released under the MIT License."), 3: ("cc", "Licensed under CC BY-NC 4.0."), 4: ("gpl", "This work is licensed under the GNU General Public License, version 3.")}
    rows = [(k, f"{words(20, k)}\n{v}\n{words(9, k)}") for k, (_, v) in notices.items()] + [(i, words(25, i)) for i in range(10, 60)]
    rows += [(5, None), (6, ""), (7, "The license of the driver was under the seat")]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(x.doc_id, x.paragraph, x.family) for x in found} == {(k, 1, v[0]) for k, v in notices.items()}
    assert licenses.find_notices(nothing).count() == 0


def test_licence_notices_in_wrapped_and_longer_text(spark):
    """Customary licence texts as files and pages hold them; the names are made up."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:"""
    texts = {
        1: ({"mit"}, f"MIT License\n\nCopyright (c) 2020 Jane Doe\n\n{mit}"), 2: ({"mit"}, mit.replace("\n", " ")), 3: ({"gpl"}, f"/*\n * A tool.\n *\n{gpl}\n */\nint x;"), 4: ({"bsd"}, bsd),
        5: ({"mit"}, "This project is licensed under the MIT License - see the LICENSE file for details."), 6: ({"mit"}, "Copyright (c) 2020 Jane Doe. Released under the MIT License."),
        7: ({"reserved"}, "Copyright 2021 Jane Doe. All rights reserved."), 8: ({"mit", "apache"}, "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0"),
        9: (set(), "SPDX-License-Identifier: Zlib"), 10: (set(), "The students under the license of the city sat in the\npublic library."),
        11: (set(), "We compared the GNU General Public License, the MIT License and the Apache License, Version 2.0."),
    }
    rows = [(k, v) for k, (_, v) in texts.items()] + [(i, words(25, i)) for i in range(20, 70)]
    found = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {k: {x.family for x in found if x.doc_id == k} for k, _ in rows} == {k: texts.get(k, (set(),))[0] for k, _ in rows}


def test_licence_limit_ignores_the_order_of_rows(spark):
    """A table that opens with parts of licences finds the same notices as one that ends with them."""
    partly = "Any person obtaining a copy of this software and associated documentation files: the MIT, identifier MIT."
    rows = [(i, words(25, i % 90)) for i in range(6000)]
    rows[2500:2800] = [(i, partly) for i in range(2500, 2800)]
    rows += [(i, "All rights reserved.") for i in range(6000, 6003)]
    for table in (rows, rows[::-1]):
        found = licenses.find_notices(spark.createDataFrame(table, "doc_id long, text string").coalesce(1)).collect()
        assert {(x.doc_id, x.family) for x in found} == {(i, "reserved") for i in range(6000, 6003)}


@pytest.mark.parametrize("wrapper", ['body class="single has-sidebar"', 'div class="no-sidebar"', 'article class="post comments-open"', 'main class="related"'])
def test_class_names_of_wrappers_keep_the_page(wrapper):
    text = "The river rose in the night and took the old bridge with it, as everyone in the village had long said it would one day do."
    page = f'<{wrapper}><p>{text}</p><div class="sidebar widget-area"><p>{text}</p></div><div id="cookie-notice"><p>{text}</p></div></{wrapper.split()[0]}>'
    assert html_blocks.main_text(page, html_blocks.trained_tree()) == text


def test_main_text_without_an_article_tag():
    long = "The river rose in the night and took the old bridge with it, as everyone in the village had long said it would one day do, and nobody was hurt."
    links = "<ul><li><a href='/a'>News</a></li><li><a href='/b'>Local sport</a></li><li><a href='/c'>About us</a></li></ul>"
    body = f"<h1>The old bridge</h1><p>{long}</p><p>Nobody was surprised.</p><h2>What comes next</h2><p>{long}</p><ul><li>A ferry for the summer</li><li>A new bridge in two years</li></ul><p>{long}</p>"
    want = ["The old bridge", long, "Nobody was surprised.", "What comes next", long, "A ferry for the summer", "A new bridge in two years", long]
    tree = html_blocks.trained_tree()
    assert html_blocks.main_text(f"<body><div>{links}</div><div>{body}</div><div>{links}</div></body>", tree).split("\n") == want
    assert html_blocks.main_text(f"<article>{body}{links}</article>", tree).split("\n") == want


def test_copies_go_whatever_their_ids(spark):
    """A load stored twice, copies without an id, and two texts under one id."""
    a, b, c, d = words(40), words(40, 200), words(40, 400), words(40, 600)
    rows = [(1, a), (1, a), (2, b), (3, c), (3, b), (None, d), (None, d), (None, a), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = [(1, a), (2, b), (3, c), (5, None), (None, d)]
    order = lambda x: (x[0] is None, x[0] or 0)
    for kept in (exact_dedup.drop_duplicates(docs), simhash.keep_one_of_each(docs, 4, 4)):
        assert sorted(map(tuple, kept.collect()), key=order) == want
