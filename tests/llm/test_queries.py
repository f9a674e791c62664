"""The corpus queries and the pipeline on whole tables, against plain readings of what they return."""

import os
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(text):
    return sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {x.doc_id: x.text or "" for x in queries.table(spark, folder, "documents").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def leaks(spark, folder, texts):
    """doc_id to (words, hit words, items) by trying every window at every place."""
    windows = defaultdict(set)
    for x in queries.table(spark, folder, "benchmark").collect():
        w = ITEM_WORD.findall(lowered(x.text or ""))
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(x.item_id))
    out = {}
    for k, text in texts.items():
        w, hit, items = ITEM_WORD.findall(lowered(text)), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if owners := windows.get(tuple(w[i : i + n])):
                    hit |= {*range(i, i + n)}
                    items |= owners
        out[k] = len(w), len(hit), sorted(items)
    return out


def rows(found, *columns):
    listed = found.select(*columns).collect()
    by_id = {x[0]: tuple(x)[1:] for x in listed}
    assert len(by_id) == len(listed)
    return by_id


def test_duplicate_groups(spark, folder, texts):
    groups = defaultdict(list)
    for k, v in texts.items():
        groups["".join(WORD.findall(v))].append((-len(v), k))
    want = {k: (min(g)[1], len(g), k == min(g)[1], digest(t)) for t, g in groups.items() for _, k in g}
    assert rows(queries.duplicate_groups(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_benchmark_leaks(spark, folder, leaks):
    want = {k: (n, hit, len(items), digest(",".join(items)), hit > 0) for k, (n, hit, items) in leaks.items()}
    assert rows(queries.benchmark_leaks(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_passages(spark, folder, texts):
    seen, want = set(), {}
    for k in sorted(texts):
        w, gone = WORD.findall(texts[k]), set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone |= {*range(i, i + 20)} if window in seen else set()
            seen.add(window)
        want[k] = len(w), len(gone), digest(" ".join(x for i, x in enumerate(w) if i not in gone))
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_piece_ids_and_token_files(spark, folder, texts):
    library = SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    encoded = {k: [*library.encode(v), library.eos_id()] for k, v in texts.items()}
    want = {k: (len(x), digest(" ".join(map(str, x))), digest(library.decode(x))) for k, x in encoded.items()}
    assert rows(queries.piece_ids(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
    tokenizer, start, want = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), 0, {}
    for k in sorted(texts):
        ids = [*tokenizer.encode(texts[k], add_special_tokens=False).ids, 2]
        want[k] = start, len(ids), crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows(queries.token_id_files(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == want


@pytest.mark.parametrize("query, parts, held, least", [(queries.toxicity_scores, 5, 0, 0.5), (queries.quality_scores, 4, 2, 0.7)])
def test_scores_of_all_documents(spark, folder, texts, query, parts, held, least):
    found = rows(query(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert found.keys() == texts.keys()
    for k, (held_out, score, predicted) in found.items():
        assert 0 <= score <= 1 and (held_out, predicted) == (crc32(str(k).encode()) % parts == held, int(score >= least))


def test_pipeline_applies_every_stage_to_what_the_last_kept(spark, folder, texts, leaks):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact dedup", "near duplicates", "benchmark decontamination", "encoding"]
    toxic = {k for k, x in rows(queries.toxicity_scores(spark, folder), "doc_id", "predicted").items() if x[0]}
    groups = defaultdict(list)
    for k in texts.keys() - toxic:
        groups["".join(WORD.findall(texts[k]))].append((-len(texts[k]), k))
    distinct = {min(g)[1] for g in groups.values()}
    near = rows(queries.near_duplicates(spark, folder), "doc_id", "component_id")
    alone = {k for k in distinct if sum(near[x] == near[k] for x in distinct) == 1}
    found = rows(corpus_pipeline.run(spark, folder), "doc_id", "ids", "text")
    assert found.keys() <= distinct and {k for k in alone if not leaks[k][1]} <= found.keys()
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for k, (ids, text) in found.items():
        assert text == library.decode(ids)
        if not leaks[k][1]:
            assert ids == [*library.encode(texts[k]), library.eos_id()]
