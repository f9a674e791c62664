"""Repeated passages: find phrases that recur anywhere, locate them with automata, cut later repeats.

A passage counts as repeated when ``window`` consecutive words also start
earlier, in a document with a smaller id or further up in the same one.
Documents are dealt into blocks of bounded size, and the work has four steps:

1. Each block lists its anchor phrases. Of every window the phrase with the
   least hash is an anchor, so equal windows always share one.
2. Phrases that occur twice anywhere go back to the blocks that hold them. Each
   block compiles its phrases into an Aho-Corasick automaton and streams its
   documents through it; windows around an occurrence are candidates.
3. A candidate's first place is the smallest document id with the same 96-bit
   hash. A block reports each window once, so a passage that a third of all
   documents share gives one row per block, not one per document.
4. Words covered by a repeat are dropped from the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.batches import raw_texts

BLOCK_CHARS = 4_000_000
PHRASE_WORDS = 8
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
ALL_BITS = 2**64 - 1


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join(left, right, n)`` over every ``width`` neighbours, from spans of doubling length; n is the length of right."""
    out, done, span, length = None, 0, values, 1
    while True:
        if width & length:
            rest = span[done:] if done else span
            n = min(len(rest), len(out) if out is not None else len(rest))
            out = rest[:n] if out is None else join(out[:n], rest[:n], length)
            done += length
        if done == width:
            return out[: max(len(values) - width + 1, 0)]
        span = join(span[:-length], span[length:], length)
        length *= 2


def rolling_hash(words: np.ndarray, width: int, factor: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(factor)
    out = _doubled(mixed, width, lambda a, b, n: a * np.uint64(pow(factor, n, ALL_BITS + 1)) + b)
    return (out ^ (out >> np.uint64(29))) * np.uint64(factor)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def anchors(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases that are least in some window of the document, and how often each occurs in it."""
    phrases = rolling_hash(hashes, PHRASE_WORDS, FACTORS[0])
    span = window - PHRASE_WORDS + 1
    if len(phrases) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(phrases, span).min(axis=1)
    values, counts = np.unique(phrases, return_counts=True)
    runs = least[np.flatnonzero(np.append(True, least[1:] != least[:-1]))]
    chosen = np.searchsorted(values, np.unique(runs))
    return values[chosen], counts[chosen]


def _phrases(window: int):
    def run(block: pa.Table) -> pa.Table:
        found = [anchors(word_hashes(x.split()), window) for x in _texts(block)]
        values, at = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([c for _, c in found]), len(values)).astype(np.int64)
        return pa.table({"block": np.full(len(values), block["block"][0].as_py()), "phrase": values.view(np.int64), "n": counts})

    return run


def _texts(block: pa.Table) -> Iterator[bytes]:
    for batch in block.to_batches():
        yield from raw_texts(batch)


def _automaton(texts: list[bytes], hashed: list[np.ndarray], recurring: np.ndarray):
    """Aho-Corasick automaton of the phrases of ``texts`` with a hash in ``recurring`` (sorted)."""
    automaton, left = ahocorasick.Automaton(), set(recurring.tolist())
    for text, hashes in zip(texts, hashed):
        found = rolling_hash(hashes, PHRASE_WORDS, FACTORS[0])
        known = recurring[np.minimum(np.searchsorted(recurring, found), len(recurring) - 1)] == found
        new = [i for i in np.flatnonzero(known).tolist() if int(found[i]) in left]
        words = text.split() if new else []
        for i in new:
            if (value := int(found[i])) in left:
                left.remove(value)
                automaton.add_word((b" %b " % b" ".join(words[i : i + PHRASE_WORDS])).decode("latin-1"), PHRASE_WORDS)
    automaton.make_automaton()
    return automaton


def candidate_windows(words: list[bytes], automaton, window: int) -> np.ndarray:
    """Starts of the windows that contain a phrase of the automaton."""
    line = b" %b " % b" ".join(words)
    ends = np.array([end for end, _ in automaton.iter(line.decode("latin-1"))], np.int64)
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    last = np.searchsorted(blanks, ends) - 1  # the phrase's last word
    steps = np.zeros(len(words) + 2, np.int64)
    np.add.at(steps, np.maximum(last - window + 1, 0), 1)
    np.add.at(steps, last - PHRASE_WORDS + 2, -1)
    starts = np.flatnonzero(np.cumsum(steps) > 0)
    return starts[starts <= len(words) - window]


def _windows(window: int):
    def run(block: pa.Table, phrases: pa.Table) -> pa.Table:
        columns: dict[str, list[np.ndarray]] = {c: [] for c in ("doc_id", "start", "high", "low")}
        if block.num_rows and phrases.num_rows:
            block = block.sort_by("doc_id")
            texts = list(_texts(block))
            hashed = [word_hashes(x.split()) for x in texts]
            automaton = _automaton(texts, hashed, np.sort(phrases["phrase"].to_numpy().view(np.uint64)))
            for doc_id, text, hashes in zip(block["doc_id"].to_pylist(), texts, hashed):
                if len(hashes) >= window and len(starts := candidate_windows(text.split(), automaton, window)):
                    columns["doc_id"].append(np.full(len(starts), doc_id))
                    columns["start"].append(starts)
                    for name, factor in zip(("high", "low"), FACTORS):
                        columns[name].append(rolling_hash(hashes, window, factor)[starts].view(np.int64))
        doc_id, start, high, low = (np.concatenate([np.empty(0, np.int64), *x]) for x in columns.values())
        order = np.lexsort((low, high))  # stable: of equal windows the first in the block leads
        repeat = np.zeros(len(order), bool)
        repeat[order[1:]] = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
        # Repeats within the block are settled: a run of them is one row, with a hash of its own place.
        goes_on = repeat & np.append(False, repeat[:-1] & (np.diff(start) == 1) & (np.diff(doc_id) == 0))[: len(repeat)]
        rows = np.flatnonzero(~goes_on)
        sizes = np.diff(np.append(rows, len(repeat))) + window - 1
        high = np.where(repeat, (doc_id * 1_000_003 + start) * 0x9E3779B97F4A7C1, high)
        flat = {"doc_id": doc_id, "start": start, "high": high, "low": (low >> 32).astype(np.int32), "repeat": repeat}
        return pa.table({**{c: x[rows] for c, x in flat.items()}, "size": sizes.astype(np.int32)})

    return run


def _cut(block: pa.Table, repeats: pa.Table) -> pa.Table:
    order = repeats.sort_by("doc_id")
    owners, starts, sizes = (order[c].to_numpy() for c in ("doc_id", "start", "size"))
    counts, removed, kept = [], [], []
    for doc_id, text in zip(block["doc_id"].to_pylist(), _texts(block)):
        words = text.split()
        steps = np.zeros(len(words) + 1, np.int64)
        mine = slice(*np.searchsorted(owners, [doc_id, doc_id + 1]))
        np.add.at(steps, starts[mine], 1)
        np.add.at(steps, starts[mine] + sizes[mine], -1)
        stays = np.cumsum(steps[:-1]) == 0
        counts.append(len(words))
        removed.append(len(words) - int(stays.sum()))
        kept.append(b" ".join(words if removed[-1] == 0 else [words[i] for i in np.flatnonzero(stays).tolist()]))
    return pa.table({"doc_id": block["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by one space.

    Words are runs without ASCII white space. Null texts have no words, and
    texts shorter than ``window`` words keep all. Ids are expected to be unique
    and not null: rows without one are left out, and rows that share an id are
    one place, so neither repeats the other.
    """
    if window < PHRASE_WORDS:
        raise ValueError(f"a window needs at least {PHRASE_WORDS} words")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    dealt = rows.select(block, "doc_id", "text")
    phrases = dealt.groupBy("block").applyInArrow(_phrases(window), "block long, phrase long, n long")
    total = F.sum("n").over(W.partitionBy("phrase"))
    recurring = phrases.withColumn("total", total).where("total > 1").select("block", "phrase")
    windows = (
        dealt.groupBy("block")
        .cogroup(recurring.groupBy("block"))
        .applyInArrow(_windows(window), "doc_id long, start long, high long, low int, repeat boolean, size int")
    )
    first = F.min("doc_id").over(W.partitionBy("high", "low"))
    repeats = windows.withColumn("first_id", first).where("repeat OR doc_id > first_id").select(block, "doc_id", "start", "size")
    return dealt.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
