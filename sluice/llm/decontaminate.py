"""Benchmark decontamination: find passages of test items in documents with a generalised suffix automaton.

The automaton of all normalised items is streamed over each document's words
and tracks the longest match that ends at every word. A match of ``window``
words (or of a whole shorter item) marks its words as leaked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sluice.llm.batches import raw_texts, sliced

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # after lower-casing: a-z, 0-9 and all beyond ASCII
NOT_WORD_TO_SPACE = bytes(c if WORD.match(bytes([c])) else 32 for c in range(256))
SHARD_CHARS = 4_000_000  # most text of test items in one automaton


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(NOT_WORD_TO_SPACE).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences; knows which items hold each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[tuple[int, int], set[str]] = {}
        self.widths: set[int] = set()
        pairs: set[tuple[int, int]] = set()
        sequences = []
        for name, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            if words:
                sequences.append((name, words))
                pairs.update(zip(words, words[1:]))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        for name, words in sequences:
            width, state = min(window, len(words)), 0
            self.widths.add(width)
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= width:
                    owners = self.owners.setdefault((self._suffix(state, width), width), set())
                    owners |= {name} - {None}
        self.pairs = np.array(sorted(a * (len(self.ids) + 1) + b for a, b in pairs) or [-1], np.int64)
        self.order = sorted(self.widths, reverse=True)

    def _new(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for the longest string of ``state`` followed by ``word``, split off if it shares one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _suffix(self, state: int, width: int) -> int:
        """The state of the last ``width`` words of what ``state`` matched."""
        while self.length[self.link[state]] >= width:
            state = self.link[state]
        return state

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Stretches of words whose neighbours all follow each other in some item: no window lies outside."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int64, len(words))
        least = min(self.widths)
        known = np.flatnonzero(ids[:-1] * ids[1:]) if least > 1 else np.arange(len(ids) - 1)
        keys = ids[known] * (len(self.ids) + 1) + ids[known + 1]
        good = np.zeros(len(ids) + 1, bool)
        good[known + 1] = self.pairs[np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)] == keys
        starts = np.flatnonzero(~good[:-1])  # a stretch starts where a word doesn't continue one
        ends = np.append(starts[1:], len(ids))
        for start, end in zip(*(x[ends - starts >= least].tolist() for x in (starts, ends))):
            if end - start > 1 or ids[start]:
                yield start, end

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans [start, end) of words inside windows, and the items whose windows occur."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if not words or not self.widths:
            return spans, found
        for start, end in self._candidates(words):
            state = matched = 0
            for i in range(start, end):
                word = self.ids.get(words[i], 0)
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state, matched = self.next[state][word], matched + 1
                for width in self.order:
                    if width <= matched and (owners := self.owners.get((self._suffix(state, width), width))) is not None:
                        found |= owners
                        left = i + 1 - width
                        while spans and spans[-1][1] >= left:
                            left = min(left, spans.pop()[0])
                        spans.append((left, i + 1))
        return spans, found


@lru_cache(maxsize=1)
def _automaton(items: tuple, window: int) -> ItemAutomaton:
    return ItemAutomaton(list(items), window)


SPANS = "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"


def _marked(docs: DataFrame, items: DataFrame, window: int, text_col: str, item_id_col: str, item_text_col: str, shard_chars: int) -> DataFrame:
    """Each document as ``row`` with the ``SPANS`` columns; items pass over it in automata of bounded size."""
    named = items.select(F.col(item_id_col).cast("string").alias("name"), F.col(item_text_col).alias("item")).where("item IS NOT NULL")
    total = named.agg(F.sum(F.length("item"))).first()[0] or 0
    shards = -(-total // shard_chars) or 1
    out = docs.select(F.struct(*docs.columns).alias("row"), *(F.lit(None).cast(t).alias(n) for n, t in _columns(SPANS)))
    for shard in range(shards):
        part = named.where(F.pmod(F.xxhash64("item"), F.lit(shards)) == shard).collect()
        model = docs.sparkSession.sparkContext.broadcast(tuple((x.name, x.item.encode()) for x in part))
        out = out.mapInArrow(_marker(model, window, text_col), out.schema)
        if shard + 1 < shards:  # one automaton at a time is held, however many items there are
            out = out.checkpoint()
            model.destroy()
    return out


def _columns(ddl: str) -> list[tuple[str, DataType]]:
    return [(x.name, x.dataType) for x in StructType.fromDDL(ddl)]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", shard_chars: int = SHARD_CHARS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` and ``item_ids``.

    ``spans`` are merged [start, end) word ranges inside some window;
    ``item_ids`` are the items whose windows occur, as distinct strings. Items
    without an id still mark words; items or documents that are null or have no
    word match nothing. Repeated items count once.
    """
    marked = _marked(docs, items, window, text_col, item_id_col, item_text_col, shard_chars)
    return marked.select(F.col("row")[id_col].alias("doc_id"), "n_words", "spans", "item_ids")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _marker(model, window: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(model.value, window)
        for whole in batches:
            for batch, texts in _texts(whole, text_col):
                counts, spans, names = [], [], []
                for text, old, seen in zip(texts, batch.column("spans").to_pylist(), batch.column("item_ids").to_pylist()):
                    words = words_of(text)
                    new, found = automaton.find(words)
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in _merged([(x["start"], x["end"]) for x in old or ()] + new)])
                    names.append(sorted(found.union(seen or ())))
                filled = [pa.array(x, batch.schema.field(n).type) for n, x in (("n_words", counts), ("spans", spans), ("item_ids", names))]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *filled], batch.schema.names)

    return run


def _texts(batch: pa.RecordBatch, text_col: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of rows held in the struct ``row``, with their texts."""
    texts = pc.struct_field(batch.column("row"), text_col)
    for part in sliced([batch.append_column("_text", texts)], "_text"):
        yield part.select(batch.schema.names), raw_texts(part, "_text")


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the characters from each span's first word to its last, nor the blanks after it."""
    raw = text.encode()
    places = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : places[start][0]])
        at = places[end - 1][1]
        while at < len(raw) and raw[at] in b" \t":
            at += 1
    return b"".join([*kept, raw[at:]]).decode()


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents without leaked passages; those covered by more than ``max_coverage`` go as a whole.

    Only the text of documents with a leak changes; all other columns stay.
    """
    marked = _marked(docs, items, window, text_col, "item_id", "text", SHARD_CHARS)
    clean = F.size("spans") == 0
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    cut = F.udf(lambda text, spans: without_spans(text, spans) if spans else None, "string")
    whole = F.col("row")[text_col]
    text = F.when(clean, whole).otherwise(cut(F.when(~clean, whole), "spans"))  # Python gets only texts with a leak
    return marked.where(clean | (covered <= max_coverage * F.col("n_words"))).select(
        *((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns)
    )
