"""SentencePiece encoding by a table of distinct marked words, and decoding.

The model marks each space, and no piece has a marker after another character,
so merges never cross from one marked word into the next. Each distinct marked
word is therefore segmented once per task by the library and its ids are joined
back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm.batches import raw_texts, sliced
from sluice.llm.word_table import WordTable, flattened

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
TABLE_CHARS = 3_000_000  # of distinct words that a task keeps


def model_bytes(path: str) -> bytes:
    """The model file's content, checked for what the word table relies on."""
    with open(path, "rb") as file:
        proto = file.read()
    model = SentencePieceProcessor(model_proto=proto)
    if any(MARK in model.id_to_piece(i).lstrip(MARK) for i in range(model.vocab_size())):
        raise ValueError("the model has pieces that run across a space")
    if model.encode("  a  b ", out_type=str) != [x for w in ("  a ", "b", " ") for x in model.encode(w if w != " " else "", out_type=str) or [MARK]]:
        raise ValueError("the model changes white space before it segments")
    return proto


def marked_words(text: str) -> list[str]:
    """The text's marked words without their first marker; an empty one is a marker with no word behind it."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    split = text.split(" ")
    return split if "" not in split else [x[1:] for x in MARKED_WORD.findall(" " + text)]


def _decoded(library: SentencePieceProcessor, lists: pa.Array) -> pa.Array:
    return pa.array([library.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in lists], pa.string())


def encode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, exactly as the library encodes the whole text, closed by the model's end id.

    With ``decoded``, the column ``text`` holds what the library decodes from
    the ids, as ``decode`` would add it, without sending the ids to a second
    worker. Null texts are empty texts and give the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=shared.value)
        fixed = {None: [library.eos_id()], "": [library.piece_to_id(MARK)]}
        table = WordTable(lambda words: flattened(library.encode(words, num_threads=1)), fixed, TABLE_CHARS)
        for batch in sliced(batches, slice_bytes=1 << 20):
            words, ends = [], [0]
            for text in raw_texts(batch):
                words += [*marked_words(text.decode()), None]
                ends.append(len(words))
            ids, offsets = table.ids(words)
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(offsets[ends].astype(np.int32), ids)}
            if decoded:
                columns["text"] = _decoded(library, columns["ids"])
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the library decodes from them; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("ids")
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, _decoded(library, lists)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
