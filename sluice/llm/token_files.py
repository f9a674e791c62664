"""Token-id files: documents as ids in id order, range-coded in blocks that are checked when read.

A file set is a Parquet table with one row per frame of documents: their ids
and sizes, the frame's id frequencies, and its coded blocks with a checksum
each. Spark writes and commits it, so a lost executor leaves no half file.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import range_coder
from sluice.llm.batches import raw_texts, sliced
from sluice.llm.word_table import WordTable

FRAME_IDS = 2 << 20
TABLE_CHARS = 12_000_000  # of distinct words that a worker keeps
WORDS_A_CALL = 1000  # new words that the tokenizer gets as one text
BYTE_LEVEL_BLANK, BYTE_LEVEL_BREAK = "ĠĊ"  # how byte-level vocabularies write a blank and a line break
PLAIN_WORD = re.compile(rb" ?[!-~\xc3-\xdf\xe4-\xf4][^ \n]*")  # words that can share a text

# Kinds of bytes as bits. A quote is letter and sign at once, as "'s" is a chunk of its own. Bytes of characters
# that may be white space or can't be told apart by one byte have no kind.
LETTER, DIGIT, SIGN, FIRST_OF_MANY, BLANK, SPACE = 1, 2, 4, 8, 16, 32
VISIBLE, SOLID = LETTER | DIGIT | SIGN, LETTER | DIGIT | SIGN | FIRST_OF_MANY


def _kind(byte: int) -> int:
    sign = chr(byte)
    if byte >= 128:
        return FIRST_OF_MANY if 0xC3 <= byte <= 0xDF or 0xE4 <= byte <= 0xF4 else 0
    if sign in " \t\n\v\f\r":
        return BLANK if sign == " " else SPACE
    if sign == "'":
        return LETTER | SIGN
    return LETTER if sign.isalpha() else DIGIT if sign.isdigit() else SIGN if sign.isprintable() else 0


KINDS = bytes(map(_kind, range(256)))
FRAME = (
    "first_id long, part int, frame int, n_ids long, doc_ids array<long>, sizes array<int>,"
    " model array<struct<id: int, slots: int>>, blocks array<struct<crc: long, data: binary>>"
)


class WordEncoder:
    """Encodes texts as the tokenizers library does, each distinct word once.

    A byte-level split starts a new chunk at certain places whatever stands
    further off, so texts are cut there and the words between are encoded apart.
    Where the neighbouring signs don't settle it, the text stays in one piece.
    So do texts with a special token's string, and every text under a tokenizer
    with another split. An empty word stands for a text's end.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.library = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        special = [re.escape(x["content"].encode()) for x in settings.get("added_tokens", [])]
        self.special = re.compile(b"|".join(special) or rb"(?!)")
        split, vocabulary = settings.get("pre_tokenizer") or {}, self.library.get_vocab()
        self.line_break = vocabulary.get(BYTE_LEVEL_BREAK, -1)
        self.by_word = (
            split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
            and not settings.get("normalizer") and all(x["special"] for x in settings.get("added_tokens", []))
            and self.line_break >= 0
        )
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token[0] == BYTE_LEVEL_BLANK or i == self.line_break]] = True
        self.table = WordTable(self._encode, {b"": [end_id]}, TABLE_CHARS)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words. Many share a text; a word without a leading blank gets a line break before it there, whose id is dropped."""
        texts: list[bytes] = []
        joined: list[bool] = []
        for plain, group in groupby(words, lambda x: self.by_word and PLAIN_WORD.fullmatch(x) is not None):
            texts += [b"".join([w if w[:1] == b" " else b"\n" + w for w in x]) for x in batched(group, WORDS_A_CALL)] if plain else group
            joined += [plain] * (len(texts) - len(joined))
        found = [np.array(x.ids, np.int32) for x in self.library.encode_batch_fast([x.decode() for x in texts], add_special_tokens=False)]
        sizes: list[np.ndarray] = []
        for i, ids in enumerate(found):
            if joined[i]:
                at, breaks = np.flatnonzero(self.opens_word[ids]), ids == self.line_break
                sizes.append(np.diff(at, append=len(ids)) - breaks[at])
                found[i] = ids[~breaks]
            else:
                sizes.append(np.array([len(ids)]))
        return np.concatenate(found), np.concatenate(sizes)

    def _borders(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Where words begin and end in texts that lie end to end; each text's end stands twice, around its empty word."""
        begins = np.append(0, ends[:-1])
        filled = begins < ends
        inside = np.zeros(len(data) + 1, bool)
        if self.by_word and data:
            kind = np.frombuffer(data.translate(KINDS), np.uint8)
            after = np.append(kind[1:], np.uint8(0))
            after[ends[filled] - 1] = 0
            here, before, after = kind[1:], kind[:-1], after[1:]
            inside[1:-1] = (
                (here >= BLANK) & ((before & VISIBLE | after & SOLID) > 0)
                | (before == SPACE) & (here & SOLID > 0)
                | (before & VISIBLE > 0) & (here & VISIBLE > 0) & (before & here == 0)
            )
            for match in self.special.finditer(data):
                text = np.searchsorted(ends, match.start(), side="right")
                inside[begins[text] : ends[text]] = False
            inside[begins] = inside[ends] = False
        return np.sort(np.concatenate(([0], np.flatnonzero(inside), ends, ends[filled]))).astype(np.int32)

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and the texts' offsets."""
        raw = [x.encode() for x in texts]
        data = b"".join(raw)
        borders = self._borders(data, np.cumsum([len(x) for x in raw]))
        words = pa.BinaryArray.from_buffers(pa.binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(data)]).dictionary_encode()
        found, starts = self.table.ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        at = words.indices.to_numpy()
        sizes = np.diff(starts)[at]
        offsets = np.append(0, np.cumsum(sizes))
        ids = found[np.repeat(starts[at] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return ids, offsets[np.append(0, np.flatnonzero(np.diff(borders) == 0) + 1)]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so they share its words."""
    return WordEncoder(tokenizer_json, end_id)


def write(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, files: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``path`` in ascending id order over ``files`` ranges of ids.

    Null texts are empty texts and hold the end id only. Rows with a null id
    come first, and rows that share an id lie next to each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        part = TaskContext.get().partitionId()
        encoder, number = word_encoder(shared.value, end_id), 0
        names, sizes, ids, held = [], [], [], 0

        def frame() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            model = range_coder.Frequencies.of(flat)
            blocks = range_coder.encode(flat, model)
            cuts = np.arange(0, len(flat), range_coder.BLOCK_IDS)
            row = {
                "first_id": next((x for x in names if x is not None), None), "part": part, "frame": number, "n_ids": len(flat), "doc_ids": names, "sizes": np.concatenate(sizes),
                "model": [{"id": a, "slots": b} for a, b in zip(model.ids.tolist(), model.slots.tolist())],
                "blocks": [{"crc": range_coder.checksum(flat[c : c + range_coder.BLOCK_IDS]), "data": x} for c, x in zip(cuts, blocks)],
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in sliced(batches, slice_bytes=2 << 20):
            found, offsets = encoder.ids([x.decode() for x in raw_texts(batch)])
            names += batch.column("doc_id").to_pylist()
            sizes.append(np.diff(offsets))
            ids.append(found)
            held += len(found)
            if held >= FRAME_IDS:
                yield frame()
                names, sizes, ids, held, number = [], [], [], 0, number + 1
        if names:
            yield frame()

    block = pa.struct([("crc", pa.int64()), ("data", pa.binary())])
    slots = pa.struct([("id", pa.int32()), ("slots", pa.int32())])
    schema = pa.schema([("first_id", pa.int64()), ("part", pa.int32()), ("frame", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("model", pa.list_(slots)), ("blocks", pa.list_(block))])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FRAME).write.parquet(path)


def _frame_starts(frames: DataFrame) -> DataFrame:
    """``part``, ``frame`` and ``frame_start``, the ids of all frames before it.

    Positions add up over files first and then within each, so no task sees all frames.
    """
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    before = parts.withColumn("part_start", F.sum("ids_in_part").over(W.orderBy("part")) - F.col("ids_in_part"))
    index = frames.select("part", "frame", "n_ids").withColumn("frame_start", F.sum("n_ids").over(W.partitionBy("part").orderBy("frame")) - F.col("n_ids"))
    return index.join(before, "part").select("part", "frame", (F.col("part_start") + F.col("frame_start")).alias("frame_start"))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each frame's row, its ids, and its documents' offsets; a block that fails its checksum stops the read."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            model = range_coder.Frequencies(*(row["model"].values.field(c).to_numpy() for c in ("id", "slots")))
            blocks = row["blocks"].values
            ids = range_coder.decode(blocks.field("data").to_pylist(), row["n_ids"].as_py(), model)
            for k, crc in enumerate(blocks.field("crc").to_pylist()):
                if range_coder.checksum(ids[k * range_coder.BLOCK_IDS : (k + 1) * range_coder.BLOCK_IDS]) != crc:
                    raise ValueError(f"block {k} of part {row['part']}, frame {row['frame']} is damaged")
            yield row, ids, np.concatenate(([0], np.cumsum(row["sizes"].values.to_numpy(), dtype=np.int64)))


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    frames = spark.read.schema(FRAME).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in _decoded(batches):
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(row["frame_start"].as_py() + ends[:-1]), lists], ["doc_id", "start", "ids"])

    return frames.join(_frame_starts(frames), ["part", "frame"]).mapInArrow(run, "doc_id long, start long, ids array<int>")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the crc32 of the ids as little-endian 32-bit numbers.

    Ids stay in the task that decodes them; only these few numbers are joined with the frames' places.
    """
    frames = spark.read.schema(FRAME).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids, ends in _decoded(batches):
            raw = memoryview(ids.astype("<u4").tobytes())
            crcs = [crc32(raw[4 * a : 4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist())]
            place = [pa.array(np.full(len(crcs), row[c].as_py(), np.int32)) for c in ("part", "frame")]
            yield pa.RecordBatch.from_arrays(
                [*place, row["doc_ids"].values, pa.array(ends[:-1]), pa.array(np.diff(ends)), pa.array(crcs, pa.int64())],
                ["part", "frame", "doc_id", "offset", "n_tokens", "ids_crc32"],
            )

    found = frames.mapInArrow(run, "part int, frame int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(_frame_starts(frames), ["part", "frame"]).select("doc_id", (F.col("frame_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
