"""How document filters interact: what each removes in every order they can run in.

Word counts come from a sparse document-term matrix. Tasks write their documents
as shards of compressed rows (CSR) with short word codes, and a dictionary gives
every code of a shard the number of its word in the whole matrix, so the counts
themselves never move. Row sums are word counts, and entries are distinct words.
Copies are told apart by a digest of the text. Everything after that works on
counts of documents by the filters they fail, a few rows for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.batches import raw_texts, sliced

SHARD_BYTES = 16 << 20  # of text in one shard of the matrix
UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a character

ORDERS = ["".join(x) for x in permutations("ABCDE")]
DOC = "struct<doc_id: long, part: string, text_hash: binary, fails: int>"
SHARD = f"shard long, docs array<{DOC}>, starts binary, codes binary, counts binary, words array<binary>"
PACKED = np.dtype("<i4")  # how starts, codes and counts are stored


@dataclass(frozen=True)
class Limits:
    """A: fewest words; B: least share of distinct words; C: greatest share of capitals A-Z. D: any symbol; E: a copy."""

    words: int = 200
    distinct_percent: int = 50
    capital_percent: int = 3


def _without(text: bytes, drop: bytes) -> int:
    return len(text.translate(None, drop))


def _text_fails(text: bytes, limits: Limits) -> int:
    capitals = len(text) - _without(text, UPPER)
    return 4 * (100 * capitals > limits.capital_percent * _without(text, CONTINUATION)) + 8 * (_without(text, SYMBOLS) < len(text))


class _Numbers(dict):
    """Numbers of words in order of their first appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _local_shard(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Rows of (word number, count): where each text's entries start, the numbers, the counts, and the words numbered."""
    numbers = _Numbers()
    found = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in map(bytes.split, texts)]
    width = max(len(numbers), 1)
    keys, counts = np.unique(np.concatenate([x + i * width for i, x in enumerate(found)]), return_counts=True)
    return np.searchsorted(keys, np.arange(len(texts) + 1) * width), keys % width, counts, list(numbers)


def term_matrix(docs: DataFrame, folder: str, limits: Limits = Limits(), part_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Write the documents' matrix under ``folder``; its shards and its dictionary.

    ``docs`` has ``doc_id``, ``text`` and ``part_col``; other columns are left
    out. A null text has no words. The ``codes`` and ``counts`` between two
    ``starts`` of a shard belong to one entry of its ``docs``. The dictionary has
    a row for every ``shard`` and ``code``: its ``word``, and the ``column`` that
    this word, and no other, has in all shards.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in sliced(batches, slice_bytes=SHARD_BYTES):
            texts = raw_texts(batch)
            *packed, words = _local_shard(texts)
            facts = {
                "doc_id": batch.column("doc_id"), "part": batch.column("part"), "text_hash": pa.array([sha256(x).digest() for x in texts]),
                "fails": pa.array([_text_fails(x, limits) for x in texts], pa.int32()),
            }
            rows = pa.StructArray.from_arrays([*facts.values()], [*facts])
            docs_list, words_list = (pa.ListArray.from_arrays([0, len(x)], x) for x in (rows, pa.array(words, pa.binary())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), docs_list, *(pa.array([x.astype(PACKED).tobytes()]) for x in packed), words_list],
                ["shard", "docs", "starts", "codes", "counts", "words"],
            )
            shard += 1

    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part, "text")
    rows.mapInArrow(encode, SHARD).write.option("compression", "zstd").parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    # A shard lists a word once, so even the commonest word has few of these rows.
    listed = shards.select("shard", F.posexplode("words").alias("code", "word")).withColumn("column", F.monotonically_increasing_id())
    numbered = listed.withColumn("column", F.min("column").over(Window.partitionBy("word")))
    numbered.write.parquet(f"{folder}/dictionary")
    return shards.drop("words"), spark.read.parquet(f"{folder}/dictionary")


def _with_word_filters(shards: DataFrame, limits: Limits) -> DataFrame:
    """One row per document: its facts, with the filters on word counts decided from the matrix."""

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs = batch.column("docs")[i].values
                starts, counts = (np.frombuffer(batch.column(c)[i].as_buffer(), PACKED) for c in ("starts", "counts"))
                totals = np.append(0, np.cumsum(counts, dtype=np.int64))
                words, distinct = np.diff(totals[starts]), np.diff(starts).astype(np.int64)
                fails = docs.field("fails").to_numpy() + (words < limits.words) + 2 * (100 * distinct < limits.distinct_percent * words)
                yield pa.RecordBatch.from_arrays(
                    [docs.field("doc_id"), docs.field("part"), docs.field("text_hash"), pa.array(fails.astype(np.int32))],
                    ["doc_id", "part", "text_hash", "fails"],
                )

    return shards.select("docs", "starts", "counts").mapInArrow(decide, "doc_id long, part string, text_hash binary, fails int")


def _report(table: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its documents counted by failed filters and labels."""
    fails, n = table.column("fails").to_numpy(), table.column("n").to_numpy()
    good, toxic = (n * (table.column(c).fill_null(0).to_numpy() == 1) for c in ("quality", "toxic"))
    failed = np.array([int(x).bit_count() for x in range(32)])[fails]
    share = factorial(5) // np.maximum(failed, 1)  # orders in which one of the failed filters comes first
    rows = []
    for order in ORDERS:
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << "ABCDE".index(letter)
            fail, earlier = fails & bit > 0, fails & before > 0
            removed = fail & ~earlier
            before |= bit
            rows.append({
                "filter_order": order, "step": step, "kept": n[fails & before == 0].sum(), "removed": n[removed].sum(),
                "redundant": n[fail & earlier].sum(), "unique_fails": n[fails == bit].sum(), "good_lost": good[removed].sum(),
                "toxic_lost": toxic[removed].sum(), "shapley": (n * share)[fail].sum(),
            })
    part = table.column("part")[0].as_py()
    return pa.Table.from_pylist([{"part": part, **row} for row in rows])


def audit(docs: DataFrame, labels: DataFrame, folder: str, limits: Limits = Limits(), part_col: str = "lang") -> DataFrame:
    """What five filters keep, remove and share in all 120 orders, for each part of the documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; of repeated labels the
    greater counts, and a document without labels is neither good nor toxic. Of
    equal texts only the row with the smallest id passes filter E, ids that are
    null coming last. Null parts read as "". No documents give no rows. The
    matrix stays in ``folder``, a new folder that all executors share.
    """
    spark, by = docs.sparkSession, ["part", "quality", "toxic", "fails"]
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    shards, _ = term_matrix(docs, folder, limits, part_col)
    facts = _with_word_filters(shards, limits)
    facts.join(known, "doc_id", "left").write.parquet(f"{folder}/documents")
    facts = spark.read.parquet(f"{folder}/documents")
    firsts = facts.groupBy("text_hash").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *by)).alias("first"))
    originals = firsts.select("first.*").groupBy(by).agg(F.count(F.lit(1)).alias("n"))
    all_but = facts.groupBy(by).agg(F.count(F.lit(1)).alias("n")).unionByName(originals.withColumn("n", -F.col("n")))
    copies = all_but.withColumn("fails", F.col("fails") + 16)
    counts = originals.unionByName(copies).groupBy(by).agg(F.sum("n").alias("n"))
    columns = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInArrow(_report, f"part string, filter_order string, step long, {columns}").withColumn("step", F.col("step").cast("int"))
