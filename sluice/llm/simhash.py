"""Near duplicates by SimHash: 64-bit fingerprints linked within a few differing bits, without misses.

A covering family of bit masks (Pagh, "Locality-sensitive hashing without
false negatives", 2016) gives each fingerprint 2^(r+1) - 1 table keys; two
fingerprints that differ in at most r bits agree on at least one of them. Each
bit gets a code vector of r+1 bits, and mask v keeps the bits whose code has an
odd inner product with v. The codes of at most r differing bits don't span the
space, so some v is orthogonal to all of them and its mask leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.batches import raw_texts, sliced
from sluice.llm.components import connected_components, with_group
from sluice.llm.exact_dedup import hash_128, keep_marked

HASH_SEED = 42
CROWD = 4096  # buckets with more distinct fingerprints are split over tasks


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the hashes of all word shingles (lower-cased A-Z, one space between words)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 8192 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def _text_key(text_col: str) -> Column:
    return hash_128(F.coalesce(F.col(text_col), F.lit("")))


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``key`` (hash of the text) and ``bits``, the fingerprint as a signed long; a null or wordless text has fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = np.array([fingerprint(x, shingle_words) for x in raw_texts(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(found.view(np.int64))], ["doc_id", "key", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, key binary, bits long")


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks of 64 bits; any two words within ``radius`` bits agree under one of them."""
    codes = [1 + bit % (2 ** (radius + 1) - 1) for bit in range(64)]
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        masks.append(sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2))
    return masks


def joined_runs(keys: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For sorted ``keys``, each row's smallest row that it reaches through links within its run of equal keys."""
    ends = np.searchsorted(keys, keys, side="right")
    root, words = np.arange(len(keys)), bits.view(np.uint64)  # bitwise_count would take a negative number's magnitude
    step, live = 1, np.flatnonzero(ends - np.arange(len(keys)) > 1)
    while live.size:
        close = live[np.bitwise_count(words[live] ^ words[live + step]) <= radius]
        a, b = root[close], root[close + step]
        while (apart := a != b).any():
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
        step += 1
        live = live[live + step < ends[live]]
    return root


def _bucket_links(radius: int, crowd: int | None):
    """Rows (bucket, bits) sorted by bucket to links (a, b); rows of larger buckets pass on as (bucket, a)."""

    def rows(a, b, bucket=None):
        empty = pa.nulls(len(a), pa.int64())
        columns = [empty if bucket is None else pa.array(bucket), pa.array(a), empty if b is None else pa.array(b)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate((keys, batch.column("bucket").to_numpy()))
                bits = np.concatenate((bits, batch.column("bits").to_numpy()))
            if crowd is not None and len(keys):
                values, sizes = np.unique(keys, return_counts=True)
                large = np.repeat((sizes > crowd) | (values == crowded), sizes)
                crowded = keys[-1] if large[-1] else None
                if large.any():
                    yield rows(bits[large], None, keys[large])
                    keys, bits = keys[~large], bits[~large]
            if len(keys):
                whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))  # the last run may go on
                root = joined_runs(keys[:whole], bits[:whole], radius)
                linked = np.flatnonzero(root != np.arange(whole))
                if linked.size:
                    yield rows(bits[linked], bits[root[linked]])
                keys, bits = keys[whole:], bits[whole:]

    return run


def close_links(bits: DataFrame, radius: int, crowd: int = CROWD) -> DataFrame:
    """Distinct fingerprints (``bits``) to links (a, b) that connect all that differ in at most ``radius`` bits.

    Links within a bucket form a forest, not all pairs. A bucket with more
    than ``crowd`` members is cut into pieces, and each pair of pieces is
    compared in a task of its own.
    """
    masks = covering_masks(radius)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - (m >> 63 << 64)))) for i, m in enumerate(masks)])
    schema = "bucket long, a long, b long"

    def linked(rows: DataFrame, most: int | None) -> DataFrame:
        return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_bucket_links(radius, most), schema)

    found = linked(bits.select(F.explode(keys).alias("bucket"), "bits"), crowd).checkpoint()
    large = found.where("bucket IS NOT NULL").select("bucket", F.col("a").alias("bits"))
    pieces = large.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("pieces"))
    mine = F.pmod(F.xxhash64("bits"), F.col("pieces"))
    pairs = (
        large.join(pieces, "bucket")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket"), "bits")
    )
    return found.where("b IS NOT NULL").unionByName(linked(pairs, None)).select("a", "b")


def _components(docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``key`` and ``bits`` of each document, with ``first`` (the one that stays) and ``rows`` of its component."""
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    # A null id comes after all others; the key decides between texts that share an id.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    distinct = marked.groupBy("bits").agg(first.alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    roots = connected_components(close_links(distinct.select("bits"), radius)).withColumnRenamed("node", "bits")
    linked = distinct.join(roots, "bits").withColumnRenamed("first", "own_first").withColumnRenamed("rows", "own_rows").checkpoint()
    named = with_group(linked, "root", "bits", first=(F.min, "own_first"), rows=(F.sum, "own_rows")).select("bits", "first", "rows")
    alone = distinct.join(roots, "bits", "left_anti").select("bits", "first", "rows")
    return marked.join(named.unionByName(alone).checkpoint(), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; a component is named by its smallest id. Texts without words share
    fingerprint 0. Rows with a null id keep their fingerprint and take part in
    links; a component of such rows alone has a null name. Repeated rows give
    repeated results, an empty table an empty one.
    """
    return _components(docs, shingle_words, radius, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with only the smallest id of each component of near duplicates; also of rows that share an id or have none."""
    copies = _components(docs, shingle_words, radius, id_col, text_col).where("rows > 1")
    kept = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    return keep_marked(docs, copies.select("doc_id", "key", kept.alias("kept")), _text_key(text_col), id_col, text_col)
