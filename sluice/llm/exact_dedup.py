"""Exact duplicates: group by a 128-bit content hash, compare bytes inside groups, keep one document.

Texts count as equal when they are identical after white space is deleted. Of
equal texts the longest original stays, then the smallest id. Everything runs
as native expressions; a large group of copies is reduced to one row per task
before anything is shuffled, and the small result is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null reads as empty."""
    out = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def hash_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash=hash_128) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the document of its group that stays), ``group_size``, ``kept``, ``text_sha256``.

    Null texts are empty texts and form one group. A null id sorts after all
    others, so such a row stays only where no row of its group has an id. Rows
    stored twice under one id are one document: both say the same. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("content"),
    ).withColumn("content_key", content_hash(F.col("content")))
    # Grouping by the text besides its hash compares the bytes, so a collision gives two groups.
    groups = (
        _groups(rows, "content_key", "content")
        .select("content_key", "keep_id", "group_size")
        .checkpoint()
    )
    contested = groups.groupBy("content_key").count().where("count > 1").select("content_key")
    digests = rows.select("doc_id", "content_key", F.sha2("content", 256).alias("text_sha256"))
    if contested.isEmpty():
        return _labelled(digests, groups, "content_key")
    collided = rows.join(contested, "content_key", "left_semi")
    return _labelled(digests.join(contested, "content_key", "left_anti"), groups, "content_key").unionByName(
        _labelled(
            collided.withColumn("text_sha256", F.sha2("content", 256)),
            _groups(collided, "content_key", "content"),
            "content_key",
            "content",
        )
    )


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    # All bits turned over, ids sort the other way round; the smallest one has no negative.
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("before")))
    return rows.groupBy(*keys).agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        *keys, F.bitwise_not("best.before").alias("keep_id"), "group_size"
    )


def _labelled(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    copied = groups.where("group_size > 1")  # a text without copies needs no partner in the join
    return rows.join(copied, list(keys), "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def keep_marked(docs: DataFrame, marks: DataFrame, key: Column, id_col: str, text_col: str) -> DataFrame:
    """The documents without those that ``marks`` (``doc_id``, ``key``, ``kept``) drops; unmarked ones stay.

    Rows are told apart by their id and ``key`` of their text, as ids may be
    missing or stand for several texts. Of rows that share both, the longest stays.
    """
    pairs = marks.groupBy("doc_id", "key").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("NOT kept OR rows > 1").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), key.alias("own_key"), F.length(text_col).alias("n_chars"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_key") == F.col("key"))
    rest = rows.join(pairs, same, "left_anti").select("row.*")
    repeated = pairs.where("kept")
    if repeated.isEmpty():
        return rest
    one = rows.join(repeated, same, "left_semi").groupBy("own_id", "own_key").agg(F.max_by("row", F.coalesce("n_chars", F.lit(0))).alias("row"))
    return rest.unionByName(one.select("row.*"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns; also of rows that share an id or have none."""
    copies = duplicate_groups(docs, id_col, text_col).where("group_size > 1")
    marks = copies.select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return keep_marked(docs, marks, F.sha2(without_white_space(F.col(text_col)), 256), id_col, text_col)
