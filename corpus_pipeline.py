"""Turn raw documents into token ids: drop toxic texts and copies, cut out benchmark passages, encode.

Each stage takes the session, what the stage before it kept, and the folder of
tables; ``run`` writes every stage's result to the shared run folder and hands
the reread table to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm import decontaminate, exact_dedup, pieces, queries, simhash, toxicity
from sluice.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't flag; it learns from the folder's labels."""
    return toxicity.drop_toxic(docs, queries.toxicity_weights(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return simhash.keep_one_of_each(docs, queries.SHINGLE_WORDS, queries.MAX_BITS)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; mostly leaked documents go."""
    return decontaminate.remove_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, its SentencePiece ``ids`` with the end id, and the ``text`` they decode to."""
    return pieces.encode(docs, pieces.model_bytes(queries.tokenizer_file("piece_bpe_32k.model")), decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the encoded documents."""
    docs, folder = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
