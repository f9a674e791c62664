"""The corpus operators applied to a folder of tables (``documents``, ``labels``, ``benchmark``, ``pages``)."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    decontaminate, exact_dedup, filter_audit, html_blocks, licenses, phrases, pieces, ppm, quality_rules, simhash, token_files,
    toxicity, vector_codes,
)
from sluice.session import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_bucket(of: int) -> Column:
    """A stable number below ``of`` from the document's id, for splitting documents into learned and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of each group stays."""
    return exact_dedup.duplicate_groups(table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and components of documents within a few bits of each other."""
    return simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)


def toxicity_weights(spark: SparkSession, folder: str):
    """The toxicity model, learned from the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(id_bucket(5) != 0)
    return toxicity.train(table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether its label was held out from training."""
    found = toxicity.score(table(spark, folder, "documents"), toxicity_weights(spark, folder))
    return found.select("doc_id", (id_bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words that lie inside passages of benchmark items, and which items leaked."""
    found = decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def piece_ids(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as counts and digests."""
    model = pieces.model_bytes(model_file or tokenizer_file("piece_bpe_32k.model"))
    found = pieces.encode(table(spark, folder, "documents"), model, decoded=True)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of what stays."""
    found = phrases.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of each document under word counts and a byte-context model of the documents not held out."""
    found = ppm.score(table(spark, folder, "documents"), id_bucket(7) != 2)
    return found.select("doc_id", (id_bucket(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_blocks.extract(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that state a licence, and its family."""
    return licenses.find_notices(table(spark, folder, "documents"))


def token_id_files(spark: SparkSession, folder: str, tokenizer_file_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token-id files in id order and read them back: places, sizes and checksums."""
    with open(tokenizer_file_path or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token-ids")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token_files.write(table(spark, folder, "documents"), path, tokenizer, end_id, files)
    return token_files.checksums(spark, path)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, share and lose in every order, for each language."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"), new_run_dir(spark, "filter-audit"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, and whether its label was held out from training."""
    path = new_run_dir(spark, "text-statistics")
    quality_rules.measure(table(spark, folder, "documents")).write.parquet(path)  # texts are read once, for training and scoring
    measured, held_out = spark.read.parquet(path), id_bucket(4) == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    score = quality_rules.train(measured.join(labels, "doc_id")).score()
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def vector_codes_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    path = new_run_dir(spark, "vector-codes")
    found, codebooks = vector_codes.encode(table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector"), path)
    found.write.parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
