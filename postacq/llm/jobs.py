"""The corpus operators over the tables of a folder, with the parameters of
a production run.  Each job takes the session and the folder and returns a
DataFrame with a digest of the operator's results for each row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postacq.llm import (bpe, centroids, decontaminate, language_model, near_duplicates, neighbours, quality,
                         repeats, token_files, toxicity, warc)
from postacq.llm import personal_data as pii


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The JSON definition of the word-level BPE vocabulary in a folder,
    which environment variable TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's IDs and decoded text."""
    encoded = bpe.encode_decode(_table(spark, folder, "documents"), word_tokenizer())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from the archives."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives, with_data=False).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files, read back from them."""
    segments = token_files.write_token_files(_table(spark, folder, "documents"), word_tokenizer(), end_id=1)
    return token_files.read_token_files(segments).withColumnRenamed("crc32", "ids_crc32")


def held_out(doc_id: str) -> Column:
    """Whether a document's labels are kept from training: one in five."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document; at 0.5 it counts as toxic."""
    documents = _table(spark, folder, "documents")
    model = toxicity.fit(documents, _table(spark, folder, "labels"), ~held_out("doc_id"))
    return toxicity.score(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is in the benchmark, and in which items."""
    found = decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct(F.col("matches.item_id"))))
    return found.withColumns({"items": items, "n_hit": decontaminate.words_hit(F.col("matches"))}).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 80 percent of their four-word
    shingles in common; the first of each group is kept."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and place of the personal data in each document."""
    found = pii.find_spans(_table(spark, folder, "documents"))
    counts = [pii.number_of(kind, F.col("base")).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likelihood under a model trained on all of them."""
    return language_model.score(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    twice in the corpus."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"), length=400)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 16 clusters, with a digest of each final centroid."""
    found = centroids.cluster(_table(spark, folder, "embeddings"), size=64, k=16, rounds=3, scale=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are long, varied and like the ones labelled as good."""
    documents = _table(spark, folder, "documents")
    return quality.judge(documents, quality.fit(documents, _table(spark, folder, "labels"), F.col("quality") == 1))
