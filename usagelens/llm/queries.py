"""The operators applied to the whole stored tables ``documents``, ``pages``, ``labels`` and ``benchmark``.

Every function takes the session and the folder with the tables, each stored as
``<name>.parquet``. Those that need a tokenizer file find it in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    collocations,
    decontamination,
    language_id,
    near_duplicates,
    ngram_scores,
    quality_rules,
    sentence_pieces,
    sharding,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)
from usagelens.llm.scratch import new_folder

SHARDS = 40
END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 512
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
NGRAM_FOLDS, NGRAM_HELD_OUT = 7, 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.train_language_model(docs.filter(~held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.learn_toxicity(docs, labels.filter(~held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT)))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near-duplicates it is in and its number of links."""
    links = near_duplicates.link_near_duplicates(table(spark, folder, "documents"))
    return links.withColumnsRenamed({"group": "class_id", "links": "n_links"})


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, byte-level BPE tokens and whether they exceed the context."""
    counts = token_counts.count_tokens(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "token-count-cache")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read back what each record says."""
    archive = new_folder(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), archive)
    return web_archive.read_archive(spark, archive).drop("payload", "record")


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies, with a checksum of its ids."""
    files = new_folder(spark, "token-files")
    token_files.write_token_files(
        table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SentencePiece ids, their number and the checksum of the text they decode to."""
    return sentence_pieces.encode_pieces(
        table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), decoded_checksum=True
    ).withColumn("n_pieces", F.size("ids"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language and its score."""
    docs = table(spark, folder, "documents")
    return language_id.identify_language(docs, language_model(docs)).select(
        "doc_id", held_out(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score", "rejected"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard of nearly equal bytes and its place there."""
    return sharding.balanced_shards(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the counts that the quality rules use and their verdict."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    first = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(*first, *[name for name in judged.columns if name not in first])


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the toxicity score and the prediction."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(docs, table(spark, folder, "labels"))).select(
        "doc_id",
        held_out(TOXICITY_FOLDS, TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.find_test_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def score_with_ngram_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability under an n-gram model, and under counts of single words."""
    docs = table(spark, folder, "documents")
    model = ngram_scores.train_ngram_model(docs.filter(~held_out(NGRAM_FOLDS, NGRAM_HELD_OUT)))
    return ngram_scores.score_texts(docs, model).select(
        "doc_id",
        held_out(NGRAM_FOLDS, NGRAM_HELD_OUT).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how its byte-level and SentencePiece tokens line up, and how common their pairs are."""
    aligned = token_alignment.align_tokens(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    return aligned.select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"
    )


def mine_document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases that hold together best, with their counts and score."""
    return collocations.mine_collocations(table(spark, folder, "documents"))
