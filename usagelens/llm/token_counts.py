"""Token counts of texts, kept in a cache so that no content is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.scratch import stored
from usagelens.llm.text_chunks import encoder, groups

_CACHE = "tokenizer string, content binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """The SHA-256 digest of the normalised content: a null text counts as empty.

    Nothing else is normalised, because any other change could change the tokens.
    """
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _count(tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer.value).encode
    for batch in batches:
        texts = batch.column("text").to_pylist()
        counts = [len(ids) // 4 for start, end in groups(texts) for ids in encode(texts[start:end])]
        yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(counts, pa.int64())], ["content", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: bytes, cache: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``cache`` is a folder of stored counts, made by the first call. Only distinct
    contents without a count for this version of the tokenizer file are encoded,
    and their counts are added to it. Null and empty texts have no tokens.
    Repeated rows are all returned. Other columns are ignored. Calls that share a
    cache may run at once; a content that both count is stored twice with one value.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_file).hexdigest()
    spark.createDataFrame([], _CACHE).write.mode("append").parquet(cache)
    known = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version).select("content", "n_tokens")
    contents = docs.select(content_digest(F.col(text)).alias("content"), F.col(text).alias("text"))
    misses = contents.groupBy("content").agg(F.first("text").alias("text")).join(known, "content", "left_anti")
    counted = misses.mapInArrow(partial(_count, spark.sparkContext.broadcast(tokenizer_file)), "content binary, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache)

    stored_counts = spark.read.schema(_CACHE).parquet(cache).filter(F.col("tokenizer") == version)
    # Written apart, because a join on rows just grouped by the same key can't split a frequent content.
    unique = stored(stored_counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "token-counts")
    return (
        docs.select(
            F.col(key).alias(key),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            content_digest(F.col(text)).alias("content"),
        )
        .join(unique, "content")
        .select(key, "n_bytes", "n_tokens")
    )
