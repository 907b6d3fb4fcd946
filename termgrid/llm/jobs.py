"""Ready-made jobs over the documents and embeddings of a folder of landed tables.

Each applies one operator to its whole table and returns a row per document,
piece or vector, with checksums in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm import byte_bpe, fingerprints, hilbert_shards, language_id, packing, personal_data, token_counts
from termgrid.llm.benchmark_overlap import benchmark_overlap
from termgrid.llm.embedding_duplicates import near_duplicate_vectors
from termgrid.llm.fill_in_middle import fill_in_middle, restored
from termgrid.llm.jaccard_join import near_duplicates
from termgrid.llm.repeated_passages import remove_repeated

SHARDS = 16
TOKEN_LIMIT = 512


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each text has e-mail and IP addresses, card and phone numbers.

    The counts and base_sha256 cover identifiers written plainly; spans also has
    the disguised ones.
    """
    found = personal_data.personal_spans(_documents(spark, sf_dir))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 16 equally long shards along language, source and size."""
    items = _documents(spark, sf_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        "lang",
        "source",
    )
    dimensions = {
        "lang": hilbert_shards.text_rank("lang"), "source": hilbert_shards.text_rank("source"), "size": F.col("size")
    }
    return hilbert_shards.hilbert_shards(items, dimensions, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(_documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"))


def fingerprint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every text, and test the likeness on an edited text and on the next document."""
    return fingerprints.fingerprints(_documents(spark, sf_dir))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of them is held out from training."""
    documents = _documents(spark, sf_dir)
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents, model, (held_out.alias("held_out"),))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share at least 0.8 of their five-word shingles."""
    return near_duplicates(_documents(spark, sf_dir))


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every text's tokens and mark those over 512."""
    counts = token_counts.prefix_token_counts(_documents(spark, sf_dir), vocabulary("byte_bpe_50k.json"))
    n_tokens = token_counts.tokens_within(F.col("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text, decode the ids, and give checksums of both."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, sf_dir), ranks), ranks)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids_text", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has."""
    kept = remove_repeated(_documents(spark, sf_dir), one_space=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def vector_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings of a label whose cosine is at least 0.98."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def benchmark_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark documents that share ten words in a row with a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_overlap(_documents(spark, sf_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def infilling_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange every text for infilling, put it back, and give checksums of both."""
    original = restored(F.col("output"), F.col("form"))
    return fill_in_middle(_documents(spark, sf_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )
