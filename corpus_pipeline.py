"""Prepare a corpus for training: from landed documents to packed token sequences.

Each stage takes the documents that the one before kept and returns them with the
same columns; the last returns the places of their tokens in training sequences.
Between stages the documents are written and read again, so a lost executor never
sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrid.llm import language_id
from termgrid.llm.jaccard_join import near_duplicates
from termgrid.llm.jobs import vocabulary
from termgrid.llm.packing import pack_documents
from termgrid.llm.personal_data import redacted
from termgrid.llm.repeated_ids import one_row_per_id
from termgrid.llm.repeated_passages import remove_repeated
from termgrid.session import stored

# Share of a text's n-grams that a language must know to be taken for the text's own.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no text or no letter in it. Fill in a missing language where one clearly fits."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")
    found = language_id.identify(docs, language_id.train(docs), (rest,), keep_text=True)
    found = found.where((F.col("lang_pred") != language_id.UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    sure = F.when(F.col("score") >= LEAST_SCORE, F.col("lang_pred"))
    own = {"text": F.col("text"), "lang": F.coalesce("document.lang", sure)}
    return found.select(*(own.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each doc_id, and of each group of near duplicates the document with the smallest."""
    docs = one_row_per_id(docs, "doc_id", "text")
    later = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop documents of which nothing is left."""
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("document")
    cut = remove_repeated(docs, extra=(rest,)).where("n_removed = 0 OR n_removed < n_words")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(own.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a tag in place of each e-mail or IP address, card or phone number."""
    clean = docs.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most 2048."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of landed tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
