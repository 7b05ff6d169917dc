"""Corpus jobs over a table folder; each takes the session and the folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm import language, toxicity, warc
from scanlake.llm.bpe import encode_and_decode
from scanlake.llm.decontaminate import find_leaks
from scanlake.llm.hmm import score_texts
from scanlake.llm.passages import remove_repeated
from scanlake.llm.repetition import repetition_rules
from scanlake.llm.secrets import scan_secrets
from scanlake.llm.similar import similar_classes
from scanlake.llm.spelling import spelling_variants
from scanlake.llm.text import fold
from scanlake.llm.token_counts import count_tokens
from scanlake.llm.whitening import whiten
from scanlake.session import run_folder
from scanlake.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_and_decode(read_table(spark, base, "documents"), tokenizer_path(WORD_TOKENIZER))


def repetition_quality(spark: SparkSession, base: str) -> DataFrame:
    """Repetition figures of every document and whether it is kept."""
    return repetition_rules(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out of training."""
    docs, held_out = read_table(spark, base, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train(docs, read_table(spark, base, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document, by kind and place."""
    return scan_secrets(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "secrets.*").drop("redacted")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    docs, held_out = read_table(spark, base, "documents"), fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out), F.col("doc_id"))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "language.*")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in the documents: one row per document and item."""
    found = find_leaks(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    leak = found.select("doc_id", F.explode("leaks").alias("leak"))
    return leak.select("doc_id", F.col("leak.item_id").cast("long").alias("item_id"), "leak.start", "leak.edits")


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, then describe the records as read back from the archives."""
    folder = run_folder(spark, "archives")
    return warc.read_archives(spark, folder, warc.write_archives(read_table(spark, base, "pages"), folder))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document under a language model; a tenth is held out of training."""
    return score_texts(read_table(spark, base, "documents"), fold("doc_id", 10) == 0)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that stand elsewhere too."""
    return remove_repeated(read_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return similar_classes(read_table(spark, base, "documents"), shingle=4, percent=85)


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 2,048 tokens."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(WORD_TOKENIZER)).select("doc_id", "tokens.*")


def spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every word of the documents with the commoner spelling that it is one letter away from."""
    return spelling_variants(read_table(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings on their eight leading components, each with variance 1."""
    return whiten(read_table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
