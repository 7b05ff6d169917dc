"""Training-corpus preparation in stages, each stored before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm import jobs, language
from scanlake.llm.bpe import encode_and_decode
from scanlake.llm.decontaminate import find_leaks
from scanlake.llm.secrets import scan_secrets
from scanlake.llm.similar import similar_classes
from scanlake.session import run_folder
from scanlake.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is anyone's guess."""
    model = language.train(docs, F.col("doc_id"))
    found = language.identify(docs, model, name="_language")
    known = (F.col("_language.lang_pred") != language.UNKNOWN) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of linked near-duplicates, that with the smallest id.

    Rows with equal ids or none are told apart by their content; of rows that
    are equal throughout, one stays.
    """
    no_id = F.col("doc_id").isNull()
    key = F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("_row", key)
    # The type as a table read back has it, so that the join below needs no cast and no other dealing of the rows.
    keyed = keyed.withColumn("_row", F.col("_row").cast(keyed.schema["_row"].dataType.simpleString()))
    groups = similar_classes(keyed, shingle=5, percent=80, id_col="_row")
    others = groups.where("_row <> component_id").select("_row")
    # A merge join leaves the rows dealt and sorted by key, so the texts are shuffled once for both steps.
    return keyed.join(others.hint("merge"), "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return find_leaks(docs, read_table(spark, sf_dir, "benchmark"), name="_leaks").where(F.size("_leaks") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret in place; ``n_chars`` follows the new text."""
    found = scan_secrets(docs, name="_secrets")
    n_chars = F.when(F.col("_secrets.spans") == "", F.col("n_chars")).otherwise(F.length("_secrets.redacted"))
    return found.withColumns({"text": F.col("_secrets.redacted"), "n_chars": n_chars}).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_and_decode(docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), with_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents, storing each result in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
