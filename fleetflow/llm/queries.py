"""The text operators applied to whole tables, each with a digest of its result.

Every function takes (spark, data folder) and returns a DataFrame.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import (
    contamination,
    labelled,
    language_id,
    language_model,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    sentence_pieces,
    tables,
    token_files,
    toxicity,
)
from fleetflow.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Documents count as label 1 from this score on.
THRESHOLD = 0.3


def _with_verdict(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = labelled.fold(5) == 0
    model = quality_classifier.train(labelled.sample(documents, labels, "quality", ~held_out))
    return _with_verdict(quality_classifier.score(documents, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given for three folds in four."""
    documents, held_out = read(spark, data_dir, "documents"), labelled.fold(4) == 2
    found = language_id.detect(documents, language_id.train(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    found = near_duplicates.near_duplicates(read(spark, data_dir, "documents"), shingle_words=2, percent=80)
    return found.select("*", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three folds in four."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = labelled.fold(4) == 2
    sample = tables.stored(labelled.sample(documents, labels, "toxic", ~held_out), "toxicity-sample")
    return _with_verdict(toxicity.score(documents, toxicity.train(sample)), held_out)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the texts of six folds in seven."""
    held_out = labelled.fold(7) == 2
    scored = language_model.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it passes them all."""
    documents = read(spark, data_dir, "documents")
    measured = quality_rules.with_measures(documents)
    base, rules = quality_rules.base_rules(), quality_rules.default_rules()
    failed = ~quality_rules.verdict(base)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        quality_rules.verdict(quality_rules.ordered(documents, rules)).alias("kept"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie inside a ten-word window of a benchmark item."""
    found = contamination.contamination_report(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    found = repeated_bytes.without_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that nearly repeat a passage of an earlier document."""
    return repeated_passages.repeated_passages(read(spark, data_dir, "documents"))


def varied_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence pieces of every document with merge dropout, and whether they decode to its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    decoded = sentence_pieces.decode(sentence_pieces.encode(documents, model), model)
    return decoded.select(
        "doc_id",
        F.size("pieces").cast("bigint").alias("n_pieces"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"),
        "pieces",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files; place, size and checksum of each as read back."""
    path = tables.new_folder(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids, bounds = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = pa.array(np.diff(bounds).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), sizes, pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_files.read_tokens(spark, path).mapInArrow(digest, schema)
