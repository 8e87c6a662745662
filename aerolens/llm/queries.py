"""Predefined queries, each applying one operator to the full ``documents`` table in a data directory.

Each query returns one row per document, with counts and digests in place of the operator's texts, spans and token
ids. Queries that train a model exclude one fold of the documents from training and flag it as ``held_out``.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.arrays import flatten_lists
from aerolens.llm.decontamination import find_contamination
from aerolens.llm.documents import in_fold, read_corpus_table
from aerolens.llm.language_id import LanguageIdentifier
from aerolens.llm.language_model import LanguageModel
from aerolens.llm.line_rules import apply_line_rules
from aerolens.llm.near_duplicates import find_near_duplicates
from aerolens.llm.repeated_substrings import remove_repeated_substrings
from aerolens.llm.sentence_pieces import encode_pieces
from aerolens.llm.token_counts import count_tokens
from aerolens.llm.token_store import read_token_store, write_token_store
from aerolens.llm.toxicity import ToxicityModel
from aerolens.llm.vocabularies import tokenizer_file
from aerolens.llm.workers import Columns, map_batches
from aerolens.runtime.scratch import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

END_ID = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store and read back each document's start offset, token count and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir), path, tokenizer_file(WORD_TOKENIZER), END_ID
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_store(spark, path), _compute_checksums, schema)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter result after per-source boilerplate removal."""
    return apply_line_rules(read_corpus_table(spark, data_dir)).drop("clean_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the labels and return each document's toxicity probability and toxic spans."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    scores = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using two-word shingles and flag the document to keep in each cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), shingle_words=2, percent=80
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items it matches."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _size("hit_positions").alias("n_hit"),
        _size("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    return encode_pieces(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL), decode=True
    ).select(
        "doc_id",
        _size("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six sevenths of the corpus and return each document's unigram and neural log10 probabilities."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = LanguageModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the corpus and return each document's predicted language and confidence score."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), threshold=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        _size("spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _size(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")


def _compute_checksums(batch: pa.RecordBatch) -> Columns:
    token_ids, offsets = flatten_lists(batch["ids"])
    token_ids = token_ids.astype("<u4")
    checksums = [
        zlib.crc32(token_ids[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "doc_id": batch["doc_id"],
        "start": batch["start"],
        "n_tokens": np.diff(offsets),
        "ids_crc32": checksums,
    }
