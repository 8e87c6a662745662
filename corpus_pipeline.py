"""Turn raw documents into clean, deduplicated token ids for training a language model.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes the full output of
the previous stage. All but the last return the columns of ``docs``. Every stage returns empty output for empty input.
From the second stage on there is one row per ``doc_id``; see ``aerolens.llm.documents.deduplicate_by_doc_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.columns import prevent_pushdown
from aerolens.llm.decontamination import find_contamination
from aerolens.llm.documents import (
    deduplicate_by_doc_id,
    read_corpus_table,
    select_texts,
)
from aerolens.llm.language_id import UNDETERMINED, LanguageIdentifier
from aerolens.llm.near_duplicates import find_near_duplicates
from aerolens.llm.queries import PIECE_MODEL
from aerolens.llm.repeated_substrings import find_repeated_spans, remove_spans
from aerolens.llm.sentence_pieces import encode_pieces
from aerolens.llm.vocabularies import tokenizer_file
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import broadcast_if_small

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, no id, or an undetermined or low-confidence language prediction.

    The language identifier is trained on the documents that have a ``lang``; if there are none, the result is empty.
    """
    docs = deduplicate_by_doc_id(docs)
    predictions = LanguageIdentifier.fit(docs).predict(docs)
    return _exclude_rejected(
        docs,
        predictions.filter(
            (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_rejected(docs, find_near_duplicates(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and drop documents that become blank as a result."""
    docs = deduplicate_by_doc_id(docs)
    docs_with_spans = docs.select("doc_id", F.struct("*").alias("row")).join(
        find_repeated_spans(select_texts(docs)), "doc_id", "left"
    )
    is_unchanged = F.col("spans").isNull()
    text = F.col("text")
    cleaned_text = F.when(is_unchanged, F.col("row.text")).otherwise(
        remove_spans(F.col("row.text"), F.col("spans"))
    )
    cleaned_docs = docs_with_spans.withColumn(
        "text", prevent_pushdown(cleaned_text)
    ).filter(is_unchanged | text.rlike(r"\S"))
    updated_columns = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cleaned_docs.select(
        [
            updated_columns.get(name, F.col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_rejected(
        docs,
        find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids`` ending in EOS, and the token count ``n_tokens``.

    The result is materialized eagerly, so that texts reach Python workers in small batches however the caller uses it.
    """
    encoded = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return materialized(encoded.withColumn("n_tokens", F.size("ids").cast("bigint")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir)
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(materialized(rejected.select("doc_id"))),
        "doc_id",
        "left_anti",
    )
