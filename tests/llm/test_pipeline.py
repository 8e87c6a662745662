"""Tests for the corpus pipeline, using documents that each stage should filter out or trim."""

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from aerolens.llm.queries import PIECE_MODEL
from aerolens.llm.vocabularies import tokenizer_file
from aerolens.runtime.sizing import create_local_dataframe
from tests.llm.corpus import (
    create_docs_df,
    collect_by_doc_id,
    replace_random_words,
    generate_prose,
)

QUESTION = generate_prose(900, 15, "south")
PASSAGE = generate_prose(901, 60, "south")


def write_benchmark(spark, data_dir) -> str:
    create_local_dataframe(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 300) for doc_id in range(1, 7)}
    texts[2] += f"\n{PASSAGE}"
    rows = [
        *texts.items(),
        (6, texts[6]),
        (10, None),
        (11, "12345 !!!"),
        (None, generate_prose(12, 50)),
        (13, texts[1]),
        (14, replace_random_words(texts[1], 0, 2)),
        (15, f"{generate_prose(15, 200)}({PASSAGE})"),
        (16, f"{generate_prose(16, 200)} {QUESTION}"),
        (17, PASSAGE),
    ]
    create_docs_df(spark, rows).withColumn("lang", F.lit("north")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_doc_id(
        corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)), "ids"
    )
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    expected_texts = texts | {15: f"{generate_prose(15, 200)}()"}
    assert actual == {
        doc_id: tokenizer.encode(text, add_eos=True)
        for doc_id, text in expected_texts.items()
    }


def test_passage_deduplication_preserves_other_columns_and_recomputes_n_chars(spark):
    docs = create_docs_df(spark, {1: PASSAGE, 2: f"é{PASSAGE}", 3: None}).withColumn(
        "source", F.lit("site")
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    expected = {
        1: (PASSAGE, len(PASSAGE), "site"),
        2: ("é", 1, "site"),
        3: (None, None, "site"),
    }
    assert collect_by_doc_id(deduplicated_df, "text", "n_chars", "source") == expected


def test_stages_handle_empty_input_and_preserve_schema(spark, no_docs, tmp_path):
    data_dir = write_benchmark(spark, tmp_path)
    results = [stage(spark, no_docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == no_docs.dtypes for result in results[:-1])
