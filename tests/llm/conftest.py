import os
from pathlib import Path

import pytest

from tests.llm.corpus import create_docs_df, build_edge_case_corpus, generate_prose
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def stored_texts(corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }


@pytest.fixture(scope="session")
def texts() -> dict[int, str]:
    """Return the edge-case corpus with nulls replaced by empty strings, matching how the operators treat them."""
    return {doc_id: text or "" for doc_id, text in build_edge_case_corpus().items()}


@pytest.fixture
def docs(spark):
    return create_docs_df(spark, build_edge_case_corpus())


@pytest.fixture
def no_docs(spark):
    return create_docs_df(spark, {})


@pytest.fixture
def repeated_docs(spark):
    """Return documents with an exact duplicate row, an id with conflicting texts, and a null id."""
    return create_docs_df(
        spark,
        [
            (1, generate_prose(1, 60)),
            (1, generate_prose(1, 60)),
            (2, "a b"),
            (2, "z"),
            (None, generate_prose(1, 60)),
        ],
    )


@pytest.fixture
def small_limits(monkeypatch, settings):
    """Lower every size threshold so that small tables exercise the code paths for very large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 3)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.useLargeVarTypes", True)
    monkeypatch.setattr("aerolens.runtime.sizing.MAX_COLLECTED_BYTES", -1)
    monkeypatch.setattr("aerolens.operators.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("aerolens.llm.workers.BATCH_BYTES", 2000)
    monkeypatch.setattr("aerolens.llm.term_sums.MAX_BROADCAST_TERMS", 20)
    monkeypatch.setattr("aerolens.llm.near_duplicates.SHINGLES_PER_BLOCK", 8000)
    monkeypatch.setattr("aerolens.llm.packed_records.MAX_FANOUT", 4)
    monkeypatch.setattr("aerolens.llm.shared_passages.WINDOWS_PER_PIECE", 2**14)
    monkeypatch.setattr("aerolens.llm.repeated_substrings.BLOCK_BYTES", 600)
