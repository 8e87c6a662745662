"""Check the corpus queries that have a SQL equivalent against DuckDB."""

import pytest

from aerolens.llm import queries, queries_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_prose
from tests.support import assert_matches_sql, write_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, tmp_path, query):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(generate_prose(seed % 3, 120), seed, seed % 8)
            for seed in range(24)
        ),
    ]
    items = [
        None,
        "one",
        generate_prose(1, 120)[100:300],
        generate_prose(1, 120)[200:400],
    ]
    for table, id_column, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        rows = [
            {id_column: row_id, "text": text} for row_id, text in enumerate(values, 7)
        ]
        write_rows(
            tmp_path / f"{table}.parquet", rows, f"{id_column} bigint, text string"
        )
    assert_matches_sql(
        query(spark, str(tmp_path)),
        str(tmp_path),
        getattr(queries_sql, query.__name__.upper()),
    )
