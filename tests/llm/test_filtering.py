"""Test line rules and benchmark decontamination, both of which run in the JVM without Python UDFs."""

import pytest
from pyspark.sql import functions as F

from aerolens.llm import queries
from aerolens.llm.decontamination import find_contamination
from aerolens.llm.line_rules import apply_line_rules
from aerolens.llm.positional_index import build_postings
from aerolens.runtime.sizing import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import create_docs_df, collect_by_doc_id, generate_prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

STATISTICS_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CONTAMINATION_COLUMNS = "n_words", "hit_positions", "items"


@pytest.fixture(autouse=True)
def no_python_on_executors(monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.udf._wrap_function",
        lambda *_: pytest.fail("Python was sent to the executors"),
    )


def create_benchmark_df(spark, items):
    return create_local_dataframe(
        spark, items, "item_id bigint, text string"
    ).withColumn("terms", F.lit("clash"))


def test_text_statistics_match_brute_force(docs, texts):
    expected = {
        doc_id: (*brute_force.text_statistics(text), text)
        for doc_id, text in texts.items()
    }
    assert (
        collect_by_doc_id(apply_line_rules(docs), *STATISTICS_COLUMNS, "clean_text")
        == expected
    )


def test_removes_boilerplate_lines_per_host(spark, small_limits):
    menu = generate_prose(0, 60).replace("\n", " ")
    bodies = {
        doc_id: generate_prose(doc_id, 60).replace("\n", " ")
        for doc_id in range(1, 140)
    }
    footers = {
        doc_id: f"\n\n{'Page' if doc_id % 2 else 'PAGE '} {doc_id} of\t99"
        for doc_id in range(1, 12)
    }
    texts = {doc_id: body + footers.get(doc_id, "") for doc_id, body in bodies.items()}
    texts |= {
        doc_id: f"{bodies[doc_id]}\nten documents may share this"
        for doc_id in range(20, 30)
    }
    texts |= {
        doc_id: f"{menu}\n{generate_prose(doc_id, 5)}" for doc_id in range(30, 42)
    }
    texts |= dict.fromkeys(range(50, 70), bodies[50])
    texts |= {
        doc_id: f"{bodies[doc_id]}\nsmall host footer" for doc_id in range(130, 134)
    }
    texts[139] = f"{bodies[139]}\nPage 1 of 2"
    docs = create_docs_df(spark, texts).withColumn(
        "source", F.when(F.col("doc_id") >= 130, "small")
    )

    actual = collect_by_doc_id(
        apply_line_rules(docs), "clean_text", "n_removed_lines", "base_failed", "kept"
    )
    assert all(
        actual[doc_id] == (bodies[doc_id] + "\n", 1, False, True) for doc_id in footers
    )
    assert all(
        actual[doc_id] == (bodies[doc_id], 1, False, True) for doc_id in range(130, 134)
    )
    assert all(
        actual[doc_id] == (generate_prose(doc_id, 5), 1, False, False)
        for doc_id in range(30, 42)
    )
    unchanged_ids = [*range(12, 30), *range(42, 130), 139]
    assert all(
        actual[doc_id] == (texts[doc_id], 0, False, True) for doc_id in unchanged_ids
    )


def test_base_rules_at_boundary_values(spark):
    def build_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join(
            [*(f"w{chr(200 + n)}" for n in range(n_distinct)), *["again"] * n_repeated]
        )

    docs = create_docs_df(
        spark,
        {
            1: build_text(49, 0),
            2: build_text(50, 0),
            3: build_text(30, 30),
            4: build_text(30, 31),
        },
    )
    assert collect_by_doc_id(apply_line_rules(docs), "kept") == {
        1: False,
        2: True,
        3: True,
        4: False,
    }


def test_contamination_matches_brute_force(spark, docs, texts, small_limits):
    question = generate_prose(70, 25)
    items = [
        (2, question),
        (10, question),
        (10, "Two, WORDS!"),
        (3, "go " * 12),
        (4, "école"),
        (None, "one"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (7, "words that no document has"),
        (8, texts[2**62][90_000:90_200]),
    ]
    words = question.split()
    uppercase_question = question.encode().upper().decode()
    extra_texts = {
        1000: f"Intro: {uppercase_question}",
        1001: " ".join(words[:9]),
        1002: "-".join(words[5:15]),
    }
    result = find_contamination(
        docs.union(create_docs_df(spark, extra_texts)),
        create_benchmark_df(spark, items),
    )
    expected = brute_force.contamination(texts | extra_texts, items)
    assert (
        expected[1000][2] == expected[1002][2] == ["10", "2"] and not expected[1001][2]
    )
    assert collect_by_doc_id(result, *CONTAMINATION_COLUMNS) == expected


def test_postings_plan_has_no_sort_aggregate_or_shuffle(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    plan = get_physical_plan(build_postings(docs))
    assert not [
        operator for operator in ("Sort", "Aggregate", "Exchange") if operator in plan
    ]


def test_builds_postings_for_edge_case_rows(spark):
    rows = [
        (1, "a B a"),
        (1, "a B a"),
        (1, "c"),
        (None, "b"),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    postings = [("a", 1, 0), ("b", 1, 1), ("a", 1, 2)] * 2 + [
        ("c", 1, 0),
        ("b", None, 0),
    ]
    expected = create_local_dataframe(
        spark, postings, "word string, doc_id bigint, position int"
    )
    assert_same_rows(
        build_postings(create_docs_df(spark, rows)),
        expected.withColumn("word", F.xxhash64("word")),
    )


def test_proximity_match_allows_inserted_and_swapped_words(spark):
    texts = {
        1: "a b c d e",
        2: "a b extra c d e",
        3: "a b c e d",
        4: "a b far too many words c d e",
        5: "a b c d",
    }
    result = find_contamination(
        create_docs_df(spark, texts),
        create_benchmark_df(spark, [(1, "a b c d e")]),
        slop=2,
    )
    all_positions = [0, 1, 2, 3, 4]
    assert collect_by_doc_id(result, "hit_positions") == {
        1: all_positions,
        2: [0, 1, 3, 4, 5],
        3: all_positions,
        4: [],
        5: [],
    }


def test_deduplicates_rows_by_doc_id(spark, repeated_docs):
    assert collect_by_doc_id(apply_line_rules(repeated_docs), "n_words", "kept") == {
        1: (60, True),
        2: (1, False),
    }
    result = find_contamination(repeated_docs, create_benchmark_df(spark, []))
    assert collect_by_doc_id(result, "n_words", "contaminated") == {
        1: (60, False),
        2: (1, False),
    }


def test_empty_input_returns_no_rows(spark, no_docs):
    assert apply_line_rules(no_docs).collect() == []
    assert (
        find_contamination(no_docs, create_benchmark_df(spark, [(1, "a b")])).collect()
        == []
    )


def test_line_quality_query(spark, corpus_dir, stored_texts):
    actual = collect_by_doc_id(
        queries.line_quality(spark, corpus_dir),
        *STATISTICS_COLUMNS,
        "base_failed",
        "kept",
    )
    assert actual.keys() == stored_texts.keys()
    for doc_id, (*statistics, base_failed, is_kept) in actual.items():
        n_words, *_, n_repeat_words = expected = brute_force.text_statistics(
            stored_texts[doc_id]
        )
        assert tuple(statistics) == expected
        assert base_failed == (
            n_words < 50 or 100 * n_repeat_words > 50 * n_words
        ) and not (base_failed and is_kept)
    assert sum(row[-1] for row in actual.values()) > 0.95 * sum(
        not row[-2] for row in actual.values()
    )


def test_benchmark_overlap_query(spark, corpus_dir, stored_texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(corpus_dir, "benchmark")
    ]
    expected = {
        doc_id: (
            n_words,
            len(hits),
            len(item_ids),
            brute_force.sha256(",".join(item_ids)),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in brute_force.contamination(
            stored_texts, items
        ).items()
    }
    result = queries.benchmark_overlap(spark, corpus_dir)
    assert collect_by_doc_id(result, *result.columns[1:]) == expected
