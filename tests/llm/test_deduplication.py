"""Test near-duplicate detection and repeated-substring removal against brute-force reference implementations."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolens.llm import queries
from aerolens.llm.components import connected_components
from aerolens.llm.hot_groups import with_group_aggregates
from aerolens.llm.minhash import MinHasher, estimate_similarity
from aerolens.llm.near_duplicates import find_near_duplicates
from aerolens.llm.prefix_doubling import find_later_occurrences, prefix_lengths
from aerolens.llm.repeated_substrings import remove_repeated_substrings
from aerolens.runtime.scratch import materialized
from aerolens.runtime.sizing import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    create_docs_df,
    collect_by_doc_id,
    replace_random_words,
    generate_prose,
)

NEAR_DEDUP_COLUMNS = "n_shingles", "component_id", "kept"
SUFFIX_DEDUP_COLUMNS = "spans", "kept_bytes", "kept_text"


def test_near_duplicates_match_brute_force_around_threshold(
    spark, docs, texts, small_limits
):
    base_text = generate_prose(50, 150)
    chain = [generate_prose(51, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 8))
    random.Random(1).shuffle(chain)
    variants = [
        replace_random_words(base_text, seed, seed % 9) for seed in range(1, 70)
    ]
    exactly_at_threshold = ["p q r s t", "p q r s t u", "p q r s v"]
    extra_texts = dict(
        enumerate([*chain, *reversed(variants), *exactly_at_threshold], 1000)
    )
    expected = brute_force.near_duplicates(texts | extra_texts, 2)
    assert len({expected[doc_id][1] for doc_id in range(1000, 1013)}) == 1
    assert (
        collect_by_doc_id(
            find_near_duplicates(
                docs.union(create_docs_df(spark, extra_texts)), shingle_words=2
            ),
            *NEAR_DEDUP_COLUMNS,
        )
        == expected
    )


def test_finds_giant_component_with_five_word_shingles(spark):
    base_text = generate_prose(7, 300)
    texts = {
        doc_id: (
            replace_random_words(base_text, doc_id, 1)
            if doc_id % 4
            else generate_prose(doc_id, 3)
        )
        for doc_id in range(1, 2000)
    }
    actual = collect_by_doc_id(
        find_near_duplicates(create_docs_df(spark, texts)), "n_shingles", "component_id"
    )
    assert {component for doc_id, (_, component) in actual.items() if doc_id % 4} == {1}
    assert all(actual[doc_id] == (1, doc_id) for doc_id in range(4, 2000, 4))


@pytest.mark.parametrize("edits", [0, 10, 40, 150, 400])
def test_minhash_signatures_estimate_jaccard_similarity(edits):
    hasher = MinHasher(2, 80)
    texts = [
        generate_prose(3, 500),
        replace_random_words(generate_prose(3, 500), 1, edits),
    ]
    _, signatures = hasher.sketch(*hasher.shingle_sets(pa.array(texts)))
    left, right = (brute_force.shingles(text, 2) for text in texts)
    assert signatures.shape == (2, 64)
    estimate = estimate_similarity(signatures[0], signatures[1]).item()
    assert estimate == pytest.approx(len(left & right) / len(left | right), abs=0.11)


@pytest.mark.parametrize("size", [5, 10, 100])
def test_pairs_at_threshold_become_lsh_candidates(size):
    hasher = MinHasher(1, 80)
    texts = [
        " ".join(f"{n}w{word}" for word in range(length))
        for n in range(2000)
        for length in (size, size * 4 // 5)
    ]
    bands, signatures = hasher.sketch(*hasher.shingle_sets(pa.array(texts)))
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert (
        min(map(estimate_similarity, signatures[::2], signatures[1::2]))
        >= hasher.least_estimate
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_dataframe(spark, edges, "one bigint, other bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_hot_key_is_spread_across_partitions(spark, small_limits, settings):
    settings("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    result = with_group_aggregates(
        skewed_df, "key", "id", last=(F.max, "id")
    ).withColumn("task", F.spark_partition_id())
    partition_counts = (
        result.filter("key = -1").groupBy("task", "last").count().collect()
    )
    assert {row.last for row in partition_counts} == {29_997} and max(
        row["count"] for row in partition_counts
    ) < 1500


def test_substring_dedup_matches_brute_force(spark, docs, texts, small_limits):
    passage = generate_prose(60, 70)
    long_text = texts[2**62]
    extra_texts = [
        *(
            f"{generate_prose(seed, 20)} {passage} {generate_prose(-seed, 20)}"
            for seed in range(100, 130)
        ),
        *(replace_random_words(generate_prose(61, 400), seed, 6) for seed in range(5)),
        *(
            "«" + "0123456789" * 4 + "abcdefghijk"[:length] + punctuation
            for length, punctuation in zip((7, 7, 8, 8, 9), "!?;:.")
        ),
        *(first + "x" * 30 + "y" * 30 + last for first, last in ("éé", "©è")),
        generate_prose(62, 30) * 3,
        long_text[16_000:17_000] + long_text[100_000:140_000],
    ]
    extra_texts = dict(enumerate(extra_texts, 1000))
    result = remove_repeated_substrings(docs.union(create_docs_df(spark, extra_texts)))
    assert collect_by_doc_id(
        result, *SUFFIX_DEDUP_COLUMNS
    ) == brute_force.repeated_substrings(texts | extra_texts, 50)


@pytest.mark.parametrize("threshold", [3, 14])
def test_substring_dedup_with_small_threshold_on_repetitive_texts(spark, threshold):
    rng = random.Random(threshold)
    texts = {
        doc_id: "".join(rng.choices("aé\0", [6, 3, 1], k=rng.randint(0, 60)))
        for doc_id in range(80)
    }
    result = remove_repeated_substrings(create_docs_df(spark, texts), threshold)
    assert collect_by_doc_id(
        result, *SUFFIX_DEDUP_COLUMNS
    ) == brute_force.repeated_substrings(texts, threshold)


def test_prefix_doubling_alone_finds_every_later_occurrence(spark):
    texts = {
        doc_id: replace_random_words(generate_prose(1, 60), doc_id, 3)
        for doc_id in range(6)
    }
    rows = [(0, doc_id, 0, text.encode()) for doc_id, text in texts.items()]
    passages = create_local_dataframe(
        spark, rows, "block int, doc_id bigint, start int, bytes binary"
    ).coalesce(1)
    expected = {
        doc_id: spans
        for doc_id, (spans, *_) in brute_force.repeated_substrings(texts, 50).items()
        if spans
    }
    assert prefix_lengths(50) == [13, 25, 50] and prefix_lengths(200) == [
        13,
        25,
        50,
        100,
        200,
    ]
    assert (
        len(expected) == 5
        and collect_by_doc_id(find_later_occurrences(passages, 50), "spans") == expected
    )


def test_substring_dedup_with_threshold_requiring_extra_doubling_rounds(spark):
    texts = {
        doc_id: replace_random_words(generate_prose(2, 400), doc_id, 9)
        for doc_id in range(8)
    }
    result = remove_repeated_substrings(create_docs_df(spark, texts), threshold=201)
    assert collect_by_doc_id(
        result, *SUFFIX_DEDUP_COLUMNS
    ) == brute_force.repeated_substrings(texts, 201)


def test_substring_dedup_with_shared_passage_in_different_contexts(spark):
    texts = {
        doc_id: f"{generate_prose(doc_id, 4)} {generate_prose(0, 9)} {generate_prose(-doc_id, 5, 'south')}"
        for doc_id in range(1, 1500)
    }
    result = remove_repeated_substrings(create_docs_df(spark, texts))
    assert collect_by_doc_id(
        result, *SUFFIX_DEDUP_COLUMNS
    ) == brute_force.repeated_substrings(texts, 50)


def test_substring_dedup_when_hot_group_representative_has_earlier_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr("aerolens.llm.shared_passages.TEXT_BYTES_PER_BUCKET", 2)
    shared_passage = generate_prose(2, 20)[:40]
    hot_group = {
        doc_id: f"{doc_id:09d}#{shared_passage}#{doc_id:09d}"
        for doc_id in range(10, 110)
    }
    duplicate_text = f"<<<<<<<<<<{shared_passage}>>>>>>>>>>"
    hot_group |= {110: f"<<<<<<<<<<{shared_passage}!", 111: duplicate_text}
    dfs = [
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
        for rows in ([(1, duplicate_text)], hot_group.items())
    ]
    earlier_docs, later_docs = (materialized(df.coalesce(1)) for df in dfs)
    result = remove_repeated_substrings(earlier_docs.union(later_docs))
    assert collect_by_doc_id(
        result, *SUFFIX_DEDUP_COLUMNS
    ) == brute_force.repeated_substrings({1: duplicate_text} | hot_group, 50)


def test_substring_dedup_on_long_periodic_texts(spark):
    result = remove_repeated_substrings(
        create_docs_df(
            spark, {1: "ab" * 150_000, 2: f"<{'ba' * 150_000}>", 3: "c" * 300_000}
        )
    )
    assert collect_by_doc_id(result, "spans") == {1: [], 2: [(1, 300_001)], 3: []}


def test_deduplicates_rows_by_doc_id(repeated_docs):
    assert collect_by_doc_id(find_near_duplicates(repeated_docs), "kept") == {
        1: True,
        2: True,
    }
    assert collect_by_doc_id(
        remove_repeated_substrings(repeated_docs), "kept_text"
    ) == {1: generate_prose(1, 60), 2: "z"}


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_near_duplicates(no_docs).collect()
        == remove_repeated_substrings(no_docs).collect()
        == []
    )


def test_near_duplicate_groups_query(spark, corpus_dir, stored_texts):
    expected = brute_force.near_duplicates(stored_texts, 2)
    assert (
        collect_by_doc_id(
            queries.near_duplicate_groups(spark, corpus_dir), *NEAR_DEDUP_COLUMNS
        )
        == expected
    )


def test_repeated_bytes_query(spark, corpus_dir, stored_texts):
    expected = {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes, _) in brute_force.repeated_substrings(
            stored_texts, 50
        ).items()
    }
    assert (
        collect_by_doc_id(
            queries.repeated_bytes(spark, corpus_dir),
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
