"""Tests for the trained models: numerical results against brute force, and accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolens.llm import language_id, queries, toxicity
from aerolens.llm.arrays import lengths_to_offsets
from aerolens.llm.chain_field import compute_marginals
from aerolens.llm.language_id import LanguageIdentifier
from aerolens.llm.language_model import LanguageModel
from aerolens.llm.log_bilinear import Architecture, LogBilinear
from aerolens.llm.toxicity import ToxicityModel, TrainingLimits
from aerolens.runtime import scratch
from aerolens.runtime.sizing import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import create_docs_df, collect_by_doc_id, generate_prose
from tests.support import assert_same_rows, get_physical_plan, read_table_rows

SMALL_ARCHITECTURE = Architecture(classes=4, class_size=8, context=2, dimensions=8)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def in_fold(doc_id: int, fold: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


def test_marginals_match_brute_force():
    lengths, coupling = [1, 0, 5, 2, 8, 0], 1.3
    offsets = lengths_to_offsets(lengths)
    emissions = np.random.default_rng(0).normal(scale=3, size=offsets[-1])
    unary, pairwise = compute_marginals(emissions, offsets, coupling)
    for start, end in zip(offsets, offsets[1:]):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(
            tag_sequences @ emissions[start:end] + coupling * pairs.sum(axis=1)
        )
        assert unary[start:end] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert pairwise[start + 1 : end] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_marginals_stay_finite_for_long_sequence_with_extreme_emissions():
    emissions = np.random.default_rng(0).choice([-500.0, 500.0], 100_001)
    unary, _ = compute_marginals(emissions, lengths_to_offsets([len(emissions)]), 4.0)
    assert np.allclose(unary, emissions > 0, atol=1e-6)


def test_detects_toxic_spans_in_unseen_texts(spark, docs, repeated_docs, small_limits):
    insults = ["grubnik", "Snarfwit", "blorpish", "blorpoid"]
    train_texts = {
        n: f"{generate_prose(n, 25)} {insults[n % 4] if n % 3 == 0 else ''} {generate_prose(-n, 25)}"
        for n in range(1000, 1300)
    }
    labels = [
        *((n, int(n % 3 == 0)) for n in train_texts),
        (None, 1),
        (1001, None),
        (1002, 0),
        (5, 1),
    ]
    model = ToxicityModel.fit(
        create_docs_df(spark, train_texts),
        create_local_dataframe(spark, labels, LABEL_SCHEMA),
    )

    test_texts = {
        1: "sjø \U0001f600 ka, GRUBNIK snarfwit! berot ski grubnik",
        2: f"{generate_prose(1, 20_000)} snarfwit",
    }
    actual = collect_by_doc_id(
        model.score(create_docs_df(spark, test_texts)), "score", "spans"
    )
    spans = {
        doc_id: [test_texts[doc_id][slice(*span)] for span in spans]
        for doc_id, (_, spans) in actual.items()
    }
    assert spans == {1: ["GRUBNIK snarfwit", "grubnik"], 2: ["snarfwit"]}
    assert all(score > 0.7 for score, _ in actual.values())
    assert all(
        0 < score < 0.2 and not spans
        for score, spans in collect_by_doc_id(
            model.score(docs), "score", "spans"
        ).values()
    )
    assert model.score(repeated_docs).count() == 5


def test_toxicity_handles_empty_training_set(spark, docs, no_docs):
    model = ToxicityModel.fit(no_docs, create_local_dataframe(spark, [], LABEL_SCHEMA))
    assert model.score(no_docs).collect() == []
    assert all(
        0 < score < 0.1
        for score in collect_by_doc_id(model.score(docs), "score").values()
    )


def test_toxicity_trains_on_edge_case_texts(docs):
    model = ToxicityModel.fit(
        docs, docs.select("doc_id", F.pmod("doc_id", F.lit(2)).alias("toxic"))
    )
    assert all(
        0 <= score <= 1
        for score in collect_by_doc_id(model.score(docs), "score").values()
    )


def test_toxicity_shuffles_only_candidate_duplicates(spark, monkeypatch):
    original_write = scratch._write_scratch_table
    shuffled_texts = []

    def spy_write(df, path):
        if "hashpartitioning(text" in get_physical_plan(df):
            shuffled_texts.extend(row.text for row in df.collect())
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write_scratch_table", spy_write)
    docs = create_docs_df(spark, {n: generate_prose(n % 48, 10) for n in range(50)})
    ToxicityModel.fit(
        docs,
        create_local_dataframe(spark, [(n, n % 2) for n in range(50)], LABEL_SCHEMA),
    )
    assert sorted(shuffled_texts) == sorted(
        [generate_prose(0, 10), generate_prose(1, 10)]
    )


@pytest.mark.parametrize("buckets", [3, 2**19])
def test_examples_are_deduplicated_and_sampled_by_lowest_hash(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(toxicity, "COPY_BUCKETS", buckets)
    rows = [(generate_prose(n, 3 + n % 9), n % 2 == 0) for n in range(30)]
    rows += [("same", True)] * 20 + [
        ("same", False),
        ("", False),
        ("", False),
        (None, True),
        (None, True),
    ]
    examples_df = toxicity._deduplicate_examples(
        create_local_dataframe(spark, rows, "text string, toxic boolean"),
        scratch.materialized,
    )
    actual = examples_df.select(F.xxhash64("text"), "toxic", "text").collect()
    assert_same_rows([(row.text, row.toxic) for row in actual], set(rows))

    eligible = sorted(
        row for row in actual if row.text is not None and len(row.text.encode()) <= 60
    )
    expected = sorted(
        [row for row in eligible if row.toxic][:4]
        + [row for row in eligible if not row.toxic][:4]
    )
    sample = toxicity._collect_training_sample(
        examples_df, TrainingLimits(documents_per_class=4, document_bytes=60)
    )
    assert sample["text"].to_pylist() == [row.text for row in expected]


def test_toxicity_training_ignores_duplicate_and_null_rows(spark):
    texts = [
        (n, f"{generate_prose(n, 10)} {'grubnik' * (n % 2)}") for n in range(20)
    ] + [(20, "")]
    dirty_rows = [
        texts[1],
        (3, texts[5][1]),
        (21, texts[7][1]),
        (22, None),
        (None, "grubnik"),
    ]
    labels = create_local_dataframe(
        spark, [(n, n % 2) for n in range(23)], LABEL_SCHEMA
    )
    clean_model, noisy_model = (
        ToxicityModel.fit(create_docs_df(spark, rows), labels)
        for rows in (texts, texts + dirty_rows)
    )
    assert np.array_equal(clean_model.field.weights, noisy_model.field.weights)
    assert clean_model.calibration == pytest.approx(noisy_model.calibration)


def test_toxicity_scores_query(spark, corpus_dir, stored_texts):
    actual = collect_by_doc_id(
        queries.toxicity_scores(spark, corpus_dir), "held_out", "predicted"
    )
    assert all(actual[doc_id][0] == in_fold(doc_id, 2, 4) for doc_id in stored_texts)
    labels = [
        row
        for row in read_table_rows(corpus_dir, "labels")
        if in_fold(row["doc_id"], 2, 4)
    ]
    confusion = Counter((row["toxic"], actual[row["doc_id"]][1]) for row in labels)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.7
    )


def reference_ppm_bits(train_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusions."""
    context_counts = {}
    for data in (b"\xff" * order + train_text.encode() for train_text in train_texts):
        for pos, length in product(range(order, len(data)), range(order + 1)):
            context_counts.setdefault(data[pos - length : pos], Counter())[
                data[pos]
            ] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(data[pos - length : pos])
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(data[pos], len(counts)) / total)
            if data[pos] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture
def two_languages(spark):
    rows = [
        (n, generate_prose(n, 100, lang), lang)
        for n, lang in enumerate(["north", "south"] * 5)
    ]
    edge_case_rows = [(20, None, "north"), (21, "", "unused"), (None, "xyz", None)]
    return create_local_dataframe(
        spark, rows + edge_case_rows, "doc_id bigint, text string, lang string"
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(two_languages, order):
    model = LanguageIdentifier.fit(two_languages, order)
    rows = two_languages.dropna().collect()
    texts = [
        generate_prose(77, 20),
        "",
        generate_prose(78, 20, "south"),
        "Zebra 語",
        "k",
    ]
    texts_by_lang = {
        lang: [row.text for row in rows if row.lang == lang]
        for lang in ("north", "south")
    }
    expected = [
        [
            reference_ppm_bits(train_texts, text, order)
            for train_texts in texts_by_lang.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_common_ngram_code_lengths_are_precomputed(two_languages):
    model = LanguageIdentifier.fit(two_languages)
    for tree in model.trees.values():
        tree.code_lengths = Mock(wraps=tree.code_lengths)
    model.code_lengths(
        pa.array([generate_prose(0, 100), generate_prose(1, 100, "south"), "Zz"])
    )
    assert [
        len(tree.code_lengths.call_args.args[0]) for tree in model.trees.values()
    ] == [2, 2]


def test_code_lengths_are_independent_of_ngram_cache_size(
    two_languages, texts, monkeypatch
):
    texts = pa.array(texts.values())
    expected = LanguageIdentifier.fit(two_languages).code_lengths(texts)
    monkeypatch.setattr(language_id, "_PART_BYTES", 500)
    for cache_limit in (0, 300):
        monkeypatch.setattr(language_id, "MAX_COMMON_NUMBERS", cache_limit)
        model = LanguageIdentifier.fit(two_languages)
        assert len(model.common_grams) == cache_limit // 3
        assert np.array_equal(model.code_lengths(texts), expected)
        assert model.code_lengths(texts[:0]).shape == (0, 2)


@pytest.mark.parametrize("max_held, times_handed_on", [(1000, 1), (10, 5)])
def test_ngram_counts_are_aggregated_across_task_batches(
    monkeypatch, max_held, times_handed_on
):
    monkeypatch.setattr(language_id, "MAX_HELD_GRAMS", max_held)
    rows = [
        ("north", generate_prose(1, 30)),
        ("south", generate_prose(2, 30, "south")),
        ("north", generate_prose(1, 30)),
        ("", "k"),
        ("no", ""),
    ]
    batch = pa.record_batch(list(zip(*rows)), ["lang", "text"])
    expected = Counter()
    for lang, text in rows * 5:
        data = b"\xff\xff" + text.encode()
        expected.update(
            (lang, int.from_bytes(b"\1" + data[pos : pos + 3]))
            for pos in range(len(data) - 2)
        )
    actual = [
        row
        for output_batch in language_id._count_ngrams(iter([batch] * 5), 2)
        for row in output_batch.to_pylist()
    ]
    assert len(actual) == times_handed_on * len(expected)
    assert (
        Counter((row["lang"], row["node"]) for row in actual for _ in range(row["n"]))
        == expected
    )
    assert list(language_id._count_ngrams(iter([]), 2)) == []


def test_pruned_tree_probabilities_sum_to_one(two_languages):
    for tree in LanguageIdentifier.fit(
        two_languages, order=2, max_nodes=150
    ).trees.values():
        for context in (b"sk", b"qu", b"??"):
            ngrams = np.array(
                [int.from_bytes(b"\1" + context + bytes([byte])) for byte in range(256)]
            )
            assert np.exp2(-tree.code_lengths(ngrams, 2)).sum() == pytest.approx(1)


def test_language_id_handles_edge_case_texts(
    spark, two_languages, docs, texts, repeated_docs, no_docs, small_limits
):
    model = LanguageIdentifier.fit(two_languages)
    actual = collect_by_doc_id(
        model.predict(
            docs.union(create_docs_df(spark, {1000: generate_prose(500, 4, "south")}))
        ),
        "lang_pred",
        "score",
    )
    assert actual.pop(1000)[0] == "south" and actual[2**62] == ("north", 1.0)
    for doc_id, (lang, score) in actual.items():
        assert (
            0.5 <= score <= 1
            if any(map(str.isalpha, texts[doc_id]))
            else (lang, score) == ("und", 0.0)
        )
    assert (
        model.predict(repeated_docs).count() == 5
        and model.predict(no_docs).collect() == []
    )
    assert set(
        collect_by_doc_id(
            LanguageIdentifier.fit(docs).predict(docs), "lang_pred"
        ).values()
    ) == {"und"}


def test_predicted_languages_query(spark, corpus_dir):
    actual = collect_by_doc_id(
        queries.predicted_languages(spark, corpus_dir), "held_out", "lang_pred"
    )
    rows = read_table_rows(corpus_dir, "documents")
    assert all(actual[row["doc_id"]][0] == in_fold(row["doc_id"], 1, 3) for row in rows)
    assert (
        np.mean(
            [
                actual[row["doc_id"]][1] == row["lang"]
                for row in rows
                if actual[row["doc_id"]][0]
            ]
        )
        > 0.98
    )


def test_log_bilinear_learns_cyclic_sequence_and_stays_normalised():
    model = LogBilinear(SMALL_ARCHITECTURE, np.arange(SMALL_ARCHITECTURE.tokens, 0, -1))
    cycle = np.arange(200_000) * 7 % SMALL_ARCHITECTURE.tokens
    model.train(cycle, lengths_to_offsets([len(cycle)]), np.random.default_rng(0))
    assert model.log_probabilities(cycle[:500], lengths_to_offsets([500]))[
        2:
    ].mean() > math.log(0.8)
    sequences = np.array([[3, 10, token] for token in range(SMALL_ARCHITECTURE.tokens)])
    log_probs = model.log_probabilities(
        sequences.ravel(), lengths_to_offsets([3] * SMALL_ARCHITECTURE.tokens)
    )
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1, abs=1e-5)


def test_word_order_affects_model_score_but_not_unigram_score(spark):
    rng = random.Random(0)
    phrases = ["red apple", "blue sky", "green grass", "black night"]
    train_df = create_docs_df(
        spark, {n: " ".join(rng.choices(phrases, k=200)) for n in range(300)}
    )
    texts = {1: "red apple blue sky green grass", 2: "apple grass red green blue sky"}
    actual = collect_by_doc_id(
        LanguageModel.fit(train_df, SMALL_ARCHITECTURE).score(
            create_docs_df(spark, texts)
        ),
        "base_score",
        "score",
    )
    assert actual[1][0] == pytest.approx(actual[2][0])
    assert actual[1][1] > actual[1][0] + 1 > actual[2][1] + 3


def test_unigram_scores_match_brute_force(docs, texts, repeated_docs, small_limits):
    model = LanguageModel.fit(docs.filter("doc_id % 3 = 0"), SMALL_ARCHITECTURE)
    expected = brute_force.unigram_scores(
        [text for doc_id, text in texts.items() if doc_id % 3 == 0], texts
    )
    actual = collect_by_doc_id(
        model.score(docs), "n_tokens", "n_known", "base_score", "score"
    )
    assert actual.keys() == expected.keys()
    assert all(
        actual[doc_id][:3] == pytest.approx(row) and actual[doc_id][3] < 0
        for doc_id, row in expected.items()
    )
    assert collect_by_doc_id(model.score(repeated_docs), "n_tokens") == {1: 61, 2: 2}


def test_language_model_handles_empty_training_set(spark, no_docs):
    model = LanguageModel.fit(no_docs, SMALL_ARCHITECTURE)
    assert model.score(no_docs).collect() == []
    actual = collect_by_doc_id(
        model.score(create_docs_df(spark, {1: "two words"})),
        "n_known",
        "base_score",
        "perplexity",
    )
    assert actual[1] == pytest.approx((0, 0.0, SMALL_ARCHITECTURE.tokens))


def test_language_model_scores_query(spark, corpus_dir, stored_texts):
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    train_texts = [
        text for doc_id, text in stored_texts.items() if not in_fold(doc_id, 2, 7)
    ]
    expected = brute_force.unigram_scores(train_texts, stored_texts)
    assert len(rows) == len(expected)
    assert all(
        (row.n_tokens, row.n_known, row.base_score)
        == pytest.approx(expected[row.doc_id])
        for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.15
    )
