"""Tests for the token store, token counts and SentencePiece codec against the reference tokenizer libraries."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolens.llm import addressable_codes, queries
from aerolens.llm.arrays import lengths_to_offsets
from aerolens.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from aerolens.llm.token_counts import count_tokens
from aerolens.llm.token_store import (
    open_shard,
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from aerolens.llm.vocabularies import WordCache, tokenizer_file
from aerolens.runtime.sizing import create_local_dataframe
from tests.llm.brute_force import sha256
from tests.llm.corpus import create_docs_df, collect_by_doc_id, generate_prose

WORDS, BYTES, PIECES = map(
    tokenizer_file,
    (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER, queries.PIECE_MODEL),
)
FRAGMENTS = [*" \n\t  aAsé́à'.1▁語", "  ", "'ll", "the", "<|endoftext|>", "\U0001fae0"]


def reference_token_ids(path: str, texts: dict[int, str]) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def expected_token_layout(
    path: str, texts: dict[int, str]
) -> dict[int, tuple[int, list[int]]]:
    ids = {
        doc_id: [*token_ids, 2]
        for doc_id, token_ids in sorted(reference_token_ids(path, texts).items())
    }
    return dict(
        zip(ids, zip(accumulate(map(len, ids.values()), initial=0), ids.values()))
    )


def generate_random_texts(count: int) -> dict[int, str]:
    rng = random.Random(3)
    return {
        1000 + n: "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))
        for n in range(count)
    }


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(PIECES).read_bytes())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))),
    st.booleans(),
)
def test_addressable_codes_round_trip(values, fixed_widths):
    data = addressable_codes.encode(
        np.array(values, np.uint32), [3, 1, 12, 16] if fixed_widths else None
    )
    reader = addressable_codes.AddressableCodeReader(
        lambda offset, size: data[offset : offset + size]
    )
    assert reader.to_array().tolist() == list(reader) == values


def test_addressable_codes_compress_small_values_and_read_few_bytes_per_lookup():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 100_000), 2**20).astype(
        np.uint32
    )
    data = addressable_codes.encode(values)
    read_sizes = []
    reader = addressable_codes.AddressableCodeReader(
        lambda offset, size: read_sizes.append(size) or data[offset : offset + size]
    )
    levels = len(addressable_codes.find_optimal_widths(values))
    assert levels > 2 and len(data) < len(values)
    for position in (0, 511, 512, 513, *range(1, len(values), 97), len(values) - 1):
        read_sizes.clear()
        assert reader[position] == values[position]
        assert sum(read_sizes) <= 73 * levels
    with pytest.raises(ValueError, match="do not fit"):
        addressable_codes.encode(values, [4, 4])


@pytest.mark.parametrize("tokenizer", [WORDS, BYTES], ids=["by word", "whole texts"])
def test_store_round_trip_and_random_access(
    spark, texts, tmp_path, small_limits, tokenizer
):
    texts = texts | generate_random_texts(1500)
    path = str(tmp_path / "a store")
    manifest = write_token_store(
        create_docs_df(spark, texts), path, tokenizer, end_id=2, shard_tokens=2000
    ).collect()
    expected = expected_token_layout(tokenizer, texts)
    assert len(manifest) > 3
    assert collect_by_doc_id(read_token_store(spark, path), "start", "ids") == expected

    all_tokens = [token for _, ids in expected.values() for token in ids]
    valid_positions = [
        *range(0, len(all_tokens), 501),
        len(all_tokens) - 1,
        *(shard.start for shard in manifest),
    ]
    positions_df = create_local_dataframe(
        spark,
        [[pos] for pos in (*valid_positions, None, -1, len(all_tokens))],
        "position bigint",
    )
    assert dict(lookup_tokens(positions_df, path).collect()) == {
        pos: all_tokens[pos] for pos in valid_positions
    }


def test_store_keeps_duplicate_and_null_rows_and_ignores_orphaned_shards(
    spark, repeated_docs, tmp_path
):
    path = tmp_path / "store"
    df = repeated_docs.union(create_docs_df(spark, {3: None}))
    shard_file = write_token_store(df, str(path), WORDS, end_id=2).first().file
    (path / "shards/left-by-a-lost-task.dac").write_bytes(
        (path / shard_file).read_bytes()[:-5]
    )
    stored = read_token_store(spark, str(path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [None, 1, 1, 2, 2, 3] and stored[
        -1
    ].ids == [2]
    with pytest.raises(ValueError, match="not a whole"), open_shard(
        str(path), "shards/left-by-a-lost-task.dac"
    ):
        pass
    with pytest.raises(FileExistsError):
        write_token_store(df, str(path), WORDS, end_id=2)


def test_token_counts_match_reference(spark, docs, texts, small_limits):
    random_texts = generate_random_texts(3000)
    counts_df = count_tokens(docs.union(create_docs_df(spark, random_texts)), BYTES)
    texts = texts | random_texts
    expected = {
        doc_id: (len(texts[doc_id].encode()), len(ids))
        for doc_id, ids in reference_token_ids(BYTES, texts).items()
    }
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == expected


def test_count_tokens_deduplicates_by_id_and_requires_byte_level_tokenizer(
    repeated_docs,
):
    assert collect_by_doc_id(count_tokens(repeated_docs, BYTES), "n_bytes") == {
        1: len(generate_prose(1, 60).encode()),
        2: 1,
    }
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(repeated_docs, WORDS)


def test_encode_and_decode_pieces_match_sentencepiece(
    docs, texts, library, small_limits
):
    expected_ids = {
        doc_id: library.encode(text, add_eos=True) for doc_id, text in texts.items()
    }
    encoded_df = encode_pieces(docs, PIECES, decode=True)
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == {
        doc_id: (ids, library.decode(ids)) for doc_id, ids in expected_ids.items()
    }
    assert collect_by_doc_id(
        decode_pieces(encoded_df, PIECES), "text"
    ) == collect_by_doc_id(encoded_df, "decoded")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=400).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_arbitrary_text_matches_sentencepiece(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts), add_end=False)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705]),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, library, ids):
    assert codec.decode(np.array(ids), lengths_to_offsets([len(ids)])) == [
        library.decode(ids)
    ]


def test_encoding_very_long_words_matches_sentencepiece(codec, library):
    texts = [
        "x" * 100_000,
        " " * 20_001 + "a",
        generate_prose(5, 9000).replace(" ", ""),
        "ab" * 127,
        "ab" * 129,
    ]
    ids, _ = codec.encode(pa.array(texts), add_end=False)
    assert ids.tolist() == [token for text in texts for token in library.encode(text)]


def test_encode_and_decode_pieces_handle_edge_case_rows(spark, repeated_docs):
    assert encode_pieces(repeated_docs, PIECES).count() == 5
    df = create_local_dataframe(
        spark,
        [(1, None), (2, [264, None]), (3, [-1, 32_000])],
        "doc_id bigint, ids array<int>",
    )
    assert collect_by_doc_id(decode_pieces(df, PIECES), "text") == {
        1: "",
        2: "a",
        3: " ⁇  ⁇ ",
    }


def test_full_word_cache_retains_entries_until_hit_rate_drops(monkeypatch):
    monkeypatch.setattr("aerolens.llm.vocabularies._MAX_REMEMBERED_WORDS", 3)
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words]
    )
    for words in map(bytes.split, (b"a b", b"b c d", b"a d", b"x y", b"x a")):
        assert cache(pa.array(words)).to_pylist() == [word.upper() for word in words]
    assert cache_misses == b"a b c d d x y a".split()


def test_tokenization_handles_empty_input(spark, no_docs, tmp_path):
    write_token_store(no_docs, str(tmp_path / "store"), WORDS, end_id=2)
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
    assert (
        count_tokens(no_docs, BYTES).collect()
        == encode_pieces(no_docs, PIECES).collect()
        == []
    )


def test_stored_tokens_query(spark, corpus_dir, stored_texts):
    expected = {
        doc_id: (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, (start, ids) in expected_token_layout(WORDS, stored_texts).items()
    }
    assert (
        collect_by_doc_id(
            queries.stored_tokens(spark, corpus_dir), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_token_lengths_query(spark, corpus_dir, stored_texts):
    expected = {
        doc_id: (len(ids), len(ids) > 512)
        for doc_id, ids in reference_token_ids(BYTES, stored_texts).items()
    }
    assert (
        collect_by_doc_id(
            queries.token_lengths(spark, corpus_dir), "n_tokens", "over_limit"
        )
        == expected
    )


def test_piece_round_trip_query(spark, corpus_dir, stored_texts, library):
    expected = {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in zip(
            stored_texts, library.encode(list(stored_texts.values()), add_eos=True)
        )
    }
    assert (
        collect_by_doc_id(
            queries.piece_round_trip(spark, corpus_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
