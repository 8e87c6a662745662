"""Exact token counts for a byte-level BPE tokenizer, without materializing each text's token ids.

BPE never merges across pre-tokens. A text's token count is therefore the sum of frequency times piece count over
its distinct pre-tokens, and each pre-token's piece count is computed once for the whole corpus.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerolens.llm.arrays import (
    Terms,
    to_python_list,
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.llm.term_sums import count_terms, sum_over_terms
from aerolens.llm.vocabularies import WordCache, load_tokenizer, make_executor_loader
from aerolens.llm.workers import Columns, map_batches
from aerolens.runtime.scratch import materialized
from aerolens.runtime.sizing import repartition_if_small

# NUL is not in the byte-level alphabet, so it is a safe placeholder for any special token.
_SPECIAL = "\0"

# The byte-level encoding of a space. A space followed by ASCII letters is one pre-token and needs no library call.
_SPACE = "Ġ".encode()

# Lookup table of bytes that can end a UTF-8 whitespace character. U+3000 is the highest whitespace code point.
_MAY_END_WHITE_SPACE = np.isin(
    range(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, matching the ``tokenizers`` library's counts.

    No special tokens are added, but one that appears in a text counts as a single token. Null and empty texts have
    zero bytes and tokens. Ids are handled by :func:`~aerolens.llm.documents.deduplicate_by_doc_id`. Empty input
    produces an empty result. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    _require_byte_level(json.loads(Path(tokenizer_path).read_bytes()))
    get_tokenizer = make_executor_loader(
        docs.sparkSession, tokenizer_path, _PreTokenizer
    )
    docs = repartition_if_small(deduplicate_by_doc_id(select_texts(docs)))

    def pre_tokenize(texts: pa.Array) -> Terms:
        return get_tokenizer().split(texts)

    def count_pieces(batch: pa.RecordBatch) -> Columns:
        return {
            "term": batch["term"],
            "n": batch["n"],
            "n_tokens": get_tokenizer().count_pieces(batch["term"]),
        }

    piece_counts = map_batches(
        count_terms(docs, pre_tokenize),
        count_pieces,
        "term binary, n bigint, n_tokens bigint",
    )
    return sum_over_terms(
        docs,
        pre_tokenize,
        materialized(piece_counts),
        lambda texts, _: {"n_bytes": pc.binary_length(texts)},
        "n_bytes bigint",
    )


class _PreTokenizer:
    """Splits texts into pre-tokens, calling the ``tokenizers`` library only on the distinct chunks of a batch.

    A chunk starts at each space that follows a non-whitespace character. Pre-tokens never cross these boundaries
    or depend on the text beyond them.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = load_tokenizer(tokenizer_json)
        special_tokens = sorted(
            (
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            key=len,
        )
        self._specials = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self._memo = WordCache(self._spaced_pre_tokens)

    def split(self, texts: pa.Array) -> Terms:
        data, offsets = flat_bytes(texts)
        pre_space_indices = np.flatnonzero(data[1:] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            pre_space_indices[~_MAY_END_WHITE_SPACE[data[pre_space_indices]]] + 1
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(data, boundaries).dictionary_encode()
        pre_tokens = split_words(self._memo(chunks.dictionary), lower=False)
        chunk_codes = chunks.indices.to_numpy()
        lengths = np.diff(pre_tokens.offsets)[chunk_codes]
        pre_token_codes = pre_tokens.codes[
            concat_ranges(pre_tokens.offsets[chunk_codes], lengths)
        ]
        return Terms(
            pre_tokens.distinct,
            pre_token_codes,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        return [
            1 if text == _SPECIAL else len(tokenize(text))
            for text in map(bytes.decode, to_python_list(pre_tokens))
        ]

    def _spaced_pre_tokens(self, chunks: list[bytes]) -> Iterator[bytes]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for chunk in chunks:
            if chunk.startswith(b" ") and chunk[1:].isalpha():
                yield _SPACE + chunk[1:]
                continue
            segments = self._specials.split(chunk.decode(errors="replace"))
            yield f" {_SPECIAL} ".join(
                [
                    " ".join([text for text, _ in pre_tokenize(segment)])
                    for segment in segments
                ]
            ).encode()


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or not (is_plain_byte_level and added_tokens_supported)
    ):
        raise ValueError(
            "counting by pre-token needs a byte-level tokenizer without normalizer, prefix or dropout"
        )
