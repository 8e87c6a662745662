"""SentencePiece BPE encoding and decoding that matches the output of the ``sentencepiece`` library.

The library is used only to load the model file and apply its character normalisation. Merging, byte fallback and
decoding are implemented here and operate on whole batches.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolens.llm.arrays import (
    Terms,
    to_python_list,
    binary_array,
    flat_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from aerolens.llm.documents import select_texts
from aerolens.llm.merge_rounds import MergeTable
from aerolens.llm.workers import Columns, map_tasks
from aerolens.runtime.sizing import repartition_if_small

_SPACE_MARK = "▁"

# Sentinel for control ids, which decode to nothing but end a run of byte pieces. It never occurs in valid UTF-8.
_CONTROL = b"\xff"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

_PROBE_TEXT = (
    "  Reinterpreting   1234 naïve tokenizations,\n\tside by side: 鱻 \U0001fae0 "
)


def encode_pieces(
    docs: DataFrame, model_path: str, add_end: bool = True, decode: bool = False
) -> DataFrame:
    """Encode each row's text and return ``doc_id`` and ``ids``, preserving duplicate rows and null document ids.

    ``add_end`` appends the model's EOS id to each sequence, so a null or empty text yields only that id. ``decode``
    adds a ``decoded`` column in the same pass. Empty input produces an empty result. Encoding requires no shuffle.
    """

    def encode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec.encode(batch["text"], add_end)
        decoded = codec.decode(ids, offsets) if decode else None
        return {
            "doc_id": batch["doc_id"],
            "ids": list_array(ids, offsets),
            "decoded": decoded,
        }

    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decode else "")
    return _map_with_codec(
        repartition_if_small(select_texts(docs)), model_path, encode_batch, schema
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string, and null ids are skipped. Out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "text": codec.decode(*flatten_lists(batch["ids"])),
        }

    ids_df = encoded.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return _map_with_codec(
        ids_df, model_path, decode_batch, "doc_id bigint, text string"
    )


class PieceCodec:
    """Batch encoder and decoder. The model must be BPE with byte fallback, and its pieces must not span words."""

    def __init__(self, model_bytes: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_bytes)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        self._pieces = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in normal_ids
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self._size = len(model)
        self._table = MergeTable(dict(self._merges()))

        surfaces = [_CONTROL] * self._size
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte]).replace(_CONTROL, "\ufffd".encode())
        for piece, piece_id in self._pieces.items():
            surfaces[piece_id] = piece.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._word_starts = {
            piece_id
            for piece, piece_id in self._pieces.items()
            if piece.startswith(" ")
        }

        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in self._pieces)
        if has_multiword_pieces or self.encode(pa.array([_PROBE_TEXT]), add_end=False)[
            0
        ].tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                "only BPE models with byte fallback whose pieces stay within words are supported"
            )

    def encode(self, texts: pa.Array, add_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and per-text offsets. Each distinct word is encoded once."""
        words = self._words(texts)
        data, byte_offsets = flat_bytes(
            self._encode_words(words.distinct).take(words.codes)
        )
        ids = data.view(np.int32)
        offsets = byte_offsets[words.offsets] // 4
        if add_end:
            return np.insert(
                ids, offsets[1:], self._model.eos_id()
            ), offsets + np.arange(len(offsets))
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each id sequence to text, stripping the prefix space added during encoding."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._model.unk_id())
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        texts = []
        for start, raw_text in zip(
            offsets, to_python_list(binary_array(data, byte_offsets[offsets]))
        ):
            text = raw_text.lstrip(_CONTROL)
            if text and ids[start + len(raw_text) - len(text)] in self._word_starts:
                text = text[1:]
            texts.append("".join(map(_decode_utf8, text.split(_CONTROL))))
        return texts

    def _merges(self) -> Iterable[tuple[tuple[int, int], tuple[int, int]]]:
        """Yield a merge rule for each symbol pair that forms a piece, ranked by descending score. Ties share a rank."""
        scores = self._model.get_score(list(self._pieces.values()))
        ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
        for (piece, piece_id), rank in zip(self._pieces.items(), ranks):
            for split_index in range(1, len(piece)):
                pair = self._symbol(piece[:split_index]), self._symbol(
                    piece[split_index:]
                )
                if None not in pair:
                    yield pair, (rank, piece_id)

    def _symbol(self, text: str) -> int | None:
        """Look up a piece id. An out-of-vocabulary character maps to the vocabulary size plus its code point."""
        return self._pieces.get(
            text, self._size + ord(text) if len(text) == 1 else None
        )

    def _words(self, texts: pa.Array) -> Terms:
        """Normalise the texts and split them before each run of spaces."""
        raw_texts = to_python_list(texts.cast(pa.large_binary()))
        normalised = [
            self._model.normalize(text.decode(errors="replace")).replace(
                _SPACE_MARK, " "
            )
            for text in raw_texts
        ]
        data, offsets = flat_bytes(pa.array(normalised, pa.large_string()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        return Terms(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as a binary value of packed int32 token ids."""
        code_points = np.frombuffer(
            flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        characters = pa.array(code_points).dictionary_encode()
        alphabet = np.array(
            [self._symbol(chr(code)) for code in characters.dictionary.to_pylist()],
            np.int64,
        )
        lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        symbols, offsets = self._table.merge(
            alphabet[characters.indices.to_numpy()], lengths_to_offsets(lengths)
        )

        symbols = pa.array(symbols).dictionary_encode()
        packed_ids = pa.array(
            map(self._ids_of_symbol, symbols.dictionary.to_pylist()), pa.large_binary()
        )
        data, byte_offsets = flat_bytes(packed_ids.take(symbols.indices))
        return binary_array(data, byte_offsets[offsets])

    def _ids_of_symbol(self, symbol: int) -> bytes:
        if symbol < self._size:
            return np.int32(symbol).tobytes()
        return self._byte_ids[list(chr(symbol - self._size).encode())].tobytes()


def _map_with_codec(
    df: DataFrame,
    model_path: str,
    batch_fn: Callable[[PieceCodec, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` with a codec scoped to each non-empty task. Only the driver needs the model file."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_codec = cache(lambda: PieceCodec(model_broadcast.value))
        return (batch_fn(get_codec(), batch) for batch in batches)

    return map_tasks(df, process_partition, schema, small=True)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))
