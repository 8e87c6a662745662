"""Store a tokenized corpus as binary shards with random access to individual tokens.

A store is a directory containing ``shards/*.dac`` and a Parquet ``manifest`` that records the shards in corpus
order. Each shard has this little-endian layout::

    "DACTOK01", number of documents (8 bytes), size of the codes (8)
    the token ids as directly addressable codes
    per document: doc_id (8), has_id flag (1), number of tokens (8)

Each task attempt writes uniquely named files, and the manifest determines which belong to the store. Executor
failures and speculative execution therefore leave, at worst, orphaned files.
"""

import json
import struct
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.llm import addressable_codes
from aerolens.llm.arrays import (
    WHITE_SPACE,
    Terms,
    list_array,
    lengths_to_offsets,
    run_offsets,
    split_words,
)
from aerolens.llm.documents import select_texts
from aerolens.llm.vocabularies import WordCache, load_tokenizer, make_executor_loader
from aerolens.llm.workers import Columns, map_tasks
from aerolens.runtime.folders import resolve_hadoop_path, publish
from aerolens.runtime.scratch import scratch_tables

_MAGIC = b"DACTOK01"
_HEADER = struct.Struct("<8s2Q")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

# Positions are bucketed into ranges of this many tokens so they can be matched to shards with an equi-join.
_TOKEN_RANGE_SIZE = 2**20

# A sentinel that rarely occurs in text, used to delimit words encoded in a single tokenizer call.
_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 128


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize every text, append ``end_id``, write the ids in ascending ``doc_id`` order, and return the manifest.

    Shards roll over shortly after ``shard_tokens`` and never split a document. Null or empty text yields only
    ``end_id``. Every row is stored: null ids sort first, and duplicate ids are ordered by text hash.
    Empty input produces a store with no shards. ``path`` must not exist and is published atomically.
    """
    spark = docs.sparkSession
    get_encoder = make_executor_loader(spark, tokenizer_path, _TextEncoder)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    with publish(spark, path) as folder, scratch_tables(spark) as materialize:

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            encoded = (get_encoder().encode(batch, end_id) for batch in batches)
            partition_id, token_offset = TaskContext.get().partitionId(), 0
            for ids, documents in _coalesce_parts(encoded, shard_tokens):
                file = _write_shard(folder, ids, documents)
                shard = {
                    "file": file,
                    "n_tokens": len(ids),
                    "n_documents": len(documents),
                }
                yield {
                    name: [value]
                    for name, value in {
                        **shard,
                        "task": partition_id,
                        "before": token_offset,
                    }.items()
                }
                token_offset += len(ids)

        schema = (
            "file string, n_tokens bigint, n_documents bigint, task int, before bigint"
        )
        shards = materialize(map_tasks(sorted_docs, write_shards, schema))
        task_offset = F.sum("size").over(Window.orderBy("task")) - F.col("size")
        tasks = (
            shards.groupBy("task")
            .agg(F.sum("n_tokens").alias("size"))
            .withColumn("earlier", task_offset)
        )
        start = (F.col("earlier") + F.col("before")).alias("start")
        shards.join(tasks, "task").select(
            "file", start, "n_tokens", "n_documents"
        ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard: ``file``, ``start`` (global token offset), ``n_tokens`` and ``n_documents``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset) and ``ids``."""
    folder = resolve_hadoop_path(spark, path)[1].toString()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shard(folder, entry["file"]) as shard:
                documents, ids = shard.documents(), shard.tokens.to_array()
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": entry["start"] + offsets[:-1],
                "ids": list_array(ids.view(np.int32), offsets),
            }

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    shards = read_manifest(spark, path).repartition(n_partitions)
    return map_tasks(shards, read_shards, "doc_id bigint, start bigint, ids array<int>")


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token_id`` at each distinct global ``position`` without decoding adjacent tokens.

    Positions are zero-based. Null and out-of-range positions are dropped.
    """
    spark = positions.sparkSession
    folder = resolve_hadoop_path(spark, path)[1].toString()
    range_ids = F.expr(
        f"explode(sequence(start div {_TOKEN_RANGE_SIZE}, (start + n_tokens - 1) div {_TOKEN_RANGE_SIZE}))"
    )
    lookups = (
        positions.select(F.col("position").cast("bigint"))
        .distinct()
        .withColumn("stretch", F.expr(f"position div {_TOKEN_RANGE_SIZE}"))
        .join(read_manifest(spark, path).withColumn("stretch", range_ids), "stretch")
        .filter("position >= start and position < start + n_tokens")
        .select(
            "file", "position", (F.col("position") - F.col("start")).alias("offset")
        )
    )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            boundaries = run_offsets(
                batch["file"].dictionary_encode().indices.to_numpy()
            )
            for rows in (
                batch.slice(start, end - start)
                for start, end in zip(boundaries, boundaries[1:])
            ):
                with open_shard(folder, rows["file"][0].as_py()) as shard:
                    ids = [
                        shard.tokens[offset] for offset in rows["offset"].to_pylist()
                    ]
                yield {"position": rows["position"], "token_id": ids}

    return map_tasks(
        lookups.sortWithinPartitions("position"),
        read_tokens,
        "position bigint, token_id int",
    )


class Shard:
    """A reader for an open shard. ``tokens[i]`` reads a single id from the file, e.g. for a training data loader."""

    def __init__(self, file: pa.NativeFile):
        magic, self._count, self._codes_size = _HEADER.unpack(
            file.read_at(_HEADER.size, 0)
        )
        if (
            magic != _MAGIC
            or file.size()
            != _HEADER.size + self._codes_size + self._count * _DOCUMENT_DTYPE.itemsize
        ):
            raise ValueError("not a whole token shard")
        self._file = file
        self.tokens = addressable_codes.AddressableCodeReader(
            lambda offset, size: file.read_at(size, _HEADER.size + offset)
        )

    def documents(self) -> np.ndarray:
        """Return ``doc_id``, ``has_id`` and ``n_tokens`` for each document, in storage order."""
        buffer = self._file.read_at(
            self._count * _DOCUMENT_DTYPE.itemsize, _HEADER.size + self._codes_size
        )
        return np.frombuffer(buffer, _DOCUMENT_DTYPE)


@contextmanager
def open_shard(folder: str, file: str) -> Iterator[Shard]:
    """Open a shard ``file`` listed in the manifest of the store at ``folder``. No Spark session is required."""
    file_system, root = _resolve_file_system(folder)
    with file_system.open_input_file(f"{root}/{file}") as stream:
        yield Shard(stream)


class _TextEncoder:
    """Encodes text with the ``tokenizers`` library, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes words independently, so only distinct
    words are passed to it. Other tokenizers receive the full texts.
    """

    def __init__(self, content: bytes):
        self._tokenizer = load_tokenizer(content)
        end_of_word_suffix = json.loads(content)["model"].get("end_of_word_suffix")
        self._by_word = end_of_word_suffix and not self._ids(WHITE_SPACE)
        self._divider_ids = self._ids(_SEPARATOR)
        self._memo = WordCache(
            self._ids_of_words if self._by_word else partial(map, self._ids)
        )

    def encode(
        self, batch: pa.RecordBatch, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's token ids, with ``end_id`` after each text, and its document metadata."""
        texts = batch["text"].cast(pa.large_binary())
        row_offsets = np.arange(batch.num_rows + 1)
        terms = (
            split_words(texts, lower=False)
            if self._by_word
            else Terms(texts, row_offsets[:-1], row_offsets)
        )
        ids, offsets = self._memo.token_ids(terms)
        documents = np.empty(batch.num_rows, _DOCUMENT_DTYPE)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets) + 1
        return np.insert(ids, offsets[1:], end_id), documents

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return array("i", encoding.ids).tobytes()

    def _ids_of_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in chunks to amortize call overhead, or individually if the separator's ids are ambiguous."""
        for chunk in batched(words, _WORDS_PER_CALL):
            parts = (
                self._ids(_SEPARATOR.join(chunk)).split(self._divider_ids)
                if self._divider_ids
                else ()
            )
            is_valid_split = len(parts) == len(chunk) and not any(
                len(part) % 4 for part in parts
            )
            yield from parts if is_valid_split else map(self._ids, chunk)


def _coalesce_parts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], min_tokens: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive (ids, documents) pairs until they reach ``min_tokens``, then flush any remainder."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(len(ids) for ids, _ in buffer) >= min_tokens:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _write_shard(folder: str, ids: np.ndarray, documents: np.ndarray) -> str:
    codes = addressable_codes.encode(ids.view(np.uint32))
    file_system, root = _resolve_file_system(folder)
    file_system.create_dir(f"{root}/shards")
    file = f"shards/{uuid4().hex}.dac"
    with file_system.open_output_stream(f"{root}/{file}") as stream:
        stream.writelines(
            [
                _HEADER.pack(_MAGIC, len(documents), len(codes)),
                codes,
                documents.tobytes(),
            ]
        )
    return file


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    # Hadoop formats local paths as ``file:/a b``, without the percent-encoding that a URI requires.
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
