"""Load tokenizer files and cache per-word tokenization results."""

import hashlib
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aerolens.llm.arrays import Terms, to_python_list, flat_bytes

# These limits keep each worker's word cache at about 100 MB.
_MAX_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_BYTES = 64

_worker_cache = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_executor_loader[T](
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a file and return a function that applies ``load`` to its content on any executor.

    The file only needs to exist on the driver. Each worker caches its last loaded object for reuse across tasks.
    """
    content = Path(path).read_bytes()
    key = (load, hashlib.sha256(content).digest())
    broadcast_content = spark.sparkContext.broadcast(content)
    return lambda: _get_or_load(key, lambda: load(broadcast_content.value))


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Applies an expensive function to words and caches the results for a bounded number of short words.

    Words seen first tend to be the frequent ones, so a full cache retains them. It is cleared only when a batch's
    hit rate falls below one third, e.g. when the corpus switches to another language.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable[bytes]]):
        self._compute = compute
        self._known: dict[bytes, bytes] = {}

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        words = to_python_list(distinct_words)
        results = list(map(self._known.get, words))
        misses = [index for index, result in enumerate(results) if result is None]
        for index, result in zip(
            misses, self._compute([words[index] for index in misses]), strict=True
        ):
            results[index] = result
        if len(self._known) + len(misses) > _MAX_REMEMBERED_WORDS and 3 * len(
            misses
        ) > 2 * len(words):
            self._known.clear()
        misses = misses[: _MAX_REMEMBERED_WORDS - len(self._known)]
        self._known.update(
            (words[i], results[i])
            for i in misses
            if len(words[i]) <= _MAX_CACHED_WORD_BYTES
        )
        return pa.array(results, pa.large_binary())

    def token_ids(self, words: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. The cached function must return packed int32 ids."""
        data, offsets = flat_bytes(self(words.distinct).take(words.codes))
        return data.view(np.int32), offsets[words.offsets] // 4


def _get_or_load[T](key: object, load: Callable[[], T]) -> T:
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = load()
    return _worker_cache[key]
