"""Select the candidate suffixes that must be sorted to find all windows shared across documents.

Sorting every suffix shuffles dozens of times the corpus size. Winnowing (Schleimer, Wilkerson and Aiken, 2003)
prunes most suffixes without losing matches. A window's *fingerprint* is the minimum hash of its n-grams, and a
*passage* is a run of consecutive windows with the same fingerprint. Equal windows have equal fingerprints, so:

* a passage whose fingerprint occurs in no other document contains no shared window;
* among identical passages, only those in the first document need sorting, since the later *copies* would tie with
  them in every round;
* the remaining, *contested* passages only need to be sorted against others with the same fingerprint.

Passages in the same bucket are treated as identical if their 64-bit digests match.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import (
    sliding_uint64,
    flat_bytes,
    list_array,
    offsets_to_segment_ids,
    mix64,
)
from aerolens.llm.packed_records import PACKED_SCHEMA, RecordExchange, Records, select
from aerolens.llm.workers import Columns, map_batches, slice_batch

# Each bucket is processed by one task and holds the passages from about this many bytes of text.
TEXT_BYTES_PER_BUCKET = 2**22

# Very long documents are split into pieces of this many windows.
WINDOWS_PER_PIECE = 2**18

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_CHUNK_SIZE = 2**15
_SPLIT_CHUNK_SIZE = 2**18

# A fingerprint with more original passages than this in one batch is marked contested before the shuffle.
_HOT_FINGERPRINT_THRESHOLD = 32

_ORIGINAL, _CONTESTED, _COPY = 0, 1, 2
_PASSAGE_FIELDS = {
    "doc_id": "i8",
    "start": "i4",
    "length": "u2",
    "fingerprint": "i4",
    "kind": "u1",
}


def classify_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the duplicate spans (``copies``) and ``contested`` passages of each ``doc_id`` that has either.

    Passages are shuffled into buckets by fingerprint. Duplicates and hot fingerprints detected within a batch send
    only one representative to that bucket, so even text shared by a third of all documents causes no skew.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // TEXT_BYTES_PER_BUCKET,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    by_fingerprint = RecordExchange({**_PASSAGE_FIELDS, "digest": "u8"}, num_buckets)
    by_document = RecordExchange(_PASSAGE_FIELDS, num_buckets)

    def classify_bucket(passages: Records) -> Columns:
        flagged = select(passages, np.flatnonzero(_resolve_kinds(passages)))
        return by_document.pack(flagged, mix64(flagged["doc_id"].view(np.uint64)))

    packed = map_batches(
        _pieces(docs, window),
        partial(_partition_passages, by_fingerprint, window),
        PACKED_SCHEMA,
    )
    schema = f"doc_id bigint, copies {SPANS_TYPE}, contested array<struct<start: int, length: int, fingerprint: int>>"
    return by_document.map_buckets(
        by_fingerprint.map_buckets(packed, classify_bucket, PACKED_SCHEMA),
        _group_by_document,
        schema,
    )


def merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Merge overlapping and adjacent intervals into a sorted list of spans for each of ``num_rows`` rows."""
    starts, ends = (
        np.sort(row_indices.astype(np.int64) << 32 | positions)
        for positions in (starts, ends)
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_gap[:-1]], ends[is_gap[1:]]
    spans = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(starts >> 32, np.arange(num_rows + 1)))


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    start, data = F.col("start"), F.col("bytes")
    return (
        docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
        .filter(F.length(data) >= window)
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length(data) - window, F.lit(WINDOWS_PER_PIECE))
            ),
        )
        .select(
            "doc_id",
            start,
            F.substring(data, start + 1, WINDOWS_PER_PIECE + window - 1).alias("bytes"),
        )
    )


def _partition_passages(
    exchange: RecordExchange, window: int, batch: pa.RecordBatch
) -> Columns:
    passages, partition_keys = _split_passages_chunked(batch, window)
    is_copy = _has_earlier_duplicate(passages["digest"], passages["doc_id"])
    group_ids = _factorize(partition_keys)
    original_indices = np.flatnonzero(~is_copy)
    is_hot = (
        np.bincount(group_ids[original_indices], minlength=len(group_ids))
        > _HOT_FINGERPRINT_THRESHOLD
    )[group_ids]
    representatives = np.empty_like(group_ids)
    representatives[group_ids[original_indices]] = original_indices
    needs_salt = is_copy | (
        is_hot & (representatives[group_ids] != np.arange(len(group_ids)))
    )
    passages["kind"] = np.where(is_copy, _COPY, np.where(is_hot, _CONTESTED, _ORIGINAL))
    partition_keys[needs_salt] += mix64(passages["doc_id"][needs_salt].view(np.uint64))
    return exchange.pack(passages, partition_keys >> 32)


def _split_passages_chunked(
    batch: pa.RecordBatch, window: int
) -> tuple[Records, np.ndarray]:
    """Run :func:`_split_passages` in chunks, holding only one chunk's hashes in memory at a time."""
    passages, fingerprints = zip(
        *(
            _split_passages(chunk, window)
            for chunk in slice_batch(batch, _SPLIT_CHUNK_SIZE)
        )
    )
    combined = {
        name: np.concatenate([chunk[name] for chunk in passages])
        for name in passages[0]
    }
    return combined, np.concatenate(fingerprints)


def _split_passages(batch: pa.RecordBatch, window: int) -> tuple[Records, np.ndarray]:
    """Split a batch of document pieces into passages and return them with their full 64-bit fingerprints."""
    # Longer n-grams reduce the false positives among contested passages, but produce more passages.
    ngram_size = max(1, window * 16 // 25)
    ngrams_per_window = window - ngram_size + 1
    data, offsets = flat_bytes(batch["bytes"])
    hashes, min_hashes = _winnow(data, ngram_size, ngrams_per_window)

    window_start_limits = offsets[1:] - window + 1
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[window_start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    # A fingerprint spans more than ngrams_per_window consecutive windows only in periodic text.
    for long_run in np.flatnonzero(np.diff(boundaries) > ngrams_per_window):
        is_boundary[
            boundaries[long_run] : boundaries[long_run + 1] : ngrams_per_window
        ] = True
    boundaries = np.flatnonzero(is_boundary)
    row_indices = offsets_to_segment_ids(np.searchsorted(boundaries, offsets))
    valid_indices = np.flatnonzero(boundaries[:-1] < window_start_limits[row_indices])
    row_indices = row_indices[valid_indices]
    starts = boundaries[valid_indices]
    ends = boundaries[valid_indices + 1] + window - 1

    digests = (ends - starts).astype(np.uint64)
    fingerprints = mix64(min_hashes[starts])
    for ngram_offset in range(0, ngrams_per_window + window - 1, ngram_size):
        digests = (
            mix64(digests)
            + hashes[np.minimum(starts + ngram_offset, ends - ngram_size)]
        )
    passages = {
        "doc_id": batch["doc_id"].to_numpy()[row_indices],
        "start": starts + (batch["start"].to_numpy() - offsets[:-1])[row_indices],
        "length": ends - starts,
        "fingerprint": fingerprints.astype(np.int32),
        "digest": digests,
    }
    return passages, fingerprints


def _winnow(
    data: np.ndarray, ngram_size: int, ngrams_per_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position and the minimum of the ``ngrams_per_window`` hashes starting there."""
    hashes, min_hashes = np.empty((2, len(data)), np.uint64)
    for start in range(0, len(data), _HASH_CHUNK_SIZE):
        chunk = slice(start, start + _HASH_CHUNK_SIZE)
        values = mix64(
            sliding_uint64(data[start : chunk.stop + ngram_size + ngrams_per_window])
            << 8 * max(0, 8 - ngram_size)
        )
        for step in _doubling_steps(8, ngram_size):
            values[:-step] = mix64(values[:-step]) + values[step:]
        hashes[chunk] = values[:_HASH_CHUNK_SIZE]
        for step in _doubling_steps(1, ngrams_per_window):
            values[:-step] = np.minimum(values[:-step], values[step:])
        min_hashes[chunk] = values[:_HASH_CHUNK_SIZE]
    return hashes, min_hashes


def _doubling_steps(length: int, target: int) -> list[int]:
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps


def _resolve_kinds(passages: Records) -> np.ndarray:
    """Classify the passages in a fingerprint bucket, updating ``kind`` in place and returning it."""
    kinds = passages["kind"]
    doc_ids = passages["doc_id"]
    group_ids = _factorize(passages["fingerprint"])
    # A hot fingerprint's representative marks its group as contested, even if it is then reclassified as a copy.
    is_contested = np.zeros(len(group_ids), bool)
    is_contested[group_ids[kinds == _CONTESTED]] = True
    kinds[_has_earlier_duplicate(passages["digest"], doc_ids)] = _COPY
    original_indices = np.flatnonzero(kinds != _COPY)
    group_ids = group_ids[original_indices]
    is_contested[
        group_ids[_is_after_first_doc(group_ids, doc_ids[original_indices])]
    ] = True
    kinds[original_indices[is_contested[group_ids]]] = _CONTESTED
    return kinds


def _has_earlier_duplicate(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return _is_after_first_doc(_factorize(digests), doc_ids)


def _is_after_first_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _factorize(values: np.ndarray) -> np.ndarray:
    """Assign integer codes by sorting. Most values are unique, so a hash table would be many times the input size."""
    return np.unique(values, return_inverse=True)[1]


def _group_by_document(passages: Records) -> Columns:
    doc_ids = pa.array(passages["doc_id"]).dictionary_encode()
    passages["owner"], num_docs = doc_ids.indices.to_numpy(), len(doc_ids.dictionary)
    copies, contested = (
        select(passages, np.flatnonzero(passages["kind"] == kind))
        for kind in (_COPY, _CONTESTED)
    )
    contested, field_names = select(contested, np.argsort(contested["owner"])), [
        "start",
        "length",
        "fingerprint",
    ]
    entries = pa.StructArray.from_arrays(
        [contested[name] for name in field_names], field_names
    )
    return {
        "doc_id": doc_ids.dictionary,
        "copies": merge_spans(
            copies["owner"],
            copies["start"],
            copies["start"] + copies["length"],
            num_docs,
        ),
        "contested": list_array(
            entries, np.searchsorted(contested["owner"], np.arange(num_docs + 1))
        ),
    }
