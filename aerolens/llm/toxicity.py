"""Detect toxic spans and score documents with a conditional random field (CRF).

Labels are usually available per document rather than per word, so training has three steps:

1. Count over all labelled documents to find cues: words and prefixes that occur almost only in toxic documents.
   Their occurrences in toxic documents become the positive token labels.
2. Train the CRF on those token labels, using a bounded sample.
3. Fit a logistic regression on the document labels to convert aggregated CRF marginals into a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import (
    Terms,
    flat_bytes,
    list_array,
    locate_words,
    offsets_to_segment_ids,
    reduce_segments,
    sorted_distinct,
    find_true_runs,
)
from aerolens.llm.chain_field import ChainField, compute_cue_hashes
from aerolens.llm.documents import select_texts
from aerolens.llm.workers import Columns, map_batches
from aerolens.runtime.scratch import scratch_tables
from aerolens.runtime.sizing import broadcast_if_small, repartition_if_small

# Deduplication broadcasts at most this many bucket ids, regardless of corpus size.
COPY_BUCKETS = 2**19

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_MAX_CUES = 100_000
_DOCUMENTS_PER_STEP = 16
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on the training data collected to the driver. Rows are sampled deterministically by text hash.

    The CRF trains on at most ``documents_per_class`` documents per class, each no larger than ``document_bytes``.
    The regression uses a few features per document for at most ``calibration_rows`` documents.
    """

    documents_per_class: int = 600
    document_bytes: int = 2**14
    calibration_rows: int = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the regression weights that convert its marginals into a document score."""

    field: ChainField
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: TrainingLimits = TrainingLimits(),
    ) -> "ToxicityModel":
        """Train on the documents that have a ``doc_id`` and a ``toxic`` value (0 or 1) in ``labels``.

        Null labels and ids are ignored, conflicting labels resolve to toxic, and examples are deduplicated by text
        and label. Without toxic examples, no words are tagged and all scores are low.
        """
        doc_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
        ).dropna()
        doc_labels = broadcast_if_small(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        with scratch_tables(docs.sparkSession) as materialize:
            examples = _deduplicate_examples(
                select_texts(docs).join(doc_labels, "doc_id").select("text", "toxic"),
                materialize,
            )
            crf = ChainField.fit(
                _label_tokens(
                    _collect_training_sample(examples, limits),
                    _select_toxic_cues(examples),
                )
            )
            return cls(crf, _calibrate(crf, examples, limits.calibration_rows))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``toxic_words`` (expected count) and ``spans`` for every row.

        A span is a run of words that each have a toxic probability above 0.5: ``text[start:end]`` in code points.
        Null and empty texts score as having no toxic words. Duplicate rows and null ids are preserved, and empty
        input produces empty output. Scoring uses only the text and requires no shuffle.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id bigint, score double, toxic_words double, spans array<struct<start: int, end: int>>"
        return map_batches(
            repartition_if_small(select_texts(docs)),
            lambda batch: broadcast_model.value._score(batch),
            schema,
        )

    def _score(self, batch: pa.RecordBatch) -> Columns:
        words, starts, ends = locate_words(batch["text"], _SEPARATORS, lower=True)
        marginals = self.field.tag(words)
        run_starts, run_ends = find_true_runs(marginals > 0.5, words.offsets)
        return {
            "doc_id": batch["doc_id"],
            "score": _sigmoid(
                _document_features(marginals, words.offsets) @ self.calibration
            ),
            "toxic_words": reduce_segments(np.add, marginals, words.offsets),
            "spans": _to_code_point_spans(
                batch["text"], starts[run_starts], ends[run_ends - 1]
            ),
        }


def _deduplicate_examples(
    df: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate on ``text`` and ``toxic``, add ``draw`` (text hash) and ``n_bytes``, and materialize via ``keep``.

    Duplicates share a hash, so only texts in buckets containing a repeated hash are shuffled and compared.
    """
    df = keep(
        df.withColumns({"draw": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    )
    bucket = F.pmod("draw", F.lit(COPY_BUCKETS))
    duplicate_hashes = df.groupBy("draw", "toxic").count().filter("count > 1")
    buckets = F.broadcast(
        keep(duplicate_hashes.select(bucket.alias("bucket")).distinct())
    )
    unique, candidates = (
        df.join(buckets, bucket == F.col("bucket"), how)
        for how in ("left_anti", "left_semi")
    )
    return unique.union(keep(candidates.distinct()))


def _words(texts: pa.Array) -> Terms:
    return locate_words(texts, _SEPARATORS, lower=True)[0]


def _select_toxic_cues(examples: DataFrame) -> np.ndarray:
    """Return the hashes of words and prefixes that are strongly associated with toxic documents.

    The Wilson lower bound of a cue's toxic rate must exceed both 0.5 and the point one third of the way from the
    base rate to 1.
    """
    texts = repartition_if_small(examples).select("text", "toxic")
    counts = map_batches(texts, _count_cues, "cue bigint, n bigint, toxic bigint")
    counts = counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n = F.col("n")
    toxic = F.col("toxic")
    z = _CONFIDENCE_Z
    lower_bound = (
        toxic + z**2 / 2 - z * F.sqrt(toxic / n * (n - toxic) + z**2 / 4)
    ) / (n + z**2)
    base_rate = examples.agg(F.avg(toxic.cast("int"))).first()[0] or 0.0
    cues = counts.filter(
        lower_bound > max(0.5, base_rate + (1 - base_rate) / 3)
    ).orderBy(toxic.desc(), "cue")
    return cues.limit(_MAX_CUES).toArrow()["cue"].to_numpy()


def _count_cues(batch: pa.RecordBatch) -> Columns:
    """Compute each cue's document frequency in a batch, both overall and among toxic documents."""
    words = _words(batch["text"])
    cues, cues_by_word = np.unique(
        compute_cue_hashes(words.distinct).view(np.int64), return_inverse=True
    )
    doc_word_pairs = sorted_distinct(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes
    )
    doc_cue_pairs = sorted_distinct(
        (doc_word_pairs >> 32 << 32)[:, None]
        | cues_by_word[doc_word_pairs & 0xFFFFFFFF]
    )
    cue_ids = doc_cue_pairs & 0xFFFFFFFF
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_cue_pairs >> 32]
    return {
        "cue": cues,
        "n": np.bincount(cue_ids),
        "toxic": np.bincount(cue_ids[is_toxic], minlength=len(cues)),
    }


def _collect_training_sample(examples: DataFrame, limits: TrainingLimits) -> pa.Table:
    eligible = examples.filter(F.col("n_bytes") <= limits.document_bytes).select(
        "text", "toxic", "draw"
    )
    toxic, non_toxic = (
        _take_lowest_hashes(eligible.filter(predicate), limits.documents_per_class)
        for predicate in ("toxic", "!toxic")
    )
    return (
        toxic.union(non_toxic)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )


def _take_lowest_hashes(df: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` rows with the lowest ``draw``.

    Computing the cutoff first avoids having every task send ``count`` texts.
    """
    cutoff = (
        df.select("draw").orderBy("draw").limit(count).agg(F.max("draw")).first()[0]
    )
    return df.filter(F.col("draw") <= cutoff).orderBy("draw").limit(count)


def _label_tokens(sample: pa.Table, cues: np.ndarray) -> list[tuple[Terms, np.ndarray]]:
    batches = []
    for batch in sample.to_batches(_DOCUMENTS_PER_STEP):
        words = _words(batch["text"])
        has_cue = np.isin(compute_cue_hashes(words.distinct).view(np.int64), cues).any(
            axis=1
        )
        in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[
            offsets_to_segment_ids(words.offsets)
        ]
        batches.append((words, has_cue[words.codes] & in_toxic_doc))
    return batches


def _document_features(toxic: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build document features: intercept, max marginal, sum of squares of the rest, and that sum per 100 words.

    Squaring keeps the tiny marginals of a long clean text from adding up to a toxic word. The sums are log-scaled.
    """
    max_marginal = reduce_segments(np.maximum, toxic, offsets)
    remaining_sum_sq = np.maximum(
        reduce_segments(np.add, toxic**2, offsets) - max_marginal**2, 0
    )
    density = 100 * remaining_sum_sq / np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [
            np.ones(len(max_marginal)),
            max_marginal,
            np.log1p(remaining_sum_sq),
            np.log1p(density),
        ]
    )


def _calibrate(crf: ChainField, examples: DataFrame, max_rows: int) -> np.ndarray:
    """Fit the logistic regression by Newton's method, with weak L2 regularization toward sensible default weights."""
    broadcast_crf = examples.sparkSession.sparkContext.broadcast(crf)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        features = _document_features(broadcast_crf.value.tag(words), words.offsets)
        return {"draw": batch["draw"], "toxic": batch["toxic"], "sums": list(features)}

    texts = repartition_if_small(examples).select("text", "toxic", "draw")
    rows = map_batches(
        texts, extract_features, "draw bigint, toxic boolean, sums array<double>"
    )
    rows = rows.orderBy("draw", "toxic").limit(max_rows).toArrow()
    prior = np.array([-3.0, 3.0, 2.0, 2.0])
    inputs = np.reshape(rows["sums"].to_pylist(), (-1, len(prior)))
    targets = np.asarray(rows["toxic"], float)
    weights = np.zeros(len(prior))
    for _ in range(50):
        predicted = _sigmoid(inputs @ weights)
        hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + np.eye(
            len(prior)
        )
        weights += np.clip(
            np.linalg.solve(
                hessian, inputs.T @ (targets - predicted) + prior - weights
            ),
            -1,
            1,
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _to_code_point_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert byte offsets within a batch to code point offsets within each text."""
    data, offsets = flat_bytes(texts)
    span_offsets = np.searchsorted(starts, offsets)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    origin, start, end = (
        pos - np.searchsorted(continuations, pos)
        for pos in (offsets[offsets_to_segment_ids(span_offsets)], starts, ends)
    )
    return list_array(
        pa.StructArray.from_arrays([start - origin, end - origin], ["start", "end"]),
        span_offsets,
    )
