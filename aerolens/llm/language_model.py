"""Score documents with a log-bilinear language model trained on the full training corpus.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The most frequent tokens each get
a dedicated *slot* in the neural model. The rest are hashed by suffix into shared slots, and split their slot's
probability in proportion to their smoothed counts. This keeps the model size bounded while still giving a proper
distribution over the full training vocabulary plus one out-of-vocabulary word per shared slot.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.hashing import hash_fraction
from aerolens.llm.arrays import (
    Terms,
    to_python_list,
    flatten_lists,
    list_array,
    reduce_segments,
    split_words,
)
from aerolens.llm.documents import deduplicate_by_doc_id, select_texts
from aerolens.llm.log_bilinear import Architecture, LogBilinear
from aerolens.llm.term_sums import count_terms, collect_frequent_terms, sum_over_terms
from aerolens.llm.workers import Columns, map_batches, map_tasks
from aerolens.runtime.scratch import materialized
from aerolens.runtime.sizing import coalesce_partitions, repartition_if_small

# Whitespace can never be a word, so it is safe to use as the end-of-text token.
_END_TOKEN = b"\n"
_SUFFIX_BYTES = 3
_SHARED_SLOT_FRACTION = 1 / 8

# Each document is used in exactly one training round, and task weights are averaged after every round. The small
# early rounds align the embeddings across tasks, so that averaging does not dilute the large final round's updates.
_ROUND_ENDS = (1 / 16, 1 / 4, 1.0)
_WEIGHTS_PER_ROW = 2**11


@dataclass(frozen=True)
class _ModelState:
    """State broadcast to executors: the tokens with dedicated slots, smoothed counts per slot, and the weights."""

    shape: Architecture
    own: pa.Array
    slot_counts: np.ndarray | None = None
    state: np.ndarray | None = None

    def slots(self, terms: pa.Array) -> np.ndarray:
        terms = terms.cast(self.own.type)
        suffixes = pc.binary_slice(terms, -_SUFFIX_BYTES).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix) for suffix in to_python_list(suffixes.dictionary)],
            np.int64,
        )
        shared_slots = len(self.own) + hashes[suffixes.indices.to_numpy()] % (
            self.shape.tokens - len(self.own)
        )
        return pc.coalesce(
            pc.index_in(terms, self.own), pa.array(shared_slots, pa.int32())
        ).to_numpy()

    def model(self) -> LogBilinear:
        return LogBilinear(
            self.shape,
            self.slot_counts,
            None if self.state is None else self.state.copy(),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its token frequency table (``counts``) and the total and distinct token counts."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    network: _ModelState

    @classmethod
    def fit(
        cls, docs: DataFrame, shape: Architecture = Architecture()
    ) -> "LanguageModel":
        """Count and train on all tokens, including those in duplicate rows. Null text is treated as empty.

        Each task trains on its own documents, so the weights vary slightly with input partitioning. Empty input
        produces a model that is uniform over its slots.
        """
        docs = repartition_if_small(select_texts(docs))
        counts = materialized(count_terms(docs, _tokenize))
        n_tokens, n_distinct = counts.agg(F.sum("n"), F.count("*")).first()
        top_terms = collect_frequent_terms(
            counts, int(shape.tokens * (1 - _SHARED_SLOT_FRACTION))
        )
        top_terms = top_terms.sort_by([("n", "descending"), ("term", "ascending")])[
            "term"
        ].combine_chunks()
        network = _ModelState(shape, top_terms.cast(pa.large_binary()))
        network = replace(network, slot_counts=_slot_counts(counts, network))
        split_key = hash_fraction(0, ["doc_id"])
        for start, end in zip((0, *_ROUND_ENDS), _ROUND_ENDS):
            network = _train_round(
                docs.filter((split_key >= start) & (split_key < end)), network
            )
        return cls(counts, n_tokens or 0, n_distinct, network)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in vocabulary), ``base_score``, ``score`` and ``perplexity``.

        Both scores are log10 probabilities of the full text: ``score`` under the model, and ``base_score`` under a
        unigram baseline with add-one smoothing. Null or empty text is scored as just the end token. Documents are
        deduplicated with :func:`~aerolens.llm.documents.deduplicate_by_doc_id`; empty input yields no rows.
        """
        bc_network = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_slots(_: pa.Array, tokens: Terms) -> Columns:
            network = bc_network.value
            slots = network.slots(tokens.distinct)[tokens.codes]
            scores = (
                network.model().log_probabilities(slots, tokens.offsets)
                - np.log(network.slot_counts)[slots]
            )
            return {
                "n_tokens": np.diff(tokens.offsets),
                "per_count": reduce_segments(np.add, scores, tokens.offsets),
            }

        lookup = self.counts.withColumns(
            {"n_known": F.lit(1).cast("bigint"), "log_counts": F.log10(F.col("n") + 1)}
        )
        docs = repartition_if_small(deduplicate_by_doc_id(select_texts(docs)))
        doc_sums = sum_over_terms(
            docs, _tokenize, lookup, score_slots, "n_tokens bigint, per_count double"
        )
        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts")
        score = log_counts + F.col("per_count") / math.log(10)
        return doc_sums.select(
            "doc_id",
            n_tokens,
            "n_known",
            (
                log_counts
                - n_tokens * math.log10(self.train_tokens + self.distinct_tokens + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / n_tokens).alias("perplexity"),
        )


def _tokenize(texts: pa.Array) -> Terms:
    vocab, codes, offsets = split_words(texts, lower=True)
    vocab_with_end = pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)])
    return Terms(
        vocab_with_end,
        np.insert(codes, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def _slot_counts(counts: DataFrame, network: _ModelState) -> np.ndarray:
    """Sum add-one smoothed token counts per slot, including one out-of-vocabulary word in each shared slot."""

    def sum_by_slot(batch: pa.RecordBatch) -> Columns:
        sums = np.bincount(network.slots(batch["term"]), batch["n"].to_numpy() + 1)
        return {"slot": np.flatnonzero(sums), "n": sums[sums > 0]}

    sums = (
        map_batches(counts, sum_by_slot, "slot int, n double")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    slot_counts = (np.arange(network.shape.tokens) >= len(network.own)).astype(float)
    slot_counts[sums["slot"].to_numpy()] += sums["n"].to_numpy()
    return slot_counts


def _train_round(docs: DataFrame, network: _ModelState) -> _ModelState:
    """Train one model replica per task, then average the replicas weighted by their token counts."""
    bc_network = docs.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = bc_network.value.model()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        n_tokens = 0
        for batch in batches:
            tokens = _tokenize(batch["text"])
            model.train(
                bc_network.value.slots(tokens.distinct)[tokens.codes],
                tokens.offsets,
                rng,
            )
            n_tokens += len(tokens.codes)
        if n_tokens:
            offsets = np.append(
                np.arange(0, model.state.size, _WEIGHTS_PER_ROW), model.state.size
            )
            parts = np.arange(len(offsets) - 1)
            yield {
                "part": parts,
                "seen": np.full(len(parts), n_tokens),
                "mean": list_array(model.state.ravel(), offsets),
            }

    schema = "part int, seen bigint, mean array<float>"
    replicas = map_tasks(
        coalesce_partitions(docs.select("text")), train_partition, schema
    )
    averaged = (
        map_tasks(replicas.repartition("part"), _average_weights, schema)
        .toArrow()
        .sort_by("part")
    )
    if not averaged.num_rows:
        return network
    return replace(
        network,
        state=flatten_lists(averaged["mean"].combine_chunks())[0].reshape(2, -1),
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the token-weighted mean of each weight shard, using running sums to avoid holding replicas in memory."""
    weighted_sums, token_counts = {}, {}
    for batch in batches:
        for part, n_tokens, mean in zip(
            batch["part"].to_pylist(), batch["seen"].to_pylist(), batch["mean"]
        ):
            weighted_sums[part] = weighted_sums.get(
                part, 0
            ) + n_tokens * mean.values.to_numpy().astype(float)
            token_counts[part] = token_counts.get(part, 0) + n_tokens
    means = [
        (weighted_sums[part] / token_counts[part]).astype(np.float32)
        for part in token_counts
    ]
    yield {
        "part": list(token_counts),
        "seen": list(token_counts.values()),
        "mean": means,
    }
