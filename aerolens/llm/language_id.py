"""Compression-based language identification: pick the language whose context tree encodes a text in the fewest bits."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.llm.arrays import reduce_segments
from aerolens.llm.documents import select_texts
from aerolens.llm.partial_matching import (
    MAX_ORDER,
    ContextTree,
    NGramCounts,
    extract_ngrams,
)
from aerolens.llm.term_sums import most_frequent
from aerolens.llm.workers import Columns, map_batches, map_tasks, slice_batch
from aerolens.runtime.scratch import scratch_tables
from aerolens.runtime.sizing import repartition_if_small

UNDETERMINED = "und"

# Maximum number of cached values (4 MB): the common n-grams plus their code lengths in every language.
MAX_COMMON_NUMBERS = 2**19
# A task flushes its counts once it has buffered more than this many n-grams (also 4 MB).
MAX_HELD_GRAMS = 2**18

# Process small chunks, because a text's n-grams take dozens of times as much memory as the text itself.
_PART_BYTES = 3 * 2**17


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one context tree per language, using contexts of up to ``order`` bytes.

    ``common_grams`` occur in most batches, so their code lengths are precomputed per language in ``common_bits``.
    """

    order: int
    trees: dict[str, ContextTree]
    common_grams: np.ndarray
    common_bits: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, max_nodes: int = 2**20
    ) -> "LanguageIdentifier":
        """Fit context trees on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

        At most ``max_nodes`` of the most frequent nodes are kept across all trees, which bounds the data collected and
        broadcast. A byte whose node was pruned is encoded by escaping to a shorter context.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")

        count_fn = partial(_count_ngrams, order=order)
        labelled = docs.select(
            F.col("lang").cast("string"), F.col("text").cast("string")
        ).dropna()
        sentinel_bits = [1 << 8 * length for length in range(1, order + 2)]
        suffixes = F.explode(
            F.array(
                *[F.col("node") % sentinel + sentinel for sentinel in sentinel_bits]
            )
        )
        counts = _sum_counts(
            map_tasks(
                repartition_if_small(labelled),
                count_fn,
                "lang string, node bigint, n bigint",
                small=True,
            )
        )
        with scratch_tables(docs.sparkSession) as checkpoint:
            nodes = most_frequent(
                checkpoint(_sum_counts(counts.withColumn("node", suffixes))), max_nodes
            ).toArrow()
        by_lang = {
            lang: nodes.filter(pc.field("lang") == lang)
            for lang in sorted(nodes["lang"].unique().to_pylist())
        }
        trees = {
            lang: ContextTree(table["node"].to_numpy(), table["n"].to_numpy())
            for lang, table in by_lang.items()
        }
        common = _top_ngrams(nodes, order, MAX_COMMON_NUMBERS // (len(trees) + 1))
        return cls(
            order,
            trees,
            common,
            {lang: tree.code_lengths(common, order) for lang, tree in trees.items()},
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return exact code lengths in bits, with one row per text and one column per language in ``trees`` order."""
        chunks = slice_batch(pa.record_batch({"text": texts}), _PART_BYTES)
        return np.vstack(
            [
                np.empty((0, len(self.trees))),
                *(self._code_lengths(chunk["text"]) for chunk in chunks),
            ]
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row, based only on its text.

        ``score`` is the posterior probability of the best language under a uniform prior; ties are broken
        alphabetically. Text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does
        all text if the model has no languages. Duplicate rows and null ids are preserved; empty input yields no rows.
        """
        bc_model = docs.sparkSession.sparkContext.broadcast(self)
        texts = select_texts(docs).withColumn(
            "has_letter", F.col("text").rlike(r"\p{L}")
        )
        schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
        return map_batches(
            repartition_if_small(texts),
            lambda batch: bc_model.value._predict(batch),
            schema,
            small=True,
        )

    def _code_lengths(self, texts: pa.Array) -> np.ndarray:
        ngrams = extract_ngrams(texts, self.order)
        # Looking up n-grams in sorted order is about twice as fast as in text order.
        sort_order = np.argsort(ngrams.nodes)
        _, hit_indices, cache_indices = np.intersect1d(
            ngrams.nodes[sort_order],
            self.common_grams,
            assume_unique=True,
            return_indices=True,
        )
        cached = sort_order[hit_indices]
        uncached = np.delete(sort_order, hit_indices)
        uncached = uncached[ngrams.is_text[uncached]]
        codes = ngrams.codes.astype(np.intp)
        bits = np.empty((len(texts), len(self.trees)))
        node_bits = np.zeros(len(ngrams.nodes))
        for column, (lang, tree) in enumerate(self.trees.items()):
            node_bits[cached] = self.common_bits[lang][cache_indices]
            node_bits[uncached] = tree.code_lengths(ngrams.nodes[uncached], self.order)
            bits[:, column] = reduce_segments(
                np.add, node_bits.take(codes), ngrams.offsets
            )
        return bits

    def _predict(self, batch: pa.RecordBatch) -> Columns:
        is_determined = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
            self.trees
        )
        bits = (
            self.code_lengths(batch["text"])
            if self.trees
            else np.zeros((batch.num_rows, 1))
        )
        min_bits = bits.min(axis=1)
        byte_lengths = pc.binary_length(batch["text"]).to_numpy()
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([UNDETERMINED, *self.trees]).take(
                is_determined * (bits.argmin(axis=1) + 1)
            ),
            "score": is_determined / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=~is_determined
            ),
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    """Yield counts by ``lang`` and ``node``, pre-aggregated per task because most n-grams recur across batches."""
    buffer = defaultdict(NGramCounts)
    for chunk in (
        chunk for batch in batches for chunk in slice_batch(batch, _PART_BYTES)
    ):
        for lang in chunk["lang"].unique():
            buffer[lang].add(
                extract_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                )
            )
        if sum(len(counter.nodes) for counter in buffer.values()) > MAX_HELD_GRAMS:
            yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _flush_counts(buffer: dict[pa.Scalar, NGramCounts]) -> Iterator[Columns]:
    """Drain ``buffer``, yielding its counts as small record batches."""
    while buffer:
        lang, counter = buffer.popitem()
        columns = {
            "lang": pa.repeat(lang, len(counter.nodes)),
            "node": counter.nodes,
            "n": counter.counts,
        }
        yield from slice_batch(pa.record_batch(columns), _PART_BYTES)


def _top_ngrams(nodes: pa.Table, order: int, limit: int) -> np.ndarray:
    """Return the ``limit`` most frequent full-context nodes across all languages, sorted by node id."""
    full_context = nodes.filter(pc.field("node") >= 1 << 8 * (order + 1))
    ngrams, inverse = np.unique(full_context["node"].to_numpy(), return_inverse=True)
    return np.sort(
        ngrams[np.argsort(-np.bincount(inverse, full_context["n"].to_numpy()))[:limit]]
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "node").agg(F.sum("n").alias("n"))
