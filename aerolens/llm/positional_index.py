"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table of postings. Each file covers a subset of the documents, so building it needs no shuffle
and a frequent term's posting list is spread across all files. Searches look up posting lists with a join, which needs
no ordering, so postings are streamed to disk without being buffered for a sort. Everything runs in the JVM.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term is a word's 64-bit
hash.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import broadcast_if_small

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_CANDIDATE_KEYS = ["phrase", "doc_id", "start"]


def extract_words(text: Column) -> Column:
    """Split a text into words, preserving case."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Hash a word after lowercasing A-Z. ``lower`` is much faster than ``translate``, but only correct for ASCII."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.xxhash64(
        F.when(is_ascii, F.lower(word)).otherwise(
            F.translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


def build_postings(docs: DataFrame) -> DataFrame:
    """Return ``term``, ``doc_id`` and zero-based ``position`` for every word. Save the result for repeated searches."""
    words = docs.select(
        "doc_id", F.posexplode(extract_words(F.col("text"))).alias("position", "word")
    )
    return words.select(term_of(F.col("word")).alias("term"), "doc_id", "position")


def search_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find phrase matches and return ``phrase``, ``doc_id``, ``start`` and the ``positions`` of the matching words.

    Each row of ``phrases`` has a unique ``phrase`` id and a non-empty ``terms`` array. Candidate start positions are
    the positions of the phrase's rarest term minus its offset in the phrase. They are intersected with the second
    rarest term's postings, and only the remaining candidates are checked against the more frequent terms.

    With ``slop`` 0 the words must be consecutive. Otherwise each word may be up to ``slop`` positions from its
    expected position relative to the rarest term, which matches passages with a few inserted or swapped words.
    """
    with scratch_tables(postings.sparkSession) as materialize:
        terms = materialize(_rank_terms_by_rarity(postings, phrases))
        rarest = broadcast_if_small(terms.filter("rarity = 0").drop("rarity"))
        start = (F.col("position") - F.col("offset")).alias("start")
        starts = postings.join(rarest, "term").select(
            "phrase", "doc_id", start, "length"
        )

        second_rarest = terms.filter("rarity = 1")
        matched_starts = (
            _match_candidate_postings(starts, second_rarest, postings, slop)
            .select(*_CANDIDATE_KEYS, "length")
            .distinct()
        )
        candidates = materialize(matched_starts.union(starts.filter("length = 1")))

        candidate_postings = postings.join(
            broadcast_if_small(candidates.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        return materialized(
            _match_candidate_postings(candidates, terms, candidate_postings, slop)
            .groupBy(*_CANDIDATE_KEYS, "length")
            .agg(
                F.collect_set("offset").alias("offsets"),
                F.sort_array(F.collect_set("position")).alias("positions"),
            )
            .filter(F.size("offsets") == F.col("length"))
            .select(*_CANDIDATE_KEYS, "positions")
        )


def _rank_terms_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase term with its ``offset`` and ``rarity`` rank (0 for the rarest in the corpus).

    Phrases containing a term that is missing from the corpus cannot match and are dropped.
    """
    terms = phrases.select(
        "phrase",
        F.size("terms").alias("length"),
        F.posexplode("terms").alias("offset", "term"),
    )
    frequencies = _filter_postings(postings, terms).groupBy("term").count()
    return (
        terms.join(frequencies, "term")
        .groupBy("phrase", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "offset", "term"))).alias(
                "words"
            )
        )
        .filter(F.size("words") == F.col("length"))
        .select("phrase", "length", F.posexplode("words").alias("rarity", "word"))
        .select("phrase", "length", "rarity", "word.offset", "word.term")
    )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )


def _match_candidate_postings(
    candidates: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Match each candidate's expected term positions against the postings. The fine-grained join key avoids skew."""
    expected_pos = F.col("start") + F.col("offset")
    probes = candidates.join(
        broadcast_if_small(terms.select("phrase", "offset", "term")), "phrase"
    )
    probes = probes.withColumn(
        "position", F.explode(F.sequence(expected_pos - slop, expected_pos + slop))
    )
    return probes.join(
        _filter_postings(postings, terms), ["doc_id", "position", "term"], "left_semi"
    )
