"""Small test corpora. All texts are synthetic, including the garbled and offensive ones."""

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.runtime.sizing import create_local_dataframe

SYLLABLES = {
    "north": ["ka", "ski", "ber", "ot", "vik", "sjø", "nor", "hal", "fje", "ll"],
    "south": ["la", "mi", "ción", "ro", "que", "ña", "do", "es", "ta", "io"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "ONE",
    "two words",
    "  leading and trailing  ",
    "It's 1234567, isn't it?  They'll say \"no\"...\n\n\nNew   paragraph\r\n",
    "ÉCOLE École école İstanbul ΣΟΦΟΣ ﬁn é J̌ KK",
    "nbsp  and   wide　 gaps \u0085 next \x1c \x00 nul",
    "日本語のテキストには空白がありません。" * 20,
    "emoji \U0001f600\U0001f3f3️‍\U0001f308 and \U0001fae0 �",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>c <s> </s> <unk> <0x41> ▁mark ▁▁",
    "# * $ % & | < > 100% <b>",
    "same line\nsame line\n \nsame line \nother\n\n\nother",
    "go " * 70,
    "a" * 3000,
    "ab" * 700 + " " * 900 + "=" * 600,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "score",
    "n_tokens",
    "words",
    "bytes",
    "start",
    "term",
    "salt",
    "host",
    "component",
    "ids",
    "row",
    "spans",
]


def generate_prose(seed: int, n_words: int, language: str = "north") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def build_edge_case_corpus() -> dict[int, str | None]:
    """Return each edge-case text twice, some prose and one very long text, keyed by unordered ids of both signs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 80) for seed in range(8)),
        generate_prose(99, 30_000),
    ]
    ids = random.Random(0).sample(range(-20, 200), len(texts) - 1)
    return dict(zip([*ids, 2**62], texts))


def create_docs_df(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with null ``lang`` and ``source`` and conflicting column names."""
    df = create_local_dataframe(
        spark,
        texts.items() if isinstance(texts, Mapping) else texts,
        "doc_id bigint, text string",
    )
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("bigint"),
    }
    return df.withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash"))
    ).repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict from ``doc_id`` to one column's value, or a tuple of several, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
