"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "spans",
    "score",
    "count",
    "row",
    "ids",
    "start",
    "component",
    "kept",
    "document",
    "found",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "  Leading,  double and trailing spaces  ",
    "It's 12,345 o'clock\n\nÉTÉ ΟΔΟΣ İstanbul é ́ ﬁn",
    "no break em\u0085next\x1cunit ▁marker▁▁ \x00 nul",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧",
    "<|endoftext|> glued<|startoftext|>on <s> </s> <unk> <0x41>",
    "x" * 3000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeiounrstlñé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def make_dirty_rows(values_by_id: dict) -> list[tuple]:
    """Return shuffled rows with added duplicates, a row with a null ID, and a duplicate ID with a null value."""
    rows = list(values_by_id.items())
    rows += [*rows[-3:], (None, rows[-1][1]), (rows[-1][0], None)]
    random.Random(0).shuffle(rows)
    return rows


def generate_sample_texts() -> dict[int, str | None]:
    """Generate edge-case, typical, duplicate and very long texts keyed by non-contiguous IDs."""
    rng = random.Random(1)
    typical_texts = [generate_text(rng, rng.randint(1, 300)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *typical_texts,
        *typical_texts[:3],
    ]
    return dict(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), len(texts))], texts)
    )
