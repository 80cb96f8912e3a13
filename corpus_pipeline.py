"""Pipeline that turns raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the `documents` schema and keep `n_chars` in sync with the text. `sf_dir` contains the `documents` and `labels` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.inputs import read_corpus_table
from cuadre.llm.minhash import drop_near_duplicates
from cuadre.llm.pii import mask_personal_data
from cuadre.llm.queries import is_held_out, packed_sequences
from cuadre.llm.scratch import save
from cuadre.llm.substring_dedup import remove_repeats
from cuadre.llm.toxicity import drop_toxic, fit_toxicity_model
from cuadre.sources.workspace import discard, scratch_scope


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set and drop the documents it flags."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity_model(docs, train_labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Texts with no words are kept; null IDs are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier substrings of 100 bytes or more. Documents are kept even if they become empty."""
    return _refresh_char_count(remove_repeats(docs, length=100))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return _refresh_char_count(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split into sequences of power-of-two length. Null or empty text yields only the EOS token."""
    return packed_sequences(docs)


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output in shared storage for the next stage to read.

    A stage's intermediate input and scratch tables are deleted once its output is written, leaving only the final one.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        with scratch_scope(spark) as keep:
            previous_docs, docs = docs, keep(save(stage(spark, docs, sf_dir), name))
        if stage_index:
            discard(previous_docs)
    return docs
