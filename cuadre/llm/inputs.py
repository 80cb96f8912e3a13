"""Corpus table loading, and the id and text cleanup shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import quoted
from cuadre.sources.tables import table_path


def read_corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from a source folder."""
    return spark.read.parquet(table_path(source, table))


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select `key`, cast to long, and `columns`, dropping null keys and deduplicating by key.

    Among duplicates, the row with the greatest value in the first of `columns` is kept. The duplicate check reads
    only the key column, so a table with unique keys is never shuffled in full.
    """
    keyed = df.select(F.col(key).cast("long").alias(key), *columns).filter(
        F.col(key).isNotNull()
    )
    if keyed.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed
    max_row = F.max_by(
        F.struct(*columns), F.struct(columns[0], F.to_json(F.struct(*columns)))
    )
    return keyed.groupBy(key).agg(max_row.alias("row")).select(key, "row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one `text` per `doc_id`, replacing null texts with empty strings."""
    return deduplicate_by_id(documents, "doc_id", "text").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )


def deduplicate_documents_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping all columns and choosing the same row as `get_document_texts`."""
    other_columns = [
        quoted(name) for name in documents.columns if name not in ("doc_id", "text")
    ]
    return deduplicate_by_id(documents, "doc_id", "text", *other_columns).select(
        *map(quoted, documents.columns)
    )
