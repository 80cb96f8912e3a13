"""Publish reports with their display headings, sort order and totals."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.money import cast_money, total
from cuadre.operators.ordering import ascending, descending, sort_rows
from cuadre.operators.shaping import select_and_rename
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.workspace import resolve_job_folder

# Holds the raw employee ID, as entered, for reports that display the ID as a number.
TYPED_ID = "_typed_id"

# Spreadsheet-compatible CSV options that preserve strings verbatim.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Report:
    """The layout of a report.

    `headings` maps output columns to their headings, in display order. `order` lists the sort columns,
    which need not be in the output; if it is empty, rows are written unsorted. Nulls sort as the greatest
    value: last, or first if `newest_first`. `numeric_id` names the column that holds the ID as a number.
    """

    name: str
    headings: Mapping[str, str]
    order: Sequence[str] = ()
    newest_first: bool = False
    totals: Sequence[str] = ()
    numeric_id: str | None = None

    def publish(
        self,
        df: DataFrame,
        output: str | None,
        captions: Sequence[Column] = (),
        shown: Column | None = None,
    ) -> DataFrame:
        """Publish a new version of the report and return the written rows with their original column names.

        The version contains `rows` and, where configured, `totals` (one row, starting with `captions`) and
        `invalid_ids` (rows with a non-numeric ID). Totals are observed during the write and invalid IDs
        are read from the written files, so the report is computed only once. The `shown` predicate
        filters the totals, invalid IDs and returned rows; all rows are still written.
        """
        spark = df.sparkSession
        column_mapping = dict(self.headings)
        if self.numeric_id:
            df = df.withColumn(
                TYPED_ID, F.when(F.isnull(self.numeric_id), F.col(TYPED_ID))
            )
            column_mapping[TYPED_ID] = TYPED_ID
        if self.order:
            df = sort_rows(
                df, *(descending if self.newest_first else ascending)(*self.order)
            )
        observation, extra_tables = Observation(), {}
        if self.totals:
            totals_filter = F.lit(True) if shown is None else shown
            amounts = (
                total(F.when(totals_filter, F.col(name))).alias(name)
                for name in self.totals
            )
            df = df.observe(
                observation, F.count(F.when(totals_filter, 1)).alias("FILAS"), *amounts
            )
        with VersionedDataset(
            spark, resolve_job_folder(spark, output, self.name)
        ).replace() as version:
            written_df = version.write(
                "rows", select_and_rename(df, column_mapping)
            ).toDF(*column_mapping)
            if shown is not None:
                written_df = written_df.filter(shown)
            if self.totals:
                extra_tables["totals"] = self._totals_row(
                    spark, observation.get, captions
                )
            if self.numeric_id:
                invalid_df = written_df.filter(F.isnull(self.numeric_id))
                extra_tables["invalid_ids"] = select_and_rename(
                    invalid_df, {TYPED_ID: "CEDULA DIGITADA", **self.headings}
                )
            version.write_all(**extra_tables)
        return written_df.drop(TYPED_ID)

    def _totals_row(
        self,
        spark: SparkSession,
        metrics: Mapping[str, object],
        captions: Sequence[Column],
    ) -> DataFrame:
        amounts = (
            cast_money(F.lit(metrics[name])).alias(self.headings[name])
            for name in self.totals
        )
        row_count = F.lit(metrics["FILAS"]).cast("bigint").alias("FILAS")
        return spark.range(1, numPartitions=1).select(*captions, row_count, *amounts)


def export_csv(
    spark: SparkSession, source: str, output: str | None = None, *, table: str = "rows"
) -> DataFrame:
    """Export a published table as CSV files for spreadsheet users; `source` is the job's output folder.

    Reading the files in filename order yields the rows in their published order.
    """
    df = VersionedDataset(spark, source).read(table)
    part_number = F.regexp_extract("_metadata.file_name", "[0-9]+", 0).cast("int")
    sorted_df = df.orderBy(part_number, "_metadata.file_name", "_metadata.row_index")
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "export_csv")
    ).replace() as version:
        sorted_df.write.options(**CSV_OPTIONS).csv(f"{version.path}/{table}")
    return df
