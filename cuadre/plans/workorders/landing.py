"""Ingest spreadsheet files into the raw landing table read by the work-order loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.sources.csv_grids import read_csv_grids
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import CELL_COLUMNS
from cuadre.sources.workspace import resolve_job_folder

# Placeholder that Spark and Hive use in directory names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _extract_partition_value(partition_key: str, value_pattern: str) -> Column:
    """Extract the value of the last `partition_key=value` segment in the file path. Fail the job if there is none.

    The value is decoded twice: it is percent-encoded in the URL, and may also be encoded in the partition directory name.
    """
    encoded_value = F.regexp_extract(
        F.substring_index("file", f"/{partition_key}=", -1),
        rf"\A({value_pattern})(?:\.(?i:csv)\z|/)",
        1,
    )
    missing_partition_error = F.raise_error(
        F.concat(F.lit(f"no {partition_key}= in the path "), "file")
    )
    has_partition = F.col("file").contains(f"/{partition_key}=") & (encoded_value != "")
    return F.when(
        has_partition,
        F.replace(
            _percent_decode(_percent_decode(encoded_value)),
            F.lit(HIVE_DEFAULT_PARTITION),
        ),
    ).otherwise(missing_partition_error)


def sheet_file_landing(
    spark: SparkSession, source: str, output: str | None = None, *, separator: str = ","
) -> DataFrame:
    """Ingest a directory of CSV exports, one per sheet, as untyped rows with their workbook, sheet and row index.

    The file path identifies the sheet: `libro=7/hoja=BASE.csv` or `libro=7/hoja=BASE/ANY_NAME`.
    If a record cannot be fully ingested, the job fails, reporting its file and row, and the previous version stays current.
    """
    raw_rows = read_csv_grids(spark, source, separator).select(
        _extract_partition_value("libro", "-?[0-9]+").cast("bigint").alias("libro"),
        _extract_partition_value("hoja", "[^/]+?").alias("hoja"),
        "row_idx",
        *CELL_COLUMNS,
    )
    with VersionedDataset(
        spark, resolve_job_folder(spark, output, "sheet_file_landing")
    ).replace() as version:
        return version.write("rows", raw_rows)
