"""Test that spreadsheet ingestion preserves every cell regardless of input split size."""

import csv
from random import Random

import pytest

from cuadre.plans.workorders import landing, loads
from cuadre.session import temporary_settings
from cuadre.sources import csv_grids
from cuadre.sources.schemas import CELL_COLUMNS
from tests.compare import assert_same_rows
from tests.tables import values

# Synthetic cell values that cover CSV parsing edge cases.
EDGE_CASE_CELLS = [
    "",
    " a ",
    "007",
    ",",
    '"',
    '""',
    '",\n"',
    "\\",
    '\\"',
    "#",
    "NULL",
    "ñ😀",
    "\t",
    ";",
]
EDGE_CASE_CELLS += ["a\nb\n\nc", "\r", "x\r\n"]


def pad_cells(cells):
    return [cell or None for cell in cells[: len(CELL_COLUMNS)]] + [None] * (
        len(CELL_COLUMNS) - len(cells)
    )


def write_csv(path, records, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(records)


@pytest.mark.parametrize("block_size", ["128m", "211"])
def test_landing_preserves_csv_cells_and_positions(spark, tmp_path, block_size):
    rng = Random(1)
    exports = {
        (1, "BASE", "libro=1/hoja=BASE.csv"): dict(encoding="utf-8-sig"),
        (1, "SERVICIO", "libro=1/hoja=SERVICIO/export.csv"): dict(
            lineterminator="\n", quoting=csv.QUOTE_ALL
        ),
        (-2, "AÑO 1+1", "año viejo/libro=-2/hoja=AÑO 1+1.CSV"): {},
    }
    expected = []
    for (workbook_id, sheet_name, relative_path), csv_options in exports.items():
        records = [
            rng.choices(EDGE_CASE_CELLS, k=rng.choice([0, 1, 3, 35, 36]))
            for _ in range(25)
        ]
        records += [
            records[-1],
            ["long\n" * 200],
            [],
            [""] * 36,
            ["x"] * 36 + [""] * 4,
            [],
        ]
        write_csv(tmp_path / relative_path, records, **csv_options)
        expected += [
            (workbook_id, sheet_name, index, *pad_cells(record))
            for index, record in enumerate(records)
        ]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        assert_same_rows(
            landing.sheet_file_landing(spark, str(tmp_path)).collect(), expected
        )


def test_landing_fails_on_path_without_workbook_id(spark, tmp_path):
    write_csv(tmp_path / "stray.csv", [["a"]])
    with pytest.raises(Exception, match="no libro= in the path .*stray.csv"):
        landing.sheet_file_landing(spark, str(tmp_path))


@pytest.mark.parametrize("block_size", ["128m", "17"])
@pytest.mark.parametrize(
    ("faulty", "problem"),
    [
        ('a,"cut off\nb,c', "a quote is never closed"),
        ('1,tubo 3" x\n2,b\n3,tubo 2" y', "a quote is out of place"),
        ('"quoted" and more,b', "a quote is out of place"),
        ('a,"stray\n' + "b,c\n" * 50 + 'stray"', "a quoted cell is implausibly long"),
        (",".join(map(str, range(40))), "more than 36 cells"),
        ("," * 36 + '"two\nlines"', "more than 36 cells"),
    ],
)
def test_landing_fails_on_malformed_record(
    spark, tmp_path, monkeypatch, faulty, problem, block_size
):
    monkeypatch.setattr(csv_grids, "MAX_RECORD_BYTES", 200)
    (tmp_path / "libro=1").mkdir()
    (tmp_path / "libro=1/hoja=BASE.csv").write_text(
        f'"first\nrecord"\n{faulty}\nlast\n'
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        with pytest.raises(Exception, match=f"{problem} in .*hoja=BASE.csv, row_idx 1"):
            landing.sheet_file_landing(spark, str(tmp_path))


def test_work_order_load_reads_landed_files(spark, tmp_path, source_of, output):
    write_csv(
        tmp_path / "in/libro=1/hoja=BASE.csv",
        [["ORDEN", "VR. CONTRATADO"], ["5", "$ 1,5"]],
        delimiter=";",
    )
    landing.sheet_file_landing(spark, str(tmp_path / "in"), output, separator=";")
    with temporary_settings(
        spark, {"spark.cuadre.published.hoja_ordenes": f"{output}/sheet_file_landing"}
    ):
        assert values(
            loads.work_order_primary_load(spark, source_of()), "orden", "vr_contratado"
        ) == [("5", 1.5)]
