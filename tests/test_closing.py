"""Tests for the published output of the scheduled jobs and link audit, including recovery after an interruption."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cuadre.plans.audits.links import link_integrity_audit
from cuadre.plans.closing import month_end
from cuadre.plans.closing.landing import erp_table_landing
from cuadre.plans.closing.sql import MONTH_END_CLOSE_SQL
from cuadre.session import temporary_settings
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import LEDGER, SchemaMismatch
from cuadre.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_advance, make_ledger_entry, read_published_table


def test_landing_preserves_all_rows_and_is_idempotent(spark, rough_source, output):
    with temporary_settings(
        spark, {"spark.cuadre.source": rough_source, "spark.cuadre.output": output}
    ):
        assert_same_rows(
            erp_table_landing(spark).collect(), erp_table_landing(spark).collect()
        )
    ledger_dir = Path(
        VersionedDataset(spark, f"{output}/erp_table_landing").require_current().path,
        LEDGER,
    )
    assert (ledger_dir / "zone=landed/destination=2026-11").is_dir()
    quarantine_partitions = sorted(
        partition_dir.name
        for partition_dir in (ledger_dir / "zone=quarantine").iterdir()
    )
    assert quarantine_partitions == ["destination=bad_employee", "destination=no_date"]
    with temporary_settings(
        spark, {f"spark.cuadre.published.{LEDGER}": f"{output}/erp_table_landing"}
    ):
        landed_rows = read_table(spark, None, LEDGER).collect()
    assert_same_rows(landed_rows, read_table(spark, rough_source, LEDGER).collect())


def test_landing_fails_on_schema_mismatch(spark, source_of, output):
    source = source_of(transaccionviaticos=[make_ledger_entry(1, "2026-01-01", "C", 1)])
    path = f"{source}/{LEDGER}.parquet"
    pq.write_table(
        pq.read_table(path)
        .drop(["empleado", "valor"])
        .append_column("valor", pa.array([1.0])),
        path,
    )
    with pytest.raises(
        SchemaMismatch,
        match=r"empleado is missing; valor is double, not decimal\(18,2\)",
    ):
        erp_table_landing(spark, source, output)
    assert not Path(output).exists()


def test_interrupted_close_resumes_on_next_run(
    spark, rough_source, output, monkeypatch
):
    def get_current_version(month, report):
        return VersionedDataset(
            spark, f"{output}/month_end_close/{month}/{report}"
        ).current()

    def simulate_interruption(*_):
        raise InterruptedError

    month_end.month_end_close(spark, rough_source, output, month="2026-10")
    october_version = get_current_version("2026-10", "balances")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(month_end.CLOSING_REPORTS, "expenses", simulate_interruption)
        month_end.month_end_close(spark, rough_source, output)
    november_version = get_current_version("2026-11", "balances")
    assert (
        november_version
        and not get_current_version("2026-11", "expenses")
        and not get_current_version("2026-11", "closed")
    )

    assert_matches_sql(
        month_end.month_end_close(spark, rough_source, output),
        MONTH_END_CLOSE_SQL,
        rough_source,
    )
    assert (
        get_current_version("2026-11", "balances"),
        get_current_version("2026-10", "balances"),
    ) == (november_version, october_version)

    month_end.month_end_close(spark, rough_source, output)
    assert get_current_version("2026-11", "balances").number == 2


@pytest.mark.parametrize("month", ["2026-13", "2026-1", "2026-11-01", "../2026-11", ""])
def test_close_rejects_malformed_month(spark, rough_source, month):
    with pytest.raises(ValueError, match="YYYY-MM form"):
        month_end.month_end_close(spark, rough_source, month=month)


def test_link_audit_reports_ambiguous_and_dangling_references(spark, source_of, output):
    codes = ["twice", " twice", "once", "unknown", " "]
    source = source_of(
        transaccionviaticos=[
            make_ledger_entry(entry_id, None, "C", 1, code, empleado="")
            for entry_id, code in enumerate(codes)
        ],
        consignacion=[
            make_advance(1, code="twice"),
            make_advance(2, code="twice "),
            make_advance(3, code="once"),
        ],
    )
    counts_df = link_integrity_audit(spark, source, output).filter(
        "link = 'ledger_deposit'"
    )
    assert counts_df.collect() == [("ledger_deposit", 5, 1, 1, 1, 2)]
    violations = read_published_table(
        spark, output, "link_integrity_audit", "faulty_values"
    )
    assert sorted((row["value"], row["state"]) for row in violations) == [
        ("twice", "ambiguous"),
        ("unknown", "dangling"),
    ]
