"""Test dataset publishing, scratch storage and JDBC read options."""

from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from cuadre.plans.closing.cleanup import superseded_edition_cleanup
from cuadre.plans.workorders.loads import work_order_master_load
from cuadre.session import run_concurrently, temporary_settings
from cuadre.sources import database, files, workspace
from cuadre.sources.publication import VersionedDataset
from cuadre.sources.schemas import LEDGER, SCHEMAS
from cuadre.sources.tables import read_table
from cuadre.streaming.upserts import UpsertTable, keep_latest_by_key
from tests.tables import values

# Dummy JDBC URL and user; no connection is opened.
JDBC_URL = "jdbc:postgresql://erp.invalid/erp"
JDBC_SETTINGS = {
    "spark.cuadre.jdbc.user": "reader",
    "spark.cuadre.jdbc.numPartitions": "4",
}


def test_readers_see_only_committed_versions(spark, output):
    dataset = VersionedDataset(spark, output)
    with pytest.raises(FileNotFoundError):
        dataset.read()
    with dataset.replace() as version:
        version.write("rows", spark.range(1))
    with pytest.raises(InterruptedError), dataset.replace() as version:
        version.write("rows", spark.range(2))
        raise InterruptedError
    with dataset.replace() as version:
        version.write("rows", spark.range(3))
        assert dataset.read().count() == 1
    assert dataset.read().count() == 3
    assert [version.number for version in dataset.editions()] == [2, 1]


def test_materialize_writes_to_shared_folder(spark):
    df = workspace.materialize(spark.range(3), "numbers")
    assert sorted(values(df, "id")) == [0, 1, 2]
    assert all(workspace.shared_folder(spark) in file for file in df.inputFiles())


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return workspace.materialize(spark.range(1), "numbers").inputFiles()[0]

    existing_file = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        with VersionedDataset(
            spark, workspace.resolve_job_folder(spark, None, "result")
        ).replace() as version:
            result_df = version.write("rows", spark.range(1))
    assert [files.exists(spark, path) for path in (existing_file, *scoped_files)] == [
        True,
        False,
        False,
    ]
    assert result_df.count() == 1


def test_retained_table_is_removed_when_enclosing_scope_exits(spark):
    with workspace.scratch_scope(spark):
        with workspace.scratch_scope(spark) as retain:
            file = retain(
                workspace.materialize(spark.range(1), "numbers")
            ).inputFiles()[0]
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_jdbc_reads_are_partitioned_by_key_range(spark, rough_source, monkeypatch):
    calls = []
    ledger_df = read_table(spark, rough_source, LEDGER)

    def fake_load(_, **options):
        calls.append(options)
        return (
            spark.sql("SELECT 5, 900")
            if "query" in options
            else ledger_df.withColumn("valor", ledger_df.codigo)
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    with temporary_settings(spark, JDBC_SETTINGS):
        assert read_table(spark, JDBC_URL, LEDGER).schema == SCHEMAS[LEDGER]
    expected = dict(
        url=JDBC_URL,
        user="reader",
        partitionColumn="codigo",
        lowerBound=5,
        upperBound=900,
        numPartitions="4",
    )
    assert expected.items() <= calls[-1].items()


def test_page_ranges_are_contiguous_and_unbounded_at_both_ends():
    assert (
        database.page_predicates(0, 16)
        == database.page_predicates(900, 1)
        == ["true AND true"]
    )
    assert database.page_predicates(10, 3) == [
        "true AND ctid < '(3,0)'",
        "ctid >= '(3,0)' AND ctid < '(6,0)'",
        "ctid >= '(6,0)' AND true",
    ]


@pytest.mark.parametrize(
    ("fault", "steps"),
    [
        (None, "load DELETE INSERT commit"),
        ("load", "load"),
        ("doubled rows", "load"),
        ("INSERT", "load DELETE INSERT rollback"),
    ],
)
def test_target_table_is_replaced_atomically(
    spark, source_of, monkeypatch, fault, steps
):
    calls = []

    def record_call(call):
        calls.append(call)
        if call.split()[0] == fault:
            raise RuntimeError("a failure made up for the test")

    connection = SimpleNamespace(
        setAutoCommit=lambda enabled: enabled and record_call("autocommit"),
        createStatement=lambda: SimpleNamespace(execute=record_call),
        commit=lambda: record_call("commit"),
        rollback=lambda: record_call("rollback"),
        close=lambda: None,
    )
    monkeypatch.setattr(database, "connect", lambda *_: connection)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, **options: record_call(f"load {options['dbtable']}"),
    )
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *_, **__: spark.sql(f"SELECT {int(fault == 'doubled rows')}"),
    )
    with pytest.raises(RuntimeError) if fault else nullcontext():
        work_order_master_load(spark, source_of(), database_url=JDBC_URL)
    assert (
        " ".join(call.split()[0] for call in calls)
        == f"CREATE commit {steps} DROP commit"
    )
    staging_table = calls[0].split()[2]
    assert staging_table != "basegeneralcostos" and {
        f"load {staging_table}",
        f"DROP TABLE {staging_table}",
    } <= set(calls)


def test_only_scratch_tables_can_be_discarded(spark, rough_source):
    scratch_df = workspace.materialize(spark.range(1), "numbers")
    file = scratch_df.inputFiles()[0]
    workspace.discard(scratch_df)
    assert not files.exists(spark, file)
    with pytest.raises(KeyError):
        workspace.discard(read_table(spark, rough_source, LEDGER))


def publish_amounts(spark, folder, *row_counts):
    for row_count in row_counts:
        with VersionedDataset(spark, folder).replace() as version:
            version.write("rows", spark.range(row_count).selectExpr("2.5 AS valor"))


def test_cleanup_removes_only_superseded_versions(spark, tmp_path):
    def run_cleanup(keep):
        return sorted(
            superseded_edition_cleanup(spark, str(tmp_path), keep=keep).collect()
        )

    publish_amounts(spark, str(tmp_path), 1, 0, 3, 4)
    (tmp_path / "notes.txt").touch()
    with VersionedDataset(spark, str(tmp_path)).replace() as uncommitted_version:
        uncommitted_version.write("rows", spark.range(5))
        retained = [(3, "kept", 3, 3, 7.5), (4, "current", 4, 4, 10)]
        assert run_cleanup(keep=2) == [
            (1, "removed", 1, 0, 0),
            (2, "removed", 0, 0, 0),
            *retained,
        ]
        assert run_cleanup(keep=2) == retained
    assert (
        VersionedDataset(spark, str(tmp_path)).read().count() == 5
        and (tmp_path / "notes.txt").exists()
    )
    with pytest.raises(ValueError, match="at least 1"):
        run_cleanup(keep=0)


def test_cleanup_reports_but_does_not_remove_versions_from_earlier_runs(
    spark, output, monkeypatch
):
    publish_amounts(spark, output, 1)
    monkeypatch.setattr(files, "_made_in_this_run", set())
    publish_amounts(spark, output, 2, 3)
    states = sorted(
        values(
            superseded_edition_cleanup(spark, output), "edition", "state", "rows_after"
        )
    )
    assert states == [(1, "superseded", 1), (2, "removed", 0), (3, "current", 3)]


def test_cleanup_retains_batches_required_by_upsert_table(spark, output):
    table = UpsertTable(
        spark, output, "id bigint", keep_latest_by_key("id"), snapshot_every=3
    )
    for batch_id in range(5):
        table.upsert(spark.range(batch_id, batch_id + 1), batch_id)
    report_df = superseded_edition_cleanup(spark, output).orderBy("edition")
    assert values(report_df, "state") == [
        "removed",
        "removed",
        "kept",
        "kept",
        "current",
    ]
    assert sorted(values(table.read(), "id")) == [0, 1, 2, 3, 4]
