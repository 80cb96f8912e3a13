"""Test that results are unchanged when lost shuffle output is recomputed, as after an executor failure."""

import pytest

from cuadre.plans.expenses.lines import expense_lines_short
from cuadre.plans.ledger.settlement import advance_expense_matching
from cuadre.plans.ledger.statements import build_line_statement
from cuadre.plans.staff.organization import manager_balance_rollup
from cuadre.session import temporary_settings
from cuadre.sources.schemas import ADVANCES, LEDGER, REPORTS
from cuadre.sources.tables import read_tables
from tests.compare import assert_same_rows

MULTI_TASK_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def statement(spark, source):
    return build_line_statement(*read_tables(spark, source, LEDGER, ADVANCES, REPORTS))


def get_shuffle_ids(tracker):
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


@pytest.mark.parametrize(
    "job",
    [statement, expense_lines_short, advance_expense_matching, manager_balance_rollup],
)
def test_results_are_unchanged_after_losing_half_of_shuffle_outputs(
    spark, rough_source, job
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    with temporary_settings(spark, MULTI_TASK_SHUFFLE_CONF):
        result_df = job(spark, rough_source)
        existing_shuffle_ids = get_shuffle_ids(tracker)
        expected = result_df.collect()
        shuffle_ids = get_shuffle_ids(tracker) - existing_shuffle_ids
        output_counts = {
            shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }
        for shuffle_id, num_outputs in output_counts.items():
            for map_index in range(0, num_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
        remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
        assert remaining_outputs <= sum(output_counts.values()) / 2
        assert_same_rows(result_df.collect(), expected)
        assert sum(map(tracker.getNumAvailableOutputs, shuffle_ids)) > remaining_outputs
