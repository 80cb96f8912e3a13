"""Check that every job expressible in SQL matches its reference query on realistic, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cuadre.catalog import JOBS
from cuadre.plans.audits import sql as audits
from cuadre.plans.chat import sql as chat
from cuadre.plans.closing import sql as closing
from cuadre.plans.expenses import sql as expenses
from cuadre.plans.ledger import sql as ledger
from cuadre.plans.staff import sql as staff
from cuadre.plans.treasury import sql as treasury
from cuadre.plans.workorders import sql as workorders
from cuadre.session import temporary_settings
from tests.compare import assert_matches_sql

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (audits, chat, closing, expenses, ledger, staff, treasury, workorders)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}
SQL_STATEMENTS["guarded_sql"] = SQL_STATEMENTS.pop("invoiced_per_report_and_category")


@pytest.fixture(scope="module", params=["realistic", "rough", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, sample_tables, rough_source, source_of):
    """Yield a comparison future per selected job. They run concurrently, as one small job leaves most cores idle."""
    source = {
        "realistic": sample_tables("sf0.01"),
        "rough": rough_source,
        "empty": source_of(),
    }[tables]
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_to_sql(job):
        return assert_matches_sql(JOBS[job](spark, source), SQL_STATEMENTS[job], source)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            job: pool.submit(compare_to_sql, job)
            for job in SQL_STATEMENTS
            if job in selected_jobs
        }


@pytest.mark.parametrize("job", SQL_STATEMENTS)
def test_job_matches_reference_sql(tables, comparisons, job):
    row_count = comparisons[job].result()
    assert (
        row_count > 0 or tables == "empty"
    ), "these tables give the job nothing to get wrong"


@pytest.mark.parametrize(
    "job", ["account_statement_by_line", "expense_lines_report", "establishment_report"]
)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    spark, rough_source, job
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert assert_matches_sql(
            JOBS[job](spark, rough_source), SQL_STATEMENTS[job], rough_source
        )
