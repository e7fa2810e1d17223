"""Idempotency tests: rerunning a job on the same root directory must give the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starload.jobs import JOBS
from starload.plans.summary import SalesSummary
from starload.sqltext import load_statement
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_same_table,
    to_multiset,
    day,
    run_sql,
    write_inputs,
)

RERUNNABLE_JOBS = [
    "bucketed_order_tables",
    "cdc_window_extract",
    "configured_dimension_merge",
    "customer_bulk_insert",
    "customer_dimension_load",
    "customer_snapshot_import",
    "customer_text_load",
    "daily_load_from_source",
    "daily_load_from_text",
    "daily_product_pair_load",
    "daily_sales_fact_load",
    "dimension_interval_repair",
    "dimension_rollback",
    "dropped_lines_report",
    "fact_history_backfill",
    "fact_rekey_after_compaction",
    "order_dimension_load",
    "order_incremental_import",
    "order_lines_flat_export",
    "order_staging_dedup",
    "order_text_load",
    "pair_history_backfill",
    "product_dimension_load",
    "sales_summary_upsert",
    "source_query_import",
    "stale_fact_key_repair",
    "stream_customer_dimension",
    "stream_fact_load",
    "stream_hourly_sales",
    "stream_order_dimension",
    "stream_order_staging",
    "stream_product_pairs",
    "unused_version_purge",
    "warehouse_catalog_init",
    "warehouse_initial_load",
]


@pytest.fixture(scope="module")
def both_runs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("reruns")
    data_dir = write_inputs(base_dir / "inputs", **generate_edge_case_tables(seed=3))

    def run_twice(job: str) -> list:
        return [
            to_multiset(JOBS[job](spark, data_dir, root=str(base_dir / job)))
            for _ in range(2)
        ]

    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(run_twice, job) for job in RERUNNABLE_JOBS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", RERUNNABLE_JOBS)
def test_job_is_idempotent(both_runs, job):
    first_run, second_run = both_runs[job].result()
    assert first_run and first_run == second_run


def test_sales_summary_resumes_after_failure(spark, small_data, folder, monkeypatch):
    original_apply = SalesSummary.apply

    def fail_after_second_batch(summary, batch, lines):
        original_apply(summary, batch, lines)
        if len(summary.applied_batches()) == 2:
            raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(SalesSummary, "apply", fail_after_second_batch)
        JOBS["sales_summary_upsert"](spark, small_data, root=folder.path)
    assert SalesSummary(folder).applied_batches() == [
        day("2024-02-29"),
        day("2024-03-01"),
    ]
    resumed_df = JOBS["sales_summary_upsert"](spark, small_data, root=folder.path)
    assert_same_table(
        resumed_df.toArrow(),
        run_sql(load_statement("sales_summary_upsert"), small_data),
    )
