"""Refresh of every dashboard report over one shared gold table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from litigia.operators import reports as Q
from litigia.sources.layers import LayerStore

# The reports the dashboard shows, with the parameters it uses, by the table they read.
CASE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "severity_heatmap": Q.severity_heatmap,
    "severity_by_state": Q.severity_by_state,
    "cases_by_year": Q.cases_by_year,
    "subject_distribution": lambda g: Q.subject_distribution(g, 15),
    "financial_risk_summary": Q.financial_risk_summary,
    "closure_rate_by_state": Q.closure_rate_by_state,
    "cases_by_sector": Q.cases_by_sector,
    "duration_by_subject": Q.duration_by_subject,
    "cases_by_company_size": Q.cases_by_company_size,
    "duration_by_size_and_subject": Q.duration_by_size_and_subject,
}
DEFENDANT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "top_defendants": lambda g: Q.top_defendants(g, 10),
    "top_defendants_by_state": lambda g: Q.top_defendants_by_state(g, 10),
    "ranked_states": Q.ranked_states,
    "state_top_defendants": lambda g: Q.state_top_defendants(g, "PA", 10),
    "top_company_subjects": lambda g: Q.top_company_subjects(g, 5, 50),
}
GOLD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {"duration_stats": Q.duration_stats}
DASHBOARD_REPORTS = GOLD_REPORTS | CASE_REPORTS | DEFENDANT_REPORTS


def refresh_dashboard(spark: SparkSession, gold: DataFrame, store: LayerStore, parallel_jobs: int = 4) -> DataFrame:
    """Compute every dashboard report from one gold table and publish each one atomically.

    Gold is scanned three times, whatever the number of reports: for two
    tables of counts, which are stored beside the reports and which most of
    them add up, and for the exact percentiles of the durations. `gold`
    should be the stored gold layer, so that each scan reads only the
    columns it needs. The reports are submitted as concurrent Spark jobs
    from a few driver threads, so small reports do not wait for each other.
    Returns one row per report with its stored row count.
    """

    def publish(name: str, table: DataFrame) -> DataFrame:
        store.write(name, table)
        return store.read(name)

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        cases = pool.submit(publish, "case_counts", Q.case_counts(gold))
        defendants = pool.submit(publish, "defendant_counts", Q.defendant_counts(gold))
        sources = ((gold, GOLD_REPORTS), (cases.result(), CASE_REPORTS), (defendants.result(), DEFENDANT_REPORTS))
        jobs = [(name, pool.submit(publish, name, report(table))) for table, reports in sources for name, report in reports.items()]
        counts = [(name, job.result().count()) for name, job in jobs]
    return spark.createDataFrame(counts, "relatorio string, linhas bigint")
