"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds `raw_cases.parquet`, `company_registry.parquet` and
`establishment_registry.parquet`. Jobs that store tables write under a
fresh run folder inside the session's shared folder (see
`litigia.session.shared_dir`) unless an output folder is given.

Report jobs read a stored gold layer, as a dashboard or an API would: the
first report over a given version of the input builds gold and publishes
it under the shared folder, keyed by a fingerprint of the input files;
later reports over the same input read it. The pipeline jobs
(`build_*`, `run_medallion`) always rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litigia.operators import analytics as A
from litigia.operators import approx as X
from litigia.operators import graph as G
from litigia.operators import cases as C
from litigia.operators import history as H
from litigia.operators import model as ML
from litigia.operators import parties as P
from litigia.operators import quality as Qa
from litigia.operators import registry as R
from litigia.operators import reports as Q
from litigia.plans import dashboard as D
from litigia.plans import medallion as M
from litigia.plans import upserts as U
from litigia.sources import export as E
from litigia.schemas import GOLD
from litigia.streaming import cases as S
from litigia.session import ensure_checkpoint_dir, new_run_dir, shared_dir
from litigia.sources.layers import LayerStore, SharedFiles, VersionConflict, input_fingerprint
from litigia.sources.tables import (
    read_company_registry,
    read_establishment_registry,
    read_raw_cases,
    table_path,
)


def raw_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_cases(spark, table_path(tables_dir, "raw_cases"))


def registries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_company_registry(spark, table_path(tables_dir, "company_registry")),
        read_establishment_registry(spark, table_path(tables_dir, "establishment_registry")),
    )


def bronze_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.build_bronze(raw_cases(spark, tables_dir))


def silver_frame(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return M.build_silver(bronze_frame(spark, tables_dir), keep=keep)


def _code_version() -> str:
    """Digest of the library's source: stored derived layers are rebuilt whenever the code changes."""
    import hashlib
    from pathlib import Path

    digest = hashlib.sha256()
    root = Path(__file__).resolve().parent.parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode("utf-8"))
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


# Part of the key of stored derived layers.
RULES_VERSION = _code_version()
INPUT_TABLES = ("raw_cases", "company_registry", "establishment_registry")


def derived_store(spark: SparkSession, tables_dir: str, name: str) -> LayerStore:
    """The store holding layer `name` derived from the current version of the input tables."""
    key = input_fingerprint(spark, [table_path(tables_dir, t) for t in INPUT_TABLES], salt=f"{RULES_VERSION}|{name}")
    return LayerStore(spark, f"{shared_dir(spark)}/litigia/derived/{key}")


def stored_layer(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    """The layer `name` derived from the tables in `tables_dir`, built once and then read back.

    The layer is published atomically under the shared folder, keyed by the
    input files' fingerprint, so concurrent or later jobs over the same
    input reuse it and a change of input builds a new one.
    """
    store = derived_store(spark, tables_dir, name)
    if not store.exists(name):
        try:
            store.write(name, build())
        except VersionConflict:
            pass  # another job over the same input stored the same layer first
    return store.read(name)


# Extra bronze columns kept in the stored silver layer, for lineage and for
# the jobs that need the raw filing text or status.
SILVER_EXTRAS = ("arquivo_origem", "linha_planilha", "extraido_em", "data_distribuicao_raw", "status_raw")
LINEAGE = ("arquivo_origem", "linha_planilha")


def silver_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver layer of the input with the SILVER_EXTRAS columns in front, built from stored bronze if there is one."""

    def build() -> DataFrame:
        stored = derived_store(spark, tables_dir, "bronze")
        bronze = stored.read("bronze") if stored.exists("bronze") else bronze_frame(spark, tables_dir)
        return M.build_silver(bronze, keep=SILVER_EXTRAS)

    return stored_layer(spark, tables_dir, "silver+extras", build)


def gold_with_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored gold layer, built from the stored silver, with the scrape identity in front.

    Rows are ordered by defendant root inside each file, so root lookups
    skip row groups.
    """

    def build() -> DataFrame:
        silver = silver_with_extras(spark, tables_dir).select(*LINEAGE, *[n for n, _ in M.SILVER_COLUMNS])
        companies, establishments = registries(spark, tables_dir)
        gold = M.build_gold(silver, companies, establishments, keep=LINEAGE)
        return gold.sortWithinPartitions("cnpj_base_passivo")

    return stored_layer(spark, tables_dir, "gold+lineage", build)


def gold_frame(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored gold layer of the input (see `stored_layer`); `keep` may add lineage columns."""
    unknown = set(keep) - set(LINEAGE)
    if unknown:
        raise ValueError(f"gold keeps only {LINEAGE}, not {sorted(unknown)}")
    return gold_with_lineage(spark, tables_dir).select(*keep, *[f.name for f in GOLD.fields])


# Pipeline stages -------------------------------------------------------------


def build_bronze(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw cases to bronze, stored atomically; returns the stored layer."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "medallion"))
    store.write("bronze", bronze_frame(spark, tables_dir))
    return store.read("bronze")


def build_silver(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze to silver, stored atomically; returns the stored layer."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "medallion"))
    store.write("silver", silver_frame(spark, tables_dir))
    return store.read("silver")


def build_gold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver and both registries to gold, stored atomically; returns the stored layer."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "medallion"))
    silver = silver_frame(spark, tables_dir)
    store.write("silver", silver)
    companies, establishments = registries(spark, tables_dir)
    store.write("gold", M.build_gold(store.read("silver"), companies, establishments))
    return store.read("gold")


def run_medallion(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze, silver and gold in order, each stored and read back; one row count per layer."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "medallion"))
    return M.run_medallion(
        spark,
        table_path(tables_dir, "raw_cases"),
        table_path(tables_dir, "company_registry"),
        table_path(tables_dir, "establishment_registry"),
        store,
    )


def layer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the stored bronze, silver and gold layers and the silver filing-year range."""
    bronze = stored_layer(spark, tables_dir, "bronze", lambda: bronze_frame(spark, tables_dir))
    return M.layer_summary(bronze, silver_stored(spark, tables_dir), gold_frame(spark, tables_dir))


# Reports over gold -------------------------------------------------------------


def cases_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cases_by_state(gold_frame(spark, tables_dir))


def severity_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.severity_heatmap(gold_frame(spark, tables_dir))


def subject_distribution(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return Q.subject_distribution(gold_frame(spark, tables_dir), limit)


def subjects_by_company(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return Q.subjects_by_company(gold_frame(spark, tables_dir), limit)


def top_defendants_by_state(spark: SparkSession, tables_dir: str, limit: int = 5) -> DataFrame:
    return Q.top_defendants_by_state(gold_frame(spark, tables_dir), limit)


def duration_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duration_by_subject(gold_frame(spark, tables_dir))


def cases_by_cnpj(spark: SparkSession, tables_dir: str, cnpj_input: str = "99.900.201/0001-31") -> DataFrame:
    return Q.cases_by_cnpj(gold_frame(spark, tables_dir), cnpj_input)


def financial_risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.financial_risk_summary(gold_frame(spark, tables_dir))


def top_defendants(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    return Q.top_defendants(gold_frame(spark, tables_dir), limit)


def closure_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.closure_rate_by_state(gold_frame(spark, tables_dir))


def duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duration_stats(gold_frame(spark, tables_dir))


def cases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cases_by_year(gold_frame(spark, tables_dir))


def cases_by_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cases_by_company_size(gold_frame(spark, tables_dir))


def duration_by_size_and_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duration_by_size_and_subject(gold_frame(spark, tables_dir))


def cases_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.cases_by_sector(gold_frame(spark, tables_dir))


def top_company_subjects(spark: SparkSession, tables_dir: str, top_n: int = 5) -> DataFrame:
    return Q.top_company_subjects(gold_frame(spark, tables_dir), top_n)


def state_top_defendants(spark: SparkSession, tables_dir: str, estado: str = "PA") -> DataFrame:
    return Q.state_top_defendants(gold_frame(spark, tables_dir), estado)


def severity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.severity_by_state(gold_frame(spark, tables_dir))


def ranked_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.ranked_states(gold_frame(spark, tables_dir))


# Further analyses over gold -------------------------------------------------------


def case_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.case_risk_labels(gold_frame(spark, tables_dir))


def court_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.court_workload(gold_frame(spark, tables_dir))


def cases_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cases_by_class(gold_frame(spark, tables_dir))


def closure_rate_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.closure_rate_by_size(gold_frame(spark, tables_dir))


def cases_by_state_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cases_by_state_and_year(gold_frame(spark, tables_dir))


def subject_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.subject_trend_by_year(gold_frame(spark, tables_dir))


def sector_severity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sector_severity_matrix(gold_frame(spark, tables_dir))


def duration_percentiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duration_percentiles_by_state(gold_frame(spark, tables_dir))


def agency_plaintiff_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.agency_plaintiff_share(gold_frame(spark, tables_dir))


def public_vs_private_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.public_vs_private_by_state(gold_frame(spark, tables_dir))


def risk_exposure_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.risk_exposure_by_sector(gold_frame(spark, tables_dir))


def multi_state_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.multi_state_defendants(gold_frame(spark, tables_dir))


def top_high_severity_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_high_severity_defendants(gold_frame(spark, tables_dir))


def company_litigation_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.company_litigation_profile(gold_frame(spark, tables_dir))


def plaintiff_defendant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.plaintiff_defendant_pairs(gold_frame(spark, tables_dir))


def lawyer_caseload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.lawyer_caseload(gold_frame(spark, tables_dir))


def defense_counsel_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.defense_counsel_by_company(gold_frame(spark, tables_dir))


def yoy_filings_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yoy_filings_by_state(gold_frame(spark, tables_dir))


def defendant_concentration_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return A.defendant_concentration_by_state(gold_frame(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.status_transitions(raw_cases(spark, tables_dir))


def silver_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver layer of the input (see `stored_layer`)."""
    return silver_with_extras(spark, tables_dir).select(*[n for n, _ in M.SILVER_COLUMNS])


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry profile per litigating company root."""
    companies, establishments = registries(spark, tables_dir)
    return R.company_profiles(R.litigant_roots(silver_stored(spark, tables_dir)), companies, establishments)


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.enrichment_coverage(gold_frame(spark, tables_dir), company_profiles(spark, tables_dir))


def monthly_filings_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly filings per state over the silver rows, with the filing date parsed as in the case timeline."""
    silver = silver_with_extras(spark, tables_dir)
    filings = silver.select("estado", C.parse_filing_date("data_distribuicao_raw").alias("data_distribuicao"))
    return A.monthly_filings_rolling(filings)


# Raw history and data quality ---------------------------------------------------


def classify_party_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party type of each side of every distinct scraped row."""
    raw = raw_cases(spark, tables_dir)
    return raw.select(
        "arquivo_origem",
        "linha_planilha",
        P.classify_party_type("polo_ativo").alias("tipo_parte_ativa"),
        P.classify_party_type("polo_passivo").alias("tipo_parte_passiva"),
    ).distinct()


def case_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.case_timeline(bronze_frame(spark, tables_dir))


def duplicate_case_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.duplicate_case_numbers(raw_cases(spark, tables_dir))


def filing_lag_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.filing_lag_by_state(bronze_frame(spark, tables_dir))


def repeat_plaintiff_defendant_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_plaintiff_defendant_pairs(silver_frame(spark, tables_dir))


def latest_case_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_case_snapshot(raw_cases(spark, tables_dir))


def case_status_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status history of every case, stored in `out_dir`.

    The scrapes are merged in order of time, a year at once: only the
    cases they touch are renumbered and written. Merging scrapes already in
    the stored history changes nothing.
    """
    history = U.StatusHistoryStore(spark, out_dir or new_run_dir(spark, "history"))
    for _, scrapes in U.monthly_batches(raw_cases(spark, tables_dir), months=12):
        history.merge(scrapes)
    return history.read()


def stale_open_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open cases idle for more than a year before 2025-01-01, judged on each case's latest scrape."""
    latest = H.latest_rows(raw_cases(spark, tables_dir)).drop("_key", "versoes")
    silver = M.build_silver(M.build_bronze(latest), keep=("status_raw",))
    return H.stale_open_cases(silver)


def unmatched_litigant_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    companies, _ = registries(spark, tables_dir)
    return Qa.unmatched_litigant_roots(silver_stored(spark, tables_dir), companies)


def ingest_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qa.ingest_batch_audit(raw_cases(spark, tables_dir))


def validate_contract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check silver against the case record contract; store valid rows and a quarantine; return the check."""
    ensure_checkpoint_dir(spark)
    store = LayerStore(spark, out_dir or new_run_dir(spark, "contract"))
    checked = Qa.validate_contract(silver_stored(spark, tables_dir)).checkpoint()
    store.write("silver_valid", Qa.apply_contract_defaults(checked))
    store.write("silver_quarantine", Qa.quarantine(checked))
    return checked.select("numero_processo", "estado", "violacoes", "valido")


# Graphs, sketches and samples -------------------------------------------------------


def litigant_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return G.litigant_network_components(gold_frame(spark, tables_dir))


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return G.company_name_variants(gold_frame(spark, tables_dir))


def approx_distinct_defendants_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_distinct_defendants_by_state(gold_frame(spark, tables_dir))


def approx_duration_quantiles_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_duration_quantiles_by_subject(gold_frame(spark, tables_dir))


def approx_top_defendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return X.approx_top_defendants(gold_frame(spark, tables_dir))


def stratified_case_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    gold = gold_frame(spark, tables_dir, keep=("arquivo_origem", "linha_planilha"))
    return X.stratified_case_sample(gold, fraction, seed)


# Streaming over the scraped rows ------------------------------------------------------
# Each job reads the table raw_cases.parquet as a file stream, runs until
# everything available is processed, and returns the sink's current content.


def _stream_paths(spark: SparkSession, job: str) -> S.StreamPaths:
    root = new_run_dir(spark, job)
    return S.StreamPaths(output=f"{root}/out", checkpoint=f"{root}/checkpoint")


def raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`raw_cases.parquet` as a stream, whether it is one file or a folder of part files."""
    path = table_path(tables_dir, "raw_cases")
    if SharedFiles(spark, path).is_folder(path):
        return S.raw_case_stream(spark, path, pattern="*")
    return S.raw_case_stream(spark, tables_dir, pattern="raw_cases.parquet")


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream_bronze")
    S.start_bronze_ingest(raw_stream(spark, tables_dir), paths)
    return S.read_bronze_ingest(spark, paths)


def stream_cases_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream_cases_by_state")
    S.start_cases_by_state(raw_stream(spark, tables_dir), paths)
    return S.read_cases_by_state(spark, paths)


def stream_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream_latest_status")
    S.start_latest_status(raw_stream(spark, tables_dir), paths)
    return S.read_latest_status(spark, paths)


def stream_scrape_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream_scrape_volume")
    S.start_scrape_volume(raw_stream(spark, tables_dir), paths)
    return S.read_scrape_volume(spark, paths)


def stream_new_defendant_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = _stream_paths(spark, "stream_defendant_alerts")
    S.start_new_defendant_alerts(raw_stream(spark, tables_dir), paths)
    return S.read_new_defendant_alerts(spark, paths)


def stream_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    paths = _stream_paths(spark, "stream_medallion")
    companies, establishments = registries(spark, tables_dir)
    profiles = S.registry_profiles(companies, establishments).checkpoint()
    S.start_medallion(raw_stream(spark, tables_dir), profiles, paths)
    return S.read_medallion_gold(spark, paths)


# Exports, dashboard and upserts ----------------------------------------------------------


def export_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The duration statistics written as JSON Lines and read back."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "export"))
    return E.export_records(Q.duration_stats(gold_frame(spark, tables_dir)), store, "duration_stats")


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every dashboard report over one shared gold table, each published atomically; row counts per report."""
    store = LayerStore(spark, out_dir or new_run_dir(spark, "dashboard"))
    return D.refresh_dashboard(spark, gold_frame(spark, tables_dir), store)


def merge_case_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw cases merged month by month into the current case table, up to six months a commit; returns its silver view."""
    upserts = U.CaseUpsertStore(spark, out_dir or new_run_dir(spark, "upserts"))
    raw = read_raw_cases(spark, table_path(tables_dir, "raw_cases"), min_partitions=1)
    batches = U.monthly_batches(raw)
    for first in range(0, len(batches), 6):
        upserts.merge_all(batches[first : first + 6])
    return upserts.current_silver()


def duration_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated duration in days of every open case, learnt from the closed ones."""
    return ML.duration_estimate_model(gold_frame(spark, tables_dir))
