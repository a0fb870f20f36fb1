"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from litigia.operators import reports as Q
from litigia.plans import jobs
from litigia.plans import medallion as M

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def nodes(plan: str, name: str) -> int:
    """Number of operators called `name` in a formatted plan (its numbered detail lines)."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


def test_pipeline_runs_without_python(spark, data_root):
    tables = f"{data_root}/sf0.01"
    silver = M.build_silver(jobs.bronze_frame(spark, tables))
    companies, establishments = jobs.registries(spark, tables)
    plan = plan_of(M.build_gold(jobs.silver_stored(spark, tables), companies, establishments))
    for text in (plan_of(silver), plan):
        assert not any(node in text for node in PYTHON_NODES)
    # profiles are counted and small here, so both enrichments are broadcast joins without a shuffle of the cases
    assert nodes(plan, "BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_lookup_pushes_the_root_to_the_scan(spark, data_root):
    plan = plan_of(Q.cases_by_cnpj(jobs.gold_frame(spark, f"{data_root}/sf0.01"), "99.900.201/0001-31"))
    assert "EqualTo(cnpj_base_passivo,99900201)" in plan


def test_scans_read_only_the_columns_used(spark, data_root):
    plan = plan_of(Q.duration_stats(jobs.gold_frame(spark, f"{data_root}/sf0.01")))
    assert "ReadSchema: struct<tempo_processo_dias:bigint,finalizado:boolean>" in plan


def test_top_k_plans(spark, data_root):
    gold = jobs.gold_frame(spark, f"{data_root}/sf0.01")
    assert "TakeOrderedAndProject" in plan_of(Q.top_defendants(gold))
    per_state = plan_of(Q.top_defendants_by_state(gold))
    # the per-state limit is applied before and after the shuffle
    assert nodes(per_state, "WindowGroupLimit") == 2


def test_aggregations_combine_before_the_shuffle(spark, data_root):
    plan = plan_of(Q.cases_by_state(jobs.gold_frame(spark, f"{data_root}/sf0.01")))
    assert nodes(plan, "HashAggregate") == 2
