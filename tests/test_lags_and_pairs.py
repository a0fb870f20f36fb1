"""Filing lags and repeated disputes against the reference SQL."""

import pytest
from helpers import assert_columns, assert_same, duck_connection

from litigia.operators.analytics_sql import REPEAT_PLAINTIFF_DEFENDANT_PAIRS_SQL
from litigia.operators.history_sql import FILING_LAG_BY_STATE_SQL
from litigia.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filing_lag_by_state(spark, data_root, scale):
    got = jobs.filing_lag_by_state(spark, f"{data_root}/{scale}")
    assert_columns(got, "estado string, casos bigint, n bigint, mediana_dias double, p90_dias double")
    assert_same(got, duck_connection(f"{data_root}/{scale}").sql(FILING_LAG_BY_STATE_SQL).fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repeat_plaintiff_defendant_pairs(spark, data_root, scale):
    got = jobs.repeat_plaintiff_defendant_pairs(spark, f"{data_root}/{scale}")
    assert_columns(
        got, "cnpj_base_ativo string, cnpj_base_passivo string, casos bigint, primeiro_ano bigint, ultimo_ano bigint"
    )
    assert_same(got, duck_connection(f"{data_root}/{scale}").sql(REPEAT_PLAINTIFF_DEFENDANT_PAIRS_SQL).fetchall())
