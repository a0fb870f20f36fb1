"""The duration model learns what durations depend on, keeps up with the mean where they depend on nothing, and covers every open case."""

from pyspark.sql import functions as F

from litigia.operators import model as ML
from litigia.plans import jobs


def test_model_learns_durations_that_depend_on_subject_and_state(spark):
    # cases made up for the test: 100 days a subject step and 30 a state step, give or take 10
    cases = spark.range(2000).selectExpr(
        "'subject ' || id % 5 AS assunto_especifico", "'state ' || id % 7 AS estado", "string(null) AS classe_judicial",
        "if(id % 3 = 0, null, 'size ' || id % 2) AS categoria_passivo", "'sector' AS setor_atuacao_passivo",
        "id % 4 > 0 AS finalizado", "200 + id % 5 * 100 + id % 7 * 30 + hash(id) % 11 AS tempo_processo_dias", "id",
    )
    rows = ML.training_rows(cases)
    train, held_out = rows.where("id % 11 > 1"), rows.where("id % 11 <= 1")
    mean = train.agg(F.avg("label")).first()[0]
    from_mean = held_out.agg(F.avg(F.abs(F.col("label") - mean))).first()[0]
    assert ML.mean_absolute_error(ML.fit_duration_model(train), held_out) < 0.1 * from_mean


def test_model_keeps_up_with_the_mean_on_held_out_cases(spark, data_root):
    # durations in these tables depend on none of the features, so no gain over the mean can be asked for
    gold = jobs.gold_frame(spark, f"{data_root}/sf0.1")
    rows = ML.training_rows(gold)
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    model = ML.fit_duration_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert ML.mean_absolute_error(model, test) <= baseline * 1.02


def test_estimates_cover_every_open_case(spark, data_root):
    gold = jobs.gold_frame(spark, f"{data_root}/odd")
    out = ML.duration_estimate_model(gold)
    assert out.count() == gold.where(~F.col("finalizado")).count()
    assert out.where(F.col("dias_estimados").isNull() | (F.col("dias_estimados") < 0)).count() == 0
