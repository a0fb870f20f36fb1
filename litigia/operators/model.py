"""Estimate of how long open cases will take, learnt from closed cases.

A Spark ML pipeline: each categorical feature (specific subject, state,
procedural class, defendant size class and sector) is indexed and one-hot
encoded, and a ridge linear regression predicts the duration in days.
Training is a distributed aggregation of the normal equations, so it
scales with the rows and not with a driver-side sample. Closed cases with
a negative duration (last movement before filing) are data errors and are
not learnt from; estimates are never below zero.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("assunto_especifico", "estado", "classe_judicial", "categoria_passivo", "setor_atuacao_passivo")


def training_rows(gold: DataFrame) -> DataFrame:
    """Closed cases with a known, non-negative duration, labelled with it."""
    d = F.col("tempo_processo_dias")
    return gold.where(F.col("finalizado") & d.isNotNull() & (d >= 0)).withColumn("label", d.cast("double"))


def fit_duration_model(train: DataFrame, features=FEATURES, reg_param: float = 0.1) -> PipelineModel:
    """Fit the encoding pipeline and the regression on labelled rows."""
    indexed = [f"{c}_idx" for c in features]
    encoded = [f"{c}_vec" for c in features]
    stages = [StringIndexer(inputCol=c, outputCol=i, handleInvalid="keep") for c, i in zip(features, indexed)]
    stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=encoded, outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0))
    return Pipeline(stages=stages).fit(train)


def estimate_open_durations(gold: DataFrame, model: PipelineModel, features=FEATURES) -> DataFrame:
    """Every open case with its estimated total duration in days."""
    open_cases = gold.where(~F.col("finalizado"))
    scored = model.transform(open_cases)
    return scored.select(
        "numero_processo",
        *features,
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("dias_estimados"),
    )


def mean_absolute_error(model: PipelineModel, rows: DataFrame) -> float:
    scored = model.transform(rows)
    return scored.agg(F.avg(F.abs(F.greatest("prediction", F.lit(0.0)) - F.col("label")))).first()[0]


def duration_estimate_model(gold: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Fit on all closed cases and estimate every open case."""
    model = fit_duration_model(training_rows(gold), reg_param=reg_param)
    return estimate_open_durations(gold, model)
