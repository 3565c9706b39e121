"""Retention jobs over one table folder: labels, features, the balanced model,
its coefficients and scores, and the marketing report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import retention as rt
from cadenza.operators import star
from cadenza.plans.star_queries import DEFAULT_AS_OF
from cadenza.session import fresh_dir, work_dir
from cadenza.sources import files
from cadenza.sources.tables import SourceTables


def _labels(spark: SparkSession, base_dir: str, as_of: dt.date) -> DataFrame:
    src = SourceTables(spark, base_dir)
    acquisition = star.acquisition_facts(src.usuario, src.ubicacion,
                                         star.calendar_days(src.fecha, as_of))
    return rt.labels(acquisition, star.interaction_facts(src))


def retention_labels(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                     ) -> DataFrame:
    return _labels(spark, base_dir, as_of)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort that listens in every later month."""
    work_dir(spark)
    src = SourceTables(spark, base_dir)
    facts = star.interaction_facts(src).select("id_usuario", "fecha").distinct().checkpoint()
    return rt.cohorts(src.usuario, facts)


def retention_features(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                       ) -> DataFrame:
    return rt.active_features(_labels(spark, base_dir, as_of))


def class_balance(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                  ) -> DataFrame:
    return rt.class_balance(_labels(spark, base_dir, as_of))


def retention_split(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                    ) -> DataFrame:
    return rt.split(_labels(spark, base_dir, as_of)).select("id_usuario", "conjunto")


class RetentionRun:
    """One fitted retention model with the rows it was fitted on."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date,
                 model_dir: str | None = None):
        labelled = _labels(spark, base_dir, as_of).checkpoint(eager=True)
        self.spark = spark
        self.labelled = labelled
        self.split = rt.split(labelled)
        self.model = rt.train(self.split, rt.class_balance(labelled))
        self.model_path = model_dir or fresh_dir(spark, "retention-model")
        self.model.write().save(self.model_path)


def retention_model_train(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                          ) -> DataFrame:
    run = RetentionRun(spark, base_dir, as_of)
    return rt.training_summary(run.model, run.split)


def retention_coefficients(spark: SparkSession, base_dir: str,
                           as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return rt.coefficient_report(spark, RetentionRun(spark, base_dir, as_of).model)


def retention_scores(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                     ) -> DataFrame:
    run = RetentionRun(spark, base_dir, as_of)
    return rt.scores(run.model, run.labelled).select("id_usuario", "Score_Retencion")


def retention_report(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Score every signed-up user and return the report.

    Written as CSV to ``out_dir``, all from one fitted model: the report in ``reporte``, the
    coefficients in ``coeficientes`` and the users per marketing action in ``acciones``.
    """
    run = RetentionRun(spark, base_dir, as_of)
    out_dir = out_dir or fresh_dir(spark, "retention-report")
    path = f"{out_dir}/reporte"
    scored = rt.report(rt.scores(run.model, run.labelled))
    files.write_report_csv(scored, path)
    reported = files.read_report_csv(spark, path, scored.schema)
    files.write_report_csv(rt.coefficient_report(spark, run.model), f"{out_dir}/coeficientes")
    files.write_report_csv(rt.action_distribution(reported), f"{out_dir}/acciones")
    return reported


def action_distribution(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF
                        ) -> DataFrame:
    run = RetentionRun(spark, base_dir, as_of)
    return rt.action_distribution(rt.report(rt.scores(run.model, run.labelled)))
