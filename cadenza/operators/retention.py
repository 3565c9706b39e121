"""Retention scoring: labels, one-hot features, balanced logistic regression, scores
and the marketing action per user.

A user is retained when any accepted fact falls on a day after the sign-up day.
The latest fact day per user is aggregated *before* joining to the sign-ups, so the
fact table is reduced to one row per user before any join.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.bands import marketing_action
from cadenza.functions.dates import weekday_es
from cadenza.functions.hashing import split_label

FEATURES = ["pais", "sistema_operativo", "dia_semana"]
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def labels(acquisition: DataFrame, facts: DataFrame) -> DataFrame:
    """(id_usuario, pais, sistema_operativo, dia_semana, retencion_24h) per sign-up."""
    last_day = facts.groupBy("id_usuario").agg(F.max("fecha").alias("_ultimo"))
    joined = acquisition.join(last_day, "id_usuario", "left")
    retained = F.coalesce((F.col("_ultimo") > F.col("fecha")).cast("int"), F.lit(0))
    return joined.select("id_usuario", "pais", F.lit("N/A").alias("sistema_operativo"),
                         weekday_es("fecha").alias("dia_semana"),
                         retained.alias("retencion_24h"))


def cohorts(users: DataFrame, facts: DataFrame) -> DataFrame:
    """How much of each monthly sign-up cohort listens in each later month.

    One row per cohort and month from the cohort's own (or the first with facts, if later) to the
    last with facts, months without activity included. Users without a sign-up time are left out.
    """
    joined = users.where("created_at is not null").select(
        "id_usuario", F.trunc("created_at", "month").alias("cohorte"))
    active = facts.select("id_usuario", F.trunc("fecha", "month").alias("mes")).distinct()
    counted = active.join(joined, "id_usuario").groupBy("cohorte", "mes").agg(
        F.count(F.lit(1)).alias("activos"))
    span = facts.agg(F.trunc(F.min("fecha"), "month").alias("first"),
                     F.trunc(F.max("fecha"), "month").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    months = joined.groupBy("cohorte").agg(F.count(F.lit(1)).alias("usuarios")).where(
        F.col("cohorte") <= last).select("cohorte", "usuarios", F.explode(F.sequence(
            F.greatest("cohorte", first), last, F.expr("interval 1 month"))).alias("mes"))
    return months.join(counted, ["cohorte", "mes"], "left").select(
        "cohorte", F.months_between("mes", "cohorte").cast("int").alias("mes_relativo"),
        "usuarios", F.coalesce("activos", F.lit(0)).alias("activos"),
        (F.coalesce("activos", F.lit(0)) / F.col("usuarios")).alias("retencion"))


def active_features(labelled: DataFrame) -> DataFrame:
    """(id_usuario, activas, n_columnas): the levels a user switches on."""
    n_levels = labelled.select(F.countDistinct("pais").alias("a"),
                               F.countDistinct("sistema_operativo").alias("b"),
                               F.countDistinct("dia_semana").alias("c")).first()
    total = int(n_levels["a"] + n_levels["b"] + n_levels["c"])
    names = F.array_sort(F.filter(F.array(*[
        F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{c}_"), F.col(c))) for c in FEATURES]),
        lambda x: x.isNotNull()))
    return labelled.select("id_usuario", names.alias("activas"),
                           F.lit(total).cast("int").alias("n_columnas"))


def class_balance(labelled: DataFrame, label: str = "retencion_24h") -> DataFrame:
    """Counts per class and balanced weights n / (classes x count); one class fails."""
    counts = labelled.groupBy(label).count().collect()
    if len(counts) < 2:
        raise ValueError(f"training needs two classes of {label}; found {len(counts)}")
    n = sum(r["count"] for r in counts)
    rows = [(int(r[label]), int(r["count"]), n / (len(counts) * r["count"])) for r in counts]
    spark = labelled.sparkSession
    return spark.createDataFrame(rows, "clase int, usuarios bigint, peso double")


def split(labelled: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION
          ) -> DataFrame:
    return labelled.withColumn("conjunto", split_label(F.col("id_usuario"), seed, fraction))


def _encoder_stages():
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES],
                            outputCols=[f"{c}_vec" for c in FEATURES], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    return indexers, encoder, assembler


def train(labelled_split: DataFrame, weights: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Balanced binary L2 logistic regression, C = 1, on the training rows.

    Levels are fixed on every labelled user; an unseen value maps to the dropped
    extra slot, so it activates nothing. MLlib averages the weighted loss, so
    C = 1 of the summed formulation is regParam = 1 / (sum of weights) = 1 / n.
    """
    indexers, encoder, assembler = _encoder_stages()
    fitted_indexers = [ix.fit(labelled_split) for ix in indexers]
    train_rows = labelled_split.where(F.col("conjunto") == "train")
    weighted = train_rows.join(F.broadcast(weights.select(
        F.col("clase").alias("retencion_24h"), F.col("peso").alias("_peso"))), "retencion_24h")
    total_weight = weighted.agg(F.sum("_peso")).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol="retencion_24h", weightCol="_peso",
                            regParam=1.0 / total_weight, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter,
                            tol=1e-7, family="binomial")
    pipeline = Pipeline(stages=[*fitted_indexers, encoder, assembler, lr])
    return pipeline.fit(weighted.withColumn("retencion_24h", F.col("retencion_24h").cast("double")))


def coefficient_names(model: PipelineModel) -> list[str]:
    names = []
    for stage, c in zip(model.stages[:len(FEATURES)], FEATURES):
        names += [f"{c}_{v}" for v in stage.labels]
    return names


def coefficient_report(spark, model: PipelineModel) -> DataFrame:
    """(orden, columna_valor, coeficiente), largest coefficient first."""
    lr = model.stages[-1]
    rows = list(zip(coefficient_names(model), [float(x) for x in lr.coefficients]))
    df = spark.createDataFrame(rows, "columna_valor string, coeficiente double")
    order = Window.orderBy(F.desc("coeficiente"), "columna_valor")
    return df.select(F.row_number().over(order).cast("int").alias("orden"), "columna_valor",
                     "coeficiente")


def scores(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Probability of retention for every labelled user, training rows included."""
    out = model.transform(labelled)
    return out.select(*labelled.columns,
                      vector_to_array("probability")[1].alias("Score_Retencion"))


def training_summary(model: PipelineModel, labelled_split: DataFrame) -> DataFrame:
    train_rows = labelled_split.where(F.col("conjunto") == "train").withColumn(
        "retencion_24h", F.col("retencion_24h").cast("double"))
    predicted = model.transform(train_rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction",
                                        labelCol="retencion_24h",
                                        metricName="areaUnderROC").evaluate(predicted)
    counts = train_rows.agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(F.col("retencion_24h") == 0).alias("n0"),
                            F.count_if(F.col("retencion_24h") == 1).alias("n1")).first()
    spark = labelled_split.sparkSession
    return spark.createDataFrame(
        [(counts["n"], counts["n0"], counts["n1"], float(model.stages[-1].intercept), auc)],
        "n_entrenamiento bigint, n_clase_0 bigint, n_clase_1 bigint, intercepto double, "
        "auc_entrenamiento double")


def report(scored: DataFrame) -> DataFrame:
    return scored.select("id_usuario", "pais", "sistema_operativo", "Score_Retencion",
                         marketing_action(F.col("Score_Retencion")).alias("Accion_Marketing"))


def action_distribution(reported: DataFrame) -> DataFrame:
    """Users and share per marketing action, largest first (ties by action)."""
    counts = reported.groupBy("Accion_Marketing").agg(F.count(F.lit(1)).alias("usuarios"))
    total = counts.agg(F.sum("usuarios")).first()[0] or 0
    order = Window.orderBy(F.desc("usuarios"), "Accion_Marketing")
    return counts.select(F.row_number().over(order).cast("int").alias("orden"),
                         "Accion_Marketing", "usuarios",
                         (F.lit(100.0) * F.col("usuarios") / F.lit(total)).alias("porcentaje"))
