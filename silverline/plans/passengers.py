"""Passenger list: upper-median imputation of the numeric features, CSV export, profiles and a survival model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StructField, StructType

from silverline.operators.median import column_upper_medians, impute_upper_median, impute_with
from silverline.plans.tables import PASSENGER_NUMERIC, table
from silverline.sinks.files import export_csv
from silverline.sources.files import read_csv_by_header
from silverline.workspace import new_work_dir

IMPUTED_SCHEMA = StructType(
    [
        StructField("Age", DoubleType()),
        StructField("Fare", DoubleType()),
        StructField("Parch", IntegerType()),
        StructField("Pclass", IntegerType()),
        StructField("SibSp", IntegerType()),
        StructField("Survived", IntegerType()),
    ]
)


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "passenger_manifest")


def passenger_column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the upper median of each numeric passenger column, NaN counted as missing."""
    return column_upper_medians(passengers(spark, tables_dir), PASSENGER_NUMERIC)


def impute_and_export(df: DataFrame, csv_dir: str) -> None:
    """Keep the six numeric columns, fill gaps with each column's upper median and export as CSV."""
    export_csv(impute_upper_median(df, PASSENGER_NUMERIC), csv_dir)


def impute_passenger_files(spark: SparkSession, csv_prefix: str, csv_dir: str) -> None:
    """The whole imputation job over raw files: read the passenger CSV files with inferred types, keep the six
    numeric columns, fill gaps with upper medians and export CSV."""
    impute_and_export(read_passenger_files(spark, csv_prefix), csv_dir)


def passenger_median_impute(spark: SparkSession, tables_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Imputed numeric passenger columns, exported as CSV with a header and read back."""
    csv_dir = csv_dir or new_work_dir(spark, "passengers-imputed")
    impute_and_export(passengers(spark, tables_dir), csv_dir)
    return spark.read.option("header", "true").schema(IMPUTED_SCHEMA).csv(csv_dir)


def passenger_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: NULL values, NaN values (floating columns only) and present values, in one scan."""
    df = passengers(spark, tables_dir)
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(df.columns)],
        *[F.count_if(F.isnan(c)).alias(f"x_{i}") for i, c in enumerate(df.columns) if c in floating],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").alias("nulls"),
                (F.col(f"x_{i}") if c in floating else F.lit(None).cast("bigint")).alias("nans"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select("__rows", F.explode(entries).alias("e")).select(
        "e.column_name", "e.nulls", "e.nans", (F.col("__rows") - F.col("e.nulls") - F.coalesce("e.nans", F.lit(0))).alias("present")
    )


def passenger_survival_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers, survivors and survival rate per class and sex."""
    return (
        passengers(spark, tables_dir)
        .groupBy("Pclass", "Sex")
        .agg(F.count(F.lit(1)).alias("passengers"), F.count_if(F.col("Survived") == 1).alias("survivors"))
        .withColumn("survival_rate", F.col("survivors") / F.col("passengers"))
    )


def read_passenger_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Passenger CSV files under ``prefix`` with column types inferred from the values of each header group."""
    return read_csv_by_header(spark, prefix, infer=True, file_column="source_file", multi_line=True)


# ---------------------------------------------------------------------------------------------------------------
# Survival model
# ---------------------------------------------------------------------------------------------------------------

FEATURES = ["Age", "Fare", "Parch", "Pclass", "SibSp"]


def fit_survival_model(train: DataFrame, model_dir: str | None = None):
    """Fit imputation medians and a logistic-regression survival model on ``train``.

    Returns ``(fills, model)``: the one-row table of medians from the training rows, and the fitted pipeline
    (sex index, feature vector, standard scaling, logistic regression).  With ``model_dir`` both are saved
    there (``pipeline/`` and ``medians/``) for :func:`load_survival_model`.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

    fills = column_upper_medians(train, FEATURES)
    prepared = impute_with(train, fills, FEATURES)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="Sex", outputCol="sex_index", handleInvalid="keep"),
            VectorAssembler(inputCols=[*FEATURES, "sex_index"], outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="Survived", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(prepared.withColumn("Survived", F.col("Survived").cast("double")))
    if model_dir:
        model.write().save(f"{model_dir}/pipeline")
        fills.write.mode("errorifexists").parquet(f"{model_dir}/medians")
    return fills, model


def load_survival_model(spark, model_dir: str):
    """The ``(fills, model)`` pair saved by :func:`fit_survival_model`, for scoring new passengers."""
    from pyspark.ml import PipelineModel

    return spark.read.parquet(f"{model_dir}/medians"), PipelineModel.load(f"{model_dir}/pipeline")


def score_passengers(df: DataFrame, fills: DataFrame, model) -> DataFrame:
    """Impute with the training medians and score every row: probability of survival and the 0/1 call."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(impute_with(df, fills, FEATURES))
    prob = vector_to_array("probability")[1]
    return scored.select(
        "PassengerId",
        (F.pmod("PassengerId", F.lit(2)) == 1).alias("held_out"),
        prob.alias("probability"),
        (prob >= 0.5).cast("int").alias("predicted"),
    )


def passenger_survival_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on even PassengerId rows (medians included), save the model and score every passenger."""
    df = passengers(spark, tables_dir)
    train = df.where(F.pmod("PassengerId", F.lit(2)) == 0)
    model_dir = model_dir or new_work_dir(spark, "survival-model")
    fills, model = fit_survival_model(train, model_dir)
    return score_passengers(df, fills, model)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------------------------------

# Upper median of each numeric passenger column over present values (NULL and NaN left out).
PASSENGER_COLUMN_MEDIANS_SQL = """
SELECT
  list_sort(list(Age) FILTER (WHERE NOT isnan(Age)))[count(Age) FILTER (WHERE NOT isnan(Age)) // 2 + 1] AS Age,
  list_sort(list(Fare) FILTER (WHERE NOT isnan(Fare)))[count(Fare) FILTER (WHERE NOT isnan(Fare)) // 2 + 1] AS Fare,
  list_sort(list(Parch))[count(Parch) // 2 + 1] AS Parch,
  list_sort(list(Pclass))[count(Pclass) // 2 + 1] AS Pclass,
  list_sort(list(SibSp))[count(SibSp) // 2 + 1] AS SibSp,
  list_sort(list(Survived))[count(Survived) // 2 + 1] AS Survived
FROM passenger_manifest
"""

PASSENGER_MEDIAN_IMPUTE_SQL = f"""
WITH m AS ({PASSENGER_COLUMN_MEDIANS_SQL})
SELECT coalesce(CASE WHEN NOT isnan(p.Age) THEN p.Age END, m.Age) AS Age,
       coalesce(CASE WHEN NOT isnan(p.Fare) THEN p.Fare END, m.Fare) AS Fare,
       coalesce(p.Parch, m.Parch) AS Parch,
       coalesce(p.Pclass, m.Pclass) AS Pclass,
       coalesce(p.SibSp, m.SibSp) AS SibSp,
       coalesce(p.Survived, m.Survived) AS Survived
FROM passenger_manifest p, m
"""

PASSENGER_SURVIVAL_BY_CLASS_SQL = """
SELECT Pclass, Sex, count(*) AS passengers, count_if(Survived = 1) AS survivors,
       count_if(Survived = 1) / count(*) AS survival_rate
FROM passenger_manifest GROUP BY Pclass, Sex
"""
