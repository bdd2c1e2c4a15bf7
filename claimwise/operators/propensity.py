"""Cross-sell response propensity with Spark ML.

Text categories are normalised (case, spaces, abbreviations) before encoding,
so 'Yes ', 'yes' and 'Y' mean the same; missing values get their own
indicator. Scores are cross-fitted: rows are split into folds by a hash of
the id, and each fold is scored by a model trained on the other folds only,
so no row is scored by a model that saw its label. A final model trained on
every labelled row is saved for later scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 3
# L2 penalty; keeps the sparse one-hot weights from fitting noise on small exports.
REG_PARAM = 0.3
# Optimiser iterations; each is one distributed pass over the features.
MAX_ITER = 25
CATEGORIES = ["gender", "vehicle_age", "damage", "region", "channel", "age_band", "insured", "license",
              "insured_damage", "damage_vehicle_age", "insured_age_band"]
NUMBERS = ["age", "log_premium", "vintage", "premium_floor"]


def _norm(c: str):
    return F.lower(F.regexp_replace(F.col(c), r"\s+", ""))


def features(policies: DataFrame) -> DataFrame:
    """Model inputs derived from the policy columns (label: Response)."""
    base = _base_features(policies)
    return base.select(
        "*",
        F.concat_ws("|", "insured", "damage").alias("insured_damage"),
        F.concat_ws("|", "damage", "vehicle_age").alias("damage_vehicle_age"),
        F.concat_ws("|", "insured", "age_band").alias("insured_age_band"))


def _base_features(policies: DataFrame) -> DataFrame:
    va = _norm("Vehicle_Age")
    damage = _norm("Vehicle_Damage")
    gender = _norm("Gender")
    premium = F.col("Annual_Premium").cast("double")
    return policies.select(
        "id", F.col("Response").cast("double").alias("label"),
        F.coalesce(F.substring(gender, 1, 1), F.lit("?")).alias("gender"),
        F.when(va.startswith("<"), "new").when(va.startswith(">"), "old")
         .when(va.startswith("1-2"), "mid").otherwise("?").alias("vehicle_age"),
        F.when(damage.startswith("y"), "yes").when(damage.startswith("n"), "no").otherwise("?").alias("damage"),
        F.coalesce(F.col("Region_Code").cast("int").cast("string"), F.lit("?")).alias("region"),
        F.coalesce(F.col("Policy_Sales_Channel").cast("int").cast("string"), F.lit("?")).alias("channel"),
        F.coalesce((F.col("Age") / 5).cast("int").cast("string"), F.lit("?")).alias("age_band"),
        F.coalesce(F.col("Previously_Insured").cast("string"), F.lit("?")).alias("insured"),
        F.coalesce(F.col("Driving_License").cast("string"), F.lit("?")).alias("license"),
        F.coalesce(F.col("Age").cast("double"), F.lit(40.0)).alias("age"),
        F.log1p(F.greatest(F.coalesce(premium, F.lit(0.0)), F.lit(0.0))).alias("log_premium"),
        F.coalesce(F.col("Vintage").cast("double"), F.lit(150.0)).alias("vintage"),
        F.when(premium <= 2500, 1.0).otherwise(0.0).alias("premium_floor"),
    )


def encoder() -> Pipeline:
    """Category indexing, one-hot encoding and assembly; fitted without labels."""
    idx = [f"{c}_idx" for c in CATEGORIES]
    vec = [f"{c}_vec" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + NUMBERS, outputCol="features"),
    ])


def classifier() -> LogisticRegression:
    return LogisticRegression(maxIter=MAX_ITER, tol=1e-4, regParam=REG_PARAM, standardization=True)


def fit_and_keep(train: DataFrame, path: str):
    """Fit the classifier on labelled rows, save it to `path`, return the saved copy.

    A freshly fitted model keeps its training summary, which holds the session;
    the loaded copy has none, so scoring tasks serialize only the weights.
    """
    classifier().fit(train.filter(F.col("label").isNotNull())).write().save(path)
    return LogisticRegressionModel.load(path)


def score(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("id", vector_to_array("probability")[1].alias("response_score"))


def cross_fitted_scores(policies: DataFrame, model_dir: str, folds: int = FOLDS) -> DataFrame:
    """id, response_score for every policy, each scored by a model blind to its label.

    `model_dir` must be a new location; nothing in it is replaced.

    The encoder is fitted once on all rows (it never reads a label). The
    encoded rows are written once under `model_dir/features`, so the fits read
    a durable table instead of recomputing the cleaning. Fold classifiers are
    kept under `model_dir/fold-<k>`; the encoder with a classifier trained on
    every labelled row, for later scoring, under `model_dir/all`.
    """
    spark = policies.sparkSession
    raw = features(policies)
    enc = encoder().fit(raw)
    (enc.transform(raw).select("id", "label", "features", F.pmod(F.xxhash64("id"), F.lit(folds)).alias("_fold"))
     .write.parquet(f"{model_dir}/features"))
    encoded = spark.read.parquet(f"{model_dir}/features")
    parts = []
    for k in range(folds):
        model = fit_and_keep(encoded.filter(F.col("_fold") != k), f"{model_dir}/fold-{k}")
        parts.append(score(model, encoded.filter(F.col("_fold") == k)))
    final = fit_and_keep(encoded, f"{model_dir}/classifier")
    PipelineModel(stages=enc.stages + [final]).write().save(f"{model_dir}/all")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
