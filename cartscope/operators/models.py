"""Models of cart outcomes with Spark ML.

Both models train on distributed DataFrames: the brand x daypart logit on
pre-aggregated cells (one weighted row per cell, so its size is brands x 2
regardless of the log size) and the propensity models on carted items.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cell_logit(spark: SparkSession, cells: DataFrame, late: str = "evening") -> DataFrame:
    """Binomial logit of removal (C) versus purchase (A) on brand and daypart.

    ``cells`` holds one row per (brand, daypart) with ``n_a`` and ``n_c``. Each
    cell becomes one row with label ``n_c / (n_a + n_c)`` and weight
    ``n_a + n_c``, which has the same likelihood as the item-level 0/1 data.
    The alphabetically first brand and the early daypart are the baselines.
    Returns (term, estimate, std_error) with standard errors from the inverse
    information matrix of the IRLS fit.
    """
    data = cells.where((F.col("n_a") + F.col("n_c")) > 0).select(
        "brand",
        (F.col("daypart") == late).cast("double").alias("evening"),
        (F.col("n_c") / (F.col("n_a") + F.col("n_c"))).alias("label"),
        (F.col("n_a") + F.col("n_c")).cast("double").alias("weight"),
    )
    # Descending order puts the alphabetically first brand last, which the
    # encoder drops, making it the baseline.
    indexer = StringIndexer(inputCol="brand", outputCol="_bi", stringOrderType="alphabetDesc")
    encoder = OneHotEncoder(inputCol="_bi", outputCol="_bv", dropLast=True)
    assembler = VectorAssembler(inputCols=["_bv", "evening"], outputCol="features")
    glm = GeneralizedLinearRegression(family="binomial", link="logit", weightCol="weight", maxIter=100, tol=1e-10)
    model = Pipeline(stages=[indexer, encoder, assembler, glm]).fit(data)
    labels = model.stages[0].labels
    fitted = model.stages[-1]
    brand_terms = [f"brand:{b}" for b in labels[:-1]]
    terms = brand_terms + ["evening", "intercept"]
    estimates = list(fitted.coefficients) + [fitted.intercept]
    errors = list(fitted.summary.coefficientStandardErrors)
    rows = [(t, float(e), float(s)) for t, e, s in zip(terms, estimates, errors)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double")


FEATURE_COLS = ["price", "cart_hour", "weekday", "brand", "category_id"]


def propensity_scores(units: DataFrame, label: str, test_mask: F.Column, reg: float = 0.01) -> DataFrame:
    """Train a logistic model of ``label`` (0/1) on the earliest-cart features
    of the training items and score the test items.

    Features: log price, cart hour, weekday, brand and category id, the last
    four one-hot encoded (unseen values share one slot). Returns the test
    items' keys with ``probability`` of label 1.
    """
    feats = units.select(
        "user_id",
        "user_session",
        "product_id",
        F.col(label).cast("double").alias("label"),
        F.log1p(F.col("price").cast("double")).alias("log_price"),
        F.col("cart_hour").cast("string").alias("hour_s"),
        (F.weekday("cart_time") + 1).cast("string").alias("weekday_s"),
        F.col("brand").alias("brand_s"),
        F.coalesce(F.col("category_id").cast("string"), F.lit("none")).alias("category_s"),
        test_mask.alias("_test"),
    )
    cats = ["hour_s", "weekday_s", "brand_s", "category_s"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=["log_price"] + [f"{c}_v" for c in cats], outputCol="features"))
    stages.append(LogisticRegression(regParam=reg, elasticNetParam=0.0, maxIter=100))
    model = Pipeline(stages=stages).fit(feats.where(~F.col("_test")))
    scored = model.transform(feats.where(F.col("_test")))
    return scored.select(
        "user_id", "user_session", "product_id", vector_to_array("probability")[1].alias("probability")
    )
