"""A salary-bracket classifier trained with Spark ML.

Features: age and company age (missing values replaced by the training
median), and country, company size, revenue category and industry hashed into
a fixed number of columns, so the number of distinct values costs no memory.  A multinomial logistic regression is trained with Spark's
distributed optimizer on a hash-based split of the rows, and every row is
scored.  Held-out accuracy is the measure of fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, Imputer, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import shared_root

NUMERIC = ["age", "company_age"]
CATEGORICAL = ["country", "company_size", "revenue_category", "industry"]
LABEL = "salary_bracket"


def split_flag(key: str, test_fraction: float, seed: int):
    """True for held-out rows, chosen by a hash of the key so the split is repeatable."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return h < F.lit(int(round(test_fraction * 10000)))


def train_bracket_model(train: DataFrame, max_iter: int = 50, reg: float = 0.01, hashed: int = 4096) -> PipelineModel:
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"_{c}_f" for c in NUMERIC], strategy="median")
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="_categories", numFeatures=hashed)
    assembler = VectorAssembler(inputCols=[f"_{c}_f" for c in NUMERIC] + ["_categories"], outputCol="_features")
    label = StringIndexer(inputCol=LABEL, outputCol="_label", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_pred", family="multinomial",
        maxIter=max_iter, regParam=reg,
    )
    return Pipeline(stages=[imputer, hasher, assembler, label, lr]).fit(
        train.select(*NUMERIC, *CATEGORICAL, F.coalesce(F.col(LABEL), F.lit("Senior")).alias(LABEL))
        .withColumns({c: F.col(c).cast("double") for c in NUMERIC})
    )


def score_brackets(model: PipelineModel, rows: DataFrame, key: str) -> DataFrame:
    labels = model.stages[-2].labels
    prepared = rows.withColumns({f"_{c}_d": F.col(c).cast("double") for c in NUMERIC})
    prepared = prepared.select(
        key, LABEL, "_held_out", *[F.col(f"_{c}_d").alias(c) for c in NUMERIC], *CATEGORICAL
    )
    scored = model.transform(prepared)
    back = IndexToString(inputCol="_pred", outputCol="predicted_bracket", labels=labels)
    return back.transform(scored).select(key, LABEL, "predicted_bracket", "_held_out")


def bracket_classifier(df: DataFrame, key: str = "employee_id", test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Train on the rows not held out, score all rows: key, actual and predicted bracket, held_out.

    The optimizer reads its rows many times, so the columns it needs are
    checkpointed first.
    """
    shared_root(df.sparkSession)
    needed = df.select(key, LABEL, *NUMERIC, *CATEGORICAL).checkpoint()
    flagged = needed.withColumn("_held_out", split_flag(key, test_fraction, seed))
    model = train_bracket_model(flagged.where(~F.col("_held_out")))
    out = score_brackets(model, flagged, key)
    return out.withColumnRenamed("_held_out", "held_out")
