"""A learned probability that an open opportunity will be won.

Closed opportunities with a known outcome are the training rows.  Features
come from the opportunity and its account: deal size, account size and
activity, picklist values and the close-date timing.  The stage, the
stated probability, the forecast category and the closed flag are left
out, because they encode the outcome or the salesperson's own guess.
Training is Spark ML logistic regression, so fitting is a distributed
aggregation and scoring is a column expression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Picklist features: few distinct values, so the category index stays small.
CATEGORICAL = ("opportunity_type", "lead_source", "currency_iso_code", "industry", "account_type", "billing_country")
NUMERIC = ("log_amount", "log_revenue", "log_employees", "close_lag_days", "close_month", "account_active")
MISSING = "(none)"


def _log1p(c: str):
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def features(current: DataFrame, dim: DataFrame) -> DataFrame:
    """Opportunities with their account's attributes and derived features."""
    accounts = dim.where(F.col("account_id").isNotNull()).select(
        "account_id", "industry", "account_type", "billing_country", "annual_revenue",
        "number_of_employees", F.col("is_active").alias("account_is_active"),
    )
    df = current.select(
        "opportunity_id", "account_id", "amount", "close_date", "systemmodstamp", "is_closed", "is_won",
        "opportunity_type", "lead_source", "currency_iso_code",
    ).join(accounts, on="account_id", how="left")
    cats = {
        c: F.when(F.col(c).isNull() | (F.trim(F.col(c)) == ""), F.lit(MISSING)).otherwise(F.col(c))
        for c in CATEGORICAL
    }
    nums = {
        "log_amount": _log1p("amount"),
        "log_revenue": _log1p("annual_revenue"),
        "log_employees": _log1p("number_of_employees"),
        "close_lag_days": F.coalesce(
            F.datediff(F.to_date("systemmodstamp"), F.col("close_date")).cast("double"), F.lit(0.0)
        ),
        "close_month": F.coalesce(F.month("close_date").cast("double"), F.lit(0.0)),
        "account_active": F.coalesce(F.col("account_is_active").cast("double"), F.lit(0.5)),
    }
    return df.withColumns({**cats, **nums})


def training_rows(feats: DataFrame) -> DataFrame:
    return feats.where((F.col("is_closed") == F.lit(True)) & F.col("is_won").isNotNull()).withColumn(
        "label", F.col("is_won").cast("double")
    )


def pipeline(reg: float = 0.01) -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
            handleInvalid="keep",
        )
    )
    stages.append(VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features"))
    stages.append(LogisticRegression(maxIter=100, regParam=reg, labelCol="label"))
    return Pipeline(stages=stages)


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``(opportunity_id, win_probability)`` for ``rows``."""
    scored = model.transform(rows)
    return scored.select("opportunity_id", vector_to_array("probability")[1].alias("win_probability"))


def score_open(current: DataFrame, dim: DataFrame) -> DataFrame:
    """Train on closed deals, then score every open one."""
    feats = features(current, dim)
    model = fit(training_rows(feats))
    return score(model, feats.where(F.col("is_closed") == F.lit(False)))


def holdout_auc(train: DataFrame, holdout: DataFrame) -> float:
    """Area under the ROC curve on ``holdout`` for a model fit on ``train``."""
    scored = fit(train).transform(holdout)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
