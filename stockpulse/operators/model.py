"""A model of review outcomes: how likely a pending decision is to be approved.

Features come only from the decision (type, confidence, payload quantity and
value) and the reviewer role.  Training is Spark MLlib logistic regression, so
it scales with the number of reviewed entries; scoring is a plain projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import payload_fields, status_is

FEATURES = (
    "is_transfer", "confidence", "confidence_missing", "log_quantity", "log_value", "role_inventory", "role_procurement",
)


def default_holdout() -> Column:
    """Entries whose approval_id ends in 0: a fixed tenth kept out of training."""
    return F.substring(F.col("approval_id"), -1, 1) == "0"


def review_features(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Queue entries joined to their decisions (unknown decisions dropped), with features."""
    p = payload_fields("decision_data")
    d = decisions.select(
        "decision_id", "decision_type", F.col("confidence_score").cast("double").alias("conf"),
        p["quantity"].alias("qty"), p["total_value"].alias("value"),
    )
    role = F.lower(F.trim(F.col("assigned_role")))
    j = queue.join(d, "decision_id")
    return j.select(
        "approval_id",
        "status",
        (F.col("decision_type") == "TRANSFER_INVENTORY").cast("double").alias("is_transfer"),
        F.coalesce(F.col("conf"), F.lit(0.0)).alias("confidence"),
        F.col("conf").isNull().cast("double").alias("confidence_missing"),
        F.log1p(F.greatest(F.col("qty").cast("double"), F.lit(0.0))).alias("log_quantity"),
        F.log1p(F.greatest(F.col("value"), F.lit(0.0))).alias("log_value"),
        F.coalesce((role == "inventory_manager").cast("double"), F.lit(0.0)).alias("role_inventory"),
        F.coalesce((role == "procurement_manager").cast("double"), F.lit(0.0)).alias("role_procurement"),
    )


def labelled(features: DataFrame) -> DataFrame:
    """Reviewed entries with label 1 (approved) or 0 (rejected)."""
    return features.filter(status_is("status", "approved", "rejected")).withColumn(
        "label", status_is("status", "approved").cast("double")
    )


def fit_outcome_model(train: DataFrame, reg: float = 0.01):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg),
        ]
    )
    return pipeline.fit(train)


def approval_probability(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("approval_id", F.element_at(vector_to_array(F.col("probability")), 2).alias("p_approve"))


def holdout_auc(model, held_out: DataFrame) -> float | None:
    """Area under the ROC curve on held-out rows, or None unless both labels occur."""
    counts = held_out.agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).first()
    if not counts["pos"] or not counts["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(held_out)))
