"""Learning which first-leave requests end rejected or reduced.

Examples are first-leave requests (newest load per request number and
member) whose leave is resolved; the label is a rejected or reduced
resolution. Features come from the request and its latest matched
prediction only (never the prediction's own signal or score). Training uses
leaves issued before a cut-off date and the model scores the rest, so the
reported area under the ROC curve is measured on later, unseen leaves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavescreen.functions.columns import text_key
from leavescreen.operators.ranking import latest_per_key
from leavescreen.policy import DEFAULT_POLICY, Policy

Tables = dict[str, DataFrame]

CATEGORICAL = [
    "diagnosis_group",
    "diagnosis_code",
    "practitioner_type",
    "operator_name",
    "folio_prefix_s",
    "leave_type_s",
    "channel_code_s",
    "continuation_s",
    "auto_reviewed_s",
]
NUMERIC = ["days_requested_f", "reception_hour", "reception_weekday", "prescriber_requests"]
# Most hashed values of one categorical column.
CATEGORIES = 1024
DEFAULT_CUTOFF = dt.date(2024, 10, 1)


@dataclass
class TrainedModel:
    model: PipelineModel
    scored: DataFrame
    auc: float


def examples(t: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per (request_no, member_id) of first-leave requests with a
    resolved leave: features, ``label`` and the leave's ``issued_on``."""
    q = t["requests"].where(F.col("continuation") == policy.first_leave_flag)
    q = latest_per_key(q, ["request_no", "member_id"], "loaded_at", ["reviewer", "received_at"])
    leaves = t["leaves"].where(F.col("resolution_code").isNotNull()).select(
        F.col("leave_id"), "issued_on", "resolution_code"
    )
    ql = q.join(leaves, q["first_leave_id"] == leaves["leave_id"], "inner")
    p = latest_per_key(t["predictions"], ["request_no", "member_id"], "predicted_on", ["signal"]).select(
        F.col("request_no").alias("p_request_no"),
        F.col("member_id").alias("p_member_id"),
        "leave_type",
        "channel_code",
        "prescriber_id",
        "predicted_on",
    )
    volume = t["predictions"].groupBy(F.col("prescriber_id").alias("v_prescriber")).agg(
        F.count(F.lit(1)).alias("prescriber_requests")
    )
    p = p.join(volume, p["prescriber_id"] == volume["v_prescriber"], "left")
    joined = ql.join(
        p, text_key(ql["request_no"], ql["member_id"]) == text_key(p["p_request_no"], p["p_member_id"]), "left"
    )
    rows = joined.select(
        "request_no",
        "member_id",
        "leave_id",
        "issued_on",
        "predicted_on",
        F.col("resolution_code").isin(*policy.bad_predecessor_resolutions).cast("double").alias("label"),
        F.coalesce(F.col("diagnosis_group"), F.lit("?")).alias("diagnosis_group"),
        F.coalesce(F.col("diagnosis_code"), F.lit("?")).alias("diagnosis_code"),
        F.coalesce(F.col("practitioner_type"), F.lit("?")).alias("practitioner_type"),
        F.coalesce(F.col("operator_name"), F.lit("?")).alias("operator_name"),
        F.coalesce(F.col("folio_prefix").cast("string"), F.lit("?")).alias("folio_prefix_s"),
        F.coalesce(F.col("leave_type").cast("string"), F.lit("?")).alias("leave_type_s"),
        F.coalesce(F.col("channel_code").cast("string"), F.lit("?")).alias("channel_code_s"),
        F.coalesce(F.col("continuation"), F.lit("?")).alias("continuation_s"),
        F.coalesce(F.col("reviewer").ilike(policy.auto_review_pattern).cast("string"), F.lit("?")).alias(
            "auto_reviewed_s"
        ),
        F.coalesce(F.col("days_requested").cast("double"), F.lit(-1.0)).alias("days_requested_f"),
        F.coalesce(F.hour("received_at").cast("double"), F.lit(-1.0)).alias("reception_hour"),
        F.coalesce(F.weekday("received_at").cast("double"), F.lit(-1.0)).alias("reception_weekday"),
        F.coalesce(F.col("prescriber_requests").cast("double"), F.lit(0.0)).alias("prescriber_requests"),
    )
    # Predictions that split the same text key differently match one request.
    return latest_per_key(rows, ["request_no", "member_id"], "predicted_on").drop("predicted_on")


def pipeline(seed: int = 7, categories: int = CATEGORIES) -> Pipeline:
    """``categories`` must be below the number of examples."""
    # Hashing needs no list of all values on the driver, however many there are.
    # Training keeps every feature of every example in memory, so a column stays
    # one feature with categories and isn't spread over one for each value.
    hashed = [f"CAST(pmod(xxhash64({c}), {categories}) AS DOUBLE) AS {c}_hash" for c in CATEGORICAL]
    hasher = SQLTransformer(statement=f"SELECT *, {', '.join(hashed)} FROM __THIS__")
    columns = VectorAssembler(inputCols=[f"{c}_hash" for c in CATEGORICAL], outputCol="hashes")
    indexer = VectorIndexer(inputCol="hashes", outputCol="categories", maxCategories=categories, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["categories", *NUMERIC], outputCol="features")
    # A category that training has not seen is one more.
    gbt = GBTClassifier(
        labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, maxBins=categories + 1, seed=seed
    )
    return Pipeline(stages=[hasher, columns, indexer, assembler, gbt])


def train_and_score(t: Tables, cutoff: dt.date = DEFAULT_CUTOFF, model_path: str | None = None) -> TrainedModel:
    """Fit on examples issued before ``cutoff``, score the others, save the
    model to ``model_path`` when given, and measure held-out AUC."""
    # Training passes over the examples many times; a reliable checkpoint
    # (written under spark.checkpoint.dir) keeps each pass from recomputing
    # the joins and survives the loss of an executor.
    ex = examples(t).checkpoint(eager=True)
    train = ex.where(F.col("issued_on") < F.lit(cutoff))
    test = ex.where(F.col("issued_on") >= F.lit(cutoff))
    model = pipeline(categories=max(2, min(CATEGORIES, train.count() - 1))).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    out = scored.select(
        "request_no",
        "member_id",
        "leave_id",
        vector_to_array("probability")[1].alias("score"),
    )
    return TrainedModel(model=model, scored=out, auc=auc)


def score_requests(model: PipelineModel, t: Tables) -> DataFrame:
    """Score examples with a saved model (for daily scoring)."""
    return model.transform(examples(t)).select(
        "request_no", "member_id", "leave_id", vector_to_array("probability")[1].alias("score")
    )
