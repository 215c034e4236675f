"""Which searching users are likely to order.

Every user who searched at least once is described by features of their
non-order activity (searches, menus searched, logins, ratings, reviews,
profile edits, active days, span of activity, average stars given) and
labelled by whether they have any order. A logistic regression is trained
with Spark ML on a deterministic 80% of users (split by a hash of the uid)
and scored on all of them; the other 20% measure it.

Features are one partial aggregation per user over the events table; the
model is fitted by distributed L-BFGS, whose per-iteration traffic is one
gradient vector, so the plan scales with the number of users. The features
are checkpointed once and read by fitting and scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.functions import utc_date
from menulytics.plans.users import is_user
from menulytics.session import shared_dir

FEATURES = [
    "searches",
    "menus_searched",
    "logins",
    "ratings",
    "reviews",
    "profiles",
    "active_days",
    "span_days",
    "avg_stars",
]

HOLDOUT_BUCKETS = 5
"""One in this many users (by uid hash) is held out from training."""


def user_features(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per searching user: features, ``ordered`` (0/1) and
    ``split`` ('train' or 'test')."""
    e = events.where(is_user(F.col("uid")))
    t = F.col("event_type")
    ts = F.col("event_timestamp")
    stars = F.when((t == "post_rating") & F.col("description").isin("1", "2", "3", "4", "5"),
                   F.col("description").cast("double"))
    per_user = e.groupBy("uid").agg(
        F.count_if(t == "menu_search").alias("searches"),
        F.count_distinct(F.when(t == "menu_search", F.col("description"))).alias("menus_searched"),
        F.count_if(t == "login").alias("logins"),
        F.count_if(t == "post_rating").alias("ratings"),
        F.count_if(t == "post_review").alias("reviews"),
        F.count_if(t == "create_profile").alias("profiles"),
        F.count_distinct(utc_date(ts)).alias("active_days"),
        F.coalesce(F.datediff(utc_date(F.max(ts)), utc_date(F.min(ts))), F.lit(0)).alias("span_days"),
        F.coalesce(F.avg(stars), F.lit(0.0)).alias("avg_stars"),
    ).where(F.col("searches") > 0)
    buyers = orders.where(F.col("uid").isNotNull()).select("uid").distinct().withColumn("ordered", F.lit(1))
    split = F.when(F.pmod(F.xxhash64("uid"), F.lit(HOLDOUT_BUCKETS)) == 0, "test").otherwise("train")
    return (
        per_user.join(buyers, "uid", "left")
        .select(
            "uid",
            *[F.col(c).cast("double").alias(c) for c in FEATURES],
            F.coalesce(F.col("ordered"), F.lit(0)).alias("ordered"),
            split.alias("split"),
        )
    )


def fit(features: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit scaler and logistic regression on the training users."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="ordered", regParam=reg, maxIter=50),
        ]
    )
    return pipeline.fit(features.where(F.col("split") == "train"))


def held_out_auc(model: PipelineModel, features: DataFrame) -> float:
    """Area under the ROC curve on the held-out users."""
    scored = model.transform(features.where(F.col("split") == "test"))
    return BinaryClassificationEvaluator(labelCol="ordered", rawPredictionCol="rawPrediction").evaluate(scored)


def order_propensity(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every searching user with features, label, split and ``propensity``,
    the model's probability that the user orders."""
    # Materialize the per-user features once in the shared checkpoint folder:
    # the scaler, the regression and the scoring all read them, and the
    # aggregation is not recomputed after a lost executor.
    shared_dir(events.sparkSession)
    features = user_features(events, orders).checkpoint(eager=True)
    model = fit(features)
    scored = model.transform(features)
    return scored.select(
        "uid",
        *FEATURES,
        "ordered",
        "split",
        vector_to_array("probability")[1].alias("propensity"),
    )
