"""Segment partners by behavior using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.functions.dates import months_apart
from pactline.operators.snapshots import get_daily_states, record_history_window
from pactline.plans.lifecycle.coverage import get_partner_terms
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import run_concurrently
from pactline.sources.crm import Crm, Source, open_crm
from pactline.sources.scratch import materialize

# Segment labels for (low, high) values of each feature.
_FEATURE_LABELS = {
    "tenure_months": ("newcomers", "long-standing"),
    "renewals": ("rarely renewing", "often renewing"),
    "conversions": ("fixed-term", "converted to evergreen"),
    "usage_share": ("not billed by usage", "billed by usage"),
    "tier_ups": ("not rising", "rising"),
    "tier_downs": ("not falling", "falling"),
}
_SEEDS = (1, 2, 3)
_POINT_PARTITIONS = 8


def partner_segments(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES, segments: int = 6
) -> DataFrame:
    """Return the features and k-means segment of every partner that has had a contract.

    Features are log-transformed and standardized so that outliers, such as a distributor with
    thousands of renewals, don't dominate the scale. Segments are numbered from 1 by ascending
    tenure and named after their most distinctive features.
    """
    features = materialize(build_partner_features(open_crm(spark, source), rules))
    # Collapse identical feature rows into weighted points. Seeded initialization samples per
    # partition, so it is deterministic only if points are partitioned and sorted by value alone.
    weighted_points = features.groupBy(*_FEATURE_LABELS).count()
    points = weighted_points.repartition(
        _POINT_PARTITIONS, *_FEATURE_LABELS
    ).sortWithinPartitions(*_FEATURE_LABELS)
    if points.count() < 2:
        return features.select(
            "*",
            *alias_columns(segment=F.lit(1).cast("long"), segment_name=F.lit("all")),
        )

    log_features = {f"log_{name}": F.log1p(name) for name in _FEATURE_LABELS}
    scaler = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_features), outputCol="logs"),
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        ]
    ).fit(features.withColumns(log_features))
    scaled = scaler.transform(points.withColumns(log_features))
    estimators = [KMeans(k=segments, seed=seed, weightCol="count") for seed in _SEEDS]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(scaled), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment_names = F.lit([_label_centroid(centroid) for centroid in centroids])
    return best_model.transform(
        scaler.transform(features.withColumns(log_features))
    ).select(
        *features.columns,
        F.get(segment_ids, "prediction").cast("long").alias("segment"),
        F.get(segment_names, "prediction").alias("segment_name"),
    )


def build_partner_features(crm: Crm, rules: Rules) -> DataFrame:
    """Build one row per partner summarizing its contracts and tier changes up to ``as_of``."""
    sub_status = F.col("sub_status")
    usage_billed_count = F.count_if(F.col("mspbillingtype") == rules.usage_billing_type)
    contracts = get_partner_terms(crm, rules).groupBy(
        F.col("accountid").alias("account_id")
    )
    partners = contracts.agg(
        *alias_columns(
            tenure_months=months_apart(F.min("start_date"), F.lit(rules.as_of)).cast(
                "long"
            ),
            renewals=F.count_if(sub_status == rules.renewal_sub_status),
            conversions=F.count_if(sub_status == rules.conversion_sub_status),
            usage_share=usage_billed_count / F.count("*"),
        )
    )
    tier_level = F.array_position(
        F.lit(list(rules.tiers_ascending)), F.col("partner_tier1")
    )
    tier_history = crm.account_history.withColumn("level", tier_level).filter(
        (F.col("level") > 0) & (F.col("snapshot_day") <= F.lit(rules.as_of))
    )
    tier_delta = F.col("level") - F.lag("level").over(record_history_window())
    daily_deltas = get_daily_states(tier_history, ["level"]).select(
        *alias_columns(account_id="id", step=tier_delta)
    )
    tier_changes = daily_deltas.groupBy("account_id").agg(
        *alias_columns(
            tier_ups=F.count_if(F.col("step") > 0),
            tier_downs=F.count_if(F.col("step") < 0),
        )
    )
    return partners.join(tier_changes, "account_id", "left").fillna(
        0, ["tier_ups", "tier_downs"]
    )


def _label_centroid(centroid: Sequence[float]) -> str:
    """Label a centroid by the two features that deviate most from the mean across partners."""
    top_features = sorted(
        zip(centroid, _FEATURE_LABELS.values()), key=lambda pair: -abs(pair[0])
    )[:2]
    return ", ".join(high if value > 0 else low for value, (low, high) in top_features)
