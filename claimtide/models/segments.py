"""Segment providers into peer groups using k-means on their scorecard metrics."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.claims import has_status
from claimtide.functions.money import sum_dollars
from claimtide.session import materialize

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def provider_segments(
    silver: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each provider's metrics and `segment`, with segments numbered by ascending volume.

    Volume and mean amount are log-transformed, and all four features are standardised, so that
    neither their scale nor one very large provider dominates the clustering.
    """
    claim_count = F.count("*")
    providers = materialize(
        silver.where(F.col("provider_npi").isNotNull())
        .groupBy("provider_npi")
        .agg(
            claim_count.alias("total_claims"),
            (sum_dollars("claim_amount") / claim_count).alias("avg_claim_amount"),
            (F.count_if(has_status("denied")) / claim_count).alias("denial_rate"),
            (F.count_if(has_status("adjusted")) / claim_count).alias("adjustment_rate"),
        )
    )
    features = [
        F.log("total_claims"),
        F.log("avg_claim_amount"),
        F.col("denial_rate"),
        F.col("adjustment_rate"),
    ]
    moments = providers.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments, strict=True)
        if stddev is not None and stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return providers.withColumn("segment", F.lit(0))

    features_df = providers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *providers.columns, F.get(segment_ids, "prediction").alias("segment")
    )
