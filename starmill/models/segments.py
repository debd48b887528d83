"""K-means user segmentation by review count, average rating and share of verified purchases."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.sources.scratch import checkpoint_to_parquet

SEED = 17


def segment_users(clean_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's review count, average rating, verified share and `segment` (numbered by ascending activity)."""
    users = checkpoint_to_parquet(
        clean_df.groupBy("user_id").agg(
            F.count("*").alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            (F.count_if("verified_purchase") / F.count("*")).alias("verified_share"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    features = _standardize(
        users, [F.log("reviews"), F.col("avg_rating"), F.col("verified_share")]
    )
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=SEED, tol=0.01, maxIter=20, solver="row")
    model = k_means.fit(
        users.select(array_to_vector(F.array(*features)).alias("features"))
    )
    distances = F.array(
        *(
            sum(
                (feature - value) ** 2
                for feature, value in zip(features, centroid, strict=True)
            )
            for centroid in sorted(
                centroid.tolist() for centroid in model.clusterCenters()
            )
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return users.withColumn("distances", distances).select(
        *users.columns, nearest.cast("int").alias("segment")
    )


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
