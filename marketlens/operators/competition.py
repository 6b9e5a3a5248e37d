"""Each app beside the apps that it competes with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["rating", "price", "installs", "mean_compound"]


def competitor_report(similar: DataFrame, listings: DataFrame) -> DataFrame:
    """How each listing differs from its rivals in rating, price, installs and review sentiment.

    ``similar`` holds (_row_id, rank, similar_row_id), ``listings`` has MEASURES for
    each _row_id. Ratings outside of 0 to 5 don't count. A gap is null where the
    listing or all of its rivals lack the value; a listing without rivals has no row.
    """
    rating = F.when((F.col("rating") > 0) & (F.col("rating") <= 5), F.col("rating"))
    own = listings.select("_row_id", *MEASURES).withColumn("rating", rating)
    rival = own.select(F.col("_row_id").alias("similar_row_id"), F.struct(*MEASURES).alias("rival"))
    beside = similar.select("_row_id", "rank", "similar_row_id").join(rival, "similar_row_id").join(own, "_row_id")
    return beside.groupBy("_row_id", *MEASURES).agg(
        F.sort_array(F.collect_list(F.struct("rank", "similar_row_id"))).alias("ranked"), F.avg("rival.rating").alias("r"), F.median("rival.price").alias("p"),
        F.count_if(F.col("rival.installs") > F.col("installs")).alias("above"), F.avg("rival.mean_compound").alias("s"),
    ).select("_row_id", F.col("ranked.similar_row_id").alias("rivals"), (F.col("rating") - F.col("r")).alias("rating_gap"),
             (F.col("price") - F.col("p")).alias("price_gap"), (1 + F.col("above")).cast("int").alias("installs_rank"),
             (F.col("mean_compound") - F.col("s")).alias("sentiment_gap"))
