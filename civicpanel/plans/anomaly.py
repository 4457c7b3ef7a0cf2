"""Unusual facility occupancy against the facility's own history and its peers.

For every current facility-week report with usable inpatient capacity,
occupancy = occupied / beds is compared with

* the facility's other weeks (leave-one-out mean and standard deviation), and
* the other facilities of its state in the same week (leave-one-out as well).

Both baselines come from grouped sums (count, sum, sum of squares) joined
back to the rows, so a state with a large share of all facilities is
aggregated map-side instead of being gathered into one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.numbers import sentinel_to_null

ANOMALY_COLUMNS = ["hospital_pk", "collection_week", "state", "occupancy", "own_mean", "own_std", "own_z",
                   "peer_mean", "peer_std", "peer_z", "over_capacity", "is_anomaly"]


def _loo(n: Column, s: Column, ss: Column, x: Column) -> tuple[Column, Column]:
    """Leave-one-out mean and sample standard deviation from group sums."""
    m = n - 1
    mean = F.when(m >= 1, (s - x) / m)
    var = F.when(m >= 2, ((ss - x * x) - (s - x) * (s - x) / m) / (m - 1))
    return mean, F.sqrt(F.greatest(var, F.lit(0.0)))


def occupancy_anomaly(dedup: DataFrame, own_z: float = 3.0, peer_z: float = 3.0,
                      min_history: int = 4, min_peers: int = 5) -> DataFrame:
    beds = sentinel_to_null("adult_inpatient_beds_avg")
    occ = sentinel_to_null("adult_inpatient_occupied_avg")
    rows = dedup.select("hospital_pk", "collection_week", "state", (occ / beds).alias("occupancy"),
                        (occ > beds).alias("over_capacity")).where(beds > 0).where(occ.isNotNull())

    def sums(keys, prefix):
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_n"),
                                       F.sum("occupancy").alias(f"{prefix}_s"),
                                       F.sum(F.col("occupancy") * F.col("occupancy")).alias(f"{prefix}_ss"))

    df = rows.join(sums(["hospital_pk"], "own"), "hospital_pk").join(
        sums(["state", "collection_week"], "peer"), ["state", "collection_week"])
    x = F.col("occupancy")
    own_mean, own_std = _loo(F.col("own_n"), F.col("own_s"), F.col("own_ss"), x)
    peer_mean, peer_std = _loo(F.col("peer_n"), F.col("peer_s"), F.col("peer_ss"), x)
    df = df.withColumns({"own_mean": F.when(F.col("own_n") - 1 >= min_history, own_mean),
                         "own_std": F.when(F.col("own_n") - 1 >= min_history, own_std),
                         "peer_mean": F.when(F.col("peer_n") - 1 >= min_peers, peer_mean),
                         "peer_std": F.when(F.col("peer_n") - 1 >= min_peers, peer_std)})
    df = df.withColumns({"own_z": F.try_divide(x - F.col("own_mean"), F.col("own_std")),
                         "peer_z": F.try_divide(x - F.col("peer_mean"), F.col("peer_std"))})
    flagged = (F.coalesce(F.abs("own_z") > own_z, F.lit(False))
               & F.coalesce(F.abs("peer_z") > peer_z, F.lit(True))) | F.col("over_capacity")
    return df.withColumn("is_anomaly", flagged).select(*ANOMALY_COLUMNS)
