"""How many sites extracts have in common, estimated from small stored summaries.

A summary is a Theta sketch of the site numbers that a carrier has in one extract:
up to 2 ** ``LG_ENTRIES`` hashes, however many sites there are.  Sketches can be
united and intersected, so any two extracts are compared without reading either of
them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: with 2 ** 14 hashes the standard error is 0.8% of the sites in either extract
LG_ENTRIES = 14


def site_summaries(extracts: DataFrame) -> DataFrame:
    """One summary per extract and carrier name: extract_date, nom_op and the
    sketch ``sites``.  Names are compared exactly, null is one of its own."""
    return extracts.groupBy("extract_date", "nom_op").agg(F.theta_sketch_agg("site_id", LG_ENTRIES).alias("sites"))


def overlap_estimates(summaries: DataFrame) -> DataFrame:
    """For each carrier name and two extracts that have it, the estimated number
    of sites in both of them (``sites_both``) and in at least one
    (``sites_either``)."""
    side = lambda name: summaries.select(F.col("nom_op").alias(f"{name}_op"), F.col("extract_date").alias(name), F.col("sites").alias(f"{name}_sites"))
    same = F.col("earlier_op").eqNullSafe(F.col("later_op")) & (F.col("earlier") < F.col("later"))
    return side("earlier").join(side("later"), same).select(
        F.col("earlier_op").alias("nom_op"),
        "earlier",
        "later",
        F.theta_sketch_estimate(F.theta_intersection("earlier_sites", "later_sites")).cast("double").alias("sites_both"),
        F.theta_sketch_estimate(F.theta_union("earlier_sites", "later_sites", LG_ENTRIES)).cast("double").alias("sites_either"),
    )
