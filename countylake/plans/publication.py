"""County death counts by racial and ethnic group, made safe to publish.

Counts from 1 to 9 could point at single people, so they are hidden.  Where a state has only one
such count, its published total would reveal it: then one more count of the state is hidden, or the
total itself if there is no other count to hide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylake.functions.fips import pad_fips
from countylake.sinks.lake import Lake

PUBLISHED_TABLE = "published_death_counts"
#: Counts from 1 to below this one are hidden.
LEAST_SHOWN = 10
GROUPS = {"white": "non_hispanic_white", "black": "non_hispanic_black", "hispanic": "hispanic"}
WHOLE_STATE = "ALL"


def safe_counts(current: DataFrame) -> DataFrame:
    """One row per county and group, and one per state and group with the code ``ALL``."""
    key = ["state_fips_code", "race_ethnicity"]
    groups = F.array(*[F.struct(F.lit(name).alias("race_ethnicity"), F.col(column).alias("n")) for name, column in GROUPS.items()])
    counts = current.select(pad_fips("fips_code").alias("fips"), F.inline(groups)).withColumn("state_fips_code", F.substring("fips", 1, 2))
    small = F.coalesce(F.col("n").between(1, LEAST_SHOWN - 1), F.lit(False))
    states = counts.groupBy(*key).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        (F.count_if(small) == 1).alias("revealing"),
        F.min(F.when(F.col("n") >= LEAST_SHOWN, F.struct("n", "fips")))["fips"].alias("cover"),
    )
    status = (
        F.when(F.col("n").isNull(), "missing").when(small, "small")
        .when(F.col("revealing") & (F.col("fips") == F.col("cover")), "protecting").otherwise("shown")
    )
    counties = counts.join(states, key).select("state_fips_code", "fips", "race_ethnicity", F.col("n").alias("deaths"), status.alias("status"))
    bare = F.col("revealing") & F.col("cover").isNull()
    totals = states.select(
        "state_fips_code", F.lit(WHOLE_STATE).alias("fips"), "race_ethnicity", F.col("total").alias("deaths"),
        F.when(bare, "protecting").otherwise("shown").alias("status"),
    )
    return counties.union(totals).withColumn("deaths", F.when(F.col("status") == "shown", F.col("deaths")))


def publish_death_counts(current: DataFrame, lake: Lake) -> DataFrame:
    """Replace the published table by the safe counts of the current deaths; hidden counts are not stored."""
    return lake.overwrite(safe_counts(current), PUBLISHED_TABLE)
