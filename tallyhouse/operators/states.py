"""The state dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null, flag

# Minimum GDP per capita, in thousands, for each tier above the bottom one.
TIER_FLOORS = {"High": 50, "Upper-Middle": 30, "Middle": 20}
BOTTOM_TIER = "Lower-Middle"

# States with a major metropolitan area.
METRO_STATES = ("SP", "RJ", "MG", "RS", "PR", "SC", "DF")


def enrich_states(
    states: DataFrame,
    *metric_dfs: DataFrame,
    metro_states: Sequence[str] = METRO_STATES,
) -> DataFrame:
    """Add population density, economic tier and the metropolitan flag.

    Any `metric_dfs` are left-joined on `state_code` first. Density is null when the area is
    unknown and 0 when the area is zero.
    """
    for metric_df in metric_dfs:
        states = states.join(metric_df, "state_code", "left")
    population = F.col("population_2017")
    area = finite_or_null("area_km2")
    gdp = finite_or_null("gdp_per_capita_2017")
    tiers = [F.when(gdp >= threshold, tier) for tier, threshold in TIER_FLOORS.items()]
    density = F.when(area > 0, population / area).when(
        (area <= 0) & population.isNotNull(), 0.0
    )
    return states.withColumns(
        {
            "population_density": density,
            "economic_tier": F.coalesce(*tiers, F.lit(BOTTOM_TIER)),
            "is_major_metro": flag(F.col("state_code").isin(list(metro_states))),
        }
    )
