"""The team profile: one row per team-season with everything pair features need.

Sources (record, metrics, seed, final rank) are each unique per team-season.
Instead of a chain of outer joins, they are stacked with ``unionByName`` and
collapsed by one grouped aggregation: one shuffle on the team-season key, and
a team missing from one source keeps the values of the others. The same
aggregation counts each source's rows per key and fails the query if any
source repeats a key, so no lookup can multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import fail_unless_all
from bracketry.operators.metrics import METRICS13
from bracketry.operators.rankings import DEFAULT_SYSTEM
from bracketry.operators.records import TEAM_SEASON

PROFILE_COLUMNS = ["WinRatio", "GapAvg", *METRICS13, "SeedLine", "MaxWeek", "FinalRank"]


def final_system_rank(clean_rankings: DataFrame, max_week: DataFrame, system: str = DEFAULT_SYSTEM) -> DataFrame:
    """The system's rank of each team on exactly the season's MaxWeek (no earlier day)."""
    on_day = max_week.select("Division", "Season", F.col("MaxWeek").alias("RankingDayNum"))
    return (
        clean_rankings.filter(F.col("SystemName") == system)
        .join(on_day, ["Division", "Season", "RankingDayNum"], "left_semi")
        .select(*TEAM_SEASON, F.col("OrdinalRank").alias("FinalRank"))
    )


def team_profile(
    record: DataFrame,
    metrics: DataFrame,
    clean_seeds: DataFrame,
    max_week: DataFrame,
    final_rank: DataFrame,
) -> DataFrame:
    """Record, thirteen measures, seed line, MaxWeek and final rank per team-season.

    Rows are the team-seasons of the record, the metrics or the seeds; a
    ranked team-season without any of them adds no row. Divisions that are
    not men's have NULL MaxWeek and FinalRank.
    """
    sources = {
        "record": record.select(*TEAM_SEASON, "WinRatio", "GapAvg"),
        "metrics": metrics.select(*TEAM_SEASON, *METRICS13),
        "seeds": clean_seeds.select(*TEAM_SEASON, "SeedLine"),
        "rank": final_rank.select(*TEAM_SEASON, "FinalRank"),
    }
    stacked = None
    for name, df in sources.items():
        tagged = df.withColumn("_src", F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    value_cols = ["WinRatio", "GapAvg", *METRICS13, "SeedLine", "FinalRank"]
    grouped = stacked.groupBy(*TEAM_SEASON).agg(
        *[F.expr(f"max({c}) AS {c}") for c in value_cols],
        *[F.expr(f"count_if(_src = '{name}') AS _n_{name}") for name in sources],
    )
    unique = " AND ".join(f"_n_{name} <= 1" for name in sources)
    message = "concat('team profile source repeats ', Division, ' ', CAST(Season AS STRING), ' ', CAST(TeamID AS STRING))"
    checked = fail_unless_all(grouped, [(unique, message)])
    kept = checked.filter("_n_record + _n_metrics + _n_seeds > 0")
    return kept.join(max_week, ["Division", "Season"], "left").selectExpr(
        *TEAM_SEASON,
        "WinRatio", "GapAvg", *METRICS13, "SeedLine",
        "CASE WHEN startswith(Division, 'M') THEN MaxWeek END AS MaxWeek",
        "CASE WHEN startswith(Division, 'M') THEN FinalRank END AS FinalRank",
    )
