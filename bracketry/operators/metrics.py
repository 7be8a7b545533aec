"""Box-score efficiency: league totals and constants, per-game and per-season measures.

A box-score game is unpivoted once into two side rows, each with its own
stats unprefixed and the opponent's prefixed ``Opp``; every measure is then
written once and holds for both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import ratio_sql
from bracketry.operators.records import TEAM_SEASON
from bracketry.sources.schemas import BOX_STATS

DIVISION_SEASON = ["Division", "Season"]

# The thirteen season measures of a team, in model order.
METRICS13 = [
    "Possessions", "PtsPerPoss", "TShootingPct", "EffectiveFGPct", "AssistRate", "OReboundPct",
    "DReboundPct", "ATORatio", "TORate", "BArcPct", "FTRate", "BlockFoul", "StealFoul",
]


def _side_struct(own: str, opp: str, won: bool) -> str:
    fields = [
        f"'TeamID', {own}TeamID", f"'OppTeamID', {opp}TeamID", f"'Won', {str(won).lower()}",
        f"'Score', {own}Score", f"'OppScore', {opp}Score",
    ]
    fields += [f"'{s}', `{own}{s}`" for s in BOX_STATS]
    fields += [f"'Opp{s}', `{opp}{s}`" for s in BOX_STATS]
    return "named_struct(" + ", ".join(fields) + ")"


BOX_SIDES_EXPR = f"inline(array({_side_struct('W', 'L', True)}, {_side_struct('L', 'W', False)}))"


def box_sides(box: DataFrame) -> DataFrame:
    """Two rows per box-score game: TeamID, OppTeamID, Won, Score, OppScore, stats and Opp stats."""
    return box.selectExpr("Division", "Season", "DayNum", BOX_SIDES_EXPR)


POSSESSIONS_SQL = "(`FGA` - `OR` + `TO` + 0.44D * `FTA`)"

# Per-game measures of one side, as SQL over its own stats and the opponent's (Opp).
METRIC_SQL = {
    "Possessions": POSSESSIONS_SQL,
    "PtsPerPoss": ratio_sql("Score", POSSESSIONS_SQL),
    "TShootingPct": ratio_sql("Score", "2.0D * (`FGA` + 0.475D * `FTA`)"),
    "EffectiveFGPct": ratio_sql("(Score - `FTM`) / 2.0D", "`FGA`"),
    "AssistRate": ratio_sql("`Ast`", "`FGM`"),
    "OReboundPct": ratio_sql("`OR`", "`FGA` - `FGM`"),
    "DReboundPct": ratio_sql("`DR`", "`OppFGA` - `OppFGM`"),
    "ATORatio": ratio_sql("`Ast`", "`TO`"),
    "TORate": ratio_sql("`TO`", POSSESSIONS_SQL),
    "BArcPct": ratio_sql("`FGA3`", "`FGA`"),
    "FTRate": ratio_sql("`FTA`", "`FGA`"),
    "BlockFoul": ratio_sql("`Blk`", "`PF` + `Blk`"),
    "StealFoul": ratio_sql("`Stl`", "`PF` + `Stl`"),
}


def side_metrics(sides: DataFrame) -> DataFrame:
    """Add the thirteen per-game measures to side rows."""
    return sides.selectExpr("*", *[f"{expr} AS {m}" for m, expr in METRIC_SQL.items()])


def league_totals(box_games: DataFrame) -> DataFrame:
    """Season sums over both sides of every game; a NULL stat adds nothing."""
    sums = [
        F.expr(f"CAST(coalesce(sum(`W{s}`), 0) + coalesce(sum(`L{s}`), 0) AS BIGINT) AS `Sum{s}`") for s in BOX_STATS
    ]
    return box_games.groupBy(*DIVISION_SEASON).agg(
        F.expr("count(1) AS Games"),
        F.expr("CAST(coalesce(sum(WScore), 0) + coalesce(sum(LScore), 0) AS BIGINT) AS Points"),
        *sums,
    )


CONSTANTS_SQL = {
    "factor": "CASE WHEN SumFGM != 0 AND SumFTM != 0 THEN 2.0D / 3.0D - "
    + ratio_sql("0.5D * SumAst / SumFGM", "2.0D * SumFGM / SumFTM") + " END",
    "vop": ratio_sql("Points", "SumFGA - SumOR + SumTO + 0.44D * SumFTA"),
    "drbp": ratio_sql("SumDR", "SumOR + SumDR"),
    "pf": "SumPF",
    "fta": "SumFTA",
    "ftm": "SumFTM",
}


def league_constants(totals: DataFrame) -> DataFrame:
    """Scale factor, value of a possession, defensive rebound share and foul totals per season."""
    return totals.selectExpr(*DIVISION_SEASON, *[f"{e} AS {k}" for k, e in CONSTANTS_SQL.items()])


def game_metrics(box_games: DataFrame, constants: DataFrame) -> DataFrame:
    """Fourteen measures for each side of every game, PossessionVal from the season's vop."""
    metrics = side_metrics(box_sides(box_games))
    vop = constants.select(*DIVISION_SEASON, "vop")
    return metrics.join(vop, DIVISION_SEASON, "left").selectExpr(
        *DIVISION_SEASON, "DayNum", "TeamID", "OppTeamID", "Won", *METRICS13, "Possessions * vop AS PossessionVal"
    )


def team_metrics(box_games: DataFrame) -> DataFrame:
    """Season value of each measure: side means (NULLs skipped, empty side 0) weighted by game counts.

    One grouped aggregation computes both side means of all thirteen
    measures; ``+inf`` per-game values pass through to the season value.
    """
    metrics = side_metrics(box_sides(box_games))
    aggs = [F.expr("count_if(Won) AS _nw"), F.expr("count_if(NOT Won) AS _nl")]
    for m in METRICS13:
        aggs.append(F.expr(f"avg(CASE WHEN Won THEN {m} END) AS _w_{m}"))
        aggs.append(F.expr(f"avg(CASE WHEN NOT Won THEN {m} END) AS _l_{m}"))
    grouped = metrics.groupBy(*TEAM_SEASON).agg(*aggs)
    return grouped.selectExpr(
        *TEAM_SEASON,
        *[f"(coalesce(_w_{m}, 0D) * _nw + coalesce(_l_{m}, 0D) * _nl) / (_nw + _nl) AS {m}" for m in METRICS13],
    )


# Efficiency rating of a side; operators apply left to right at equal
# precedence, exactly as the formula is written.
RATING_SQL = (
    "CASE WHEN `FGM` != 0 THEN "
    "`FGM3` - CASE WHEN league_pf != 0 THEN `PF` * league_ftm / league_pf END"
    " + `FTA` / 2.0D * (2.0D - `Ast` / 3.0D * `FGM`)"
    " + `FGM` * (2.0D - league_factor * `Ast` / `FGM`)"
    " + 2.0D * `Ast` / 3.0D"
    " + league_vop * (league_drbp * (2.0D * `OR` + `Blk` - 0.2464D * (`FTA` - `FTM`) - (`FGA` - `FGM`) - (`OR` + `DR`))"
    " + CASE WHEN league_pf != 0 THEN 0.44D * league_fta * `PF` / league_pf END"
    " - (`TO` + `OR`) + `Stl` + `OR` + `DR` - 0.1936D * (`FTA` - `FTM`))"
    " END"
)


def efficiency_rating(box_games: DataFrame, constants: DataFrame) -> DataFrame:
    """Efficiency rating of each side of every game from its stats and the league constants.

    The formula's operators apply left to right at equal precedence, so
    ``Ast/3*FGM`` is ``(Ast/3)*FGM``. A side with no field goals, or any NULL
    input, has a NULL rating.
    """
    # Spark resolves names without case, so the league totals pf, fta and ftm
    # are renamed to keep them apart from a side's own PF, FTA and FTM.
    league = constants.selectExpr(
        *DIVISION_SEASON, *[f"CAST({k} AS DOUBLE) AS league_{k}" for k in ("factor", "vop", "drbp", "pf", "fta", "ftm")]
    )
    sides = box_sides(box_games).join(league, DIVISION_SEASON, "left")
    return sides.selectExpr(*DIVISION_SEASON, "DayNum", "TeamID", "OppTeamID", f"{RATING_SQL} AS Rating")


def _stat_list(prefix: str) -> str:
    return ", ".join(f'{prefix}"{s}"' for s in BOX_STATS)


def _box_sql(body: str) -> str:
    from bracketry.operators.cleaning import RESULT_COLUMNS, clean_results_sql, sql_with

    box_columns = RESULT_COLUMNS[:-1] + [side + s for side in ("W", "L") for s in BOX_STATS] + ["UpdatedAt"]
    return sql_with({"clean_box": clean_results_sql("season_box", box_columns)}, body)


# Oracle SQL (DuckDB) over the raw tables for the box-score queries.
LEAGUE_TOTALS_SQL = _box_sql(
    "SELECT Division, Season, count(*) AS Games, coalesce(sum(WScore), 0) + coalesce(sum(LScore), 0) AS Points, "
    + ", ".join(f'coalesce(sum("W{s}"), 0) + coalesce(sum("L{s}"), 0) AS "Sum{s}"' for s in BOX_STATS)
    + " FROM clean_box GROUP BY Division, Season"
)

LEAGUE_CONSTANTS_SQL = f"""
SELECT Division, Season,
  CAST(2 AS DOUBLE) / 3 - (CAST(0.5 AS DOUBLE) * SumAst / SumFGM) / (CAST(2 AS DOUBLE) * SumFGM / SumFTM) AS factor,
  Points / (SumFGA - SumOR + SumTO + CAST(0.44 AS DOUBLE) * SumFTA) AS vop,
  CAST(SumDR AS DOUBLE) / (SumOR + SumDR) AS drbp,
  SumPF AS pf, SumFTA AS fta, SumFTM AS ftm
FROM ({LEAGUE_TOTALS_SQL}) t
"""

_SIDES_SQL = (
    "SELECT Division, Season, DayNum, WTeamID AS TeamID, LTeamID AS OppTeamID, true AS Won, WScore AS Score, "
    + ", ".join(f'"W{s}" AS "{s}"' for s in BOX_STATS) + ", "
    + ", ".join(f'"L{s}" AS "Opp{s}"' for s in BOX_STATS)
    + " FROM clean_box UNION ALL "
    + "SELECT Division, Season, DayNum, LTeamID, WTeamID, false, LScore, "
    + ", ".join(f'"L{s}"' for s in BOX_STATS) + ", "
    + ", ".join(f'"W{s}"' for s in BOX_STATS)
    + " FROM clean_box"
)


def _ratio_sql(n: str, d: str) -> str:
    return (
        f"CASE WHEN ({d}) <> 0 THEN CAST({n} AS DOUBLE) / ({d}) "
        f"WHEN ({d}) = 0 AND ({n}) <> 0 THEN sign({n}) * CAST('inf' AS DOUBLE) END"
    )


_POSS = '("FGA" - "OR" + "TO" + CAST(0.44 AS DOUBLE) * "FTA")'
_METRIC_SQL = {
    "Possessions": _POSS,
    "PtsPerPoss": _ratio_sql("Score", _POSS),
    "TShootingPct": _ratio_sql("Score", 'CAST(2 AS DOUBLE) * ("FGA" + CAST(0.475 AS DOUBLE) * "FTA")'),
    "EffectiveFGPct": _ratio_sql('(Score - "FTM") / CAST(2 AS DOUBLE)', '"FGA"'),
    "AssistRate": _ratio_sql('"Ast"', '"FGM"'),
    "OReboundPct": _ratio_sql('"OR"', '"FGA" - "FGM"'),
    "DReboundPct": _ratio_sql('"DR"', '"OppFGA" - "OppFGM"'),
    "ATORatio": _ratio_sql('"Ast"', '"TO"'),
    "TORate": _ratio_sql('"TO"', _POSS),
    "BArcPct": _ratio_sql('"FGA3"', '"FGA"'),
    "FTRate": _ratio_sql('"FTA"', '"FGA"'),
    "BlockFoul": _ratio_sql('"Blk"', '"PF" + "Blk"'),
    "StealFoul": _ratio_sql('"Stl"', '"PF" + "Stl"'),
}
_GAME_METRICS_BODY = (
    "SELECT Division, Season, DayNum, TeamID, OppTeamID, Won, "
    + ", ".join(f'{expr} AS "{m}"' for m, expr in _METRIC_SQL.items())
    + f" FROM ({_SIDES_SQL}) s"
)

GAME_METRICS_SQL = _box_sql(f"""
SELECT g.*, g.Possessions * c.vop AS PossessionVal
FROM ({_GAME_METRICS_BODY}) g
LEFT JOIN (SELECT Division, Season,
             Points / (SumFGA - SumOR + SumTO + CAST(0.44 AS DOUBLE) * SumFTA) AS vop
           FROM (SELECT Division, Season, coalesce(sum(WScore), 0) + coalesce(sum(LScore), 0) AS Points,
                   coalesce(sum("WFGA"), 0) + coalesce(sum("LFGA"), 0) AS SumFGA,
                   coalesce(sum("WOR"), 0) + coalesce(sum("LOR"), 0) AS SumOR,
                   coalesce(sum("WTO"), 0) + coalesce(sum("LTO"), 0) AS SumTO,
                   coalesce(sum("WFTA"), 0) + coalesce(sum("LFTA"), 0) AS SumFTA
                 FROM clean_box GROUP BY Division, Season) t) c
  ON g.Division = c.Division AND g.Season = c.Season
""")

# Two-sided form: per-side means joined to per-side counts, outer-joined.
TEAM_METRICS_SQL = _box_sql(f"""
WITH gm AS ({_GAME_METRICS_BODY}),
w AS (SELECT Division, Season, TeamID, count(*) AS n, {", ".join(f'avg("{m}") AS "{m}"' for m in METRICS13)}
      FROM gm WHERE Won GROUP BY ALL),
l AS (SELECT Division, Season, TeamID, count(*) AS n, {", ".join(f'avg("{m}") AS "{m}"' for m in METRICS13)}
      FROM gm WHERE NOT Won GROUP BY ALL)
SELECT coalesce(w.Division, l.Division) AS Division, coalesce(w.Season, l.Season) AS Season,
       coalesce(w.TeamID, l.TeamID) AS TeamID,
       {", ".join(f'(coalesce(w."{m}", 0) * coalesce(w.n, 0) + coalesce(l."{m}", 0) * coalesce(l.n, 0)) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS "{m}"' for m in METRICS13)}
FROM w FULL OUTER JOIN l ON w.Division = l.Division AND w.Season = l.Season AND w.TeamID = l.TeamID
""")

TEAM_SUMMARY_SQL = _box_sql("""
WITH w AS (SELECT Division, Season, WTeamID AS TeamID, count(*) AS n, sum(WScore - LScore) AS gap
           FROM clean_box GROUP BY ALL),
     l AS (SELECT Division, Season, LTeamID AS TeamID, count(*) AS n, sum(WScore - LScore) AS gap
           FROM clean_box GROUP BY ALL)
SELECT coalesce(w.Division, l.Division) AS Division, coalesce(w.Season, l.Season) AS Season,
       coalesce(w.TeamID, l.TeamID) AS TeamID, coalesce(w.n, 0) AS NumWins, coalesce(l.n, 0) AS NumLosses,
       coalesce(w.n, 0) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS WinPercentage,
       (coalesce(w.gap, 0) - coalesce(l.gap, 0)) / (coalesce(w.n, 0) + coalesce(l.n, 0)) AS AvgScoringMargin
FROM w FULL OUTER JOIN l ON w.Division = l.Division AND w.Season = l.Season AND w.TeamID = l.TeamID
""")
