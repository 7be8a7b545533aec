"""Basketball tournament analytics and matchup prediction on Spark.

The package turns delivered game results, box scores, tournament seeds and
rating-system rankings into clean tables, team-season profiles, pairwise
feature frames, fitted win-probability models and scored forecasts. Every
step is a DataFrame-to-DataFrame function, so the same code runs on a laptop
session and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
