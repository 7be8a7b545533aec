"""Small input folders built by the tests themselves (all rows are made up for the tests)."""

import datetime as dt
import tempfile

from bracketry.sources.schemas import BOX_STATS, SCHEMAS

UTC = dt.timezone.utc

# Four invented box-score games of one season among teams 1101, 1102 and 1103:
# Season, DayNum, WTeamID, WScore, LTeamID, LScore, WLoc, NumOT, then the
# winner's and the loser's stats in BOX_STATS order.
HAND_GAMES = [
    (2015, 10, 1101, 80, 1102, 70, "H", 0, 30, 60, 5, 15, 15, 25, 10, 24, 18, 9, 6, 4, 16, 25, 57, 8, 20, 12, 16, 8, 20, 15, 12, 5, 2, 18),
    (2015, 20, 1101, 66, 1103, 60, "A", 1, 24, 50, 6, 18, 12, 15, 7, 22, 12, 0, 4, 3, 12, 22, 58, 4, 16, 12, 20, 11, 19, 10, 14, 0, 1, 15),
    (2015, 30, 1102, 75, 1103, 55, "N", 0, 28, 56, 7, 21, 12, 18, 9, 26, 14, 10, 8, 5, 15, 20, 52, 5, 19, 10, 14, 6, 18, 9, 16, 3, 0, 0),
    (2015, 40, 1101, 70, 1102, 68, "H", 0, 26, 54, 6, 17, 12, 16, 8, 23, 13, 11, 7, 2, 14, 25, 55, 6, 18, 12, 15, 9, 20, 12, 13, 4, 0, 0),
]


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2015, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


def box_row(game, division="M", updated=None):
    season, day, w, ws, l, ls, loc, ot, *stats = game
    return (division, season, day, w, ws, l, ls, loc, ot, *stats, updated or ts(day))


def result_row(game, division="M", updated=None):
    season, day, w, ws, l, ls, loc, ot, *_ = game
    return (division, season, day, w, ws, l, ls, loc, ot, updated or ts(day))


def teams_rows(ids, division="M"):
    return [(t, division, f"Team {t}", None, None) for t in ids]


def _arrow_type(t):
    import pyarrow as pa
    from pyspark.sql import types as T

    return {
        T.StringType: pa.string(),
        T.IntegerType: pa.int32(),
        T.LongType: pa.int64(),
        T.DoubleType: pa.float64(),
        T.TimestampType: pa.timestamp("us", tz="UTC"),
        T.TimestampNTZType: pa.timestamp("us"),
    }[type(t)]


def write_folder(spark, tables: dict) -> str:
    """Write each given table (rows in schema order) as Parquet into a fresh folder; others empty.

    The files are written with Arrow directly: the folder is test input, and
    the jobs under test read it with Spark like any other folder.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tempfile.mkdtemp(prefix="bracketry-test-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
        columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def hand_folder(spark, extra: dict | None = None) -> str:
    tables = {
        "teams": teams_rows([1101, 1102, 1103]),
        "season_box": [box_row(g) for g in HAND_GAMES],
        "season_results": [result_row(g) for g in HAND_GAMES],
    }
    tables.update(extra or {})
    return write_folder(spark, tables)


__all__ = ["BOX_STATS", "HAND_GAMES", "hand_folder", "write_folder", "teams_rows", "result_row", "box_row", "ts"]
