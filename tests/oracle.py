"""Run a query on Spark and its SQL on DuckDB over the same Parquet tables and compare."""

import math

import duckdb

TABLES = ["teams", "seasons", "season_results", "season_box", "tourney_results", "tourney_seeds", "rankings", "matchups", "forecasts"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=_key)
    return out


def assert_same(spark_df, con, sql):
    got = normalized(spark_df.collect())
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) or a == b, (g, w)
            else:
                assert a == b, (g, w)
