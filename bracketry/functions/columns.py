"""Column expressions shared by the operators.

All of them compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probabilities are kept this far from 0 and 1 when a log loss is taken.
LOSS_EPSILON = 1e-15

# A normalized tournament seed: region letter, two-digit seed line, optional
# play-in letter.
SEED_PATTERN = r"^[WXYZ][0-9]{2}[ab]?\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_sql(numerator: str, denominator: str) -> str:
    """SQL text of n / d with the edge cases of floating-point statistics.

    d != 0 gives n / d; d = 0 with n != 0 gives +inf or -inf by the sign of n;
    0 / 0 or a NULL operand gives NULL. Works under ANSI mode, where a bare
    division by zero raises. Operands are SQL expressions.
    """
    n = f"CAST(({numerator}) AS DOUBLE)"
    d = f"CAST(({denominator}) AS DOUBLE)"
    return (
        f"CASE WHEN {d} != 0 THEN {n} / {d} "
        f"WHEN {d} = 0 AND {n} != 0 THEN signum({n}) * double('inf') END"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """``ratio_sql`` as a Column: one expression, parsed once."""
    return F.expr(ratio_sql(numerator, denominator))


def stripped(text: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_(text), r"^\s+|\s+\z", "")


def normalized_seed(seed: Column | str) -> Column:
    """Strip white space, upper-case the region letter, lower-case a play-in letter."""
    s = stripped(seed)
    return F.concat(F.upper(F.substring(s, 1, 3)), F.lower(F.substr(s, F.lit(4))))


def seed_line(seed: Column | str) -> Column:
    """Seed line of a normalized seed: W01 -> 1, Z16b -> 16."""
    return F.substring(col_(seed), 2, 2).cast("int")


def split_matchup_id(id_col: Column | str = "ID") -> list[Column]:
    """Season, first and second team of an ID ``Season_TeamA_TeamB``.

    The parts are split on the underscore, since team IDs vary in length.
    An ID that is not three integers makes the query fail.
    """
    c = col_(id_col)
    parts = F.split(c, "_")
    well_formed = c.rlike(r"^[0-9]+_[0-9]+_[0-9]+$")
    message = F.concat(F.lit("malformed matchup ID: "), F.coalesce(c, F.lit("NULL")))
    checked = F.when(well_formed, parts).otherwise(F.raise_error(message))
    return [
        checked.getItem(0).cast("int").alias("Season"),
        checked.getItem(1).cast("bigint").alias("t1_id"),
        checked.getItem(2).cast("bigint").alias("t2_id"),
    ]


def matchup_id(season: Column | str, team1: Column | str, team2: Column | str) -> Column:
    return F.concat_ws("_", col_(season).cast("string"), col_(team1).cast("string"), col_(team2).cast("string"))


def clip_probability(p: Column | str, limit: float) -> Column:
    """Bound p to [1 - limit, limit]; NULL stays NULL."""
    lo, hi = 1.0 - limit, limit
    c = col_(p)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def log_loss_term(y: Column | str, p: Column | str) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p kept inside [1e-15, 1 - 1e-15].

    A certain prediction that misses costs about 34.5 rather than infinity,
    and never NULL.
    """
    q = F.least(F.greatest(col_(p).cast("double"), F.lit(LOSS_EPSILON)), F.lit(1.0 - LOSS_EPSILON))
    yy = col_(y).cast("double")
    return -(yy * F.ln(q) + (F.lit(1.0) - yy) * F.ln(F.lit(1.0) - q))


def fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Pass every row through, but fail the query on the first row where ``ok`` is not true.

    The check is a filter, so the optimizer cannot prune it away when later
    steps read only some of the columns.
    """
    return df.filter(F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(message)))


def fail_unless_all(df: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Like ``fail_unless`` for several (condition, message) pairs in one filter.

    Conditions and messages are SQL expressions; the first failing condition
    raises its message.
    """
    if not checks:
        return df
    cases = " ".join(f"WHEN NOT coalesce({cond}, false) THEN raise_error({msg})" for cond, msg in checks)
    return df.filter(F.expr(f"CASE {cases} ELSE true END"))


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_text(*cols: str) -> Column:
    """A readable ``name=value`` rendering of key columns for error messages."""
    parts = []
    for c in cols:
        parts.append(F.concat(F.lit(c + "="), F.coalesce(F.col(c).cast("string"), F.lit("NULL"))))
    return F.concat_ws(", ", *parts)
