"""Readers for the input tables.

``root`` is a folder holding one Parquet table per name (``teams.parquet``,
``season_results.parquet`` ...). Reads are lazy: nothing is scanned until an
action runs, and Catalyst pushes filters and column pruning into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to every input table under one folder, by attribute name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


# File names of a competition folder as distributed, per table, with the
# division letter (M or W) in front: e.g. MRegularSeasonCompactResults.csv.
CSV_FILE_NAMES = {
    "season_results": "RegularSeasonCompactResults",
    "season_box": "RegularSeasonDetailedResults",
    "seasons": "Seasons",
    "tourney_seeds": "NCAATourneySeeds",
    "teams": "Teams",
    "tourney_results": "NCAATourneyCompactResults",
    "rankings": "MasseyOrdinals",
}


# Columns that competition folders are known to lack; any other missing column is an error.
OPTIONAL_CSV_COLUMNS = {"UpdatedAt", "FirstD1Season", "LastD1Season"}


def read_competition_csv(spark: SparkSession, folder: str, division: str, name: str) -> DataFrame:
    """Read one table of a competition CSV folder into the table's schema.

    Columns are matched by header name and cast to the declared types.
    Division comes from the argument; UpdatedAt and a team's first and last
    season are NULL where the file lacks them. Any other column that is
    missing, or misspelt, is an error.
    """
    schema = SCHEMAS[name]
    letter = division[0].upper()
    path = f"{folder.rstrip('/')}/{letter}{CSV_FILE_NAMES[name]}.csv"
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name == "Division":
            cols.append(F.lit(division).alias("Division"))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in OPTIONAL_CSV_COLUMNS:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"{path} has no column {field.name}")
    return raw.select(*cols)


def read_submission_template(spark: SparkSession, path: str, division: str, stage: int) -> DataFrame:
    """Read a sample-submission CSV (ID,Pred) as matchups of one division and stage."""
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
    return raw.select(
        F.col("ID").cast("string").alias("ID"),
        F.lit(stage).cast("int").alias("Stage"),
        F.lit(division).alias("Division"),
        F.col("Pred").cast("double").alias("Pred"),
    )


def load_competition_folder(spark: SparkSession, root: str, phase: int = 2, women: bool = False) -> dict[str, DataFrame]:
    """All tables of one competition variant from its CSV folders, in this library's schemas.

    The variant's files live under ``{M,W}DataFiles_Stage{phase}`` with the
    division letter in front of each name; the sample submission of the stage
    becomes the matchups. Rankings exist only for the men's competition.
    """
    letter = "W" if women else "M"
    folder = f"{root.rstrip('/')}/{letter}DataFiles_Stage{phase}"
    names = [n for n in CSV_FILE_NAMES if not (women and n == "rankings")]
    tables = {n: read_competition_csv(spark, folder, letter, n) for n in names}
    if women:
        tables["rankings"] = spark.createDataFrame([], SCHEMAS["rankings"])
    tables["matchups"] = read_submission_template(
        spark, f"{folder}/{letter}SampleSubmissionStage{phase}.csv", letter, phase
    )
    return tables


def save_as_folder(tables: dict[str, DataFrame], out: str) -> str:
    """Write tables as a folder of Parquet tables that every job can read."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(out, name))
    return out
