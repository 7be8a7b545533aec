"""Competition CSV folders go in, Parquet tables and a submission come out."""

import tempfile
from pathlib import Path

from bracketry.plans import jobs
from bracketry.sources.tables import load_competition_folder, save_as_folder


def _csv(path: Path, header: str, rows: list[str]) -> None:
    path.write_text("\n".join([header, *rows]) + "\n")


def test_csv_folder_round_trip(spark):
    root = Path(tempfile.mkdtemp(prefix="bracketry-csv-"))
    folder = root / "WDataFiles_Stage1"
    folder.mkdir()
    # Invented teams, seeds and games for the test.
    _csv(folder / "WTeams.csv", "TeamID,TeamName", ["3101,Alpha", "3102,Beta", "3103,Gamma", "3104,Delta"])
    _csv(folder / "WSeasons.csv", "Season,DayZero,RegionW,RegionX,RegionY,RegionZ", ["2015,2014-11-03 00:00:00,A,B,C,D"])
    _csv(folder / "WNCAATourneySeeds.csv", "Season,Seed,TeamID", ["2015,W01,3101", "2015,X16,3102", "2015,Y08,3103", "2015,Z09,3104"])
    header = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"
    _csv(folder / "WRegularSeasonCompactResults.csv", header, ["2015,10,3101,70,3102,50,H,0", "2015,11,3103,60,3104,58,N,0"])
    _csv(folder / "WNCAATourneyCompactResults.csv", header, ["2015,137,3101,80,3102,40,N,0"])
    box_header = header + "," + ",".join(f"{s}{c}" for s in "WL" for c in
                                         ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"])
    _csv(folder / "WRegularSeasonDetailedResults.csv", box_header, [])
    _csv(folder / "WSampleSubmissionStage1.csv", "ID,Pred", ["2015_3101_3102,0.5", "2015_3103_3104,0.5"])
    tables = load_competition_folder(spark, str(root), phase=1, women=True)
    out = save_as_folder(tables, str(root / "parquet"))
    record = {r["TeamID"]: r["WinRatio"] for r in jobs.team_record(spark, out).collect()}
    assert record == {3101: 1.0, 3102: 0.0, 3103: 1.0, 3104: 0.0}
    pairs = jobs.matchup_pairs(spark, out).collect()
    assert sorted(r["ID"] for r in pairs) == ["2015_3101_3102", "2015_3103_3104"]
    assert {r["Division"] for r in pairs} == {"W"}
