"""Tests for staging and the seven output tables, using a log small enough to verify manually."""

from datetime import date, datetime

import pytest
from scorebook.operators.columns import serialize_maps_to_json
from scorebook.plans import queries
from scorebook.plans.staging import (
    OrphanError,
    stage_current_files,
    stage_lines,
    write_staged_log,
)
from scorebook.sinks.warehouse import Warehouse
from tests.support import make_input_df

FILES = {
    "allstar/a.txt": """id,AAA1
version,2
info,date,2021-07-13
info,number,0
info,temp,
info,temp,72
info,temp,99
info,timeofgame,180
info,windspeed,-1
info,attendance,49184
info,inputtime,2021-07-14 09:30:00
info,hometeam,AAA
start,p01,"Vale, Robin",0,1,8
play,1,0,p01,01,CX,S8
com,"wind picks up, flags out"
com,"umpchange,4,umphome,u07"
sub,p02,"Kim Oduya",1,0,1
badj,p01,L
padj,p02,R
ladj,0,4
radj,p01,2
presadj,p02,3
play,10,1,p02,??,,K
data,er,p02,3
""",
    "events/b +%20.txt": """id,BBB1
info,date,2021/07/15
info,temp,unknown
info,windspeed,7.9
info,timeofgame,40000
play,x,2,p03,32,BBCFBX,HR/9,extra
com,""
com,"an umpchange was discussed"
data,er,p03,
id,BBB2
play,1,1,p04,00,X,63
""",
    "events/old/c.txt": "id,SKIPPED\nplay,1,1,p04,00,X,63\n",
}

EXPECTED_TABLES = {
    "game_events": [
        (13, "AAA1", 1, False, "p01", "01", "CX", "S8"),
        (22, "AAA1", 10, True, "p02", "??", None, "K"),
        (29, "BBB1", None, None, "p03", "32", "BBCFBX", "HR/9"),
        (34, "BBB2", 1, True, "p04", "00", "X", "63"),
    ],
    "game_info": [
        (
            "AAA1",
            49184,
            date(2021, 7, 13),
            "AAA",
            datetime(2021, 7, 14, 9, 30),
            0,
            72,
            180,
            -1,
        ),
        ("BBB1", None, None, None, None, None, None, None, 7),
    ],
    "game_data": [("AAA1", "er", "p02", 3), ("BBB1", "er", "p03", None)],
    "game_rosters": [
        ("AAA1", 12, "start", "p01", "Vale, Robin", False, 1, 8),
        ("AAA1", 16, "sub", "p02", "Kim Oduya", True, 0, 1),
    ],
    "umpire_change_events": [
        (15, "AAA1", 4, "umphome", "u07"),
        (31, "BBB1", None, None, None),
    ],
    "comments": [(14, "AAA1", "wind picks up, flags out")],
    "adjustments": [
        (
            17,
            "AAA1",
            "badj",
            '{"event_name":"Batter Adjustment","player_id":"p01","hand":"L"}',
        ),
        (
            18,
            "AAA1",
            "padj",
            '{"event_name":"Pitcher Adjustment","player_id":"p02","hand":"R"}',
        ),
        (
            19,
            "AAA1",
            "ladj",
            '{"event_name":"Lineup Adjustment","batting_team":"0","batting_order_position":"4"}',
        ),
        (
            20,
            "AAA1",
            "radj",
            '{"event_name":"Runner Adjustment","player_id":"p01","base":"2"}',
        ),
        (
            21,
            "AAA1",
            "presadj",
            '{"event_name":"Pitcher Responsiblity Adjustment","player_id":"p02","base":"3"}',
        ),
    ],
}


def write_tree(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def test_strict_load_reports_first_orphan_and_writes_nothing(spark, tmp_path):
    lines_df = make_input_df(
        spark,
        "log_lines",
        [("events/a", 0, "id,G"), ("events/b", 7, "play,1"), ("events/b", 8, "play,2")],
    )
    with pytest.raises(OrphanError, match="events/b, line_no 7.*no_header"):
        write_staged_log(
            stage_lines(lines_df), Warehouse(spark, str(tmp_path)), strict=True
        )
    assert not list(tmp_path.iterdir())


def test_staging_job_accepts_log_directory_tree(spark, tmp_path):
    staged_df = queries.stage_log_files(
        spark, write_tree(tmp_path / "in", FILES), str(tmp_path / "out"), strict=True
    )
    assert staged_df.count() == 35
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "events_initial",
        "quarantine_orphans",
    }
    with pytest.raises(FileNotFoundError):
        queries.stage_log_files(spark, str(tmp_path / "out"))
