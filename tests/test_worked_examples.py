"""Job tests using small synthetic logs and hand-calculated results. Record IDs are zero-based line numbers."""

from datetime import date

import pytest

from scorebook.catalog import entry_points
from scorebook.sinks.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    utc_datetime,
    collect_sorted_rows,
    parse_staged_rows,
    write_tables,
)


def make_game(game_id, logged_date, *lines):
    return "\n".join([f"id,{game_id}", f"info,date,{logged_date}", *lines])


def turn(batter, description, pitches="X"):
    return f"play,1,0,{batter},??,{pitches},{description}"


def make_scored_game(
    game_id,
    home_team,
    away_team,
    home_runs,
    away_runs,
    *info_lines,
    logged_date="2019-05-01",
):
    plays = [
        "play,1,0,p,??,,K",
        *["play,1,0,p,??,,HR"] * away_runs,
        *["play,1,1,p,??,,HR"] * home_runs,
    ]
    return make_game(
        game_id,
        logged_date,
        f"info,hometeam,{home_team}",
        f"info,visteam,{away_team}",
        *info_lines,
        *plays,
    )


def make_staged_input(*parts):
    return {"staged_records": list(parse_staged_rows("\n".join(parts)))}


ACE_START_RECORD = "start,ace,Ace,1,0,1"
NO_FIELDERS = [None] * 7

REGISTER = [
    ("ace", "Old", None, "R", "R", utc_datetime(1)),
    *[("ace", "New", None, "R", "L", utc_datetime(2))] * 2,
    ("both", None, None, "B", "r", utc_datetime(1)),
]

LEAGUE = make_staged_input(
    make_scored_game(
        "G1",
        "A",
        "B",
        3,
        1,
        "info,site,park",
        "info,attendance,100",
        "info,timeofgame,120",
    ),
    make_scored_game(
        "G2",
        "A",
        "B",
        2,
        2,
        "info,site,park",
        "info,attendance,0",
        "info,timeofgame,-1",
    ),
    make_scored_game(
        "G3",
        "B",
        "A",
        0,
        2,
        "info,attendance,301",
        "info,timeofgame,181",
        logged_date="2019/05/02",
    ),
    make_scored_game("G4", "C", "D", 0, 0),
    make_scored_game("ITSELF", "A", "A", 9, 0),
    make_scored_game(
        "UNDATED", "A", "B", 9, 0, "info,attendance,49", logged_date="soon"
    ),
)

BATTING = make_staged_input(
    make_game(
        "G1",
        "2019-05-01",
        ACE_START_RECORD,
        *(
            turn("p", description)
            for description in ("HR", "D7", "K", "W", "HP", "8/SF", "13/SH", "CS2(26)")
        ),
    ),
    "data,er,ace,2\ndata,er,ace,-1\ndata,er,idle,1\ndata,ER,ace,5",
    make_game("G2", "2019/06/01", turn("p", "S8"), turn("", "HR")),
    make_game(
        "G3", "never", ACE_START_RECORD, turn("unknown", "W"), turn("unknown", "W")
    ),
)

# Maps each job name to its input tables and sorted expected rows.
EXAMPLES = {
    "play_outcomes": (
        make_staged_input(
            "id,G",
            *(
                turn("p", description)
                for description in (
                    "SB2",
                    "HR.B-H;1-H",
                    "HP",
                    "DGR",
                    "8/SF.3-H",
                    " S8",
                    "",
                    "WP.3-H",
                )
            ),
        ),
        [
            (1, "G", "p", "running", False, False, 0, 0),
            (2, "G", "p", "home_run", True, True, 4, 2),
            (3, "G", "p", "hit_by_pitch", True, False, 0, 0),
            (4, "G", "p", "double", True, True, 2, 0),
            (5, "G", "p", "field_out", True, False, 0, 1),
            (6, "G", "p", "unknown", False, False, 0, 0),
            (7, "G", "p", "unknown", False, False, 0, 0),
            (8, "G", "p", "running", False, False, 0, 1),
        ],
    ),
    "pitch_events": (
        make_staged_input(
            "id,G",
            turn("p", "SB2", "C"),
            turn("p", "K", "C1.xFL*BUS"),
            turn("p", "W", ""),
        ),
        [
            (2, 1, "G", "C", "called_strike", 0, 0),
            (2, 2, "G", "F", "foul", 0, 1),
            (2, 3, "G", "L", "foul", 0, 2),
            (2, 4, "G", "B", "ball", 0, 2),
            (2, 5, "G", "U", "other", 1, 2),
            (2, 6, "G", "S", "swinging_strike", 1, 2),
        ],
    ),
    "game_timeline": (
        make_staged_input(
            "id,G",
            ACE_START_RECORD,
            "play,3,0,p,,,K",
            'play,"umpchange,4,ump1b,u2",0,p,,,W',
            "radj,p,2",
            "id,H",
            "com,hello",
        ),
        [
            ("G", 1, 1, "game_rosters", None, "ace"),
            ("G", 2, 2, "game_events", 3, "K"),
            ("G", 3, 3, "game_events", 3, "W"),
            ("G", 4, 3, "umpire_change_events", 3, "u2"),
            ("G", 5, 4, "adjustments", 3, "Runner Adjustment"),
            ("H", 1, 6, "comments", None, "hello"),
        ],
    ),
    "play_comments": (
        make_staged_input(
            "id,G",
            "com,early",
            turn("p", "NP"),
            'com," a"',
            'com," a"',
            "com,",
            "com,b",
            "com,umpchange",
            "com,c",
        ),
        [
            (1, "G", 1, "early", None, None, None),
            (3, "G", 2, " a  a", 2, "p", "NP"),
            (6, "G", 1, "b", 2, "p", "NP"),
            (8, "G", 1, "c", 2, "p", "NP"),
        ],
    ),
    "plays_with_defense": (
        make_staged_input(
            *(
                "id,G",
                ACE_START_RECORD,
                "start,cat,C,1,1,2",
                turn("p", "K"),
                "sub,,Nobody,1,1,2",
                'com,"umpchange,2,umphome,u2"',
            ),
            *(
                'com,"umpchange,2,umphome,"',
                turn("q", "K"),
                "play,2,x,r,,,K",
                "info,umphome,u1",
                "id,H",
                turn("s", "K"),
            ),
        ),
        [
            (3, "G", "p", "ace", "cat", *NO_FIELDERS, "u1"),
            (7, "G", "q", "ace", None, *NO_FIELDERS, "u2"),
            (8, "G", "r", None, None, *NO_FIELDERS, "u2"),
            (11, "H", "s", None, None, *NO_FIELDERS, None),
        ],
    ),
    "lineup_stints": (
        make_staged_input(
            "id,G",
            ACE_START_RECORD,
            "start,p,P,0,1,8",
            turn("p", "NP"),
            "sub,p,P,0,1,7",
            "sub,q,Q,0,x,7",
            turn("p", "K"),
            "play",
        ),
        [
            (1, "G", True, 0, "ace", 1, None, None, 3),
            (2, "G", False, 1, "p", 8, 4, "p", 1),
            (4, "G", False, 1, "p", 7, None, None, 2),
        ],
    ),
    "plate_appearance_hands": (
        make_staged_input(
            *(
                "id,G",
                ACE_START_RECORD,
                turn("both", "K"),
                "padj,ace,L",
                "padj,ace,R",
                turn("both", "SB2"),
                turn("both", "K"),
            ),
            *("badj,both,L", "badj,other,l", turn("other", "K"), turn("both", "K")),
        )
        | {"players": REGISTER},
        [
            (2, "G", "both", "ace", "R", "L", False),
            (6, "G", "both", "ace", "L", "R", True),
            (9, "G", "other", "ace", None, "L", False),
            (10, "G", "both", "ace", "R", "L", False),
        ],
    ),
    "run_expectancy": (
        make_staged_input(
            make_game(
                "G",
                "2019-05-01",
                *(turn("p", description) for description in ("HR", "W", "64(1)3", "K")),
                "play,2,0,p,,,HR",
            )
        ),
        [
            (2019, 0, 0, 2, 0.5, 0.5),
            (2019, 0, 1, 1, 0.0, 0.0),
            (2019, 2, 0, 1, 0.0, 0.0),
        ],
    ),
    "player_run_values": (
        make_staged_input(
            make_game(
                "G",
                "2019-05-01",
                ACE_START_RECORD,
                *map(turn, "abcc", ("HR", "W", "64(1)3", "K")),
            ),
            "play,2,0,d,,,T9\nplay,2,0,e,,,NP\nplay,3,0,f,,,T9",
        ),
        [
            ("batter", "a", 2019, 1, 1, 1.0),
            ("batter", "b", 2019, 1, 1, -0.5),
            ("batter", "c", 2019, 2, 2, 0.0),
            ("batter", "d", 2019, 1, 0, None),
            ("batter", "f", 2019, 1, 1, -0.5),
            ("pitcher", "ace", 2019, 6, 5, 0.0),
        ],
    ),
    "frequent_pitch_sequences": (
        make_staged_input(
            "id,G",
            turn("p", "K", "B1X"),
            turn("p", "K", "BX"),
            turn("p", "K", "*."),
            turn("p", "SB2", "B"),
            turn("p", "W"),
        ),
        [("BX", 2, 3), ("X", 1, 3)],
    ),
    "batting_lines": (
        BATTING,
        [
            ("p", 2019, 2, 8, 4, 3, 1, 1, 1, 7, 0.75, 1.75, 5 / 7),
            ("unknown", None, 1, 2, 0, 0, 0, 2, 0, 0, None, None, 1.0),
        ],
    ),
    "batter_pitcher_matchups": (
        BATTING,
        [
            ("p", "ace", 1, 7, 3, 2, 1, 1, 1, date(2019, 5, 1)),
            ("unknown", "ace", 1, 2, 0, 0, 0, 2, 0, None),
        ],
    ),
    "pitching_lines": (
        BATTING,
        [
            ("ace", None, 1, 2, 0, 0, 2, 0, 0, None),
            ("ace", 2019, 1, 7, 4, 2, 1, 1, 2, 13.5),
            ("idle", 2019, 1, 0, 0, 0, 0, 0, 1, None),
        ],
    ),
    "season_leaders": (
        make_staged_input(
            make_game(
                "G",
                "2019-05-01",
                *(
                    turn(player_id, "W")
                    for player_id in [
                        *"abcdefghi" * 3,
                        *"jk" * 2,
                        "l",
                        *["unknown"] * 9,
                    ]
                ),
            )
        ),
        [
            *((2019, "walks", player_id, 3, 1) for player_id in "abcdefghi"),
            (2019, "walks", "j", 2, 10),
            (2019, "walks", "k", 2, 10),
        ],
    ),
    "hitting_streaks": (
        make_staged_input(
            make_game(
                "A",
                "2018-09-30",
                turn("p", "S8"),
                turn("hitless", "K"),
                turn("unknown", "HR"),
            ),
            make_game("B", "2019-04-01", turn("p", "W")),
            make_game("D", "2019-04-02", turn("p", "K")),
            make_game("C", "2019-04-02", turn("p", "K"), turn("p", "HR")),
            *(make_game(game_id, "2019-05-01", turn("p", "S8")) for game_id in "EF"),
            make_game("G", "lost", turn("p", "S8")),
        ),
        [("p", 2, "A", "C", date(2018, 9, 30), date(2019, 4, 2))],
    ),
    "pitcher_workload": (
        make_staged_input(
            *(
                make_game(
                    game_id,
                    "2019-05-01",
                    ACE_START_RECORD,
                    turn("p", "K", "C1CS"),
                    turn("p", "SB2", "B"),
                )
                for game_id in "AB"
            ),
            make_game("C", "2019-05-07", ACE_START_RECORD, turn("p", "K", "")),
            make_game(
                "D",
                "2019-05-08",
                ACE_START_RECORD,
                turn("p", "8"),
                "sub,unknown,U,1,0,1",
                turn("p", "8"),
            ),
        ),
        [
            ("ace", date(2019, 5, 1), 2, 6, None, 2, 6),
            ("ace", date(2019, 5, 7), 1, 0, 5, 3, 6),
            ("ace", date(2019, 5, 8), 1, 1, 0, 2, 1),
        ],
    ),
    "umpire_call_rates": (
        make_staged_input(
            "id,G",
            "info,umphome,u1",
            turn("p", "8", "CBX"),
            "id,H",
            "info,umphome,u2",
            turn("p", "8", "BSX"),
            "id,I",
            turn("p", "8", "CX"),
        ),
        [("u1", 1, 2, 1, 0.5, 0.5), ("u2", 1, 1, 0, 0.5, 0.0)],
    ),
    "player_directory": (
        make_staged_input(
            "id,G",
            "start,ace,ace,1,0,3",
            "sub,ace,Ace,1,0,1",
            "sub,,Nobody,1,1,1",
            "id,H",
            "sub,ace,,1,0,x",
            "sub,new",
        )
        | {"players": REGISTER},
        [
            ("ace", 2, 1, "Ace", 2, 1, True, "New"),
            ("new", 1, 0, None, 0, None, False, None),
        ],
    ),
    "team_standings": (
        LEAGUE,
        [
            (2019, "A", 3, 2, 0, 1, 1, 7, 3, 1.0),
            (2019, "B", 3, 0, 2, 1, 0, 3, 7, 0.0),
            *((2019, team, 1, 0, 0, 1, 0, 0, 0, None) for team in "CD"),
        ],
    ),
    "park_factors": (
        LEAGUE,
        [
            (2019, "A", "park", 2, 8, 1, 2, 2.0),
            (2019, "B", None, 1, 2, 2, 8, 0.5),
            (2019, "C", None, 1, 0, 0, 0, None),
        ],
    ),
    "attendance_rollup": (
        LEAGUE,
        [
            ("all", None, None, 6, 3, 450, 150.0, 301, 150.5),
            ("season", None, None, 1, 1, 49, 49.0, 49, None),
            ("season", 2019, None, 5, 2, 401, 200.5, 301, 150.5),
            ("team", None, "A", 1, 1, 49, 49.0, 49, None),
            ("team", 2019, "A", 3, 1, 100, 100.0, 100, 120.0),
            ("team", 2019, "B", 1, 1, 301, 301.0, 301, 181.0),
            ("team", 2019, "C", 1, 0, None, None, None, None),
        ],
    ),
    "file_quality_profile": (
        {
            "log_lines": [
                *(
                    ("events/a", *line)
                    for line in enumerate(
                        ["id,G", " ", "Play", ",x", "com,2,3,4,5,6,7,", "com,,,,,,,8"]
                    )
                ),
                ("events/old/b", 5, "com,加油"),
            ]
        },
        [
            ("events/a", True, 6, 1, 1, 2, 1, 16),
            ("events/old/b", False, 1, 0, 0, 0, 0, 6),
        ],
    ),
    "record_routing_audit": (
        make_staged_input(
            "id,G",
            "com,a",
            "com,",
            "com,umpchange",
            "id,H",
            "com,a",
            "play,umpchange",
            ",umpchange",
        ),
        [
            (None, 1, 1, 0, 1, 0, 0),
            ("com", 4, 2, 2, 1, 0, 1),
            ("id", 2, 2, 0, 0, 0, 2),
            ("play", 1, 1, 1, 1, 1, 0),
        ],
    ),
    "cast_failure_audit": (
        make_staged_input(
            "id,G",
            "play,x,1",
            "play,x",
            "play,1.5,2",
            "info,temp,warm",
            "info,temp,hot",
            "data,er,p,99999",
            'com,"umpchange,"',
        ),
        [
            ("game_data", "metric_value", "99999", 1, 6),
            ("game_events", "inning", "x", 2, 1),
            ("game_events", "is_home_team", "2", 1, 3),
            ("game_info", "temp", "warm", 1, 4),
            ("umpire_change_events", "inning", "", 1, 7),
        ],
    ),
    "info_conflicts": (
        make_staged_input(
            "id,G",
            "info,temp,68",
            'info,temp," 68"',
            "info,Temp,1",
            "info,Temp,",
            "info,,a",
            "id,G",
            "info,temp,68",
            "info,,b",
        ),
        [("G", None, 2, 2, "a", "b"), ("G", "temp", 3, 2, "68", "68")],
    ),
    "batters_not_in_lineup": (
        make_staged_input(
            "id,G",
            "start,p,P,0,1,8",
            "start,z,Z,0,0,1",
            turn("p", "K"),
            "sub,,N,0,1,8",
            turn("p", "K"),
            turn("z", "K"),
            "play,1,1,p",
            "play,1,,p",
        ),
        [
            (5, "G", "p", "replaced"),
            (6, "G", "z", "never_entered"),
            (7, "G", "p", "never_entered"),
        ],
    ),
    "pitch_count_mismatches": (
        make_staged_input(
            "id,G",
            "play,1,0,p,12,CFFBX,8",
            "play,1,0,p,11,B1X,8",
            "play,1,0,p,??,BX,8",
            "play,1,0,p,32,B,SB2",
            "play,1,0,p,32,,8",
        ),
        [(2, "G", "B1X", "11", "10")],
    ),
}


@pytest.fixture(scope="module")
def results(application, pool, tmp_path_factory):
    def run_job(name, input_dir):
        return collect_sorted_rows(
            entry_points()[name](
                application.newSession(), write_tables(input_dir, **EXAMPLES[name][0])
            )
        )

    return {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in EXAMPLES
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])


def test_dedupe_game_blocks_reports_duplicates_stages_first_and_quarantines_rest(
    spark, tmp_path
):
    files = {
        "events/b": ["id,G", "com,other", "id,G", "", "com,x,,,,,,surplus"],
        "events/a": ["id,G", "com,x", "id,H"],
    }
    lines = [
        (source_file, *line)
        for source_file, content in files.items()
        for line in enumerate(content)
    ]
    report_df = entry_points()["dedupe_game_blocks"](
        spark, write_tables(tmp_path, log_lines=lines), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report_df) == [
        ("G", 1, "events/a", 0, 2, True),
        ("G", 2, "events/b", 0, 2, False),
        ("G", 3, "events/b", 2, 2, True),
    ]
    rows_by_table = {
        table_name: collect_sorted_rows(df, "source_file", "line_no")
        for table_name, df in Warehouse(spark, str(tmp_path / "out")).attach().items()
    }
    assert rows_by_table["events_initial"] == [
        ("events/a", line_no) for line_no in (0, 1, 2)
    ]
    assert rows_by_table["quarantine_repeated_blocks"] == [
        ("events/b", line_no) for line_no in (0, 1, 2, 4)
    ]


def test_export_csv_sample_writes_first_records_in_order_without_header(
    spark, tmp_path
):
    records = make_staged_input("id,G", 'com,"a, b"', "play,1", "com,too late")[
        "staged_records"
    ]
    entry_points()["export_csv_sample"](
        spark,
        write_tables(tmp_path, staged_records=records[::-1]),
        str(tmp_path),
        size=3,
    )
    csv_text = "".join(
        file.read_text() for file in sorted(tmp_path.glob("log_sample/*.csv"))
    )
    assert csv_text == 'id,G,,,,,,G,0\ncom,"a, b",,,,,,G,1\nplay,1,,,,,,G,2\n'
