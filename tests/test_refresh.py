"""Tests for publishing, repeated refreshes and restarting after a failure."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from scorebook.analytics.batting import batting_lines
from scorebook.cli import main
from scorebook.plans import queries
from scorebook.plans.publish import TableSet, publish_tables
from scorebook.sinks.warehouse import Warehouse
from tests.support import make_input_df, make_staged_log, collect_sorted_rows, make_zip

GAME = [
    "id,G",
    "info,temp,70",
    "start,p1,Kim,0,1,8",
    "play,1,0,p1,00,X,63",
    "data,er,p1,0",
    'com,"ej,p1,P,u1,words"',
]

TABLE_BY_TAG = {
    "play": "game_events",
    "info": "game_info",
    "data": "game_data",
    "com": "comments",
}
TABLE_BY_TAG |= dict.fromkeys(["start", "sub"], "game_rosters")
TABLE_BY_TAG |= dict.fromkeys(
    ["badj", "padj", "ladj", "radj", "presadj"], "adjustments"
)


def make_log_lines_df(spark, lines):
    return make_input_df(
        spark,
        "log_lines",
        [("events/a", line_no, line) for line_no, line in enumerate(lines)],
    )


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def reference_archive_members(data_dir):
    for row in pq.read_table(f"{data_dir}/log_archives.parquet").to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
            members = {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
        except zipfile.BadZipFile:
            yield row["archive_id"], None, "unreadable", None
            continue
        for name, content in members.items():
            is_unsafe = re.search(r"^/|(^|/)\.\.(/|$)", name)
            yield (
                row["archive_id"],
                name,
                *(("unsafe", None) if is_unsafe else ("ok", content)),
            )


def reference_records(data_dir):
    for archive_id, name, status, content in reference_archive_members(data_dir):
        if status != "ok" or not re.fullmatch(
            "(events|ngl_b|ngl_e|allstar)/[^/]+", name
        ):
            continue
        game_id, lines = None, re.split(
            "[\r\n]", content.decode("utf-8-sig", "replace")
        )
        for record_no, line in enumerate(
            line for line in lines if max(line, default="") > " "
        ):
            fields = [
                field or None
                for field in next(csv.reader([line], escapechar="\\")) + [""] * 7
            ][:7]
            game_id = fields[1] if fields[0] == "id" else game_id
            if game_id:
                yield name, archive_id, record_no, *fields, game_id


def reference_table_sizes(data_dir):
    game_ids = defaultdict(list)
    for _, _, _, tag, text, *_, game_id in reference_records(data_dir):
        if "umpchange" in (text or ""):
            game_ids["umpire_change_events"].append(game_id)
        if tag in TABLE_BY_TAG and (tag != "com" or text and "umpchange" not in text):
            game_ids[TABLE_BY_TAG[tag]].append(game_id)
    game_ids["game_info"] = set(game_ids["game_info"])
    return sorted(
        (name, len(game_ids[name]), len(set(game_ids[name])))
        for name in TableSet.standard()
    )


def make_failing_table_set(name):
    standard = TableSet.standard()
    return TableSet(
        {
            **standard,
            name: lambda log_df: standard[name](log_df).filter(
                F.raise_error("disk full").isNull()
            ),
        }
    )


def collect_game_ids(read_table):
    return {
        game_id
        for name in ("game_events", "game_rosters", "comments")
        for (game_id,) in collect_sorted_rows(read_table(name), "game_id")
    }


def test_registered_table_is_published_with_standard_tables(spark, tmp_path):
    table_set = TableSet.standard()

    @table_set.register
    def headers(log_df):
        return log_df.filter("event_type = 'id'").select("game_id")

    log_df = make_staged_log(spark, "\n".join(GAME))
    published = publish_tables(log_df, Warehouse(spark, str(tmp_path)), table_set)
    assert list(published) == [*TableSet.standard(), "headers"]
    assert collect_sorted_rows(
        spark.sql("SELECT comment FROM headers JOIN comments USING (game_id)")
    ) == [("ej,p1,P,u1,words",)]
    with pytest.raises(ValueError, match="already registered"):
        table_set.register(headers, "Comments")


def test_cli_runs_refresh_sql_and_job_commands(application, odd_dir, tmp_path, capsys):
    (tmp_path / "all.zip").write_bytes(make_zip(("events/a", "\n".join(GAME))))
    main(
        [
            "refresh",
            str(tmp_path / "out"),
            "--archives",
            str(tmp_path),
            "--tables",
            "game_info",
            "--keep-log",
        ]
    )
    main(
        [
            "run",
            "batting_lines",
            str(tmp_path / "out"),
            "--save",
            str(tmp_path / "batting"),
        ]
    )
    main(
        ["run", "comments", str(tmp_path / "out"), "--warehouse", str(tmp_path / "out")]
    )
    application.catalog.dropTempView("comments")
    main(["sql", str(tmp_path / "out"), "SELECT upper(comment) FROM comments"])
    main(["superseded", str(tmp_path / "out")])
    main(["sql", str(tmp_path / "out"), "SELECT temp * 100 FROM game_info"])
    main(["run", "count_rows", odd_dir, "--save", str(tmp_path / "counted")])
    main(["list"])
    stdout = capsys.readouterr().out
    assert collect_sorted_rows(
        pq.read_table(tmp_path / "batting"), "player_id", "at_bats"
    ) == [("p1", 1)]
    assert "7000" in stdout and "WORDS" in stdout and "team_elo: " in stdout
    assert pq.read_table(tmp_path / "counted").num_rows == 1
