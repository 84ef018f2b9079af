"""Tests that streaming results match the batch SQL regardless of arrival order, batch boundaries or crashes."""

from concurrent.futures import wait

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.tables import FILES_PER_BATCH_SETTING, stream_table
from scorebook.storage import list_names, get_shared_folder
from scorebook.streaming import queries
from scorebook.streaming.deliveries import CurrentGameInfo, FileIngest
from scorebook.streaming.feed_health import FeedActivity, FeedGaps
from scorebook.streaming.feed_records import FeedRecords, Scoreboard
from tests.support import utc_datetime, make_input_df, collect_sorted_rows

STREAMS = {
    "stream_scoreboard": (Scoreboard, "feed_lines"),
    "stream_label_feed": (FeedRecords, "feed_lines"),
    "stream_feed_activity": (FeedActivity, "feed_lines"),
    "stream_feed_gaps": (FeedGaps, "feed_lines"),
    "stream_ingest_files": (FileIngest, "log_files"),
    "stream_upsert_game_info": (CurrentGameInfo, "log_files"),
}


def run_with_a_crash(spark, name, data_dir, folder):
    """Split the input into three files, crash after the second batch is written but not committed, then restart."""
    job_class, table_name = STREAMS[name]
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    input_dir = folder / f"{table_name}.parquet"
    input_dir.mkdir()

    def write_part_file(part):
        pq.write_table(
            source_table.take(list(range(part, len(source_table), 3))),
            input_dir / f"part{part}.parquet",
        )

    class CrashingJob(job_class):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    write_part_file(0)
    write_part_file(1)
    stream_df = stream_table(spark, str(folder), table_name, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(Warehouse(spark, str(folder / "out"))).start(
            stream_df
        ).awaitTermination()
    write_part_file(2)
    result = getattr(queries, name)(spark, str(folder), str(folder / "out")).toArrow()
    if job_class is FileIngest:
        record_ids = collect_sorted_rows(
            spark.sql(
                "SELECT record_id FROM game_events UNION ALL SELECT record_id FROM game_rosters"
            )
        )
        assert len(set(record_ids)) == len(record_ids) > 0
    assert not list((folder / "out").glob("_progress/*/state"))
    return result


@pytest.fixture(scope="module")
def outcomes(application, pool, odd_dir, tmp_path_factory):
    return {
        name: pool.submit(
            run_with_a_crash,
            application.newSession(),
            name,
            odd_dir,
            tmp_path_factory.mktemp(name),
        )
        for name in STREAMS
    }


def test_backlog_runs_in_multiple_batches_and_cleans_up_scratch_data(
    spark, outcomes, tmp_path
):
    wait(outcomes.values())
    deliveries = [
        (delivery_id, "events/a", utc_datetime(1), b"id,G\nplay,1,0,p1,00,X,K")
        for delivery_id in range(2)
    ]
    make_input_df(spark, "log_files", deliveries).coalesce(1).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/log_files.parquet")
    spark.conf.set(FILES_PER_BATCH_SETTING, "1")
    scratch_before = list_names(spark, get_shared_folder(spark))
    queries.stream_ingest_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_sorted_rows(spark.table("game_events"), "record_id") == [
        (1,),
        (2**40 + 1,),
    ]
    assert list_names(spark, get_shared_folder(spark)) == scratch_before


def make_feed_batch(spark, lines_by_seq):
    return make_input_df(
        spark,
        "feed_lines",
        [
            (1, seq, utc_datetime(1), utc_datetime(1), line)
            for seq, line in lines_by_seq.items()
        ],
    )


def test_late_arriving_id_record_reassigns_plays_from_previous_game(spark, tmp_path):
    scoreboard = Scoreboard(Warehouse(spark, str(tmp_path)))
    scoreboard.store(
        make_feed_batch(spark, {0: "id,FIRST", 2: "play,1,0,p1,00,X,HR"}), 0
    )
    assert collect_sorted_rows(scoreboard.table.read(), "game_id", "away_score") == [
        ("FIRST", 1)
    ]
    scoreboard.store(
        make_feed_batch(spark, {1: "id,SECOND", 2: "play,1,0,p1,00,X,HR"}), 1
    )
    assert collect_sorted_rows(scoreboard.table.read(), "game_id", "away_score") == [
        ("SECOND", 1)
    ]


def test_reads_only_batches_containing_requested_games(spark, tmp_path):
    feed_records = FeedRecords(Warehouse(spark, str(tmp_path)))
    home_run = "play,1,0,p1,00,X,HR"
    batches = [
        {0: "id,OLD", 1: home_run},
        {501: home_run},
        {500: "id,NEW", 502: home_run},
    ]
    for batch_id, lines in enumerate(batches):
        feed_records.store(make_feed_batch(spark, lines), batch_id)
    recent_df = feed_records.records_of(
        spark.sql("SELECT 1L AS feed_id, 'NEW' AS game_id"), as_of=2
    )
    assert collect_sorted_rows(recent_df, "seq") == [(501,), (502,)]
    assert not any("-full" in file for file in recent_df.inputFiles())


def test_sequence_gaps_open_split_and_close(spark, tmp_path):
    feed_gaps = FeedGaps(Warehouse(spark, str(tmp_path)))
    steps = [
        ([62, 63, 64, 70], [(0, 61), (65, 69)]),
        ([67, *range(62)], [(65, 66), (68, 69)]),
        (range(60, 72), []),
    ]
    for batch_id, (received_seqs, expected_gaps) in enumerate(steps):
        feed_gaps.store(
            make_feed_batch(spark, dict.fromkeys(received_seqs, "")), batch_id
        )
        assert (
            collect_sorted_rows(feed_gaps.table.read(), "first_missing", "last_missing")
            == expected_gaps
        )
