"""Stage raw logs: assign every record a ``game_id`` and a sequential ``record_id``.

The game id appears only in a game's ``id`` record, so it is forward-filled to the following records
in the same file. ``record_id`` is a record's rank among all non-blank lines, by file and line. It is
deterministic, so it is the same for every reader, partitioning and task retry,
and the same whether the logs arrive as lines or as whole files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.concurrency import run_concurrently
from scorebook.functions.text import has_text
from scorebook.layout import FIELDS, STAGED_LOG
from scorebook.operators.blocks import BlockIndex
from scorebook.operators.numbering import with_offsets
from scorebook.sinks.warehouse import Warehouse
from scorebook.sources.archives import CHUNK_BYTES, inflate_archives, without_damaged
from scorebook.sources.files import (
    current_deliveries,
    game_records,
    join_chunks,
    orphan_lines,
    stored_pieces,
)
from scorebook.sources.lines import header_key, filter_log_files, split_fields
from scorebook.versions import Version

EXTRACTED_FILES = "extracted_files"
ORPHAN_QUARANTINE = "quarantine_orphans"
ARCHIVE_QUARANTINE = "quarantine_archives"


class OrphanError(ValueError):
    """Raised when a strict load encounters a record that belongs to no game."""


class StagingResult(NamedTuple):
    """The records assigned to a game, and the orphan lines, each with its source location and a ``reason``."""

    records: DataFrame
    orphans: DataFrame


class ExtractionResult(NamedTuple):
    """The stored chunks of the extracted files, and whether any file spans multiple chunks."""

    chunks: DataFrame
    has_split_files: bool


def stage_lines(lines: DataFrame, numbered: bool = True) -> StagingResult:
    """Stage logs given as rows of ``source_file``, ``line_no`` and ``line``, in any order and of any size.

    With ``numbered=False`` the record ids are left null, which avoids ranking the files.
    """
    index = _build_block_index(lines, numbered)
    return StagingResult(_records(index).filter("game_id IS NOT NULL"), index.orphans())


def label_lines(lines: DataFrame) -> DataFrame:
    """Stage logs like :func:`stage_lines`, but include the orphans in the records, with a null ``game_id``."""
    return _records(_build_block_index(lines, numbered=True))


def stage_current_files(deliveries: DataFrame) -> StagingResult:
    """Stage the current version of every delivered log."""
    file_key = ["source_file", "delivery_id"]
    records, orphans = stage_pieces(
        stored_pieces(current_deliveries(deliveries), file_key), file_key
    )
    return StagingResult(records.drop("delivery_id"), orphans)


def extract_archives(
    archives: DataFrame, warehouse: Warehouse, chunk_bytes: int = CHUNK_BYTES
) -> ExtractionResult:
    """Overwrite ``extracted_files`` with the chunked archive members, plus status rows for anything not extracted."""
    table = warehouse.table(EXTRACTED_FILES)
    extracted = inflate_archives(archives, chunk_bytes)
    version = table.draft(extracted)
    chunks = table.scan(version, schema=extracted.schema)
    min_chunk_no, max_chunk_no = chunks.agg(
        F.min("chunk_no"), F.max("chunk_no")
    ).first()
    if min_chunk_no == -1:
        unfiltered_version = version
        version = table.draft(without_damaged(chunks))
        table.discard(unfiltered_version)
    table.commit(version)
    return ExtractionResult(
        table.scan(version, schema=extracted.schema),
        has_split_files=(max_chunk_no or 0) > 0,
    )


def stage_archives(
    archives: DataFrame, warehouse: Warehouse, chunk_bytes: int = CHUNK_BYTES
) -> StagingResult:
    """Extract ZIP archives, quarantine what cannot be extracted, and stage the extracted log files.

    Identical paths in different archives are treated as different files. A log may be of any size, but a
    single line of hundreds of megabytes fails the job.
    """
    chunks, has_split_files = extract_archives(archives, warehouse, chunk_bytes)
    files = filter_log_files(
        chunks.filter("status = 'ok'").withColumnRenamed("member", "source_file")
    )
    is_line_aligned = F.expr(
        "chunk_no = 0 OR substring(content, 1, 1) IN (X'0A', X'0D')"
    )
    line_length_error = F.raise_error(
        F.concat("source_file", F.lit(" has a line that is too long to be a record"))
    )
    files = files.withColumn(
        "content",
        F.when(is_line_aligned, F.col("content")).otherwise(line_length_error),
    )
    file_key = ["source_file", "archive_id"]
    rejected = chunks.filter("status != 'ok'").select("archive_id", "member", "status")
    steps = [
        lambda: stored_pieces(files, [*file_key, "chunk_no"]),
        lambda: warehouse.write(ARCHIVE_QUARANTINE, rejected),
    ]
    pieces = run_concurrently(warehouse.spark, steps)[0]
    return stage_pieces(
        join_chunks(pieces, file_key) if has_split_files else pieces.drop("chunk_no"),
        file_key,
    )


def stage_pieces(
    pieces: DataFrame, file_key: Sequence[str], first_id: int = 0
) -> StagingResult:
    """Stage the output of :func:`~scorebook.sources.files.stored_pieces`, numbering records from ``first_id``."""
    page_key = [*file_key, "page"]
    pages = pieces.groupBy(*page_key).agg(
        F.min("first_record_no").alias("page_start"),
        F.expr("max(first_record_no + line_count) - min(first_record_no)").alias(
            "page_size"
        ),
    )
    pieces = pieces.drop("line_count")
    pages = with_offsets(pages, page_key, "page_offset", size="page_size")
    id_offsets = pages.select(
        *page_key, (F.expr("page_offset - page_start") + first_id).alias("id_shift")
    )
    # Stored pieces are split like any Parquet table, and are shuffled only if the offsets are too large to broadcast.
    records = game_records(pieces.join(id_offsets, page_key))
    record_id = F.expr("id_shift + record_no AS record_id")
    return StagingResult(
        records.select(*file_key, "record_no", *FIELDS, "game_id", record_id),
        orphan_lines(pieces),
    )


def cluster_by_tag(records: DataFrame, *keep: str) -> DataFrame:
    """Sort an intermediate log by tag within partitions, so each table's scan skips other tags' Parquet pages."""
    return records.select("record_id", "game_id", *FIELDS, *keep).sortWithinPartitions(
        "event_type", "record_id"
    )


def require_no_orphans(orphans: DataFrame) -> None:
    """Raise :class:`OrphanError` with the file and line of the first orphan, if any."""
    location_columns = [
        name for name in orphans.columns if name not in ("line", "reason")
    ]
    first_orphan = orphans.orderBy(*location_columns).first()
    if first_orphan is not None:
        location = ", ".join(
            f"{name} {first_orphan[name]}" for name in location_columns
        )
        raise OrphanError(
            f"the record at {location} belongs to no game ({first_orphan.reason})"
        )


def write_staged_log_draft(
    staged: StagingResult, warehouse: Warehouse, strict: bool = False
) -> Version:
    """Quarantine the orphans, and write the log as an uncommitted version of ``events_initial``.

    With ``strict``, any orphan fails the load before either table is written.
    """
    if strict:
        require_no_orphans(staged.orphans)
    writes = [
        lambda: warehouse.table(STAGED_LOG).draft(staged.records),
        lambda: warehouse.write(ORPHAN_QUARANTINE, staged.orphans),
    ]
    return run_concurrently(warehouse.spark, writes)[0]


def write_staged_log(
    staged: StagingResult, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite ``events_initial`` using :func:`write_staged_log_draft`, and return the committed log."""
    table = warehouse.table(STAGED_LOG)
    version = write_staged_log_draft(staged, warehouse, strict)
    table.commit(version)
    return table.scan(version, schema=staged.records.schema)


def _build_block_index(lines: DataFrame, numbered: bool) -> BlockIndex:
    line = F.col("line")
    return BlockIndex(
        filter_log_files(lines).filter(has_text(line)),
        header_key(line),
        numbered=numbered,
    )


def _records(index: BlockIndex) -> DataFrame:
    game_id = F.expr("nullif(block_key, '') AS game_id")
    return split_fields(index.labelled()).select(
        "source_file", "line_no", *FIELDS, game_id, "record_id"
    )
