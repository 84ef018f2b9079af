"""Read and write web archives as a table of chunks, with one row per record id and chunk number.

Tasks stream archives to and from shared storage, so a payload may exceed Spark's value size limit or an
executor's memory. The output of :func:`read_chunks` can be filtered and passed to :func:`write_archives`,
using its ``last`` rows as the headers. Directories must be on a file system that pyarrow supports.
"""

import gzip
import io
import math
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebook.llm.warc_format import (
    CORRUPTION_ERRORS,
    RecordHeader,
    decode_records,
    encode_record,
)
from scorebook.operators.joins import lookup
from scorebook.storage import list_names, qualify_path, scratch_table, write_marker

CHUNK_BYTES = 64 << 10
PAGE_ID_FIELD = "WARC-Page-ID"
CHUNK_SCHEMA = (
    "file string, record_id string, chunk_no bigint, last boolean, data binary, payload_bytes bigint, "
    "payload_digest string, fields string, http_head binary, error string"
)

_BATCH_BYTES = 4 << 20
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a WARC record, returning headers and chunks.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    becomes a response record and the others become revisit records. Null html becomes an empty payload,
    a null url becomes ``about:blank``, and line breaks in a url are percent-encoded. Rows that are equal
    in all three columns map to the same record. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    record_id = _md5_to_uuid_urn(
        F.md5(F.to_json(F.struct("page_id", "url", F.xxhash64(payload))))
    )
    records = pages.select(
        record_id.alias("record_id"), "page_id", "url", payload.alias("payload")
    )
    metadata = scratch_table(
        records.selectExpr(
            "* EXCEPT (payload)",
            "length(payload) AS size",
            "sha1(payload) AS sha1",
            "sha2(payload, 256) AS content",
        )
    )
    original_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ]
    originals = (
        metadata.where(F.col("size") >= min_revisit_bytes)
        .groupBy("content")
        .agg(original_id.alias("original"))
    )
    chunk_no = F.explode(
        F.sequence(
            F.lit(0), F.expr(f"(greatest(length(payload), 1) - 1) div {chunk_bytes}")
        )
    )
    data = F.col("payload").substr(
        (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)
    )
    chunks = records.withColumn("chunk_no", chunk_no).select(
        "record_id", "chunk_no", data.alias("data")
    )
    return (
        _build_page_headers(
            lookup(metadata, originals, "content"), captured_at or datetime.now(UTC)
        ),
        chunks,
    )


def write_archives(
    headers: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    file_bytes: int = 128 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write records to a new or empty directory, and return each ``file`` with its number of ``records``.

    ``headers`` has ``record_id`` and the fields of :class:`~scorebook.llm.warc_format.RecordHeader`; ``chunks``
    has ``record_id``, ``chunk_no`` and ``data``, in any order. Rows are deduplicated. Chunks with no header,
    or whose header declares no payload, are skipped; a missing or altered chunk fails the job.
    Files hold about ``file_bytes`` of payload and are renamed into place only when complete, so task
    retries are idempotent. No archive is written if there are no records.
    """
    spark = headers.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty, and is left as it is")
    headers = scratch_table(
        headers.select(
            "record_id", F.lit(-1).cast("long").alias("chunk_no"), *RecordHeader._fields
        )
    )
    total_bytes = headers.agg(F.sum("payload_bytes")).first()[0] or 0
    output_uri = qualify_path(spark, output_dir)
    num_partitions = max(
        math.ceil(total_bytes / file_bytes), spark.sparkContext.defaultParallelism
    )
    rows = headers.unionByName(
        chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            file = f"{output_uri}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            record_count = _write_file(
                file, _iter_rows(chain([first_batch], batches)), compression_level
            )
            yield pa.record_batch({"file": [file], "records": [record_count]})

    sorted_rows = rows.repartition(num_partitions, "record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    manifest = scratch_table(
        sorted_rows.mapInArrow(write_partition, "file string, records bigint")
    )
    write_marker(spark, f"{output_dir}/_SUCCESS")
    return manifest


def read_chunks(
    spark: SparkSession,
    input_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    keep_data: bool = True,
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files as rows of :class:`~scorebook.llm.warc_format.Chunk`.

    A corrupt file yields the chunks before the corruption, then one row with only ``file`` and ``error``;
    a truncated record has no ``last`` chunk. If ``keep_data`` is false, every byte is still read and
    hashed, but ``data`` is null.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for row in _read_file(file, chunk_bytes):
                buffered_bytes += 256 + sum(
                    len(row.get(name) or "") for name in ("data", "fields", "http_head")
                )
                rows.append(row if keep_data else row | {"data": None})
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("path").alias("file")).mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def warc_field(name: str, fields: Column | str = "fields") -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract(fields, rf"(?imd)^\Q{name}\E:([^\r\n]*)", 1)), F.lit("")
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return the ``record_id``, ``record_type``, ``fields``, payload length and digest of each complete record.

    A revisit record takes its length, digest and ``original_fields`` from the record it refers to. They
    are null if that record is not in ``chunks``.
    """
    record_type = warc_field("WARC-Type").alias("record_type")
    columns = ["fields", "payload_bytes", "payload_digest"]
    records = scratch_table(
        chunks.where("last").select("record_id", record_type, *columns)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select("record_id", *columns).toDF(
        "original", "original_fields", *columns[1:]
    )
    revisits = (
        records.where(is_revisit)
        .drop(*columns[1:])
        .withColumn("original", warc_field("WARC-Refers-To"))
    )
    resolved = lookup(
        revisits, originals.dropDuplicates(["original"]), "original"
    ).drop("original")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def extract_http_redirects(chunks: DataFrame) -> DataFrame:
    """Return the ``url`` and ``target`` of every archived HTTP redirect, for :func:`~scorebook.llm.urls.filter_urls`.

    Targets are not resolved, so they may be relative. Records missing either value are dropped.
    """
    http_header = F.make_valid_utf8(F.col("http_head").cast("string"))
    redirects = chunks.where(
        F.col("last") & http_header.rlike(r"\AHTTP/\S+ +30[12378]\b")
    )
    # Some WARC 1.0 writers wrap the URI in angle brackets.
    url = F.btrim(warc_field("WARC-Target-URI"), F.lit("<>"))
    return redirects.select(
        url.alias("url"), warc_field("Location", http_header).alias("target")
    ).dropna()


def _build_page_headers(metadata: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    uri = F.coalesce("url", F.lit("about:blank"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.replace(
            F.replace(uri, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        for name, value in fields.items()
    )
    return metadata.select(
        "record_id",
        F.make_valid_utf8(F.concat_ws("", *lines)).alias("fields"),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(is_revisit, 0)
        .otherwise(F.col("size"))
        .cast("long")
        .alias("payload_bytes"),
        _hex_to_base32(
            F.when(is_revisit, F.sha1(F.lit(b""))).otherwise(F.col("sha1"))
        ).alias("payload_digest"),
    )


def _md5_to_uuid_urn(md5: Column) -> Column:
    """Format an MD5 digest as a name-based UUID URN."""
    return F.regexp_replace(
        md5, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _iter_rows(
    batches: Iterator[pa.RecordBatch], slice_size: int = 256
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), slice_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, slice_size).columns
                )
            )


def _write_file(file: str, rows: Iterator[tuple], compression_level: int) -> int:
    """Write an archive atomically via a temporary file, and return its record count."""
    filesystem, path = _open_filesystem(file)
    parent_dir = path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.pending-{uuid.uuid4().hex}"
    sink = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with sink:
            record_count = _write_records(sink, rows, compression_level)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
    return record_count


def _write_records(
    sink: pa.NativeFile, rows: Iterator[tuple], compression_level: int
) -> int:
    """Write sorted ``(record_id, chunk_no, *header_fields, data)`` rows, and return the record count."""
    record_count = 0
    for _, record_rows in groupby(rows, itemgetter(0)):
        unique_rows = (
            next(duplicates) for _, duplicates in groupby(record_rows, itemgetter(1))
        )
        header = RecordHeader(*next(unique_rows)[2:-1])
        if header.fields is not None:
            sink.writelines(
                encode_record(
                    header,
                    map(itemgetter(-1), unique_rows) if header.payload_bytes else (),
                    compression_level,
                )
            )
            record_count += 1
    return record_count


def _read_file(file: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, path = _open_filesystem(file)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None)
    ) as stream:
        try:
            for chunk in decode_records(
                gzip.open(stream) if file.endswith(".gz") else stream, chunk_bytes
            ):
                yield {"file": file, **chunk._asdict()}
        except CORRUPTION_ERRORS as error:
            yield {"file": file, "error": str(error)}


def _open_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow file system and path for a Hadoop path, which is a URI without percent-encoding."""
    scheme, _, rest = hadoop_path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
