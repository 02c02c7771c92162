"""Write pages to WARC files or index an existing crawl, and fetch captures with range reads.

    <archive>/records/*.warc.gz    one gzip member per record
    <archive>/index/*.cdx.gz       sorted index lines, in gzip blocks
    <archive>/index/*.idx          the secondary index of those blocks
    <archive>/shards/              the manifest of index shards (Parquet), written last

Every task attempt writes uniquely named files, and only files reachable from ``shards`` belong to
the archive. This makes task retries after an executor failure safe.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barscope.llm import capture_index, warc_records
from barscope.llm.blocks import batches_of, iter_rows, utf8
from barscope.llm.capture_index import (
    ArchiveFolder,
    IndexReader,
    capture_key,
    index_line,
    url_key,
)
from barscope.llm.groups import Groups
from barscope.llm.warc_records import Capture, CorruptArchiveError, Record, parse_member
from barscope.storage import files
from barscope.storage.scratch import materialize_with_metrics

# The conventional target size of a WARC file.
FILE_BYTES = 1_000_000_000

# Records in the same byte range of this size are read by a single task, in offset order.
READ_BYTES = 1 << 20

INDEX_LINE_SCHEMA = pa.schema({"line": pa.string()})
LINK_SCHEMA = pa.schema({"url": pa.string(), "target": pa.string()})
RECORD_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
SHARD_LOOKUP_SCHEMA = pa.schema({"prefix": pa.string(), "shard": pa.string()})
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
    file_bytes: int = FILE_BYTES,
    block_lines: int = capture_index.BLOCK_LINES,
) -> Archive:
    """Write a record for each row (``page_id``, ``url``, ``html``) to a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id (nulls
    last, ties broken by largest URL) becomes the response and the others become revisit records.
    Exact duplicates of that row are each written as a response. Null HTML becomes an empty payload,
    null ids are preserved, other columns are dropped, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    uri = _require_empty_folder(spark, path)
    date = captured_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payloads = pages.select(
        F.col("page_id").cast("long"), "url", utf8("html").alias("payload")
    )
    capture = F.struct("page_id", "url")
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    content_hash = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    duplicate_groups = Groups(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(content_hash.alias("key"))
        .agg(F.count("*").alias("members"), F.max(capture).alias("original"))
        .where("members > 1")
    )
    original = F.when(F.col("group.original") != capture, F.col("group.original"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = _write_files(
            iter_rows(batches), ArchiveFolder(uri), date, compression_level, file_bytes
        )
        return batches_of(zip(lines), INDEX_LINE_SCHEMA)

    records = duplicate_groups.attach_to(payloads, content_hash).select(
        *payloads.columns, original.alias("original")
    )
    return _publish(
        records.mapInArrow(write_partition, from_arrow_schema(INDEX_LINE_SCHEMA)),
        path,
        block_lines,
    )


def index_crawl(
    spark: SparkSession,
    crawl: str,
    path: str,
    block_lines: int = capture_index.BLOCK_LINES,
) -> Archive:
    """Recursively index the ``*.warc.gz`` files under ``crawl`` into a new or empty folder.

    The files are left in place, and each is streamed once by a single task. Only response and
    revisit records are indexed. Empty files, or a crawl with no files, produce no records.
    A file that is corrupt, or not compressed per record, raises ``CorruptArchiveError``.
    """
    _require_empty_folder(spark, path)

    def iter_index_lines(file: BinaryIO, file_uri: str) -> Iterator[tuple]:
        for record, offset, length in warc_records.scan_members(file):
            yield (index_line(record, file_uri, offset, length),)

    return _publish(
        _scan_crawl(spark, crawl, iter_index_lines, INDEX_LINE_SCHEMA),
        path,
        block_lines,
    )


def extract_crawl_links(spark: SparkSession, crawl: str) -> DataFrame:
    """Return ``url`` and absolute ``target`` for each HTTP redirect and canonical ``Link`` header.

    This gives ``url_filter.classify_urls`` the aliases that do not appear in page HTML. Files are
    read as in ``index_crawl``. Records without a URL and unparseable targets are skipped, and
    links captured more than once are not deduplicated.
    """
    return _scan_crawl(
        spark, crawl, lambda file, _: warc_records.scan_links(file), LINK_SCHEMA
    )


class Archive:
    """An indexed WARC archive.

    Lookups return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` for each
    record matched by a distinct request. A revisit resolves to its response's payload. In records
    from other crawlers the ids are null, as is a revisit's payload if no response has its digest.
    Unmatched requests return no rows, and corrupt data raises ``CorruptArchiveError``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._uri = files.get_qualified_uri(spark, path)
        shards = spark.read.schema(
            from_arrow_schema(capture_index.SHARD_SCHEMA)
        ).parquet(f"{path}/shards")
        self._shards = spark.sparkContext.broadcast(
            sorted(map(tuple, shards.collect()))
        )

    def pages(self) -> DataFrame:
        """Return all records."""
        return self._fetch(self._spark.range(1, numPartitions=1), lambda _: "")

    def captures(self, requests: DataFrame) -> DataFrame:
        """Return the records matching each ``page_id`` and ``url`` pair."""
        return self._fetch(
            requests.select(F.col("page_id").cast("long"), "url"), capture_key
        )

    def urls(self, requests: DataFrame) -> DataFrame:
        """Return all records for each ``url``, ignoring scheme, fragment and host case."""
        return self._fetch(requests.select("url"), lambda url: f"{url_key(url)} ")

    def domains(self, requests: DataFrame) -> DataFrame:
        """Return all records for each ``domain`` and its subdomains."""
        domains = requests.select("domain").dropna()
        return self._fetch(
            domains, lambda domain: url_key(f"http://{domain}").partition(")")[0]
        )

    def _fetch(self, requests: DataFrame, prefix_fn: Callable[..., str]) -> DataFrame:
        """Resolve requests to shards, then locations, then records, repartitioning between steps.

        Each task searches one range of requests, so it reads a secondary index or block only once.
        The partition count is explicit because Spark would size partitions by these small rows
        rather than by the much larger records they point to.
        """
        uri, shards = self._uri, self._shards
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))

        def find_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = IndexReader(ArchiveFolder(uri), shards.value)
            for batch in batches:
                prefixes = sorted(set(itertools.starmap(prefix_fn, iter_rows([batch]))))
                lookups = (
                    (prefix, shard)
                    for prefix in prefixes
                    for shard in index.shards_for(prefix)
                )
                yield from batches_of(lookups, SHARD_LOOKUP_SCHEMA)

        def find_locations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = IndexReader(ArchiveFolder(uri), shards.value)
            lookups = (lookup for lookup, _ in itertools.groupby(iter_rows(batches)))
            return batches_of(
                (loc for lookup in lookups for loc in index.places_for(*lookup)),
                RECORD_LOCATION_SCHEMA,
            )

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = ArchiveFolder(uri)
            index = IndexReader(folder, shards.value)
            records = (
                parse_member(folder.read(*location)) for location in iter_rows(batches)
            )
            return batches_of(
                (_resolve_page(record, folder, index) for record in records),
                PAGE_SCHEMA,
            )

        return (
            requests.mapInArrow(find_shards, from_arrow_schema(SHARD_LOOKUP_SCHEMA))
            .repartitionByRange(num_partitions, "shard", "prefix")
            .sortWithinPartitions("shard", "prefix")
            .mapInArrow(find_locations, from_arrow_schema(RECORD_LOCATION_SCHEMA))
            .repartition(num_partitions, "file", F.expr(f"offset div {READ_BYTES}"))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_records, from_arrow_schema(PAGE_SCHEMA))
        )


def _require_empty_folder(spark: SparkSession, path: str) -> str:
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    return files.get_qualified_uri(spark, path)


def _publish(lines: DataFrame, path: str, block_lines: int) -> Archive:
    """Write a sorted index. Lines are materialized first because a range sort reads them twice."""
    spark = lines.sparkSession
    uri = files.get_qualified_uri(spark, path)
    lines, metrics = materialize_with_metrics(lines, lines=F.count("*"))
    shards = capture_index.write_shards(lines, metrics["lines"], uri, block_lines)
    shards.write.parquet(f"{path}/shards")
    return Archive(spark, path)


def _scan_crawl(
    spark: SparkSession,
    crawl: str,
    rows_of: Callable[[BinaryIO, str], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Build a DataFrame by calling ``rows_of`` with each open WARC file and its URI."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    paths = reader.load(crawl, "binaryFile").select("_metadata.file_path")
    uri = files.get_qualified_uri(spark, crawl)

    def iter_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        folder = ArchiveFolder(uri)
        for file_uri in itertools.starmap(warc_records.target_uri, iter_rows(batches)):
            try:
                with folder.stream(file_uri) as file:
                    yield from rows_of(file, file_uri)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file_uri}: {error}") from error

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(iter_file_rows(batches), schema)

    return paths.mapInArrow(scan_partition, from_arrow_schema(schema))


def _write_files(
    rows: Iterator[tuple], folder: ArchiveFolder, date: str, level: int, file_bytes: int
) -> Iterator[str]:
    """Write rows to WARC files, rolling over at ``file_bytes``, and yield an index line per row."""
    for first_row in rows:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with folder.create(f"records/{file_name}") as file:
            offset = file.write(warc_records.build_warcinfo_member(file_name, date))
            for page_id, url, payload, original in itertools.chain([first_row], rows):
                record = Record.of(
                    Capture(page_id, url), payload, original and Capture(**original)
                )
                member = warc_records.build_capture_member(
                    record, len(payload), date, level
                )
                yield index_line(record, f"records/{file_name}", offset, len(member))
                offset += file.write(member)
                if offset >= file_bytes:
                    break


def _resolve_page(record: Record, folder: ArchiveFolder, index: IndexReader) -> tuple:
    if not record.original:
        return *record.capture, record.kind, None, record.payload
    key = capture_index.record_key(record.original, "response", record.digest)
    if record.digest and (location := next(index.places_for(key), None)):
        response = parse_member(folder.read(*location))
        if response.digest == record.digest:
            return (
                *record.capture,
                record.kind,
                response.capture.page_id,
                response.payload,
            )
    if record.original.page_id is None:
        return *record.capture, record.kind, None, None
    raise CorruptArchiveError(f"the response that {record.capture} revisits is missing")
