"""A two-level index that maps URLs to WARC record locations.

Each index line holds a capture's key, type and digest, plus the file, offset and length of its
record. Keys start with the reversed host, so a site's pages sort together. Spark range-partitions
and sorts the lines into shards, each a sequence of gzip blocks with a sparse index of their first
keys. A lookup binary-searches the shard list and then the shard's block index, and reads only the
blocks that may contain matching keys.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barscope.llm.blocks import batches_of, batch_by_size, iter_rows
from barscope.llm.warc_records import GZIP_WBITS, Capture, Record, target_uri

BLOCK_LINES = 1024

# The shard list is broadcast, so the shard count is capped. At the cap, shards exceed SHARD_LINES.
SHARD_LINES = 1_000_000
MAX_SHARDS = 50_000

SHARD_SCHEMA = pa.schema({"first_key": pa.string(), "name": pa.string()})

# Keys contain only printable ASCII, so appending this gives the upper bound of a prefix scan.
MAX_KEY_SENTINEL = "\x7f"

URL_PATTERN = re.compile(
    r"[^:/?#]+://(?:[^/?#]*@)?([^/?#]*?)(:\d*)?([/?][^#]*)?(?:#.*)?"
)


def url_key(url: str | None) -> str:
    """Convert a URL to a SURT-style sort key.

    ``https://WWW.Example.com:8080/a?b#c`` becomes ``com,example,www,:8080)/a?b``. Every host label
    ends in a comma, so the prefix ``com,example,`` matches only that domain and its subdomains.
    """
    target = target_uri(url)
    if not (match := URL_PATTERN.fullmatch(target)):
        return f"){target}"
    host, port, path = match.groups("")
    reversed_host = ",".join(reversed(host.lower().split(".")))
    return f"{reversed_host},{port}){path if path.startswith('/') else '/' + path}"


def capture_key(page_id: int | None, url: str | None) -> str:
    """Build a capture's key. Including the page ID spreads a hot URL's captures across shards."""
    return f"{url_key(url)} {'-' if page_id is None else page_id} "


def record_key(capture: Capture, kind: str, digest: str) -> str:
    """Build a record's key, which resolves a revisit to its response without scanning captures."""
    return f"{capture_key(*capture)}{kind} {quote(digest, safe=':') or '-'} "


def index_line(record: Record, file: str, offset: int, length: int) -> str:
    return f"{record_key(record.capture, record.kind, record.digest)}{file} {offset} {length}"


class ArchiveFolder:
    """Reads and writes archive files on any file system supported by PyArrow.

    Reads accept a path relative to the folder, or a full URI for files stored elsewhere.
    """

    def __init__(self, uri: str) -> None:
        self._file_system, self._root = fs.FileSystem.from_uri(uri)
        self._open = functools.lru_cache(maxsize=16)(self._open_file)

    def create(self, name: str) -> pa.NativeFile:
        path = f"{self._root}/{name}"
        self._file_system.create_dir(path.rpartition("/")[0])
        return self._file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self._open(name)
        return file.read_at(file.size() if length is None else length, offset)

    def stream(self, name: str) -> pa.NativeFile:
        file_system, path = self._locate(name)
        return file_system.open_input_stream(
            path, compression=None, buffer_size=1 << 22
        )

    def _open_file(self, name: str) -> pa.NativeFile:
        file_system, path = self._locate(name)
        return file_system.open_input_file(path)

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if ":" in name:
            return fs.FileSystem.from_uri(name)
        return self._file_system, f"{self._root}/{name}"


def write_shards(
    captures: DataFrame, count: int, uri: str, block_lines: int
) -> DataFrame:
    """Sort the ``count`` index ``line`` values into shards and return one row per shard written."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = batch_by_size(
            (line for (line,) in iter_rows(batches)), lambda _: 1, block_lines
        )
        if not (first_block := next(blocks, None)):
            return
        folder = ArchiveFolder(uri)
        name = f"index/{uuid.uuid4().hex}"
        with folder.create(f"{name}.cdx.gz") as shard, folder.create(
            f"{name}.idx"
        ) as block_index:
            for lines in itertools.chain([first_block], blocks):
                block = zlib.compress(
                    "".join(f"{line}\n" for line in lines).encode(), wbits=GZIP_WBITS
                )
                block_index.write(
                    f"{lines[0]}\t{shard.tell()}\t{len(block)}\n".encode()
                )
                shard.write(block)
        yield from batches_of([(first_block[0], name)], SHARD_SCHEMA)

    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    num_shards = min(max(count // SHARD_LINES, parallelism), MAX_SHARDS)
    sorted_lines = captures.repartitionByRange(num_shards, "line").sortWithinPartitions(
        "line"
    )
    return sorted_lines.mapInArrow(write_partition, from_arrow_schema(SHARD_SCHEMA))


class IndexReader:
    """Per-task reader over an index's sorted ``shards``, with LRU caching of recent reads."""

    def __init__(
        self, folder: ArchiveFolder, shards: Sequence[tuple[str, str]]
    ) -> None:
        self._folder, self._shards = folder, shards
        self._directory = functools.lru_cache(maxsize=32)(self._read_directory)
        self._block = functools.lru_cache(maxsize=128)(self._read_block)

    def shards_for(self, prefix: str) -> list[str]:
        """Return the shards that may contain lines with the prefix, without any file I/O."""
        return [shard for _, shard in _ranges_for_prefix(self._shards, prefix)]

    def blocks_for(
        self, prefix: str, shard_name: str | None = None
    ) -> Iterator[tuple[str, int, int]]:
        """Yield (shard, offset, length) per candidate block, optionally limited to one shard."""
        for shard in [shard_name] if shard_name else self.shards_for(prefix):
            for _, offset, length in _ranges_for_prefix(self._directory(shard), prefix):
                yield shard, int(offset), int(length)

    def places_for(
        self, prefix: str, shard_name: str | None = None
    ) -> Iterator[tuple[str, int, int]]:
        """Yield the locations of records matching the prefix, optionally limited to one shard."""
        for block in self.blocks_for(prefix, shard_name):
            yield from self.places_in(prefix, *block)

    def places_in(self, prefix: str, *block) -> Iterator[tuple[str, int, int]]:
        """Yield (file, offset, length) for each record in the block that matches the prefix."""
        lines = self._block(*block)
        start, end = (
            bisect.bisect_left(lines, key)
            for key in (prefix, prefix + MAX_KEY_SENTINEL)
        )
        for line in lines[start:end]:
            _, file, offset, length = line.rsplit(" ", 3)
            yield file, int(offset), int(length)

    def _read_directory(self, shard: str) -> list[list[str]]:
        lines = self._folder.read(f"{shard}.idx").decode().splitlines()
        return [line.split("\t") for line in lines]

    def _read_block(self, shard: str, offset: int, length: int) -> list[str]:
        block = self._folder.read(f"{shard}.cdx.gz", offset, length)
        return zlib.decompress(block, GZIP_WBITS).decode().splitlines()


def _ranges_for_prefix(entries: Sequence[Sequence], prefix: str) -> Sequence[Sequence]:
    """Return the ranges that may contain the prefix. ``entries`` must be sorted by first line."""
    start = bisect.bisect_left(entries, prefix, key=itemgetter(0))
    end = bisect.bisect_left(
        entries, prefix + MAX_KEY_SENTINEL, start, key=itemgetter(0)
    )
    return entries[max(start - 1, 0) : end]
