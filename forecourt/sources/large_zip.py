"""Read a ZIP file of any size in parallel, with each task fetching only its own byte ranges.

Spark's data sources load a binary file in full, up to 2 GB. Tasks here open it through PyArrow
instead, so it must be on a mounted file system, HDFS, S3, Google Cloud Storage or Azure. One task
streams the central directory into a table, and the members are then partitioned by byte offset.
"""

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    shiftright,
    try_make_timestamp,
)
from pyspark.sql.types import StructType

from forecourt.sources.archives import MAX_CELL_BYTES, flattened_path, in_batches
from forecourt.sources.storage import file_size, materialize, qualify_path

BYTES_PER_TASK = 128 << 20
UNREADABLE_REASON = "unreadable member"

# ZIP record signatures and struct layouts. The layouts skip unused fields.
_END, _END_LAYOUT = b"PK\5\6", "<12xLL2x"
_END_64, _END_64_LAYOUT = b"PK\6\6", "<40xQQ20x"
_ENTRY = b"PK\1\2"
_ENTRY_LAYOUT = "<4s4xHHLLLLHHH8xL"
_LOCAL, _LOCAL_LAYOUT = b"PK\3\4", "<4s22xHH"
_MAX_COMMENT_BYTES = 0xFFFF
_SEE_ZIP64 = 0xFFFFFFFF
_ZIP64_TAG = 1
_ENCRYPTED = 1
_UTF8_NAME = 0x800

_MEMBER_SCHEMA = (
    "place bigint, member string, path string, flags int, method int, stamp bigint, crc bigint,"
    " size_bytes bigint, packed_bytes bigint, offset bigint"
)
# Errors raised by corrupt or unsupported members. File system errors must still fail the task.
_ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    NotImplementedError,
)

# Takes a member's metadata and byte stream, and yields (row, approximate size) pairs.
Extractor = Callable[[dict, BinaryIO], Iterable[tuple[dict, int]]]


class LargeZip:
    """A ZIP file with a materialized ``members`` table of the last entry per flattened ``path``.

    Raises an error if the central directory cannot be read.
    """

    def __init__(
        self, spark: SparkSession, path: str, bytes_per_task: int = BYTES_PER_TASK
    ):
        if (size := file_size(spark, path)) is None:
            raise FileNotFoundError(path)
        self._uri = uri = qualify_path(spark, path)
        self._tasks = max(
            math.ceil(size / bytes_per_task), spark.sparkContext.defaultParallelism
        )
        self._range_bytes = size // self._tasks + 1
        schema = StructType.fromDDL(_MEMBER_SCHEMA)

        def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                with _open(uri) as file:
                    yield from in_batches(
                        ((entry, 0) for entry in _entries(file)), schema
                    )

        entries = spark.range(0, 1, 1, 1).mapInArrow(list_members, schema)
        latest = entries.groupBy("path").agg(
            F.max(F.struct(*entries.columns)).alias("last")
        )
        self.members = materialize(
            latest.select("last.*").withColumn("written_at", _parse_dos_timestamp())
        )

    def extract(
        self, members: DataFrame, extractor: Extractor, columns_ddl: str
    ) -> DataFrame:
        """Extract members into ``path``, ``written_at``, the extractor's columns and ``problem``.

        Members are streamed, so corruption may be detected after some rows have been emitted. It is
        reported as an extra row with no data and a ``problem`` that starts with
        :data:`UNREADABLE_REASON`.
        """
        schema = StructType.fromDDL(
            f"path string, written_at timestamp, {columns_ddl}, problem string"
        )
        uri = self._uri

        def extract_rows(file: BinaryIO, member: dict) -> Iterator[tuple[dict, int]]:
            metadata = {"path": member["path"], "written_at": member["written_at"]}
            try:
                for row, size in extractor(member, _open_member(file, member)):
                    yield metadata | row, size
            except _ZIP_READ_ERRORS as error:
                yield metadata | {"problem": f"{UNREADABLE_REASON}: {error!r}"}, 0

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = (member for batch in batches for member in batch.to_pylist())
            with _open(uri) as file:
                yield from in_batches(
                    (row for entry in entries for row in extract_rows(file, entry)),
                    schema,
                )

        partition_id = floor(col("offset") / self._range_bytes).cast("int")
        partitioned = members.repartitionById(
            self._tasks, partition_id
        ).sortWithinPartitions("offset")
        return partitioned.mapInArrow(read_partition, schema)

    def files(self, members: DataFrame) -> DataFrame:
        """Read the given members using the ``photo_files`` schema plus a ``problem`` column.

        ``content`` is null for members that are corrupt or exceed ``MAX_CELL_BYTES``.
        """

        def read_content(member: dict, stream: BinaryIO) -> Iterator[tuple[dict, int]]:
            if member["size_bytes"] > MAX_CELL_BYTES:
                yield {"problem": "too large"}, 0
            else:
                yield {"content": stream.read()}, member["size_bytes"]

        return self.extract(members, read_content, "content binary").withColumnRenamed(
            "path", "file_path"
        )


def _parse_dos_timestamp() -> Column:
    """Parse a member's MS-DOS timestamp as UTC, falling back to 1980-01-01 if it is invalid."""

    def bits(shift: int, width: int) -> Column:
        return (shiftright("stamp", shift) % (1 << width)).cast("int")

    parts = (
        bits(25, 7) + 1980,
        bits(21, 4),
        bits(16, 5),
        bits(11, 5),
        bits(5, 6),
        bits(0, 5) * 2,
    )
    dos_epoch = lit("1980-01-01 00:00:00Z").cast("timestamp")
    return coalesce(try_make_timestamp(*parts, lit("UTC")), dos_epoch)


def _open(uri: str) -> BinaryIO:
    scheme, _, rest = uri.partition(":")
    fs, path = FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, '/:@')}"
    )
    return io.BufferedReader(fs.open_input_file(path), 1 << 20)


def _read_struct(file: BinaryIO, layout: str) -> tuple:
    return struct.unpack(layout, file.read(struct.calcsize(layout)))


def _entries(file: BinaryIO) -> Iterator[dict]:
    """Stream file entries from the central directory. zipfile would load them all into memory."""
    start, end, prefix_bytes = _locate_central_directory(file)
    file.seek(start)
    while (position := file.tell()) < end:
        header = _read_struct(file, _ENTRY_LAYOUT)
        (
            signature,
            flags,
            method,
            dos_time,
            crc,
            compressed_size,
            size,
            *lengths,
            offset,
        ) = header
        if signature != _ENTRY:
            raise zipfile.BadZipFile("The list of members is damaged")
        name, extra, _ = map(file.read, lengths)
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437", "replace")
        values_32, values_64 = (size, compressed_size, offset), _iter_zip64_values(
            extra
        )
        size, compressed_size, offset = [
            next(values_64, n) if n == _SEE_ZIP64 else n for n in values_32
        ]
        if not name.endswith("/"):
            entry = {
                "place": position,
                "member": name,
                "path": flattened_path(name),
                "flags": flags,
            }
            sizes = {
                "size_bytes": size,
                "packed_bytes": compressed_size,
                "offset": offset + prefix_bytes,
            }
            yield entry | sizes | {"method": method, "stamp": dos_time, "crc": crc}


def _locate_central_directory(file: BinaryIO) -> tuple[int, int, int]:
    """Return the central directory's start and end offsets, and the size of any prepended data."""
    end_bytes, end_64_bytes = map(struct.calcsize, (_END_LAYOUT, _END_64_LAYOUT))
    max_tail_bytes = end_64_bytes + end_bytes + _MAX_COMMENT_BYTES
    tail_start = file.seek(max(file.seek(0, io.SEEK_END) - max_tail_bytes, 0))
    tail = file.read(max_tail_bytes)
    layout = _END_LAYOUT
    if (end := tail.rfind(_END, 0, max(len(tail) - end_bytes + len(_END), 0))) < 0:
        raise zipfile.BadZipFile("This is no zip file, or it is cut off")
    if end >= end_64_bytes and tail.startswith(_END_64, end - end_64_bytes):
        end, layout = end - end_64_bytes, _END_64_LAYOUT
    size, declared_start = struct.unpack_from(layout, tail, end)
    start = tail_start + end - size
    return start, start + size, start - declared_start


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the ZIP64 extra field values, which are too large for an entry's 32-bit fields."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_TAG:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]


def _open_member(file: BinaryIO, member: dict) -> BinaryIO:
    """Open a member as a byte stream that validates the CRC at EOF."""
    file.seek(member["offset"])
    signature, *lengths = _read_struct(file, _LOCAL_LAYOUT)
    if signature != _LOCAL or member["flags"] & _ENCRYPTED:
        raise zipfile.BadZipFile("It is encrypted or has no header")
    file.seek(sum(lengths), io.SEEK_CUR)
    info = zipfile.ZipInfo(member["member"])
    info.compress_type, info.CRC = member["method"], member["crc"]
    info.compress_size, info.file_size = member["packed_bytes"], member["size_bytes"]
    return zipfile.ZipExtFile(file, "r", info)
