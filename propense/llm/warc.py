"""Write web pages as WARC files and hash stored records. Folders must be accessible to both Spark and PyArrow."""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from propense.llm.texts import sanitize_text
from propense.sources.documents import exists, qualify_path

TARGET_FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20

_READ_BUFFER_BYTES = 1 << 20
_HEADER_BYTES = 4096
_RECORD_END = b"\r\n\r\n"
_GZIP_MEMBER_PATTERN = re.compile(rb"\x1f\x8b\x08")
_PLAIN_RECORD_PATTERN = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)\d\.\d+\r\n")
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    file_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Write each row of ``pages`` (page_id, url, html) to a new folder as a gzipped record; return the record count.

    Files roll over at a record boundary once they reach ``file_bytes``. Each is written to a temporary path and renamed
    when complete. Nulls are written as empty values, and duplicate rows are not deduplicated.
    """
    if exists(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    uri = qualify_path(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    file_system, root = FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(**page, date=date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_record in enumerate(records):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            num_written = 0
            with file_system.open_output_stream(
                temp_path, buffer_size=_READ_BUFFER_BYTES
            ) as file:
                for num_written, record in enumerate(chain([first_record], records), 1):
                    file.write(record)
                    if file.tell() >= file_bytes:
                        break
            file_system.move(
                temp_path,
                f"{root}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz",
            )
            yield pa.record_batch({"records": [num_written]})

    columns = [sanitize_text(name).alias(name) for name in ("page_id", "url", "html")]
    return (
        pages.select(columns)
        .mapInArrow(write_files, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file, size) for each non-empty ``.warc`` and ``.warc.gz`` file, with paths relative to ``folder``."""
    prefix = unquote(urlparse(qualify_path(spark, folder)).path).rstrip("/") + "/"
    files = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr("path", F.instr("path", prefix) + len(prefix))
    return files.select(
        relative_path.alias("file"), F.col("length").alias("size")
    ).where(F.col("size") > 0)


def hash_records(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return (file, offset, length, record_id, url, digest) for each record, with the SHA-256 of its stored bytes.

    Records are located by their magic bytes instead of length headers, which may be corrupt, so large files can be
    split across tasks. Every byte belongs to exactly one record: a record with a corrupt start marker is merged into
    the previous one, and a WARC file nested in an uncompressed one counts as several records. An unreadable record id
    or URL is null.
    """
    file_system, root = FileSystem.from_uri(qualify_path(spark, folder))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{split['file']}") as file:
                records = _hash_split(
                    file, split["file"], split["start"], split["start"] + split_bytes
                )
                while rows := list(islice(records, 10_000)):
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    ).alias("start")
    # Split rows are small but expensive to process, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splits = (
        list_warc_files(spark, folder)
        .select("file", split_starts)
        .repartition(num_partitions, "file", "start")
    )
    return splits.mapInArrow(read_splits, from_arrow_schema(_RECORD_SCHEMA))


def _serialize_record(page_id: str, url: str, html: str, date: str) -> bytes:
    block = html.encode()
    digest = hashlib.sha256(block).hexdigest()
    header = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in header.items())]
    )
    return gzip.compress(
        header_text.encode() + _RECORD_END + block + _RECORD_END,
        compresslevel=6,
        mtime=0,
    )


def _hash_split(
    file: pa.NativeFile, file_name: str, start: int, end: int
) -> Iterator[dict]:
    """Hash the records that start in ``[start, end)``, reading past ``end`` to finish the last one."""
    for (offset, header), fragments in groupby(
        _iter_record_fragments(file, start, file_name.endswith(".gz")), itemgetter(0)
    ):
        if offset >= end:
            return
        digest, length = hashlib.sha256(), 0
        for _, fragment in fragments:
            digest.update(fragment)
            length += len(fragment)
            if offset < start and start + length >= end:
                return
        if offset >= start:
            header_fields = {
                "record_id": _get_header_field(header, b"WARC-Record-ID"),
                "url": _get_header_field(header, b"WARC-Target-URI"),
            }
            yield {
                "file": file_name,
                "offset": offset,
                "length": length,
                "digest": digest.hexdigest(),
            } | header_fields


def _iter_record_fragments(
    file: pa.NativeFile, start: int, is_gzipped: bool
) -> Iterator[tuple[tuple[int, bytes], bytes]]:
    """Yield ((record offset, header), fragment) for size-bounded fragments of the file from ``start`` onwards.

    The offset is -1 for a record that began before ``start``.
    """
    record_key = (-1 if start else 0, b"")
    file_size = file.size()
    for chunk_offset in range(start, file_size, _READ_BUFFER_BYTES):
        # Overlap reads on both sides to detect a record that starts at a chunk boundary.
        read_offset = max(chunk_offset - len(_RECORD_END), 0)
        data = file.read_at(
            min(chunk_offset + _READ_BUFFER_BYTES + _HEADER_BYTES, file_size)
            - read_offset,
            read_offset,
        )
        chunk_start, chunk_end = (
            chunk_offset - read_offset,
            min(chunk_offset + _READ_BUFFER_BYTES, file_size) - read_offset,
        )
        headers = {
            offset: header
            for offset, header in _find_record_starts(data, is_gzipped)
            if chunk_start <= offset < chunk_end
        }
        for fragment_start, fragment_end in pairwise(
            sorted({chunk_start, *headers, chunk_end})
        ):
            if fragment_start in headers:
                record_key = read_offset + fragment_start, headers[fragment_start]
            yield record_key, data[fragment_start:fragment_end]


def _find_record_starts(data: bytes, is_gzipped: bool) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and header bytes of each record that starts in ``data``."""
    for offset in (
        0,
        *(
            match.start()
            for match in (
                _GZIP_MEMBER_PATTERN if is_gzipped else _PLAIN_RECORD_PATTERN
            ).finditer(data)
        ),
    ):
        header = data[offset : offset + _HEADER_BYTES]
        if (header := _decompress_header(header) if is_gzipped else header).startswith(
            b"WARC/"
        ):
            yield offset, header


def _decompress_header(member: bytes) -> bytes:
    """Decompress a record header from a gzip member, returning the readable prefix if the data is corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    with suppress(zlib.error):
        while (
            member
            and _RECORD_END not in header
            and len(header) < _HEADER_BYTES
            and not decompressor.eof
        ):
            header, member = (
                header + decompressor.decompress(member, 256 if header else 8),
                decompressor.unconsumed_tail,
            )
    return header


def _get_header_field(header: bytes, name: bytes) -> str | None:
    match = re.search(
        rb"(?i)\r\n" + name + rb":[ \t]*([^\r\n]*)", header.partition(_RECORD_END)[0]
    )
    return match and match[1].decode(errors="replace")
