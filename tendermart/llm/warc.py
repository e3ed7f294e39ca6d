"""Read and write web pages as Zstandard-compressed WARC archives.

All I/O goes through Spark's text data source, so archives can live on any file system the session
can access, and retried tasks leave no partial output. Reads use the Zstandard frame magic number as
the line separator, which streams a file of any size to its task a few frames at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermart.llm.tasks import CHUNK_BYTES, Columns, Workspace, map_text_chunks
from tendermart.llm.warc_format import (
    EMPTY_FRAME,
    FRAME_MAGIC,
    encode_record,
    read_records,
    start_archive,
)
from tendermart.operators.joins import lookup_join
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.files import Folder

RECORD_SCHEMA = """archive string, offset long, record_type string, record_id string,
    refers_to string, url string, date string, payload_digest string, payload_bytes long,
    payload binary, error string"""

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_ID_PREFIX = "<urn:page:"
_SAMPLE_BYTES = 2 << 20
_ARCHIVE_GLOB = "*.warc.zst"
# Registering this codec for .zst stops Hadoop from decompressing or splitting the files.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"


def _encode_page_record(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(page["text"])
    if not page["refers_to"]:
        return encode_record(headers, http_headers + page["text"])
    headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": page["refers_to"]}
    return encode_record(headers, http_headers)


def _take_until_size(items: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Yield items until their total length reaches or exceeds ``size`` bytes."""
    for item in items:
        yield item
        if (size := size - len(item)) <= 0:
            return


def _build_archives(
    chunks: Iterator[pa.RecordBatch], date: str, archive_bytes: int, level: int
) -> Iterator[Columns]:
    records = (
        _encode_page_record(page, date)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for first_record in records:
        archive_records = _take_until_size(
            chain([first_record], records), archive_bytes
        )
        samples = list(_take_until_size(archive_records, _SAMPLE_BYTES))
        header, compressor = start_archive(samples, level)
        yield {
            "content": [
                b"".join(
                    [header, *map(compressor.compress, chain(samples, archive_records))]
                )
            ]
        }


def _build_record_id(page_id: Column) -> Column:
    escaped = F.url_encode(F.coalesce(page_id.cast("string"), F.lit("")))
    return F.concat(F.lit(_ID_PREFIX), escaped, F.lit(">"))


def extract_page_id(record_id: Column | str) -> Column:
    """Return the page id string from a ``write_archives`` record id, or null for any other id."""
    escaped = F.regexp_extract(record_id, f"^{_ID_PREFIX}(.*)>$", 1)
    return F.try_url_decode(F.nullif(escaped, F.lit("")))


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    level: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per page to a new or empty folder and return each ``archive`` and its size.

    The payload is the full HTML in UTF-8, or empty if the HTML is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records without a payload. Tasks build each file in memory
    and roll over to a new one after ``archive_bytes`` of uncompressed records.

    A null URL is written as about:blank, and characters not allowed in URLs are percent-encoded.
    Duplicate rows are all written, a page with a null id is never the target of a revisit, and
    other columns are ignored. Empty input produces no archives. A page larger than
    ``MAX_RECORD_BYTES`` raises an error, since it could not be read back.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.list():
        raise FileExistsError(f"{folder} is not empty")
    html = F.coalesce(pages[html_column], F.lit("")).cast("binary")
    pages = pages.select(pages[id_column], pages[url_column].cast("binary"), html)
    pages = repartition_small_input(pages.toDF("id", "url", "text"), "id").withColumn(
        "digest", F.sha2("text", 256)
    )
    originals = Workspace(spark).stage(
        pages.filter(F.length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1 AND original IS NOT NULL")
        .drop("pages")
    )
    is_revisit = F.expr("original IS NOT NULL AND original IS DISTINCT FROM id")
    records = lookup_join(pages, originals, "digest", spread_by="id").select(
        _build_record_id(F.col("id")).alias("record_id"),
        F.when(is_revisit, _build_record_id(F.col("original"))).alias("refers_to"),
        "url",
        "digest",
        "text",
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archive_func = partial(
        _build_archives, date=date, archive_bytes=archive_bytes, level=level
    )
    files = map_text_chunks(records, archive_func, "content binary").selectExpr(
        "string(content)"
    )
    writer = files.write.mode("append").option("maxRecordsPerFile", 1)
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME.decode())
    for name in output_dir.list():
        if name.endswith(".txt") and output_dir.size(name):
            output_dir.move(name, _ARCHIVE_GLOB.replace("*", name.removesuffix(".txt")))
    archives = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=_ARCHIVE_GLOB
    )
    return archives.selectExpr("_metadata.file_path AS archive", "length AS bytes")


def _parts(lines: Iterator[dict], file_size: int) -> Iterator[bytes]:
    """Yield a file's bytes, restoring the magic numbers that were stripped as line separators."""
    for index, line in enumerate(lines):
        part = FRAME_MAGIC + line["text"] if index else line["text"]
        file_size -= len(part)
        yield part
    yield FRAME_MAGIC[:file_size]


def _parse_archive_chunks(
    chunks: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[Columns]:
    lines = (line for chunk in chunks for line in chunk.to_pylist())
    rows, buffered_bytes = [], 0
    for (archive, file_size), file_lines in groupby(
        lines, itemgetter("file_path", "file_size")
    ):
        for record in read_records(_parts(file_lines, file_size)):
            rows.append({"archive": archive, **record})
            buffered_bytes += len(record.get("payload") or b"") + 1_024
            if buffered_bytes >= CHUNK_BYTES:
                yield {name: [row.get(name) for row in rows] for name in columns}
                rows, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in columns}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``*.warc.zst`` files into one ``RECORD_SCHEMA`` row per frame.

    The version line, required headers, content length, frame checksum and any declared digests are
    validated. An invalid frame produces a row with only ``archive``, ``offset`` and ``error``, and
    the rest of the file is still read. A revisit record has no ``payload``, but reports the
    original's length and digest. An empty file or folder produces no rows. A record larger than
    ``MAX_RECORD_BYTES`` is reported as an error, since it would not fit in a row.
    """
    # Hadoop's shaded client builds rename this option, so read its key from the codec class.
    extension_key = getattr(spark._jvm, _PASSTHROUGH_CODEC).OPT_EXTENSION
    options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        extension_key: ".zst",
        "encoding": "ISO-8859-1",
    }
    lines = spark.read.options(**options).text(
        folder,
        lineSep=FRAME_MAGIC.decode(options["encoding"]),
        pathGlobFilter=_ARCHIVE_GLOB,
    )
    lines = lines.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "binary(value) AS text"
    )
    columns = StructType.fromDDL(RECORD_SCHEMA).names
    return map_text_chunks(
        lines, partial(_parse_archive_chunks, columns=columns), RECORD_SCHEMA
    )


def resolve_revisit_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the record it refers to, if present in ``records``."""
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = (
        records.filter("payload IS NOT NULL")
        .select(F.col("record_id").alias("refers_to"), "payload")
        .dropDuplicates(["refers_to"])
    )
    revisits = records.filter(is_revisit).drop("payload")
    resolved_revisits = lookup_join(
        revisits, originals, "refers_to", spread_by="record_id"
    )
    return records.filter(~is_revisit).unionByName(resolved_revisits)
