from __future__ import annotations

import base64
import hashlib
import random
import re
from collections import Counter

import pytest
import zstandard

from tendermart.llm import queries, statements, warc
from tendermart.llm.warc_format import (
    FRAME_MAGIC,
    encode_record,
    read_records,
    start_archive,
)
from tests.llm.samples import run_duckdb_query, generate_text, table, collect_row_counts

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}


def read_payloads_or_errors(archive: bytes) -> list:
    parts = re.split(b"(?=%s)" % re.escape(FRAME_MAGIC), archive)
    return [row.get("error") or row["payload"] for row in read_records(parts)]


@pytest.fixture(params=["local", "mounted"])
def folder(request, spark, tmp_path) -> str:
    """Return a new local path with special characters, or a ViewFS path only Hadoop can access."""
    if request.param == "local":
        return str(tmp_path / "a b%20c")
    mount_key = f"fs.viewfs.mounttable.store.link./{tmp_path.name}"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    return f"viewfs://store/{tmp_path.name}/archives"


def test_archive_round_trip_preserves_pages(spark, tmp_path, folder):
    rng = random.Random(7)
    shared_html = "é" * 50
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x y\r\nWARC-Type: z", "\r\n\r\nWARC/1.1"),
        (6, "u", shared_html),
        (5, "u", shared_html),
        (7, "u", shared_html),
        (7, "u", shared_html),
        (None, "u", shared_html),
        (8, "u", "x" * 99),
        (9, "u", "x" * 99),
        (10, "u", generate_text(rng, 500_000)),
        *(
            (i, f"http://b.example/{i}", generate_text(rng, 200))
            for i in range(11, 400)
        ),
    ]
    manifest_df = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA).coalesce(2), folder, archive_bytes=200_000
    )
    sizes = sorted(path.stat().st_size for path in tmp_path.glob("*/*.warc.zst"))
    assert (
        len(sizes) > 2 and sorted(row.bytes for row in manifest_df.collect()) == sizes
    )
    records = warc.read_archives(spark, folder)
    assert set(collect_row_counts(records.select("archive"))) == set(
        collect_row_counts(manifest_df.select("archive"))
    )
    records = records.withColumn(
        "page_id", warc.extract_page_id("record_id").cast("long")
    )
    restored = warc.resolve_revisit_payloads(records).collect()
    assert sorted(
        ((r.page_id, r.payload, r.payload_bytes) for r in restored), key=str
    ) == sorted(
        ((i, (html or "").encode(), len((html or "").encode())) for i, _, html in rows),
        key=str,
    )
    revisits = [
        (row.page_id or 0, row.refers_to)
        for row in restored
        if row.record_type == "revisit"
    ]
    assert sorted(revisits) == [(page_id, "<urn:page:5>") for page_id in (0, 6, 7, 7)]


def test_partitions_in_the_same_task_write_separate_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1000")
    count = spark.sparkContext.defaultParallelism + 2
    pages = spark.range(0, count, 1, count).selectExpr(
        "id AS page_id", "'u' AS url", "'' AS html"
    )
    warc.write_archives(pages, str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == count


def test_write_accepts_empty_input_and_rejects_non_empty_directory(spark, tmp_path):
    assert warc.write_archives(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
    ).isEmpty()
    assert warc.read_archives(spark, str(tmp_path / "new")).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_reads_compressed_and_uncompressed_dictionaries():
    rng = random.Random(8)
    blocks = [generate_text(rng, 100).encode() for _ in range(300)]
    records = [encode_record(HEADERS, block) for block in blocks]
    dict_frame, compressor = start_archive(records, 3)
    frames = b"".join(map(compressor.compress, records))
    assert (
        dict_frame[:4] == bytes.fromhex("5d2a4d18")
        and read_payloads_or_errors(dict_frame + frames) == blocks
    )
    raw_dict = zstandard.decompress(dict_frame[8:])
    extension_frame = bytes.fromhex("502a4d18 02000000 ffff")
    assert (
        read_payloads_or_errors(
            dict_frame[:4]
            + len(raw_dict).to_bytes(4, "little")
            + raw_dict
            + extension_frame
            + frames
        )
        == blocks
    )
    assert not set(read_payloads_or_errors(frames)) & set(blocks)


# The records below are intentionally malformed.
@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.1", b"HTTP/1.1", "the version line is missing"),
        (b"WARC-Date", b"Other", "the header warc-date is missing"),
        (b"WARC-Type:", b"WARC-Type", "a header line has no colon"),
        (b"Length: 4", b"Length: 3", "the content length is wrong"),
        (b"Length: 4", b"Length: -4", "the content length is wrong"),
        (b"body\r\n\r\n", b"body\r\n\r\nWARC/1.1", "the content length is wrong"),
        (b"body", b"bodY", "the block digest is wrong"),
    ],
)
def test_reader_reports_malformed_record_and_continues(old, new, error):
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    valid_record = encode_record(
        {**HEADERS, "WARC-Block-Digest": f"sha1:{digest}"}, b"body"
    )
    frames = [
        zstandard.compress(record)
        for record in (valid_record.replace(old, new), valid_record)
    ]
    assert read_payloads_or_errors(b"".join(frames)) == [error, b"body"]


def test_reader_continues_after_corrupt_frame():
    frame = start_archive([], 3)[1].compress(encode_record(HEADERS, b"body"))
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    results = read_payloads_or_errors(
        corrupt_frame + frame + b"?" * 10_000 + frame + frame[:20]
    )
    assert [result == b"body" for result in results] == [
        False,
        True,
        False,
        True,
        False,
    ]


def test_multi_split_file_is_streamed_in_order_with_correct_offsets(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "100000")
    rng = random.Random(9)
    # Random bytes are stored uncompressed, so the magic number also appears inside these frames.
    blocks = [
        FRAME_MAGIC.join(rng.randbytes(60_000) for _ in range(3)) for _ in range(60)
    ]
    frames = [zstandard.compress(encode_record(HEADERS, block)) for block in blocks]
    (tmp_path / "large.warc.zst").write_bytes(b"".join(frames) + FRAME_MAGIC)
    (tmp_path / "empty.warc.zst").touch()
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert [row.error or row.payload for row in records] == [
        *blocks,
        "the file ends inside a frame",
    ]
    assert [row.offset for row in records] == [
        sum(map(len, frames[:n])) for n in range(61)
    ]


def test_reader_and_writer_enforce_the_same_record_size_limit(monkeypatch):
    record = encode_record(HEADERS, b"x" * 500)
    monkeypatch.setattr("tendermart.llm.warc_format.MAX_RECORD_BYTES", len(record))
    assert read_payloads_or_errors(
        zstandard.compress(encode_record(HEADERS, b"x" * 500))
    ) == [b"x" * 500]
    assert read_payloads_or_errors(zstandard.compress(record + b"!")) == [
        "the record is too large for a row"
    ]
    with pytest.raises(ValueError, match="<urn:x:1> is too large"):
        encode_record(HEADERS, b"x" * 501)


def test_archived_pages_matches_brute_force_with_duplicate_payloads(spark, tmp_path):
    rng = random.Random(10)
    payloads = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        generate_text(rng, 60),
        generate_text(rng, 900),
    ]
    pages = {
        page_id: rng.choice(payloads) for page_id in rng.sample(range(-50, 1_000), 200)
    }
    pages_df = table(
        spark, [(page_id, None, html) for page_id, html in pages.items()], PAGES_SCHEMA
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, html in pages.items():
        data = (html or "").encode()
        first_id = min(n for n in pages if pages[n] == html)
        type_and_ref = (
            ("revisit", first_id)
            if len(data) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected[
            page_id, len(data), hashlib.sha256(data).hexdigest(), *type_and_ref, None
        ] += 1
    assert collect_row_counts(queries.archived_pages(spark, str(tmp_path))) == expected


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(statements.ARCHIVED_PAGES_SQL, sample_dir, "pages")
    assert collect_row_counts(queries.archived_pages(spark, sample_dir)) == expected
