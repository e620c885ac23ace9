"""Tests for WARC fixity checks. All pages are synthetic and all archive corruption is intentional."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pytest

from propense.concurrency import map_concurrently
from propense.llm.fixity import MerkleTree, audit_replicas
from propense.llm.warc import hash_records, write_warc
from tests.helpers import assert_rows_equal, table, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_extra_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def record(index: int) -> bytes:
    block = generate_text(index, 900).encode()
    header = f"WARC/1.0\r\nWARC-Target-URI: https://example.org/{index}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [record(index) for index in range(30)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def build_merkle_trees(
    spark, base_dir: Path, **replicas: dict[str, bytes]
) -> dict[str, MerkleTree]:
    def build_tree(replica: str) -> MerkleTree:
        (base_dir / replica / "crawl 1").mkdir(parents=True)
        for name, data in replicas[replica].items():
            (base_dir / replica / "crawl 1" / name).write_bytes(data)
        return MerkleTree.build(
            spark,
            str(base_dir / replica),
            str(base_dir / f"{replica}-tree"),
            split_bytes=50_000,
        )

    return dict(zip(replicas, map_concurrently(spark, build_tree, replicas)))


def test_written_records_round_trip_with_correct_byte_ranges(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate([LONG_TEXT, *EDGE_CASE_TEXTS])
    ]
    rows += [
        rows[4],
        (None, None, "\r\n\r\nWARC/1.1\r\n"),
        (7, "https://example.org/a\r\nb", "x"),
    ]
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, *rows), "date file"
    ).coalesce(2)
    archive_dir = tmp_path / "archive"
    assert write_warc(pages_df, str(archive_dir), CAPTURED_AT, file_bytes=1000) == len(
        rows
    )
    blocks = []
    for file, offset, length, record_id, url, digest in collect_tuples(
        hash_records(spark, str(archive_dir), split_bytes=70_000)
    ):
        record_bytes = (archive_dir / file).read_bytes()[offset : offset + length]
        header, _, block = gzip.decompress(record_bytes).partition(b"\r\n\r\n")
        assert digest == sha256(record_bytes).hexdigest() and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert (
            record_id.startswith("<urn:uuid:") and f"URI: {url}\r\n".encode() in header
        )
        blocks.append(block[:-4].decode())
    assert sorted(blocks) == sorted(html or "" for _, _, html in rows)


@pytest.mark.parametrize("split_bytes", [OFFSETS[1], 333_333, 1 << 25])
def test_record_hashes_are_independent_of_split_size(spark, tmp_path, split_bytes):
    records = RECORDS * 12
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    expected = zip(
        accumulate(map(len, records), initial=0),
        (sha256(record_bytes).hexdigest() for record_bytes in records),
    )
    assert_rows_equal(
        hash_records(spark, str(tmp_path), split_bytes).select("offset", "digest"),
        expected,
    )


def test_audit_locates_each_type_of_corruption(spark, tmp_path):
    intact_files = {
        "a.warc": b"".join(RECORDS),
        "b.warc.gz": gzip.compress(RECORDS[0]),
        "c.warc": RECORDS[1],
    }
    bit_flipped = bytearray(intact_files["a.warc"])
    bit_flipped[OFFSETS[3] + 500] ^= 1
    trees = build_merkle_trees(
        spark,
        tmp_path,
        sound=intact_files,
        rotten={
            "a.warc": bytes(bit_flipped),
            "c.warc": intact_files["c.warc"],
            "d.warc": b"junk",
        },
        shifted=intact_files
        | {
            "a.warc": b"".join(RECORDS[:28] + RECORDS[29:]),
            "c.warc": b"\r\n\r\n" + RECORDS[1],
        },
    )
    assert len({tree.root() for tree in trees.values()}) == 3
    expected = [
        ("rotten", "crawl 1/a.warc", OFFSETS[3], "https://example.org/3", "altered"),
        ("rotten", "crawl 1/b.warc.gz", 0, "https://example.org/0", "missing"),
        ("rotten", "crawl 1/d.warc", 0, None, "unexpected"),
        ("shifted", "crawl 1/a.warc", OFFSETS[28], "https://example.org/28", "altered"),
        ("shifted", "crawl 1/a.warc", OFFSETS[29], "https://example.org/29", "missing"),
        ("shifted", "crawl 1/c.warc", 0, "https://example.org/1", "altered"),
        ("shifted", "crawl 1/c.warc", 4, "https://example.org/1", "unexpected"),
    ]
    assert_rows_equal(audit_replicas(trees).drop("length", "record_id"), expected)


def test_deleted_bytes_shift_later_records_and_two_replicas_have_no_majority(
    spark, tmp_path
):
    original = b"".join(RECORDS[:3])
    trees = build_merkle_trees(
        spark,
        tmp_path,
        old={"a.warc": original},
        new={"a.warc": original[:200] + original[205:]},
    )
    findings = audit_replicas(trees | {"older": trees["old"]}).select(
        "replica", "offset", "finding"
    )
    assert_rows_equal(
        findings,
        [
            ("new", 0, "altered"),
            ("new", OFFSETS[1] - 5, "moved"),
            ("new", OFFSETS[2] - 5, "moved"),
        ],
    )
    assert_rows_equal(
        audit_replicas(trees).select("replica", "finding").distinct(),
        [("old", "disputed"), ("new", "disputed")],
    )
    assert audit_replicas({"one": trees["old"], "other": trees["old"]}).count() == 0


def test_empty_input_writes_empty_archive_with_no_merkle_root(spark, tmp_path):
    assert (
        write_warc(table(spark, PAGES_SCHEMA), str(tmp_path / "archive"), CAPTURED_AT)
        == 0
    )
    tree = MerkleTree.build(spark, str(tmp_path / "archive"), str(tmp_path / "tree"))
    assert (
        tree.root() is None
        and audit_replicas({"one": tree, "other": tree}).count() == 0
    )
