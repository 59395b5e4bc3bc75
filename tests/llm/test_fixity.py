"""Test WARC I/O and fixity audits with synthetic, deliberately corrupted archives."""

import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from dewline.llm.fixity import TreeShape, audit_replicas, build_forest
from dewline.llm.warc import read_warc, scan_records, write_warc
from tests.llm.corpus import generate_text
from tests.rows import create_df, collect_sorted

SHAPE = TreeShape(range_bytes=1000, fanout=4)


def record(page_id, text=None):
    block = (text or generate_text(20, page_id)).encode()
    header = f"WARC/1.0\r\nWARC-Target-URI: page/{page_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


MEMBERS = [gzip.compress(record(page_id), mtime=0) for page_id in range(40)]


def flip_bit(data, offset):
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]


def build_test_forest(spark, archive_dir, files):
    archive_dir.mkdir()
    for name, parts in files.items():
        (archive_dir / name).write_bytes(b"".join(parts))
    return build_forest(read_warc(spark, str(archive_dir)), SHAPE)


def test_warc_round_trip_preserves_pages_and_records_cover_all_bytes(spark, tmp_path):
    rows = [
        ("http://a.example/x y\r\n", "é\r\n\r\nWARC/1.1\r\n"),
        (None, None),
        ("u", generate_text(200_000, 0)),
    ]
    pages_df = create_df(spark, "url STRING, html STRING", [*rows, rows[0]]).withColumn(
        "file", lit(1)
    )
    archive_dir = tmp_path / "an archive"
    assert (
        write_warc(
            pages_df.coalesce(1),
            f"file:{archive_dir}",
            datetime(2025, 1, 1, tzinfo=UTC),
        )
        == 4
    )
    records = read_warc(spark, f"file:{archive_dir}").orderBy("offset").collect()
    assert [row.block.decode() for row in records] == [
        html or "" for _, html in (*rows, rows[0])
    ]
    assert records[0].target_uri == "http://a.example/x%20y%0D%0A"
    assert len({row.record_id for row in records}) == 4
    file_bytes = (archive_dir / records[0].file).read_bytes()
    parts = [file_bytes[row.offset : row.offset + row.length] for row in records]
    assert b"".join(parts) == file_bytes
    assert [row.sha256 for row in records] == [
        hashlib.sha256(part).digest() for part in parts
    ]


@pytest.mark.parametrize(
    "parts", [MEMBERS[:3], [record(n) for n in range(3)]], ids=["gzip", "plain"]
)
def test_bit_flip_does_not_affect_adjacent_records(parts):
    first_len, second_len, third_len = map(len, parts)
    for offset in range(second_len):
        stream = io.BytesIO(parts[0] + flip_bit(parts[1], offset) + parts[2])
        spans = [
            (start, end)
            for start, end, _ in scan_records(stream, parts[0] == MEMBERS[0])
        ]
        assert spans == [
            (0, first_len),
            (first_len, first_len + second_len),
            (first_len + second_len, first_len + second_len + third_len),
        ]


def test_audit_reports_exactly_the_corrupted_records(spark, tmp_path):
    def replace_member(index, member):
        return [*MEMBERS[:index], member, *MEMBERS[index + 1 :]]

    base_files = dict.fromkeys(
        ("a b+c.warc.gz", "cut.warc.gz", "gap.warc.gz", "rot.warc.gz"), MEMBERS
    )
    primary = base_files | {
        "edit.warc": [record(0), record(1, "old")],
        "lost.warc": [record(5)],
    }
    replica = base_files | {
        "cut.warc.gz": [*MEMBERS[:38], MEMBERS[38][:20]],
        "edit.warc": [record(0), record(1, "new"), record(2)],
        "gap.warc.gz": replace_member(37, b""),
        "rot.warc.gz": replace_member(17, flip_bit(MEMBERS[17], 50)),
        "empty.warc": [],
    }
    audit_df = audit_replicas(
        build_test_forest(spark, tmp_path / "primary", primary),
        build_test_forest(spark, tmp_path / "replica", replica),
    )
    assert collect_sorted(audit_df, "file", "target_uri", "finding") == [
        ("a b+c.warc.gz", None, "intact"),
        ("cut.warc.gz", "page/38", "unreadable in replica"),
        ("cut.warc.gz", "page/39", "missing in replica"),
        ("edit.warc", "page/1", "changed"),
        ("edit.warc", "page/2", "missing in primary"),
        ("gap.warc.gz", "page/37", "missing in replica"),
        ("gap.warc.gz", "page/38", "moved"),
        ("gap.warc.gz", "page/39", "moved"),
        ("lost.warc", "page/5", "missing in replica"),
        ("rot.warc.gz", "page/17", "unreadable in replica"),
    ]
    assert collect_sorted(audit_df.filter("file = 'rot.warc.gz'"), "offset") == [
        (sum(map(len, MEMBERS[:17])),)
    ]


def test_merkle_root_ignores_other_files_duplicates_and_null_offsets(spark, tmp_path):
    deep_forest = build_test_forest(
        spark, tmp_path / "all", {"small.warc.gz": MEMBERS[:3], "big.warc.gz": MEMBERS}
    )
    records_df = read_warc(spark, str(tmp_path / "all")).filter(
        "file = 'small.warc.gz'"
    )
    null_offset_df = records_df.withColumn("offset", lit(None))
    shallow_forest = build_forest(
        records_df.union(records_df).union(null_offset_df).withColumn("node", lit(1)),
        SHAPE,
    )
    assert len(shallow_forest.levels) < len(deep_forest.levels)
    findings_df = (
        audit_replicas(shallow_forest, deep_forest).groupBy("file", "finding").count()
    )
    assert collect_sorted(findings_df) == [
        ("big.warc.gz", "missing in primary", 40),
        ("small.warc.gz", "intact", 1),
    ]


def test_write_warc_refuses_to_overwrite_existing_archive(spark, tmp_path):
    (tmp_path / "part-000000.warc.gz").write_bytes(MEMBERS[0])
    with pytest.raises(FileExistsError):
        write_warc(
            create_df(spark, "url STRING, html STRING", []),
            str(tmp_path),
            datetime.now(UTC),
        )


def test_empty_archives_produce_no_findings(spark, tmp_path):
    empty_df = create_df(spark, "url STRING, html STRING", [])
    assert write_warc(empty_df, str(tmp_path / "none"), datetime.now(UTC)) == 0
    forest = build_forest(read_warc(spark, str(tmp_path / "none")))
    assert audit_replicas(forest, forest).collect() == []
