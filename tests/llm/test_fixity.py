"""Tests for WARC fixity checks. The archives are synthetic and deliberately corrupted."""

import gzip
import random
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import assert_rows_equal
from tierforge.llm.fixity import MerkleForest, audit_replicas
from tierforge.llm.warc import scan_warc, write_warc
from tierforge.sources.frames import union_all

RECORDS_SCHEMA = "url string, text string"
SMALL_TREE_OPTIONS = {"range_bytes": 1024, "fan_out": 4}


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    rng = random.Random(2)
    folder = tmp_path_factory.mktemp("archive")
    records_df = frame(
        RECORDS_SCHEMA,
        [(f"urn:page:{i:03d}", random_text(rng, 60)) for i in range(300)],
    ).repartition(3)
    return folder, sorted(
        write_warc(records_df, str(folder), file_bytes=20_000).collect()
    )


@pytest.fixture
def replicas(archive, tmp_path) -> dict[str, str]:
    return {name: str(shutil.copytree(archive[0], tmp_path / name)) for name in "abc"}


def flip_bit(folder: str, record, byte_offset: int) -> None:
    path = Path(folder, record.file)
    content = bytearray(path.read_bytes())
    content[record.offset + byte_offset] ^= 1
    path.write_bytes(content)


def build_merkle_forest(spark, replicas: dict[str, str]) -> MerkleForest:
    scans = (
        scan_warc(spark, folder).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    )
    return MerkleForest(union_all(scans), list(replicas), **SMALL_TREE_OPTIONS)


def test_arbitrary_payloads_round_trip_as_standard_warc_records(spark, frame, tmp_path):
    injection_row = "c\r\nEvil: 1", "\r\n\r\nWARC/1.1\r\n"
    rows = [
        ("a", "x"),
        ("a", "x"),
        (None, None),
        ("b", ""),
        injection_row,
        ("d", "é" * 2**21),
    ]
    folder = str(tmp_path / "new")
    index = write_warc(
        with_conflicting_columns(
            frame(RECORDS_SCHEMA, rows), "file offset uri payload"
        ),
        folder,
    ).collect()
    assert_rows_equal(
        scan_warc(spark, folder)
        .filter("intact")
        .select("file", "offset", "length", "uri"),
        index,
    )
    records = [
        gzip.decompress(Path(folder, file).read_bytes()[offset:][:length])
        for file, offset, length, _ in index
    ]
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n") for record in records
    )
    payloads = [record.partition(b"\r\n\r\n")[2][:-4].decode() for record in records]
    assert sorted(payloads) == sorted(text or "" for _, text in rows)
    with pytest.raises(FileExistsError):
        write_warc(frame(RECORDS_SCHEMA, rows), folder)


def test_identical_replicas_share_root_hash_and_skip_child_comparison(spark, replicas):
    forest = build_merkle_forest(spark, replicas)
    assert len(set(forest.roots().values())) == 1
    assert [nodes_df.count() for nodes_df in forest.descend()] == [0]


def test_traversal_compares_only_the_mismatched_branch(spark, archive, replicas):
    record = archive[1][137]
    flip_bit(replicas["b"], record, 50)
    forest = build_merkle_forest(spark, replicas)
    roots = forest.roots()
    levels = list(forest.descend())
    assert roots["a"] == roots["c"] != roots["b"]
    assert len(levels) >= 5 and [
        forest.mismatches(nodes_df).count() for nodes_df in levels
    ] == [1] * len(levels)
    assert levels[-1].count() <= 3 * 3
    assert_rows_equal(
        forest.mismatches(levels[-1]).select("file", "slot"), [record[:2]]
    )


def test_audit_locates_each_corruption_type_and_resolves_by_majority_vote(
    spark, archive, replicas
):
    index = archive[1]
    bad_body = index[3]
    adjacent_bad_header = index[4]
    bad_header = index[9]
    bad_mtime = index[90]
    last_record = index[-1]
    missing_records = [record for record in index if record.file == index[150].file]
    flip_bit(replicas["a"], bad_body, bad_body.length // 2)
    flip_bit(replicas["a"], adjacent_bad_header, 0)
    flip_bit(replicas["a"], bad_header, 0)
    flip_bit(replicas["c"], bad_mtime, 5)
    Path(replicas["b"], missing_records[0].file).write_bytes(b"")
    Path(replicas["b"], last_record.file).write_bytes(
        Path(archive[0], last_record.file).read_bytes()[: last_record.offset]
    )
    Path(replicas["c"], "stray.warc.gz").write_bytes(
        Path(archive[0], last_record.file).read_bytes()[last_record.offset :]
    )
    expected = [
        ("a", *bad_body, "damaged", "b"),
        ("a", *adjacent_bad_header, "missing", "b"),
        ("a", *bad_header, "damaged", "b"),
        ("c", *bad_mtime, "altered", "a"),
        *(("b", *record, "missing", "a") for record in [*missing_records, last_record]),
        ("c", "stray.warc.gz", 0, last_record.length, last_record.uri, "extra", None),
    ]
    assert_rows_equal(audit_replicas(spark, replicas, **SMALL_TREE_OPTIONS), expected)


def test_block_digest_breaks_tie_between_two_uncompressed_replicas(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nWARC-Target-URI: urn:x\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    for name, middle_record in {
        "first": record.replace(b"hello", b"jello"),
        "second": record,
    }.items():
        (tmp_path / name / "deep").mkdir(parents=True)
        (tmp_path / name / "deep" / "crawl.warc").write_bytes(
            record + middle_record + record
        )
    audit_df = audit_replicas(
        spark, {name: str(tmp_path / name) for name in ("first", "second")}
    )
    assert_rows_equal(
        audit_df,
        [
            (
                "first",
                "deep/crawl.warc",
                len(record),
                len(record),
                "urn:x",
                "damaged",
                "second",
            )
        ],
    )


def test_empty_archives_have_no_mismatches(spark, frame, tmp_path):
    folders = {name: str(tmp_path / name) for name in "ab"}
    assert all(
        write_warc(frame(RECORDS_SCHEMA, []), folder).isEmpty()
        for folder in folders.values()
    )
    assert audit_replicas(spark, folders).isEmpty()
