"""Test WARC writing and fixity audits. All pages and corruption are synthetic."""

import gzip
import hashlib
import re
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, expr

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import sorted_rows
from toolscape.llm.fixity import (
    MerkleTrees,
    audit_replicas,
    build_trees,
    compare_roots,
    find_corrupt_records,
)
from toolscape.llm.warc import page_records, record_digests, write_warc
from toolscape.sources.tables import create_small_table

PAGES = [
    (page_id, f"https://example.org/{page_id}", generate_text(page_id, 20))
    for page_id in range(40)
] + [
    (None, None, None),
    (41, "https://example.org/a\r\nInjected: field", ""),
    (42, "https://example.org/é", "é\r\n\r\n😀"),
    (42, "https://example.org/é", "é\r\n\r\n😀"),
    (43, "https://example.org/long", generate_text(0, 2000)),
]
DIGESTS_SCHEMA = (
    "file string, offset bigint, length bigint, sha256 string, target_uri string"
)


def write_archive(spark, output_dir: Path, pages=PAGES, compress: bool = False) -> Path:
    pages_df = with_conflicting_columns(
        create_small_table(spark, pages, "page_id bigint, url string, html string"),
        "record",
    )
    write_warc(
        page_records(pages_df.coalesce(1), datetime(2025, 1, 1, tzinfo=UTC)),
        str(output_dir),
        compress,
    )
    return next(output_dir.glob("crawl-*"))


def split_records(data: bytes) -> list[bytes]:
    """Split WARC data into records using each Content-Length header, as the WARC standard specifies."""
    records = []
    while data:
        header = data[: data.index(b"\r\n\r\n") + 4]
        end = len(header) + int(re.search(rb"\nContent-Length: (\d+)", header)[1]) + 4
        assert header.startswith(b"WARC/1.1\r\n") and data[:end].endswith(b"\r\n\r\n")
        records.append(data[:end])
        data = data[end:]
    return records


def write_replica(output_dir: Path, files: dict[str, bytes]) -> str:
    output_dir.mkdir()
    for name, data in files.items():
        (output_dir / name).write_bytes(data)
    return str(output_dir)


def test_written_records_contain_page_content(spark, tmp_path):
    records = split_records(
        gzip.decompress(
            write_archive(spark, tmp_path / "a", compress=True).read_bytes()
        )
    )
    assert [record.split(b"\r\n\r\n", 1)[1][:-4].decode() for record in records] == [
        page[2] or "" for page in PAGES
    ]
    assert not any(b"\nInjected" in record for record in records)


def test_digests_and_offsets_are_correct_across_input_splits(spark, tmp_path):
    file = write_archive(spark, tmp_path / "with space")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 997)
    records = split_records(file.read_bytes())
    offsets = accumulate(map(len, records), initial=0)
    expected = [
        (file.name, offset, len(data), hashlib.sha256(data).hexdigest())
        for offset, data in zip(offsets, records)
    ]
    assert (
        sorted_rows(record_digests(session, str(file.parent)).drop("target_uri"))
        == expected
    )


def test_majority_vote_locates_corrupt_and_missing_records(spark, tmp_path):
    records = split_records(write_archive(spark, tmp_path / "source").read_bytes())
    intact = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    corrupted = bytearray(intact)
    corrupted[offsets[8] - 10] = 0xFF
    replica_dirs = {
        "first": write_replica(
            tmp_path / "first",
            {"a.warc": corrupted, "b.warc": records[0], "c.warc": records[1]},
        ),
        "second": write_replica(
            tmp_path / "second",
            {"a.warc.gz": gzip.compress(intact), "b.warc": records[0]},
        ),
        "third": write_replica(
            tmp_path / "third",
            {"a.warc": intact[: offsets[-2]], "b.warc.gz": b"not gzip"},
        ),
    }
    report = audit_replicas(
        {name: record_digests(spark, path) for name, path in replica_dirs.items()}
    )
    assert sorted_rows(
        report.select("replica", "file", "status", "offset", "target_uri")
    ) == [
        ("first", "a.warc", "altered", offsets[7], "https://example.org/7"),
        ("first", "b.warc", "intact", None, None),
        ("first", "c.warc", "unexpected", 0, "https://example.org/1"),
        ("second", "a.warc", "intact", None, None),
        ("second", "b.warc", "intact", None, None),
        ("third", "a.warc", "missing", offsets[-2], "https://example.org/long"),
        ("third", "b.warc", "missing", 0, "https://example.org/0"),
        ("third", "b.warc", "unreadable", 0, None),
    ]


def test_truncated_gzip_is_reported_and_excluded_from_vote_on_later_records(
    spark, tmp_path
):
    records = split_records(write_archive(spark, tmp_path / "source").read_bytes())
    offsets = list(accumulate(map(len, records), initial=0))[:-1]
    intact = b"".join(map(gzip.compress, records))
    # Simulate corruption by truncating the stream inside its 21st gzip member.
    truncated = b"".join(map(gzip.compress, records[:21]))[:-30]
    replica_dirs = {
        "first": write_replica(
            tmp_path / "first copy",
            {"both.warc.gz": truncated, "one.warc.gz": truncated},
        ),
        "second": write_replica(
            tmp_path / "second", {"both.warc.gz": truncated, "one.warc.gz": intact}
        ),
    }
    report = audit_replicas(
        {name: record_digests(spark, path) for name, path in replica_dirs.items()}
    )
    assert sorted_rows(
        report.select("replica", "file", "status", "offset", "n_records")
    ) == [
        ("first", "both.warc", "unreadable", offsets[20], 20),
        *(("first", "one.warc", "missing", offset, 20) for offset in offsets[20:]),
        ("first", "one.warc", "unreadable", offsets[20], 20),
        ("second", "both.warc", "unreadable", offsets[20], 20),
        ("second", "one.warc", "intact", None, len(records)),
    ]


def test_does_not_split_on_embedded_records_in_either_warc_version(spark, tmp_path):
    inner = (
        write_archive(
            spark, tmp_path / "inner", [(0, "quoted", "see WARC/1.1\r\n"), PAGES[1]]
        )
        .read_bytes()
        .decode()
    )
    pages = [
        PAGES[0],
        (1, "nesting", inner),
        PAGES[2],
        (3, "mention", "Both WARC/1.0 and WARC/1.1 exist."),
    ]
    data = write_archive(spark, tmp_path / "outer", pages).read_bytes()
    lengths = [len(record) for record in split_records(data)]
    data = data.replace(b"WARC/1.1", b"WARC/1.0", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 499)
    digests = record_digests(
        session,
        write_replica(
            tmp_path / "mixed", {"a": data, "b": data.replace(b"see", b"saw")}
        ),
    )
    expected = list(
        zip(
            accumulate(lengths, initial=0),
            lengths,
            [page[1] for page in pages],
            [1, 2, 1, 1],
        )
    )
    assert (
        sorted_rows(
            digests.groupBy("offset", "length", "target_uri").agg(
                count_distinct("sha256")
            )
        )
        == expected
    )


def test_inserted_or_deleted_bytes_corrupt_one_record_and_displace_later_records(
    spark, tmp_path
):
    first, second, *rest = split_records(
        write_archive(spark, tmp_path / "source", PAGES[:4]).read_bytes()
    )
    corrupted = {
        "grown": [first, second[:-9] + b"!" + second[-9:], *rest],
        "shrunk": [first, second[:-9] + second[-8:], *rest],
        "gap": [first, *rest],
        "swapped": [second, first, *rest],
    }
    replica_dirs = {
        "sound": write_replica(
            tmp_path / "sound",
            dict.fromkeys(corrupted, b"".join([first, second, *rest])),
        ),
        "mirror": write_replica(
            tmp_path / "mirror",
            {name: b"".join(records) for name, records in corrupted.items()},
        ),
    }
    report = audit_replicas(
        {name: record_digests(spark, path) for name, path in replica_dirs.items()}
    )
    grouped = report.filter("replica = 'mirror'").groupBy("file", "status")
    assert sorted_rows(
        grouped.agg(
            expr("array_join(sort_array(collect_list(right(target_uri, 1))), ' ')")
        )
    ) == [
        ("gap", "displaced", "2 3"),
        ("gap", "missing", "1"),
        ("grown", "altered", "1"),
        ("grown", "displaced", "2 3"),
        ("shrunk", "altered", "1"),
        ("shrunk", "displaced", "2 3"),
        ("swapped", "displaced", "0 1"),
    ]


def test_traverses_only_differing_subtrees_and_first_replica_breaks_ties(spark):
    intact_df = create_small_table(
        spark, [("f", 10 * i, 10, "same", None) for i in range(64)], DIGESTS_SCHEMA
    ).coalesce(2)
    corrupted_df = intact_df.withColumn("sha256", expr("IF(offset = 30, NULL, sha256)"))
    trees = build_trees(
        {
            "one": intact_df,
            "two": with_conflicting_columns(corrupted_df, "replica", "hash"),
        },
        40,
        fanout=4,
    )
    assert len(trees.levels) == 4
    assert [len(set(column)) for column in zip(*sorted_rows(compare_roots(trees)))] == [
        2,
        1,
        2,
        1,
    ]
    # Only a top-down traversal skips differing leaves whose parent hashes match.
    altered_leaves = trees.levels[0].withColumn(
        "hash", expr("IF(offset >= 40, replica, hash)")
    )
    actual = find_corrupt_records(
        MerkleTrees(trees.replicas, [altered_leaves, *trees.levels[1:]])
    )
    assert sorted_rows(actual) == [("two", "f", "altered", 30, 10, None)]


def test_empty_archive_produces_empty_report(spark, tmp_path):
    digests = record_digests(
        spark, str(write_archive(spark, tmp_path / "a", pages=[]).parent)
    )
    assert audit_replicas({"one": digests, "two": digests}).collect() == []


def test_missing_replica_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        record_digests(spark, str(tmp_path / "nowhere"))
