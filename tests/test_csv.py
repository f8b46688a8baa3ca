"""Test the CSV reader. The malformed inputs are synthetic."""

import random

import pytest

from tests.support import sorted_rows, write_files
from toolscape.sources import lines
from toolscape.sources.csv import read_csv
from toolscape.sources.parquet import read_table
from toolscape.sources.tables import load

TYPES = {"n": "bigint", "text": "string"}


@pytest.fixture
def finely_split(distributed):
    distributed.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield distributed
    distributed.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("ending", ["\r\n", "\r"])
def test_lines_are_numbered_in_file_order_across_partitions(
    finely_split, tmp_path, ending
):
    files = {
        "b +100%.csv": [f"b{n}" * (n % 9) for n in range(200)],
        "a.csv": [f"a{n}" for n in range(300)],
    }
    lines_df = lines.read_lines(finely_split, write_files(tmp_path, files, ending))
    expected = [
        (name, line_number, text)
        for name in sorted(files)
        for line_number, text in enumerate(files[name], 1)
    ]
    assert sorted_rows(lines_df) == [
        (line_id, *line) for line_id, line in enumerate(expected, 1)
    ]


def test_reads_files_in_natural_order_and_distinguishes_duplicate_basenames(
    spark, tmp_path
):
    write_files(tmp_path / "day=10", {"part-1.csv": ["n", "3"]})
    write_files(
        tmp_path / "day=9",
        {
            "part-1.csv": ["text,n", "a,0"],
            "x100.csv": ["n", "2"],
            "x99.csv": ["n", "1"],
        },
    )
    assert [
        n for _, n in sorted_rows(read_csv(spark, tmp_path, TYPES).drop("text"))
    ] == [0, 1, 2, 3]


@pytest.mark.parametrize("ending", ["\r\n", "\r"])
def test_round_trip_preserves_quoted_line_breaks(finely_split, tmp_path, ending):
    rng = random.Random(0)
    tokens = ["a", '"', ",", "\n", "\r", "\r", "\r\n", " "]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(1, 12))) for _ in range(150)]
    records = [
        '"{}",{}'.format(text.replace('"', '""'), n) for n, text in enumerate(texts)
    ]
    files = {
        "a b.csv": ["text,n", *records, '5" disk,150'],
        "plain.csv": ["text,n", "last,151"],
    }
    rows = sorted_rows(
        read_csv(finely_split, write_files(tmp_path, files, ending), TYPES)
    )
    assert [(n, text) for _, text, n in rows] == list(
        enumerate([*texts, '5" disk', "last"])
    )


def test_multiline_fields_and_headers_have_no_line_limit(spark, tmp_path):
    text = "a\n" * 10_000 + "z"
    df = read_csv(
        spark,
        write_files(tmp_path, {"in.csv": ['n,"two\nlines"', f'1,"{text}"', "2,b"]}),
        TYPES,
    )
    assert df.columns == ["line_id", "n", "two\nlines"]
    assert [row[1:] for row in sorted_rows(df)] == [(1, text), (2, "b")]


def test_part_files_are_unioned_by_column_name(spark, tmp_path):
    part_files = {
        "1.csv": ["\ufeffn,text,extra", "1,a,x", "2"],
        "2.csv": ["", '"text",n', "N/A,3.9"],
        "3.csv": ["n", "4"],
    }
    input_dir = write_files(tmp_path, part_files)
    rows = [row[1:] for row in sorted_rows(read_csv(spark, input_dir, TYPES))]
    assert rows == [(1, "a", "x"), (2, None, None), (3, None, None), (4, None, None)]
    with pytest.raises(ValueError, match="Missing columns: text in 3.csv"):
        read_csv(spark, input_dir, TYPES, required=list(TYPES))


def test_infers_numeric_type_only_when_all_values_are_numeric(spark, tmp_path):
    content = ["whole,real,mixed,huge,blank", f"+1,1,1,{'9' * 20},", "N/A,2.5e1, 2,1,"]
    df = read_csv(spark, write_files(tmp_path, {"in.csv": content}), {})
    assert [dtype for _, dtype in df.dtypes[1:]] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert [row[1:] for row in sorted_rows(df)] == [
        (1, 1.0, "1", "9" * 20, None),
        (None, 25.0, " 2", "1", None),
    ]


def test_header_only_file_returns_empty_dataframe_with_header_columns(spark, tmp_path):
    empty_df = read_csv(spark, write_files(tmp_path, {"in.csv": ["n"]}), TYPES)
    assert (empty_df.columns, empty_df.count()) == (["line_id", "n"], 0)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ([], "no readable header"),
        (["n,text", "1,a,b"], "surplus_fields in in.csv, input line 2"),
        (
            ["n,text", "1,a", '2,"never closed', "3,c"],
            "quoting in in.csv, input line 3",
        ),
        (
            ["n,text", '1,"two', 'lines"', '2,"never closed', "3,c"],
            "quoting in in.csv, input line 4",
        ),
        (["n,text", "$1,a"], "bad_number"),
    ],
)
def test_malformed_input_raises(spark, tmp_path, content, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_csv(spark, write_files(tmp_path, {"in.csv": content}), TYPES)
