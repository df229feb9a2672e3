"""Test round trips through files, stored tables and an in-process database. All data is synthetic."""

import csv
import datetime
import uuid

import pytest
from tallyard.plans.folders import describe_folder
from tallyard.plans.passengers.features import union_passengers
from tallyard.runtime import collect_at_most, get_checkpoint_dir, stage
from tallyard.sources import delimited
from tallyard.sources.stored import StoredTable
from tallyard.sources.tables import SCHEMAS
from tests.support import assert_same_rows, records, settings, table

EDGE_CASE_STRINGS = [
    'a,"b"',
    " padded\t",
    "two\nlines",
    "a\r\nb\rc",
    "back\\slash\\",
    "#é🙂",
    "007",
    None,
]


def create_failing_df(spark):
    """Return a DataFrame whose last partition raises an error when written."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id < 3, id, raise_error('lost')) as id"
    )


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip(spark, tmp_path, sep):
    schema = "id int, text string"
    path = str(tmp_path / "out")
    delimited.write_delimited(
        table(spark, schema, enumerate(EDGE_CASE_STRINGS)), path, sep
    )
    assert_same_rows(
        delimited.read_delimited(spark, path, sep, schema), enumerate(EDGE_CASE_STRINGS)
    )
    assert delimited.read_delimited(spark, path, sep).dtypes == [
        ("id", "bigint"),
        ("text", "string"),
    ]


def test_schema_inference_treats_only_plain_numbers_as_numeric(spark, tmp_path):
    (tmp_path / "t.csv").write_text("seat,amount,a.b\n12D,1.5E7,-1\n5F,NaN,\n")
    dtypes = dict(delimited.read_delimited(spark, str(tmp_path / "t.csv")).dtypes)
    assert dtypes == {"seat": "string", "amount": "double", "a.b": "bigint"}


def test_directory_files_are_loaded_by_extension(spark, tmp_path):
    (tmp_path / "old").mkdir()
    files = {"a.v2.csv": 'x,y,z\n1,"p,q",\n,r,\n', "b[1].txt": "x\ty\n1,5\t2\n"}
    for name, content in (
        files | dict.fromkeys(["a.csv.bak", "notes.md", "old/c.csv"], "x\n")
    ).items():
        (tmp_path / name).write_text(content)
    expected = [
        ("a", "x", 1, "number", 2, 1),
        ("a", "y", 2, "text", 2, 0),
        ("a", "z", 3, "text", 2, 2),
        ("b[1]", "x", 1, "text", 1, 0),
        ("b[1]", "y", 2, "number", 1, 0),
    ]
    assert_same_rows(
        describe_folder(spark, str(tmp_path), ["csv", "txt"], ["csv", "tsv"]), expected
    )


@pytest.mark.parametrize(
    "formats, complaint",
    [
        (["csv"], "one format per"),
        (["csv", "xlsx"], "unknown"),
        (["csv", "tsv"], "both be the table"),
    ],
)
def test_read_directory_rejects_invalid_formats_and_name_collisions(
    spark, tmp_path, formats, complaint
):
    for name in ("a.csv", "a.txt"):
        (tmp_path / name).write_text("x\n1\n")
    with pytest.raises(ValueError, match=complaint):
        delimited.read_directory(spark, str(tmp_path), ["csv", "txt"], formats)


def test_failed_compaction_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for i in range(4):
        stored_table.append(spark.range(i, i + 1, numPartitions=1))
    with pytest.raises(Exception, match="lost"):
        stored_table.compact(lambda _: create_failing_df(spark))
    assert len(stored_table.folders()) == 4
    stored_table.compact(lambda df: df)
    assert_same_rows(stored_table.read(), zip(range(4)))
    assert (len(stored_table.folders()), len(stored_table.superseded())) == (1, 5)


@pytest.mark.parametrize(
    "name, is_split", [('Doe, Ms. "Jo"', True), ("Doe,\nMs. Jo", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, name, is_split
):
    header = "passenger_id survived pclass full_name sex age sibsp parch ticket fare cabin embarked".split()
    rows = [
        (
            i,
            1,
            3,
            "Roe, Al" if i != 777 else name,
            "male",
            2.5,
            0,
            0,
            "PC 7",
            1.0,
            "C1",
            "S",
        )
        for i in range(999)
    ]
    with open(tmp_path / "train.csv", "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        union_df = union_passengers(
            spark,
            f"{tmp_path}/train.csv",
            table(spark, SCHEMAS["passengers"], []).filter("false"),
        )
        for df in (
            union_df.select(header),
            delimited.read_directory(spark, str(tmp_path), ["csv"], ["csv"])["train"],
        ):
            assert (df.rdd.getNumPartitions() > 4) == is_split
            assert_same_rows(df, rows)


def test_tab_only_record_is_read_as_nulls(spark, tmp_path):
    (tmp_path / "blank.tsv").write_text("a\tb\n1\tx\n\t\n")
    assert_same_rows(
        delimited.read_delimited(spark, f"{tmp_path}/blank.tsv", "\t"),
        [(1, "x"), (None, None)],
    )


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in f
        for f in stage(spark.range(3)).inputFiles()
    )


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 ids"):
        collect_at_most(spark.range(3), 2, "ids")
