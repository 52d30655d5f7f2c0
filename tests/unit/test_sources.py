"""Tests for source ingestion. All input files, including the corrupt ones, are synthetic."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabwright.plans.census.records import ingest_lines
from tabwright.plans.listing.exports import ingest_exports
from tabwright.plans.loan.archives import check_archives, ingest_archives
from tabwright.sources import csv_files
from tabwright.sources.csv_files import infer_file_schemas, read_csv_records
from tabwright.sources.files import read_inferred_csv, read_lines
from tabwright.sources.reports import Reports
from tests.support import physical_plan, read_report, rows, make_zip

HEADER = (
    ",mark,model,generation_name,prod_year,mileage,vol_engine,fuel,city,province,price"
)


@pytest.fixture
def reports(spark, tmp_path):
    return Reports(spark, "test", tmp_path / "out")


@pytest.fixture
def written(spark, reports):
    return lambda name: spark.read.parquet(reports.folder.child(name))


def test_ingest_lines_parses_census_records_and_reports_malformed_lines(
    table, reports, written
):
    record = '4e1, ?, 1d, NA, 1, , "a, b", c, d, 0, 0, 40, e, >50K.\r'
    texts = [record, record, " \t", None, "1, 2", record + ","]
    lines_df = table(
        "line_id long, file_name string, file_role string, line_no long, line_text string",
        [(i, "file", "test", i, text) for i, text in enumerate(texts, start=1)],
    )
    assert rows(ingest_lines(lines_df, reports)) == [
        (
            2,
            "test",
            40,
            "?",
            None,
            "NA",
            1,
            "",
            '"a',
            'b"',
            "c",
            "d",
            0,
            0,
            40,
            "e",
            ">50K",
            1,
        )
    ]
    malformed = rows(written("malformed_lines"), "file_name", "line_no", "n_fields")
    assert malformed == [("file", 5, 2), ("file", 6, 16)]


def test_ingest_exports_parses_listings_and_quarantines_invalid_input(
    table, reports, written
):
    long_field = "x" * 200_000
    texts = [
        f'{HEADER}\r\n0,"a,""b""\r\nc", m ,"NA",2014.0,far,,f,{long_field},p, 5 \r\n\r\n1,short\r\n'
        "2,a,m,g,1,2,3,f,c,p,None",
        f"{HEADER}\n0,a,m,g,1,2,3,f,c,p,4\n1,a,m,g,1,2,3,f,c,p,on request\n",
        f"{HEADER[1:]}\na,m,g,1,2,3,f,c,p,4\n",
        None,
        HEADER,
    ]
    files_df = table(
        "file_id long, file_name string, csv_text string",
        [(i, f"file {i}", text) for i, text in enumerate(texts)],
    )
    assert rows(ingest_exports(files_df, reports)) == [
        (0, 1, 'a,"b"\r\nc', " m ", None, 2014, None, None, "f", long_field, "p", 5),
        (0, 3, "a", "m", "g", 1, 2, 3, "f", "c", "p", None),
    ]
    assert rows(
        written("set_aside"), "file_id", "row_no", "rejects_file", "reason"
    ) == [
        (0, 2, False, "2 fields instead of 11"),
        (1, 2, True, "a price is not a number"),
        (2, 0, True, "absent columns: mark"),
        (3, 0, True, "no content"),
    ]


def test_infers_schema_per_file(table):
    text = f",gap,big,word,none\n1,1,{2**63},1,NA\n2,,2,1d,\nmalformed\n"
    files_df = table(
        "id int, text string", [(1, text), (2, "alone"), (3, "\n"), (4, None)]
    )
    assert rows(infer_file_schemas(read_csv_records(files_df, "text"), "id")) == [
        (1, 1, "Unnamed: 0", "bigint", 2, 0),
        (1, 2, "gap", "double", 2, 1),
        (1, 3, "big", "double", 2, 0),
        (1, 4, "word", "string", 2, 0),
        (1, 5, "none", "double", 2, 2),
        (2, 1, "alone", "string", 0, 0),
    ]


def test_invalid_archive_is_skipped_without_affecting_others(table, reports, written):
    large_csv = "zip\n" + "".join(f"{number}\n" for number in range(20_000))
    corrupt_zip = bytearray(make_zip(a=large_csv))
    corrupt_zip[len(corrupt_zip) * 3 // 4] ^= 0xFF
    contents = [
        make_zip(a="extra,zip,index,mis_status\nx,7,12.0,1\nshort\nx,NA,1.5,0\n"),
        make_zip(a=large_csv),
        make_zip(a=large_csv)[:-30],
        make_zip(a="zip\n1\n", b="note"),
        make_zip(a=large_csv.encode() + b"\xff\n"),
        make_zip(a="\n\n"),
        None,
        bytes(corrupt_zip),
    ]
    archives_df = table(
        "archive_id long, file_name string, file_role string, zip_bytes binary",
        [(i, f"{i}.zip", "labelled", content) for i, content in enumerate(contents)],
    )
    loans = rows(
        ingest_archives(archives_df, reports),
        "archive_id",
        "row_no",
        "source_index",
        "zip",
    )
    assert loans == [(0, 1, 12, 7), (0, 3, None, None)] + [
        (1, n + 1, n, n) for n in range(20_000)
    ]
    assert rows(written("set_aside"), "archive_id", "reason")[:-1] == [
        (0, "1 fields instead of 4"),
        (2, "damaged archive"),
        (3, "not exactly one file in the archive"),
        (4, "not UTF-8"),
        (5, "no header line"),
        (6, "no content"),
    ]
    assert rows(
        check_archives(archives_df), "archive_id", "status", "n_rows", "n_malformed"
    ) == [
        (0, "columns_missing", 2, 1),
        (1, "label_missing", 20_000, 0),
        *[(i, "unreadable", None, None) for i in range(2, 8)],
    ]


def test_large_file_is_parsed_once_then_repartitioned(table, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 100)
    text = "Old Name\n" + "".join(f'"line\n{number}"\n' for number in range(1, 400))
    files_df = table("id int, text string", [(1, text)]).coalesce(1)
    records = read_csv_records(files_df, "text", ["name"], aliases={"Old Name": "name"})
    actual = rows(
        records.rows.select("row_no", records.field("name"), F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [(0, "Old Name")] + [
        (number, f"line\n{number}") for number in range(1, 400)
    ]
    partition_sizes = Counter(partition_id for *_, partition_id in actual)
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 130
    downstream, upstream = physical_plan(records.rows).split("MapInArrow")
    assert (
        "Exchange" in downstream
        and "Exchange" not in upstream
        and "Generate" not in upstream
    )


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    files_df = spark.range(0, 8, 1, 8).withColumn("text", F.lit("a\n1\n"))
    assert "Exchange" not in physical_plan(read_csv_records(files_df, "text").rows)


@pytest.mark.parametrize("is_zipped", [False, True])
def test_only_line_feeds_terminate_records(table, is_zipped):
    text = 'a,b\r\nOld\rTown,1\n"x\ry\r\nz",2\r\r\n\r\n\r,3\r'
    files_df = table(
        "id int, content binary",
        [(1, make_zip(a=text) if is_zipped else text.encode())],
    )
    assert rows(
        read_csv_records(files_df, "content", zipped=is_zipped).rows, "row_no", "fields"
    ) == [
        *enumerate(
            [["a", "b"], ["Old\rTown", "1"], ["x\ry\r\nz", "2\r"], ["\r", "3\r"]]
        )
    ]


def test_lines_are_numbered_per_file_across_blocks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    for name, n in {"a.data": 1000, "b.data": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{number}\r\n" for number in range(1, n + 1))
        )
    lines = read_lines(spark, str(tmp_path)).collect()
    assert len({line.line_id for line in lines}) == 1002
    assert all(line.line_text == f"{line.line_no}\r" for line in lines)


def test_csv_type_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',n,x.y,word\n0,NA,1.5,"a,""b"""\n1,2,#N/A,1d\n')
    df = read_inferred_csv(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "_c0": "bigint",
        "n": "bigint",
        "x.y": "double",
        "word": "string",
    }
    assert rows(df) == [(0, None, 1.5, 'a,"b"'), (1, 2, None, "1d")]


def test_reports_round_trip_and_reject_overwrites(table, reports, tmp_path):
    df = table("id int, text string", [(2, ' a,"b"\nc '), (1, "\\")])
    reports.summary("texts", df, "id")
    assert list(read_report(tmp_path / "out" / "texts").text) == ["\\", ' a,"b"\nc ']
    with pytest.raises(AnalysisException):
        reports.summary("texts", df)
    reports.document("note", {"a": 1})
    with pytest.raises(FileExistsError):
        reports.document("note", {"a": 2})
    assert reports.folder.read_json("note.json") == {"a": 1}
