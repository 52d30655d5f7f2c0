"""Test the archive queries against a pure Python parse of each zip file."""

import csv
import io
import re
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabwright.functions.text import NULL_MARKERS
from tabwright.plans.loan import queries, sql
from tabwright.plans.loan.records import PREDICTOR_TYPES, PREDICTORS
from tests.support import assert_same_table, read_report, rows

TYPES = {
    name: "string" if dtype == "string" else "double"
    for name, dtype in PREDICTOR_TYPES.items()
}
SCHEMA = pa.schema(
    {
        "archive_id": "int64",
        "row_no": "int64",
        "file_role": "string",
        "source_index": "int64",
    }
    | TYPES
    | {"mis_status": "double"}
)


@pytest.fixture(scope="module")
def archives(duck):
    """Return (id, role, header, records) per archive; header is None for unreadable archives."""

    def read_archive(zip_bytes):
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
            (name,) = archive.namelist()
            text = io.StringIO(archive.read(name).decode(), newline="")
            header, *records = [record for record in csv.reader(text) if record]
            return header, records
        except (zipfile.BadZipFile, ValueError):
            return None, []

    return [
        (row["archive_id"], row["file_role"], *read_archive(row["zip_bytes"]))
        for row in duck("FROM loan_archives").to_pylist()
    ]


def parse_typed_loans(archives):
    def parse_field(name, field):
        if TYPES.get(name) == "string":
            return None if field in NULL_MARKERS else field
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", field)
        return float(field) if is_number else None

    loans = []
    for archive_id, role, header, records in archives:
        for row_no, record in enumerate(records, start=1):
            if len(record) == len(header):
                loan = {
                    name: parse_field(name, field)
                    for name, field in zip(header, record)
                }
                loan["source_index"] = loan.get("index", row_no - 1)
                loans.append(
                    loan
                    | {"archive_id": archive_id, "row_no": row_no, "file_role": role}
                )
    return pa.Table.from_pylist(loans, SCHEMA)


def test_archive_ingest(spark, data_dir, archives, tmp_path):
    assert_same_table(
        queries.loan_archive_ingest(spark, data_dir, tmp_path),
        parse_typed_loans(archives),
    )
    partitions = {path.name for path in (tmp_path / "loans").glob("file_role=*")}
    assert partitions == {"file_role=labelled", "file_role=holdout"}


def test_archive_check(spark, data_dir, archives):
    def validate_archive(role, header, records):
        if header is None:
            return "unreadable", None, None, None
        missing_columns = ",".join(sorted(set(PREDICTORS) - set(header)))
        status = {
            ("labelled", False): "label_missing",
            ("holdout", True): "label_present",
        }.get(
            (role, "mis_status" in header),
            "columns_missing" if missing_columns else "ok",
        )
        n_valid = sum(len(record) == len(header) for record in records)
        return status, missing_columns, n_valid, len(records) - n_valid

    expected = sorted(
        (archive_id, *validate_archive(*rest)) for archive_id, *rest in archives
    )
    assert rows(queries.loan_archive_check(spark, data_dir)) == expected


def test_holdout_scoring(spark, data_dir, duck, archives, tmp_path):
    holdout = [
        archive for archive in archives if archive[1] == "holdout" and archive[2]
    ]
    accepted = parse_typed_loans(
        archive for archive in holdout if "mis_status" not in archive[2]
    )
    pq.write_table(
        accepted.append_column("row_id", [range(len(accepted))]), tmp_path / "a.parquet"
    )
    expected = duck(f"""WITH loan_holdout AS (FROM '{tmp_path}/a.parquet')
        SELECT model_name, archive_id, row_no, source_index, label, probability_0, probability_1
        FROM ({sql.APPLICATION_SCORES}) JOIN loan_holdout USING (row_id)""")
    assert_same_table(queries.loan_holdout_scoring(spark, data_dir, tmp_path), expected)

    for model in ("logistic", "glm"):
        predictions = read_report(tmp_path / "predictions" / f"model_name={model}")
        assert list(predictions) == ["index", "label", "probability_0", "probability_1"]
        assert len(predictions) == len(accepted)
    rejected_ids = {archive[0] for archive in holdout if "mis_status" in archive[2]}
    assert set(read_report(tmp_path / "refused").archive_id) == rejected_ids
