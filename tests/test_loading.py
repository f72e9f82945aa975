"""Tests for CSV ingestion. All lines are synthetic, and malformed lines are intentional."""

import gzip
import random
from collections import Counter
from datetime import datetime

from clearway.operators import history
from clearway.operators.csv_records import validate_lines
from clearway.plans import loading, loading_sql
from clearway.sources import exports
from clearway.sources.exports import read_export_lines
from clearway.sources.foreign import conform_to_schema
from clearway.sources.schemas import ACCIDENT_SCHEMA, REPORT_SCHEMA
from clearway.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import to_csv_fields, to_csv_line
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, settings

CSV_HEADER = to_csv_line(ACCIDENT_SCHEMA.names)


def line(accident_id=1, severity=2, **fields) -> str:
    return to_csv_line(
        to_csv_fields({"accident_id": accident_id, "severity": severity, **fields})
    )


def write_csv(csv_dir, file_name: str, *lines: str) -> str:
    csv_dir.mkdir(exist_ok=True)
    (csv_dir / file_name).write_text("\n".join(lines), encoding="utf-8")
    return str(csv_dir)


def test_accidents_round_trip_through_plain_and_gzipped_csv(spark, tmp_path):
    records = [
        to_csv_fields(accident)
        for accident in odd_tables.generate_tables()["accident_history"]
    ]
    lines = [to_csv_line(record) for record in records]
    csv_dir = write_csv(tmp_path / "csv", "a.csv", CSV_HEADER, *lines[:300])
    with gzip.open(
        f"{csv_dir}/b.csv.gz", "wt", encoding="utf-8", newline=""
    ) as gzip_file:
        gzip_file.write("\r\n".join([CSV_HEADER, *lines[300:]]))
    loaded_df = loading.load_exports(spark, csv_dir, str(tmp_path))
    # Empty CSV fields load as null, whether the original value was null or an empty string.
    expected = [
        [None if value == "" else value for value in record] for record in records
    ]
    assert_same_rows(
        collect_rows(loaded_df),
        [dict(zip(ACCIDENT_SCHEMA.names, record)) for record in expected],
    )


def test_invalid_lines_are_quarantined_and_rerun_overwrites_both_tables(
    spark, tmp_path
):
    reason_by_line = {
        line() + '"open': "bad_shape",
        line() + ",": "bad_shape",
        line(start_time="2023-02-29 10:00:00"): "bad_type",
        line(temperature_f=" 41"): "bad_type",
        line(severity=5): "bad_required",
        line(accident_id=None): "bad_required",
    }
    csv_dir = write_csv(
        tmp_path / "csv",
        "a.csv",
        CSV_HEADER,
        line(),
        *reason_by_line,
        "",
        CSV_HEADER,
        line(),
    )
    for _ in range(2):
        loading.load_exports(spark, csv_dir, str(tmp_path))
    quarantined_rows = read_table(spark, str(tmp_path), "quarantine").collect()
    assert sorted((row.line_text, row.reason) for row in quarantined_rows) == sorted(
        reason_by_line.items()
    )
    assert {row.file_name for row in quarantined_rows} == {"a.csv"}
    assert read_table(spark, str(tmp_path), "accident_history").count() == 2


def test_audit_and_load_match_reference_sql_on_fuzzed_lines(spark, tmp_path):
    rng = random.Random(3)
    tables = odd_tables.generate_tables()
    fuzz_tokens = [
        '"',
        '""',
        '"a,b"',
        '"x"',
        ",",
        " ",
        "\t",
        "\\",
        '\\"',
        "#",
        "e9",
        ".",
        "-",
        "0",
    ]
    lines = [CSV_HEADER]
    for accident in tables["accident_history"] * 5:
        text = to_csv_line(
            to_csv_fields({**accident, "description": rng.choice(["a b", 'a, "b"'])})
        )
        pos = rng.randrange(len(text))
        lines.append(
            text[:pos] + rng.choice(fuzz_tokens) + text[pos + rng.randrange(2) :]
        )
    tables["accident_csv_lines"] = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    data_dir = odd_tables.write(tmp_path, tables)
    audit_df = loading.audit_csv_load(spark, data_dir)
    loaded_df = loading.ingest_history_csv(spark, data_dir)
    assert_matches_sql(audit_df, loading_sql.LINE_COUNTS_BY_FILE, data_dir)
    assert_matches_sql(loaded_df, loading_sql.LOADED_ACCIDENTS, data_dir)


def test_merge_keeps_last_line_per_id_across_input_partitions(spark, odd_dir, tmp_path):
    updates = [line(accident_id=n % 7, description=str(n)) for n in range(2100)]
    csv_dir = write_csv(tmp_path / "csv", "a.csv", CSV_HEADER, *updates)
    write_csv(
        tmp_path / "csv",
        "b.csv",
        CSV_HEADER,
        line(accident_id=0, description="later file"),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = read_export_lines(spark, csv_dir)
        seed_df = read_table(spark, odd_dir, "accident_history")
        table = history.open_history_table(spark, str(tmp_path), seed_df)
        merged_df = loading.merge_exports(table, lines_df, str(tmp_path))
    replaced_df = merged_df.filter("merge_action != 'kept'").select(
        "accident_id", "description"
    )
    assert dict(replaced_df.collect()) == {
        0: "later file",
        **{n: str(2093 + n) for n in range(1, 7)},
    }


def test_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        loading.merge_csv_into_history(spark, odd_dir, str(tmp_path)) for _ in "12"
    )
    assert_same_rows(
        collect_rows(second_df.drop("merge_action")),
        collect_rows(first_df.drop("merge_action")),
    )
    action_counts = Counter(row.merge_action for row in second_df.collect())
    assert action_counts["replaced"] and not action_counts["inserted"]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "IDS_PER_RANGE", 10)
    table = history.open_history_table(spark, str(tmp_path))
    for name, ids in {"all": range(50), "few": (12, 13)}.items():
        csv_dir = write_csv(
            tmp_path / name, "a.csv", CSV_HEADER, *(line(n, city=name) for n in ids)
        )
        merged_df = loading.merge_exports(
            table, read_export_lines(spark, csv_dir), str(tmp_path)
        )
    bucket_dirs = (tmp_path / "accident_history.parquet").glob("version=*/bucket=*")
    assert Counter(bucket.parent.name for bucket in bucket_dirs) == {
        "version=0": 5,
        "version=1": 1,
    }
    assert table.near(spark.sql("SELECT 12 AS accident_id")).count() == 10
    action_counts = Counter(
        map(tuple, merged_df.select("city", "merge_action").collect())
    )
    assert action_counts == {("all", "kept"): 48, ("few", "replaced"): 2}
    assert read_table(spark, str(tmp_path), "accident_history").count() == 50


def test_audit_and_load_agree_on_carriage_returns_and_file_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "LINES_PER_FILE", 2)
    file_name = "2024/été 5%+x=1.csv"
    record = line(description="a, b").replace("a, b", "a\rb")
    lines = [CSV_HEADER, record, "bad\r", CSV_HEADER, line()]
    line_rows = [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    data_dir = odd_tables.write(tmp_path, {"accident_csv_lines": line_rows})
    loaded_rows = loading.ingest_history_csv(spark, data_dir, data_dir).collect()
    assert {row.description for row in loaded_rows} == {"a\rb", None}
    assert loading.audit_csv_load(spark, data_dir).first().n_accepted == len(
        loaded_rows
    )
    assert read_table(spark, data_dir, "quarantine").collect() == [
        (file_name, "bad\r", "bad_shape")
    ]


def test_text_is_scanned_once_and_file_names_are_relative(spark, tmp_path):
    write_csv(tmp_path / "a b", "é.csv", CSV_HEADER, line())
    validated_df = validate_lines(read_export_lines(spark, str(tmp_path)))
    assert (
        validated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan text")
        == 1
    )
    assert validated_df.first().file_name == "a b/é.csv"


def test_load_maps_columns_by_header_name(spark, tmp_path):
    reason_by_line = {
        "2,damp,18,,,": "bad_type",
        ",50,A-19,,,": "bad_required",
        "2,50,20": "bad_shape",
    }
    csv_dir = write_csv(
        tmp_path / "csv",
        "all.csv",
        "Severity,Humidity(%),ID,Stop,Start_Time,Remark",
        '3,91.0,A-17,True,2016-02-08 05:46:00.000000000,"not, ours"',
        *reason_by_line,
    )
    write_csv(tmp_path / "csv", "other.csv", "id,SEVERITY", "18,2")
    loaded_df = loading.load_by_name(spark, csv_dir, str(tmp_path))
    assert loaded_df.schema == ACCIDENT_SCHEMA
    actual_df = loaded_df.select(
        "accident_id", "severity", "humidity_pct", "stop_sign", "start_time"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (17, 3, 91.0, True, datetime(2016, 2, 8, 5, 46)),
        (18, 2, None, None, None),
    ]
    quarantine_df = read_table(spark, str(tmp_path), "quarantine")
    assert dict(quarantine_df.select("line_text", "reason").collect()) == reason_by_line


def test_conforms_source_column_names_to_report_schema(spark):
    reports_df = conform_to_schema(
        spark.sql("SELECT 41 AS `Temperature(F)`, 'Ashby' AS City"), REPORT_SCHEMA
    )
    assert reports_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in REPORT_SCHEMA
    ]
    assert tuple(reports_df.select("temperature_f", "city", "street").first()) == (
        41.0,
        "Ashby",
        None,
    )
