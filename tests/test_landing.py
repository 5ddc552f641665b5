"""Landing-file parsing on hand-written lines, including malformed ones."""

import datetime as dt

from tidemark import schemas
from tidemark.sources.landing import classify_landing_lines, parse_landing_lines

HEADER = "conversion_id,customer_id,demand_date_utc,shipped_date_utc,demand_date,shipped_date,unique_key"

LINES = [
    ("f1", 1, "﻿" + HEADER),
    ("f1", 2, 'O1, C1  ,2024-05-28 06:18:51,,2024-05-28 01:18:51,,k1'),
    ("f1", 3, '"O2","  C 2 ",2024-05-28 08:28:39,,,,"k2"'),
    ("f1", 4, "   "),
    ("f1", 5, ""),
    ("f1", 6, "O3,C3,2024-05-28 06:18:51,,2024-05-28 01:18:51"),
    ("f1", 7, "O4,C4,2024-05-28 06:18:51,,2024-05-28 01:18:51,,k4,"),
    ("f1", 8, "O5,C5,N/A,,,,k5"),
    ("f1", 9, "O6,C6,2024-02-30 10:00:00,,,,k6"),
    ("f1", 10, "O7,C7,2024/05/28 10:00:00,,,,k7"),
    ("f1", 11, "O8,C8,2024-05-2810:00:00,,,,k8"),
    ("f1", 12, 'O1, C1  ,2024-05-28 06:18:51,,2024-05-28 01:18:51,,k1'),
    ("f1", 13, '"",  "" ,"",,,,""'),
    ("f2", 1, HEADER),
    ("f3", 1, HEADER),
    ("f3", 2, "O9,C9,2024-05-28 23:59:59,,,,k9"),
]

FILES = [
    ("f1", dt.date(2024, 5, 29), dt.datetime(2024, 5, 30, 1)),
    ("f1", dt.date(2024, 5, 29), dt.datetime(2024, 5, 30, 2)),
    ("f2", dt.date(2024, 5, 29), dt.datetime(2024, 5, 30, 3)),
    ("f3", dt.date(2024, 5, 28), dt.datetime(2024, 5, 30, 4)),
]


def _tables(spark):
    return (
        spark.createDataFrame(LINES, schemas.LANDING_LINE),
        spark.createDataFrame(FILES, schemas.LANDING_FILE),
    )


def test_rows_and_rejects(spark):
    lines, files = _tables(spark)
    rows, rejects = parse_landing_lines(lines, files)
    got = {r.line_no: r for r in rows.where("source_file_name = 'f1'").collect()}
    assert sorted(got) == [2, 3, 12, 13]
    assert got[2].customer_id == "C1" and got[2].unique_key == "k1"
    assert got[2].demand_date_utc == dt.datetime(2024, 5, 28, 6, 18, 51)
    assert got[2].shipped_date_utc is None
    assert got[3].conversion_id == "O2" and got[3].customer_id == "C 2" and got[3].unique_key == "k2"
    assert got[13].conversion_id is None and got[13].customer_id is None and got[13].unique_key is None
    assert got[2].partition_date == dt.date(2024, 5, 29)
    reasons = {r.line_no: r.reason for r in rejects.collect()}
    assert reasons == {
        6: "field_count",
        7: "field_count",
        8: "bad_timestamp",
        9: "bad_timestamp",
        10: "bad_timestamp",
        11: "bad_timestamp",
    }


def test_file_announced_twice_loads_once_and_days_filter(spark):
    lines, files = _tables(spark)
    rows, _ = parse_landing_lines(lines, files)
    assert rows.where("source_file_name = 'f1' AND line_no = 2").count() == 1
    only_28, _ = parse_landing_lines(lines, files, [dt.date(2024, 5, 28)])
    assert [r.line_no for r in only_28.collect()] == [2]


def test_every_line_has_one_kind(spark):
    lines, files = _tables(spark)
    c = classify_landing_lines(lines, files.select("source_file_name", "partition_date").distinct())
    kinds = {(r.source_file_name, r.line_no): r.kind for r in c.collect()}
    assert len(kinds) == len(LINES)
    assert kinds[("f1", 1)] == "header" and kinds[("f1", 4)] == "blank" and kinds[("f1", 5)] == "blank"


def test_read_extract_files_as_numbered_lines(spark, scratch_dir):
    import os

    # Made-up extract files: CRLF endings, a trailing newline, an empty file.
    a = os.path.join(scratch_dir, "conv_a.csv")
    with open(a, "w", newline="") as fh:
        fh.write(HEADER + "\r\n" + "O1,C1,2024-05-28 06:18:51,,,,k1\r\n\r\nO2,C2,,,,,k2\r\n")
    b = os.path.join(scratch_dir, "conv_b.csv")
    with open(b, "w") as fh:
        fh.write(HEADER + "\nO3,C3,,,,,k3")
    from tidemark.sources.landing import read_landing_text

    got = sorted((os.path.basename(r.source_file_name), r.line_no, r.line) for r in read_landing_text(spark, [a, b]).collect())
    assert got == [
        ("conv_a.csv", 1, HEADER),
        ("conv_a.csv", 2, "O1,C1,2024-05-28 06:18:51,,,,k1"),
        ("conv_a.csv", 3, ""),
        ("conv_a.csv", 4, "O2,C2,,,,,k2"),
        ("conv_b.csv", 1, HEADER),
        ("conv_b.csv", 2, "O3,C3,,,,,k3"),
    ]
