"""CSV ingestion tests, mostly using synthetic, deliberately malformed lines."""

import csv
import io
import random

from tests.results import assert_rows_equal, fetch_sql_rows
from tests.shops import parse_timestamp, append_raw_file, write_shop
from tillhouse.plans.ingest import users_csv_ingest

HEADER = (
    "id,email,first_name,last_name,age,gender,country,state,city,postal_code,created_at"
)


def make_csv_line(user_id="7", name="Ana", age="34", created="2024-02-29 23:59:59"):
    return f"{user_id},ana@shop.example,{name},Lima,{age},F,Valdoria,North,Olunor,01001,{created}"


def make_line_records(lines, first=0, file_name="users.csv"):
    return [
        {"line_id": line_id, "file_name": file_name, "line": text}
        for line_id, text in enumerate(lines, first)
    ]


def test_assigns_first_matching_reject_reason(spark, tmp_path, warehouse):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "0000-01-01 00:00:00",
    ]
    invalid_timestamps += [
        "2024-01-01",
        "31/01/2024 00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01T00:00:00",
    ]
    lines_by_reason = {
        None: [
            make_csv_line(),
            make_csv_line('"-007"', age='""'),
            make_csv_line("9" * 18, age="", created=""),
            "1" + "," * 10,
        ],
        "shape": [
            "",
            make_csv_line() + ",",
            make_csv_line()[:30],
            *[make_csv_line(name=name) for name in ('A"na', '"Ana', '"A"na', ' "Ana"')],
        ],
        "id": [
            make_csv_line(user_id, age="n/a")
            for user_id in ("", '""', "#17", "+7", " 7", "7.0", "٧", "9" * 19, '"7\n"')
        ],
        "age": [
            make_csv_line(age=age, created="never") for age in ("n/a", "34.0", " ", "-")
        ],
        "created_at": [
            make_csv_line(created=timestamp) for timestamp in invalid_timestamps
        ],
    }
    expected = [
        (reason, text) for reason, texts in lines_by_reason.items() for text in texts
    ]
    source = write_shop(
        tmp_path / "raw",
        user_export_lines=make_line_records([*(text for _, text in expected), HEADER]),
    )

    results = (
        users_csv_ingest(spark, source, warehouse.location).orderBy("line_id").collect()
    )
    assert [
        (row.reject_reason, text)
        for row, (_, text) in zip(results, expected, strict=True)
    ] == expected
    assert all(set(row[3:]) == {None} for row in results if row.reject_reason)
    quarantine_df = warehouse.read("bronze_users_quarantine").select(
        "reject_reason", "line"
    )
    assert_rows_equal(quarantine_df, [row for row in expected if row[0]])


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(0)

    def generate_strings(count):
        return [
            "".join(rng.choices('",, \t\n\\aé😀', k=rng.choice([0, 1, 2, 9, 5000])))
            for _ in range(count)
        ]

    def to_csv_line(user):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(user)
        return buffer.getvalue().removesuffix("\r\n")

    users = [
        (
            i,
            *generate_strings(3),
            -i,
            *generate_strings(5),
            parse_timestamp("1582-10-10 01:02:03"),
        )
        for i in range(200)
    ]
    source = write_shop(
        tmp_path, user_export_lines=make_line_records(map(to_csv_line, users))
    )
    loaded_df = users_csv_ingest(spark, source).drop(
        "line_id", "file_name", "reject_reason"
    )
    assert_rows_equal(
        loaded_df,
        [[None if value == "" else value for value in user] for user in users],
    )


def test_parsed_sample_exports_match_csv_reader(spark, sample_shop):
    lines = dict(
        fetch_sql_rows(
            sample_shop,
            "select line_id, line from user_export_lines where line not like 'id,email,%'",
        )
    )
    results = users_csv_ingest(spark, sample_shop).collect()
    assert sorted(row.line_id for row in results) == sorted(lines)
    assert {row.reject_reason for row in results} == {
        None,
        "shape",
        "id",
        "age",
        "created_at",
    }
    for row in results:
        if row.reject_reason is None:
            assert ["" if value is None else str(value) for value in row[3:]] == next(
                csv.reader([lines[row.line_id]])
            )


def test_rerun_ingests_only_new_lines(spark, tmp_path, warehouse, run_with_stops):
    source = write_shop(
        tmp_path / "raw",
        user_export_lines=make_line_records([make_csv_line(), make_csv_line(), ""]),
    )
    users_csv_ingest(spark, source, warehouse.location)
    append_raw_file(
        source,
        "user_export_lines",
        make_line_records(
            [make_csv_line("8"), make_csv_line("#9")], first=3, file_name="more.csv"
        ),
    )
    result_df = run_with_stops(users_csv_ingest, spark, source, warehouse.location)
    assert_rows_equal(
        result_df.select("line_id", "id"),
        [(0, 7), (1, 7), (2, None), (3, 8), (4, None)],
    )
