"""Tests for CSV and HTML parsing. All malformed inputs are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import col, transform

from marketloom.functions import csv_text
from tests.support import day, create_dataframe, collect_sorted_rows, utc


def assert_parses(spark, parse_fn, cases):
    text_df = create_dataframe(spark, [(text,) for text in cases], "text string")
    assert (
        dict(collect_sorted_rows(text_df.withColumn("parsed", parse_fn(col("text")))))
        == cases
    )


def test_csv_round_trip_with_stdlib_writer(spark):
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        "#",
        "NA",
        "\U0001f4c8",
    ]

    def generate_cell():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    cases = {}
    for _ in range(300):
        rows = [
            [generate_cell() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        for row in rows:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                row
            )
        csv_content = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        cases[csv_content] = [[value or None for value in row] for row in rows]

    def parse_csv(text):
        records = transform(csv_text.split_records(text), csv_text.split_cells)
        return transform(records, lambda cells: transform(cells, csv_text.cell_text))

    long_cell = 'a"b,\n' * 200_000
    cases['"' + long_cell.replace('"', '""') + '",x'] = [[long_cell, "x"]]
    assert_parses(spark, parse_csv, cases)


def test_parse_date_accepts_supported_formats_without_timezone_conversion(spark):
    valid = [
        "2024-02-29",
        "2024/02/29",
        "02/29/2024",
        "2024-02-29T23:45-04:00",
        "02/29/2024 ?",
    ]
    invalid = [
        "2025-02-29",
        "2024-2-9",
        "2024-02/29",
        "29/02/2024",
        "29.02.2024",
        "2024-02-290",
    ]
    invalid += [" 2024-02-29", "2024-02-29\n", "0000-01-01", "2024-02", "today"]
    cases = dict.fromkeys(valid, day("2024-02-29")) | dict.fromkeys(invalid)
    assert_parses(spark, csv_text.parse_date, cases)


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    cases = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, " 1.5e-3 ": 0.0015, "1E2": 100.0}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "1,5",
        "5%",
        "1d",
        "0x1p3",
        "1_0",
        ".",
        "- 1",
        "1\n",
    ]
    assert_parses(spark, csv_text.parse_number, cases | dict.fromkeys(invalid))


def test_parse_timestamp_applies_offset_or_defaults_to_utc(spark):
    noon_utc = [
        "2025-01-02T12:00:00",
        "2025-01-02 12:00:00Z",
        "2025-01-02T14:00:00+02:00",
    ]
    noon_utc += [
        "2025-01-02T08:30:00-0330",
        "2025-01-02T13:00:00+01",
        "2025-01-02T12:00",
    ]
    invalid = [
        "2025-01-02",
        "2025-01-02T25:00:00",
        "2025-02-30T12:00:00",
        "12:00:00",
        "now",
    ]
    cases = dict.fromkeys(noon_utc, utc("2025-01-02T12:00")) | dict.fromkeys(invalid)
    cases["2025-01-02 12:00:00.25"] = utc("2025-01-02T12:00:00.250")
    assert_parses(spark, csv_text.parse_timestamp, cases)
