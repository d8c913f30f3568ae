"""Tests for reading landing files. The edge-case values and malformed records are synthetic."""

from datetime import date, datetime

import pytest

from brinkwatch.session import CSV_BY_LINES_KEY
from brinkwatch.sources import landing
from brinkwatch.sources.inputs import InputFolder
from brinkwatch.sources.landing import (
    SUPPORTED_FORMATS,
    read_landing_files,
    write_landing_files,
)
from brinkwatch.sources.schemas import COMPANIES, STATEMENT_ITEMS
from tests.builders import make_statement_item, make_df
from tests.support import assert_same_rows, configured, get_query_plan

EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        "  padded  ",
        "\ttabbed\t",
        "null",
        "NULL",
        "\\N",
        "NaN",
        "#comment",
    ),
    *("1,250", '"', '""', 'say "no"', '","', "back\\slash", "ends with \\", '\\"'),
    *(
        "two\nlines",
        "\n",
        "windows\r\nlines",
        "old mac\rline",
        "ends with\r",
        "blank\n\nline",
    ),
    *(
        "—",
        "Þalñevnix 株式会社 🏭",
        "nul\x00inside",
        "﻿marked",
        "long " * 20_000,
        "line\n" * 10_001,
    ),
]


@pytest.mark.parametrize("file_format", SUPPORTED_FORMATS)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, file_format):
    items = [make_statement_item("A", "revenue", value) for value in EDGE_CASE_VALUES]
    items.append(
        make_statement_item(
            "",
            "ebit",
            "1",
            period_end=None,
            fetched_at=datetime(2025, 3, 30, 2, 30, 0, 123456),
        )
    )
    items.append(
        make_statement_item(
            None, "ebit", "1", period_end=date(1900, 1, 1), item_id=2**63 - 1
        )
    )
    items_df = make_df(spark, STATEMENT_ITEMS, items)
    write_landing_files(items_df, str(tmp_path / "landed"), file_format)
    landed = read_landing_files(
        spark, str(tmp_path / "landed"), STATEMENT_ITEMS, file_format
    )
    assert_same_rows(landed.rows, items_df)
    assert (
        landed.unreadable is None
        if file_format == "parquet"
        else landed.unreadable.isEmpty()
    )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compression_reduces_text_file_size_and_preserves_values(
    spark, tmp_path, file_format
):
    values = [*EDGE_CASE_VALUES, *map(str, range(1000))]
    items_df = make_df(
        spark,
        STATEMENT_ITEMS,
        [make_statement_item("A", "revenue", value) for value in values],
    )
    sizes = {}
    for name in ("plain", "packed"):
        write_landing_files(
            items_df, str(tmp_path / name), file_format, compressed=name == "packed"
        )
        sizes[name] = sum(
            file.stat().st_size for file in (tmp_path / name).glob("part-*")
        )
    assert sizes["packed"] < sizes["plain"] / 4
    landed = read_landing_files(
        spark, str(tmp_path / "packed"), STATEMENT_ITEMS, file_format
    )
    assert_same_rows(landed.rows, items_df)
    assert landed.unreadable.isEmpty()


@pytest.mark.parametrize(
    ("file_format", "text", "unreadable"),
    [
        (
            "csv",
            "ticker,company_name,display_order,sector\nA,,1,\nbroken\nB,,first,\n",
            {"broken", "B,,first,"},
        ),
        (
            "csv",
            "ticker,company_name,display_order,sector\r\nA,,1,\r\nB,,2,Metals,extra\r\n",
            {"B,,2,Metals,extra"},
        ),
        (
            "json",
            '{"ticker": "A", "display_order": 1}\nbroken\n{"ticker": "B\n',
            {"broken", '{"ticker": "B'},
        ),
    ],
)
def test_malformed_records_are_quarantined_with_raw_text(
    spark, tmp_path, file_format, text, unreadable
):
    (tmp_path / f"companies.{file_format}").write_bytes(text.encode())
    landed = InputFolder(spark, str(tmp_path)).landed(COMPANIES)
    assert [tuple(row) for row in landed.rows.collect()] == [("A", None, 1, None)]
    assert landed.rows.select("ticker").count() == 1
    quarantined_rows = landed.unreadable.collect()
    assert {row.raw_text for row in quarantined_rows} == unreadable
    assert all(
        row.source_file.endswith(f"companies.{file_format}") for row in quarantined_rows
    )


def test_read_warns_about_skipped_records(spark, tmp_path):
    (tmp_path / "companies.json").write_text('{"ticker": "A"}\nbroken\n')
    with pytest.warns(UserWarning, match="1 unreadable record"):
        assert InputFolder(spark, str(tmp_path)).read(COMPANIES).count() == 1


def test_rejects_csv_with_reordered_columns(spark, tmp_path):
    (tmp_path / "companies.csv").write_text(
        "company_name,ticker,display_order,sector\nA Works,A,1,Metals\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        InputFolder(spark, str(tmp_path)).read(COMPANIES)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="companies"):
        InputFolder(spark, str(tmp_path)).read(COMPANIES)


def write_companies_csv(tmp_path, *records: str, newline: str = "\n") -> str:
    path = tmp_path / "companies.csv"
    path.write_bytes(
        newline.join(
            ["ticker,company_name,display_order,sector", *records, ""]
        ).encode()
    )
    return str(path)


@pytest.mark.parametrize(
    ("by_lines", "newline"), [("false", "\n"), ("false", "\r\n"), ("true", "\n")]
)
@pytest.mark.parametrize("later_quotes", [False, True])
def test_unclosed_quote_invalidates_only_its_own_line(
    spark, tmp_path, by_lines, newline, later_quotes
):
    names = [
        f"Works, {n}" if later_quotes and n % 50 == 49 else f"name {n}"
        for n in range(500)
    ]
    valid_records = [
        f"T{n}," + (f'"{name}"' if "," in name else name) + f",{n},Metals"
        for n, name in enumerate(names)
    ]
    path = write_companies_csv(
        tmp_path, 'BAD,"open,1,Metals', *valid_records, newline=newline
    )
    with configured(
        spark, {CSV_BY_LINES_KEY: by_lines, "spark.sql.files.maxPartitionBytes": "1k"}
    ):
        landed = read_landing_files(spark, path, COMPANIES, "csv", in_order=True)
        parsed_df = landing._read_csv(spark, path, COMPANIES)
        assert (parsed_df.rdd.getNumPartitions() > 10) == (by_lines == "true")
    assert [
        row.company_name for row in landed.rows.orderBy("position").collect()
    ] == names
    assert [row.raw_text for row in landed.unreadable.collect()] == [
        'BAD,"open,1,Metals'
    ]
    assert not any(
        operator in get_query_plan(parsed_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_multiline_record_after_unclosed_quote_is_quarantined_not_dropped(
    spark, tmp_path
):
    path = write_companies_csv(
        tmp_path,
        'BAD,"open,1,Metals',
        "A,a,2,Metals",
        'B,"two\nlines",3,Metals',
        'C,"c\nd",4,Metals',
    )
    landed = read_landing_files(spark, path, COMPANIES, "csv")
    assert {row.ticker: row.company_name for row in landed.rows.collect()} == {
        "A": "a",
        "C": "c\nd",
    }
    assert {row.raw_text for row in landed.unreadable.collect()} == {
        'BAD,"open,1,Metals',
        'B,"two',
        'lines",3,Metals',
    }


def test_lines_inside_quoted_field_are_not_parsed_as_rows(spark, tmp_path):
    record = 'A,"first\nB,inside,2,Metals\nlast",not a number,Metals'
    landed = read_landing_files(
        spark, write_companies_csv(tmp_path, record), COMPANIES, "csv"
    )
    assert landed.rows.isEmpty() and [
        row.raw_text for row in landed.unreadable.collect()
    ] == [record]
