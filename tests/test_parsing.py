"""Tests that the line parsers match Python's json and csv modules. All malformed lines are synthetic."""

import random
import re
from datetime import date

import pytest

from aerolens.flights.records import FLIGHT_COLUMNS
from aerolens.functions.text import normalize_whitespace
from aerolens.jobs.loading import flight_file_validation, flight_json_quarantine
from aerolens.photos.reports import daily_likes
from aerolens.plans.scans import flight_json_scan, photo_csv_scan, photo_time_csv_scan
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.flight_json import parse_flight_lines, read_flights
from aerolens.sources.lines import numbered, read_lines
from aerolens.sources.photo_csv import parse_photo_lines, parse_time_lines
from tests import brute_force, odd_rows
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_table_rows,
    write_lines,
    write_tables,
)


def generate_random_strings(tokens: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(count)]


@pytest.fixture(params=["sample", "odd", "random"])
def csv_dir(request, spark, tmp_path) -> str:
    if request.param != "random":
        return request.getfixturevalue(f"{request.param}_dir")
    texts = generate_random_strings(
        [",", ",", '"', '"', "7", "a", " ", "-", "\\", "2022-05-06 07:08:09"], 3000
    )
    lines = [
        {"file_name": "f", "line_no": line_no, "raw_line": text}
        for line_no, text in enumerate(texts, 1)
    ]
    return write_tables(tmp_path, {"photo_lines": lines, "photo_time_lines": lines})


def test_json_scan(spark, data_dir):
    expected = []
    for line in read_table_rows(data_dir, "flight_lines"):
        status, _, flight = brute_force.parse_json_line(line["raw_line"])
        expected.append((line["file_name"], line["line_no"], status, *flight.values()))
    assert_same_rows(flight_json_scan(spark, data_dir), expected)


def test_fuzzed_json_lines_match_reference_parser(spark):
    rng = random.Random(2)
    valid_line = '{"_id": "a", "dofW": 3, "x": {"dist": [1]}, "crsdephour": 12, "depdelay": NaN, "dist": 1.5}'
    texts = list(odd_rows.MALFORMED_JSON)
    for _ in range(4000):
        line = rng.choice([valid_line, valid_line.replace('"x": {"dist": [1]}, ', "")])
        offset = rng.randrange(len(line) + 1)
        texts.append(
            line[:offset]
            + rng.choice(["", *'"{}[],: 0.e-\\'])
            + line[offset + rng.choice([0, 1, 1, 5, 99]) :]
        )
    expected = []
    for text in texts:
        status, bad_fields, flight = brute_force.parse_json_line(text)
        expected.append((text, status, ",".join(bad_fields) or None, *flight.values()))
    parsed_df = parse_flight_lines(
        create_local_dataframe(spark, zip(texts), "raw_line string")
    )
    assert_same_rows(
        parsed_df.select("raw_line", "status", "bad_fields", *FLIGHT_COLUMNS), expected
    )


def test_ambiguous_json_lines_are_handled_consistently(spark, tmp_path):
    lines = [
        {"file_name": str(index), "line_no": 1, "data_set": "train", "raw_line": text}
        for index, text in enumerate(odd_rows.AMBIGUOUS_JSON)
    ]
    data_dir = write_tables(tmp_path, {"flight_lines": lines})
    expected = [
        (line["file_name"], *odd_rows.AMBIGUOUS_JSON[line["raw_line"]])
        for line in lines
    ]
    scanned_df = flight_json_scan(spark, data_dir).select(
        "file_name", "status", "carrier", "dist"
    )
    assert_same_rows(scanned_df, [(*row[:2], *row[3:]) for row in expected])
    quarantined_df = flight_json_quarantine(spark, data_dir).select(
        "file_name", "reason", "bad_fields"
    )
    assert_same_rows(quarantined_df, [row[:3] for row in expected if row[1] != "ok"])
    validation_df = flight_file_validation(spark, data_dir).select(
        "file_name", "accepted"
    )
    assert_same_rows(validation_df, [(row[0], row[1] == "ok") for row in expected])


def test_read_modes(spark, tmp_path):
    write_lines(
        tmp_path / "flights.json",
        ['{"dofW": 1}', "", '{"dofW": "2", "dist": 5}', "broken"],
    )

    def read_with_mode(mode: str):
        return read_flights(spark, str(tmp_path), mode=mode).select("dofw", "dist")

    assert_same_rows(
        read_with_mode("permissive"), [(1, None), (None, 5.0), (None, None)]
    )
    assert_same_rows(read_with_mode("drop"), [(1, None)])
    with pytest.raises(Exception, match="malformed flight line in .*flights.json"):
        read_with_mode("fail").collect()
    with pytest.raises(ValueError, match="mode"):
        read_with_mode("other")


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    filtered_df = flight_json_scan(spark, sample_dir).filter(
        "status = 'ok' AND dist > 5 AND carrier != 'x'"
    )
    assert get_physical_plan(filtered_df).count("from_json(") == 3
    assert "Python" not in get_physical_plan(filtered_df)


def test_photo_scan(spark, csv_dir):
    expected = []
    for line in read_table_rows(csv_dir, "photo_lines"):
        if (
            line["raw_line"].strip(" ")
            and line["raw_line"] != "UserId,PhotoId,Filter,Likes"
        ):
            n_fields, (user_id, photo_id, filter_name, likes) = (
                brute_force.parse_csv_fields(line["raw_line"], 4)
            )
            cast_failed = any(
                text is not None and brute_force.to_bigint(text) is None
                for text in (user_id, likes)
            )
            values = (
                brute_force.to_bigint(user_id),
                photo_id,
                filter_name,
                brute_force.to_bigint(likes),
            )
            expected.append(
                (
                    line["file_name"],
                    line["line_no"],
                    *values,
                    cast_failed or n_fields != 4,
                )
            )
    assert_same_rows(photo_csv_scan(spark, csv_dir), expected)


def test_time_scan(spark, csv_dir):
    expected = []
    for line in read_table_rows(csv_dir, "photo_time_lines"):
        if line["raw_line"].strip(" ") and line["raw_line"] != "PhotoId,CreatedDtTime":
            _, (photo_id, raw_timestamp) = brute_force.parse_csv_fields(
                line["raw_line"], 2
            )
            expected.append(
                (
                    line["file_name"],
                    line["line_no"],
                    photo_id,
                    raw_timestamp,
                    brute_force.to_time(raw_timestamp),
                )
            )
    assert_same_rows(photo_time_csv_scan(spark, csv_dir), expected)


def test_normalize_whitespace_matches_two_pass_regex_and_is_idempotent(spark):
    texts = [
        *generate_random_strings(
            [" ", "\n", "\n", "\t", "|", "|", "a", "\r", "\v", "\u00a0"], 3000
        ),
        "\n |" * 50_000,
    ]
    expected = [
        (text, re.sub(r"[ \t\n\r\f\v]+", " ", re.sub(r"\n[ \t]*\|", " ", text)))
        for text in texts
    ]
    df = create_local_dataframe(spark, zip(texts), "text string")
    assert_same_rows(df.select("text", normalize_whitespace("text")), expected)
    assert_same_rows(
        df.select("text", normalize_whitespace(normalize_whitespace("text"))), expected
    )


def test_photo_reports_accept_parser_output(spark, tmp_path):
    write_lines(
        tmp_path / "photos.csv",
        ['1,"p,1",f,5', '2,"p,1",f,9', "2,q,f,1.2k", "3,lone,f,7"],
    )
    write_lines(
        tmp_path / "times.csv", ['"p,1",2022-05-06 07:08:09', "q,2022-05-06 23:59:59"]
    )
    with (
        numbered(read_lines(spark, str(tmp_path / "photos.csv"))) as photo_lines_df,
        numbered(read_lines(spark, str(tmp_path / "times.csv"))) as time_lines_df,
    ):
        report_df = daily_likes(
            parse_photo_lines(photo_lines_df), parse_time_lines(time_lines_df)
        )
        assert_same_rows(report_df, [(date(2022, 5, 6), 2, 9, 9.0, 9)])
