"""Tests for history, seed and JSON Lines files. The malformed lines are synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from footfall.session import session_settings
from footfall.sources.history import (
    History,
    get_valid_rows,
    export_history,
    rejected_lines,
)
from footfall.sources.json_lines import read_json_lines, write_json_lines
from footfall.sources.seeds import HEADERS, read_seed
from tests.builders import (
    HISTORY_HEADER,
    count_values,
    make_forecast,
    june_date,
    table,
    make_visit,
)

SPECIAL_CHARACTER_TEXTS = [
    "#1",
    " padded ",
    'a "b", c',
    "line\nbreak",
    "carriage\r\nreturn",
    "back\\slash",
    "한글 😀",
]


def test_pads_short_lines_and_rejects_malformed_lines_with_line_numbers(
    spark, tmp_path
):
    lines = [
        HISTORY_HEADER,
        '1,"a, ""b""", c ,"",122265.50,20240601',
        "",
        "2,x,y",
        " ",
        "3,x,y,z,1,20240601,",
        "4,x,y,z,1 ,20240601",
        "5,x,y,z,1,20210230",
        HISTORY_HEADER,
        '6,"never closed',
    ]
    (tmp_path / "history.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    validated_df = History(spark, str(tmp_path)).read()
    assert count_values(get_valid_rows(validated_df)) == Counter(
        [
            ("1", 'a, "b"', " c ", None, 122265, june_date(1)),
            ("2", "x", "y", None, None, None),
            (" ", *[None] * 5),
        ]
    )
    assert count_values(rejected_lines(validated_df), "line_no", "problem") == Counter(
        [
            (6, "too_many_fields"),
            (7, "bad_count"),
            (8, "bad_date"),
            (9, "bad_count"),
            (10, "open_quote"),
        ]
    )


def test_rejects_very_long_line_without_failing_read(spark, tmp_path):
    (tmp_path / "history.csv").write_text(
        "\n".join([HISTORY_HEADER, ",".join(['"a"'] * 30_000), "1,x,y,z,5,20240601"])
    )
    validated_df = History(spark, str(tmp_path)).read()
    assert count_values(validated_df, "field_count", "problem") == Counter(
        [(30_000, "too_many_fields"), (6, None)]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [
        f"{n},x,y,z,{'bad' if n % 100 == 0 else n},20240601" for n in range(1, 1001)
    ]
    for name in ("one.csv", "other.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        validated_df = History(spark, str(tmp_path)).read()
    assert count_values(rejected_lines(validated_df), "line_no") == dict.fromkeys(
        range(100, 1001, 100), 2
    )
    assert count_values(get_valid_rows(validated_df), "visitors") == {
        n: 2 for n in range(2, 1001) if n % 100
    }


def test_missing_history_is_empty_but_unreadable_history_raises(spark, tmp_path):
    assert get_valid_rows(History(spark, str(tmp_path / "absent")).read()).count() == 0
    (tmp_path / "history.csv.gz").write_text("not compressed at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        History(spark, str(tmp_path)).read()
    with pytest.raises(NotADirectoryError):
        History(spark, str(tmp_path / "history.csv.gz")).read()


def test_history_export_replaces_previous_export_and_round_trips(spark, tmp_path):
    export_history(table(spark, "visits", [make_visit("older")]), str(tmp_path))
    rows = [
        make_visit(district_code10=text, district_name=text)
        for text in SPECIAL_CHARACTER_TEXTS
    ] + [{}]
    visits_df = table(spark, "visits", rows).drop("loaded_at")
    exported_lines = count_values(export_history(visits_df, str(tmp_path)))

    assert count_values(
        get_valid_rows(History(spark, str(tmp_path)).read())
    ) == count_values(visits_df)
    assert exported_lines.total() == len(rows)
    assert {",,,,,", "#1,#1,any day,local(a),100,20240601"} < set(exported_lines)
    assert '"a ""b"", c","a ""b"", c",any day,local(a),100,20240601' in exported_lines
    assert all(
        path.read_bytes().startswith(f"{HISTORY_HEADER}\n".encode())
        for path in tmp_path.glob("*/*.csv")
    )


def test_seed_columns_are_resolved_by_header_with_byte_order_mark(spark, tmp_path):
    escaped_texts = [text.replace('"', '""') for text in SPECIAL_CHARACTER_TEXTS]
    lines = [
        '"시군구명",비고,시군구코드,시도명',
        *(f'"{text}",unused,00123,""' for text in escaped_texts),
    ]
    (tmp_path / "districts.csv").write_text(
        "\r\n".join(lines), encoding="utf-8-sig", newline=""
    )
    assert count_values(read_seed(spark, str(tmp_path), "districts")) == Counter(
        ("00123", None, text) for text in SPECIAL_CHARACTER_TEXTS
    )


def test_seed_with_missing_column_or_invalid_number_raises(spark, tmp_path):
    (tmp_path / "provinces.csv").write_text("지역코드\nP-1\n", encoding="utf-8")
    with pytest.raises(ValueError, match="지역이름"):
        read_seed(spark, str(tmp_path), "provinces")
    (tmp_path / "spots.csv").write_text(
        ",".join(HEADERS["spots"].values()) + "\n1,first,,,,,,,,,\n", encoding="utf-8"
    )
    with pytest.raises(Exception, match="unreadable course_id: first"):
        read_seed(spark, str(tmp_path), "spots").collect()


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    microsecond_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        make_forecast(text, loaded_at=microsecond_ts, course_area_id="0012")
        for text in [*SPECIAL_CHARACTER_TEXTS, "", "nan", None]
    ]
    weather_df = table(spark, "weather", rows * 2)
    write_json_lines(weather_df, str(tmp_path / "export"))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        assert count_values(
            read_json_lines(spark, str(tmp_path / "export"), weather_df.schema)
        ) == count_values(weather_df)


def test_json_lines_output_is_compressed(spark, tmp_path):
    write_json_lines(
        table(spark, "weather", [make_forecast()] * 2000), str(tmp_path / "export")
    )
    lines = spark.read.text(str(tmp_path / "export")).collect()
    bytes_on_disk = sum(
        file.stat().st_size for file in (tmp_path / "export").glob("part-*")
    )
    assert len(lines) == 2000 and 5 * bytes_on_disk < sum(
        len(line.value) for line in lines
    )
