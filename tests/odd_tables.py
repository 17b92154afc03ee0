"""Generate a small synthetic dataset of edge cases: nulls, duplicates, sentinel values, skewed keys and malformed text."""

import random
import unicodedata
from datetime import date, datetime, time, timedelta
from pathlib import Path

from footfall.functions.dates import WEEKDAY_NAMES
from footfall.network import INDOOR, OUTDOOR
from tests.builders import (
    END_OF_DATA_BODY,
    HISTORY_HEADER,
    make_response,
    write_data_folder,
    make_district,
    make_envelope,
    make_forecast_item,
    make_page,
    make_visitor_record,
    make_spot,
)

# Two date ranges cross a season boundary, and one crosses the start of daylight saving time.
DAYS = [
    start + timedelta(n)
    for start in (date(2022, 2, 24), date(2024, 3, 4), date(2024, 5, 24))
    for n in range(16)
]
DISTRICTS = [
    make_district("11000", "Harbour"),
    make_district("51000", "Harbour"),
    make_district("F2000", "al Plain"),
    make_district("23000", " Plain", "Coastal"),
    *(make_district(f"3{n}000", f"Hill {n}", "Highland") for n in range(5)),
]
DISTRICT_CODES = [row["district_code"] for row in DISTRICTS] + ["99999"]
SPOT_NAMES = [
    "Hub",
    "Everywhere",
    "X",
    "2X",
    "해변 Deck",
    "",
    *(f"spot {n}" for n in range(12)),
]
VISITOR_TYPES = ["local(a)", "guest(b)", "foreign(c)", "foreign(C)"]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)

    def add_nulls_and_duplicates(
        rows: list[dict], *non_null_columns: str
    ) -> list[dict]:
        rows = [
            {
                k: v if k in non_null_columns or rng.random() > 0.03 else None
                for k, v in row.items()
            }
            for row in rows
        ]
        return (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 20)
        )

    return write_data_folder(
        folder,
        provinces=[
            {"province_code": "P-1", "province_name": "Coast"},
            {"province_code": "P-2", "province_name": "Highland"},
        ],
        districts=DISTRICTS,
        spots=add_nulls_and_duplicates(_random_spots(rng), "spot_id", "course_id"),
        weather=add_nulls_and_duplicates(
            [_random_forecast(rng) for _ in range(1500)], "run_date", "loaded_at"
        ),
        visits=add_nulls_and_duplicates(
            [_random_visit(rng) for _ in range(1500)], "loaded_at"
        ),
        history_lines=_random_history_lines(rng),
        visitor_pages=[
            row for fetch_id in range(30) for row in _random_fetch_pages(rng, fetch_id)
        ],
        forecast_responses=[_random_response(rng) for _ in range(80)],
    )


def _random_arrival_time(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, time(2, 30)) + timedelta(
        hours=rng.choice([24] * 6 + [48, 191, 192, 193, 600])
    )


def _random_spots(rng: random.Random) -> list[dict]:
    listings = [("Hub", "11000")] * 2 + [
        ("Everywhere", code) for code in DISTRICT_CODES
    ]
    listings += [
        (name, rng.choice(DISTRICT_CODES[:-1]))
        for name in SPOT_NAMES[2:] + SPOT_NAMES[-4:]
    ]
    return [
        make_spot(
            name,
            code,
            course_id=rng.randrange(12),
            theme=rng.choice(["sea", "wood"]),
            longitude=rng.choice([0.0, 0.02, 0.04, 0.06, 200.0]),
            latitude=rng.choice([0.0, 0.01]),
            indoor_flag=rng.choice([INDOOR, OUTDOOR]),
        )
        for name, code in listings
    ]


def _random_forecast(rng: random.Random) -> dict:
    day = rng.choice(DAYS)
    dirty_names = ["nan", " hub\t", unicodedata.normalize("NFD", "해변deck")]
    return {
        "forecast_ts": datetime.combine(day, time(rng.choice([0, 1, 12, 12, 23]))),
        "theme": rng.choice(["sea", "wood"]),
        "course_area_id": "0011000000",
        "spot_name": (
            "Hub" if rng.random() < 0.33 else rng.choice(SPOT_NAMES + dirty_names)
        ),
        "spot_area_name": "area",
        "temperature": rng.choice([-99.0, *(n / 2 for n in range(-10, 60))]),
        "wind_speed": rng.choice([-9.0, *(n / 2 for n in range(20))]),
        "sky_code": rng.randint(0, 4),
        "humidity": rng.choice([255, *range(30, 100, 5)]),
        "precip_prob": rng.choice([-1, 0, 0, 10, 30, 60, 60, 90, 100]),
        "run_date": day + timedelta(1),
        "loaded_at": _random_arrival_time(rng, day),
    }


def _random_visit(rng: random.Random) -> dict:
    day = rng.choice(DAYS[2:]) + timedelta(rng.choice([0] * 9 + [4]))
    return {
        "district_code10": rng.choice(DISTRICT_CODES)
        + rng.choice(["00000"] * 20 + [""]),
        "district_name": rng.choice(["plain", "", 'a, "b"', "two\nlines"]),
        "weekday_name": WEEKDAY_NAMES[day.weekday()][: rng.choice([3] * 9 + [1])],
        "visitor_type": rng.choice(VISITOR_TYPES),
        "visitors": rng.choice(
            [-1, 0, 10**9, *(rng.randrange(900, 1100) for _ in range(20))]
        ),
        "visit_date": day,
        "loaded_at": _random_arrival_time(rng, day),
    }


def _random_history_lines(rng: random.Random) -> list[dict]:
    def make_line() -> str:
        name = rng.choice([" x ", '"a, ""b"""', '""'])
        count = rng.choice(["12.5", "-0.9", "1000", "", "1e3", '"7"'])
        day = rng.choice([f"{rng.choice(DAYS):%Y%m%d}"] * 5 + ["20240230", ""])
        fields = [
            f"{rng.choice(DISTRICT_CODES)}00000",
            name,
            "day",
            rng.choice(VISITOR_TYPES),
            count,
            day,
            "",
        ]
        return ",".join(fields[: rng.choice([6] * 9 + [0, 3, 5, 7])])

    lines = [HISTORY_HEADER, *(make_line() for _ in range(150)), HISTORY_HEADER, " "]
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id in (1, 2)
        for line_no, text in enumerate(lines, 1)
    ]


def _random_fetch_pages(rng: random.Random, fetch_id: int) -> list[dict]:
    day = rng.randint(1, 12)
    num_data_pages = rng.randint(0, 3)

    def make_page_attempt(page_no: int) -> dict:
        record_overrides = [
            {
                "signguCode": rng.choice([*DISTRICT_CODES, ""]),
                "touDivNm": rng.choice([*VISITOR_TYPES, None]),
            }
            for _ in range(6)
        ]
        counts = ["1000", "7.9", 12.5]
        records = (
            make_visitor_record(
                rng.choice(counts), rng.choice([day] * 9 + [31]), **overrides
            )
            for overrides in record_overrides
        )
        valid_body = (
            make_envelope(*records) if page_no <= num_data_pages else END_OF_DATA_BODY
        )
        body = rng.choice(
            [valid_body] * 12
            + [None, valid_body[:-5], make_envelope(make_visitor_record("many"))]
        )
        return make_page(
            fetch_id,
            page_no,
            body,
            day + (rng.random() < 0.1),
            fetched_at=_random_arrival_time(rng, DAYS[-1]),
        )

    return [
        make_page_attempt(page_no)
        for page_no in range(1, num_data_pages + 2)
        for _ in range(rng.choice([0, 2, 2, *[1] * 12]))
    ]


def _random_response(rng: random.Random) -> dict:
    items = [
        make_forecast_item(
            rng.choice([*SPOT_NAMES, None]),
            1,
            rng.choice([9, 12, 24]),
            pop=rng.choice([0, "60", 90, "-", None]),
        )
        for _ in range(rng.randint(0, 5))
    ]
    body = rng.choice(
        [make_envelope(*items)] * 6 + [None, "<fault/>", END_OF_DATA_BODY]
    )
    status = rng.choice([200] * 6 + [None, 500])
    course_id = rng.randrange(15)
    day = rng.randint(1, 3)
    return make_response(
        course_id,
        body,
        day,
        http_status=status,
        fetched_at=_random_arrival_time(rng, DAYS[-1]),
    )
