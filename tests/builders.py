"""Test data builders. Each row builder supplies defaults for the fields a test doesn't set."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, time
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.inputs import TABLES, Inputs

END_OF_DATA_BODY = '{"response":{"body":{"items":""}}}'
HISTORY_HEADER = "signguCode,signguNm,daywkDivNm,touDivNm,touNum,baseYmd"

_ids = count(1)


def june_date(day: int) -> date:
    return date(2024, 6, day)


def june_datetime(day: int, hour: int = 12) -> datetime:
    return datetime.combine(june_date(day), time(hour))


def make_forecast(
    name: str | None = "Pier", day: int = 1, hour: int = 12, **values
) -> dict:
    readings = {
        "temperature": 20.0,
        "wind_speed": 2.0,
        "sky_code": 1,
        "humidity": 50,
        "precip_prob": 10,
    }
    time_fields = {
        "forecast_ts": june_datetime(day, hour),
        "run_date": june_date(day),
        "loaded_at": june_datetime(day, 23),
    }
    return {"spot_name": name, **time_fields, **readings, **values}


def make_visit(
    code: str = "11000", day: int = 1, visitors: int | None = 100, **values
) -> dict:
    defaults = {
        "district_code10": f"{code}00000",
        "weekday_name": "any day",
        "visitor_type": "local(a)",
    }
    return {
        **defaults,
        "visitors": visitors,
        "visit_date": june_date(day),
        "loaded_at": june_datetime(day, 23),
        **values,
    }


def make_spot(name: str | None = "Pier", code: str | None = "11000", **values) -> dict:
    return {
        "spot_id": next(_ids),
        "course_id": 1,
        "spot_name": name,
        "district_code": code,
        "theme": "sea",
        **values,
    }


def make_district(
    code: str = "11000", name: str = "Harbour", province: str = "Coast"
) -> dict:
    return {"district_code": code, "province_name": province, "district_name": name}


def make_envelope(*records: dict) -> str:
    return json.dumps({"response": {"body": {"items": {"item": records}}}})


def make_visitor_record(visitors: object = "10", day: int = 1, **fields) -> dict:
    defaults = {
        "signguCode": "11000",
        "signguNm": "Harbour",
        "daywkDivNm": "any day",
        "touDivNm": "local(a)",
    }
    return {**defaults, "touNum": visitors, "baseYmd": f"202406{day:02}", **fields}


def make_page(
    fetch_id: int, page_no: int, body: str | None, day: int = 1, **values
) -> dict:
    ids = {"response_id": next(_ids), "fetch_id": fetch_id, "page_no": page_no}
    return {
        **ids,
        "request_date": june_date(day),
        "fetched_at": june_datetime(day),
        "http_status": 200,
        "body": body,
        **values,
    }


def make_complete_fetch(fetch_id: int, *records: dict, day: int = 1) -> list[dict]:
    return [
        make_page(fetch_id, 1, make_envelope(*records), day),
        make_page(fetch_id, 2, END_OF_DATA_BODY, day),
    ]


def make_forecast_item(
    name: str = "Pier", day: int = 1, hour: int = 12, **fields
) -> dict:
    readings = {"th3": 20, "ws": 2, "sky": 1, "rhm": 50, "pop": 10}
    return {
        "tm": f"2024-06-{day:02} {hour:02}:00",
        "spotName": name,
        **readings,
        **fields,
    }


def make_response(course_id: int, body: str | None, day: int = 2, **values) -> dict:
    ids = {"response_id": next(_ids), "course_id": course_id}
    return {
        **ids,
        "run_date": june_date(day),
        "fetched_at": june_datetime(day),
        "http_status": 200,
        "body": body,
        **values,
    }


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(TABLES[name], rows), TABLES[name])


def make_inputs(
    spark: SparkSession,
    weather: list[dict],
    visits: list[dict],
    spots=None,
    districts=None,
) -> Inputs:
    """Build model inputs. The lookup tables default to a single spot (Pier) in a single district (Harbour)."""
    return Inputs(
        table(spark, "weather", weather),
        table(spark, "visits", visits),
        table(spark, "spots", spots or [make_spot()]),
        table(spark, "districts", districts or [make_district()]),
        table(spark, "provinces", [{"province_code": "P-1", "province_name": "Coast"}]),
    )


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that aren't provided are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each value in one column, or of each tuple of values across several."""
    rows = df.select(*(columns or df.columns)).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)
