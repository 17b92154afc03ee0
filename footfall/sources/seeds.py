"""Read lookup CSV files exported from a spreadsheet: UTF-8 with a byte order mark and Korean headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from footfall.functions.parsing import empty_as_null
from footfall.sources.inputs import TABLES

# Maps each lookup column to its CSV header.
HEADERS = {
    "provinces": {"province_code": "지역코드", "province_name": "지역이름"},
    "districts": {
        "district_code": "시군구코드",
        "province_name": "시도명",
        "district_name": "시군구명",
    },
    "spots": {
        "spot_id": "관광지 아이디",
        "course_id": "코스 아이디",
        "theme_class": "테마분류",
        "district_code": "시/군/구 코드",
        "spot_name": "관광지명",
        "longitude": "경도(도)",
        "latitude": "위도(도)",
        "stop_order": "코스순서",
        "travel_minutes": "이동시간",
        "indoor_flag": "실내구분",
        "theme": "테마명",
    },
}

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_seed(spark: SparkSession, folder: str, lookup: str) -> DataFrame:
    """Read ``<folder>/<lookup>.csv`` as typed rows. The path is a file or, for a large lookup, a folder of files.

    Columns are matched by header, in any order. Codes remain strings and empty fields become null. A missing
    column or an invalid number raises an error.
    """
    path = f"{folder}/{lookup}.csv"
    raw_df = _read_text_columns(spark, path)
    headers = HEADERS[lookup]
    if missing := [
        header for header in headers.values() if header not in raw_df.columns
    ]:
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")
    return raw_df.select(
        *(
            _cast_or_raise(empty_as_null(f"`{headers[field.name]}`"), field)
            for field in TABLES[lookup]
        )
    )


def _read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    # Set lineSep explicitly: with auto-detection, the reader also normalizes CRLF inside quoted fields.
    df = spark.read.csv(
        path, header=True, enforceSchema=False, multiLine=True, escape='"', lineSep="\n"
    )
    df = df.toDF(
        *(name.removeprefix(BYTE_ORDER_MARK).strip('"\r') for name in df.columns)
    )
    header = spark.read.text(path, lineSep="\n").first()
    if header and header.value.endswith("\r"):
        last_column = df.columns[-1]
        return df.withColumn(
            last_column, F.regexp_replace(f"`{last_column}`", r"\r\z", "")
        )
    return df


def _cast_or_raise(raw_value: Column, field: StructField) -> Column:
    cast_error = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), raw_value))
    return F.coalesce(
        raw_value.try_cast(field.dataType), F.when(raw_value.isNotNull(), cast_error)
    ).alias(field.name)
