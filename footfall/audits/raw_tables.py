"""Data quality checks on the raw tables, to run before a transform."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import weekday_name
from footfall.functions.keys import is_padded_code, extract_district_code
from footfall.functions.weather import is_plausible
from footfall.operators.calendar import find_series_gaps, find_global_gaps
from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name
from footfall.plans.current_visits import model_current_visits
from footfall.sources.history import typed_history
from footfall.sources.inputs import read_table, read_tables


def count_visit_violations(visits: DataFrame, districts: DataFrame) -> DataFrame:
    """Count the raw visitor rows that violate each rule. A null violates only the null check."""
    columns = schemas.RAW_VISITS.names
    deduplicated = visits.groupBy(*columns).agg(F.count("*").alias("copies"))
    join_condition = extract_district_code("district_code10") == F.col("district_code")
    joined = join_lookup(
        deduplicated, districts.select("district_code"), join_condition, "left"
    )
    rules = {
        "null_value": _row_count_if(_any_null(columns)),
        "repeated": F.col("copies") - 1,
        "bad_code": _row_count_if(~is_padded_code("district_code10")),
        "unknown_code": _row_count_if(
            F.isnotnull("district_code10") & F.isnull("district_code")
        ),
        "negative_count": _row_count_if(F.col("visitors") < 0),
        "wrong_weekday": _row_count_if(
            F.col("weekday_name") != weekday_name("visit_date")
        ),
    }
    return _count_violations("visits", joined, rules)


def count_weather_violations(weather: DataFrame) -> DataFrame:
    """Count the raw weather rows that violate each rule. A null violates only the null check.

    Late arrival is checked only if the input has a ``loaded_at`` column.
    """
    columns = schemas.RAW_WEATHER.names
    counts = [F.count("*").alias("copies")]
    rules = {
        "null_value": _row_count_if(_any_null(columns)),
        "repeated": F.col("copies") - 1,
        "out_of_range": _row_count_if(
            reduce(or_, (~is_plausible(measure) for measure in schemas.MEASURES))
        ),
    }
    if "loaded_at" in weather.columns:
        counts.append(
            F.count_if(F.to_date("loaded_at") > F.col("run_date")).alias("late_copies")
        )
        rules["late"] = F.col("late_copies")
    return _count_violations("weather", weather.groupBy(*columns).agg(*counts), rules)


def find_visit_gaps(current: DataFrame) -> DataFrame:
    """Find the date ranges that are missing from each visitor series and need to be refetched.

    A gap is ``feed_wide`` if no series has a row within it. The affected series has rows immediately before and
    after the gap, so such a gap exactly matches a gap in the whole feed.
    """
    gaps = find_series_gaps(current, ["district_code", "visitor_type"], "visit_date")
    # Safe to broadcast: there are fewer outages than calendar days.
    outages = F.broadcast(
        find_global_gaps(current, "visit_date").withColumn("feed_wide", F.lit(True))
    )
    return gaps.join(outages, ["gap_start", "gap_end"], "left").select(
        *gaps.columns,
        (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"),
        F.isnotnull("feed_wide").alias("feed_wide"),
    )


def reconcile(history: DataFrame, table: DataFrame) -> DataFrame:
    """Count the keys per day that reloading ``table`` from ``history`` would add, remove, change or leave unchanged."""
    key = ["district_code10", "visit_date", "visitor_type"]
    sources = {"history_visitors": history, "table_visitors": table}
    combined = union_by_name(
        *(
            df.select(*key, F.col("visitors").alias(name)).dropna()
            for name, df in sources.items()
        )
    )
    key_totals = combined.groupBy(*key).agg(
        *(F.sum(name).alias(name) for name in sources)
    )
    outcome = (
        F.when(F.isnull("table_visitors"), "history_only")
        .when(F.isnull("history_visitors"), "table_only")
        .when(F.col("history_visitors") == F.col("table_visitors"), "equal")
        .otherwise("different")
    )
    return key_totals.groupBy("visit_date", outcome.alias("outcome")).agg(
        F.count("*").alias("key_count"),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in sources),
    )


def audit_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations in the raw visitor and weather tables in ``data_dir``."""
    visits, weather, districts = read_tables(
        spark, data_dir, "visits", "weather", "districts"
    )
    return union_by_name(
        count_visit_violations(visits, districts), count_weather_violations(weather)
    )


def audit_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the visitor series in ``data_dir``."""
    return find_visit_gaps(model_current_visits(spark, data_dir))


def reconcile_history_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history in ``data_dir`` with its raw visitor table."""
    return reconcile(
        typed_history(spark, data_dir), read_table(spark, data_dir, "visits")
    )


def _any_null(columns: list[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("copies"))


def _count_violations(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    count_exprs = {"total_rows": F.col("copies"), **rules}
    totals = df.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
    unpivoted = totals.unpivot("total_rows", list(rules), "rule_name", "bad_rows")
    return unpivoted.select(
        F.lit(table).alias("table_name"), "rule_name", "bad_rows", "total_rows"
    )
