"""Read and write the visitor history: CSV files from which the raw visitor table can be rebuilt at any time.

A history folder contains two kinds of file, both UTF-8 with a header:

* Externally delivered files are stored at the top level. They have one record per line and are splittable,
  so they can be any size.
* Files written by this library are stored in ``load=<name>`` folders. Their quoted fields may contain line
  breaks, so they are not splittable and their size is capped on write.

Appending to the history never modifies existing files. Only an export replaces loads.
"""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.dates import day_key
from footfall.functions.parsing import empty_as_null, is_count, parse_count, parse_day
from footfall.operators.joins import join_lookup
from footfall.operators.rows import union_by_name, with_column_evaluated_once
from footfall.sources.inputs import read_table
from footfall.storage import files
from footfall.storage.partitions import empty_frame
from footfall.storage.scratch import materialize, scratch_folder
from footfall.storage.tables import LoadTable

# History file header. Its fields map to the raw visitor table's columns by position.
HEADER = ("signguCode", "signguNm", "daywkDivNm", "touDivNm", "touNum", "baseYmd")

PADDED = "padded"
EXPORT = "export"
MAX_RECORDS_PER_FILE = 2_000_000

_CSV_SCHEMA = schemas.schema(**dict.fromkeys(HEADER, schemas.TEXT))
_EXPECTED_FIELDS_PATTERN = f'^(?:(?:"[^"]*"|[^",])*+,){{{len(HEADER)}}}'
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Override the comment character; otherwise the writer quotes a first field that starts with '#'.
_FILE_OPTIONS = {
    **_CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "comment": "\0",
}
_LOAD_PREFIX = "load="


class MissingHistoryError(FileNotFoundError):
    """Raised when a job that overwrites data from the history finds no history."""


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as a CSV record, adding ``field_count``, ``problem`` and the raw visitor columns.

    Lines with too few fields are padded with nulls and accepted; any other problem rejects the line. ``visitors``
    keeps its fractional part, while ``whole_visitors`` is truncated from the text so that it is never rounded up.
    """
    line = F.col("line_text")
    has_quotes = line.contains('"')
    outside_quotes = F.when(
        has_quotes, F.regexp_replace(line, '"[^"]*"', "")
    ).otherwise(line)
    # Only the rare lines with quotes need the slower CSV parser. Drop extra fields first, as thousands would crash it.
    truncated_line = F.when(
        F.size("parts") > len(HEADER),
        F.regexp_extract(line, _EXPECTED_FIELDS_PATTERN, 0),
    ).otherwise(line)
    split_fields = F.struct(
        *(F.get("parts", index).alias(name) for index, name in enumerate(HEADER))
    )
    fields = F.when(
        has_quotes, F.from_csv(truncated_line, _CSV_SCHEMA.simpleString(), _CSV_DIALECT)
    ).otherwise(split_fields)
    tokenized = lines.withColumn("parts", F.split(outside_quotes, ","))
    records = tokenized.withColumns(
        {"fields": fields, "field_count": F.size("parts")}
    ).drop("parts")
    return _parse_and_validate(
        records, open_quote=has_quotes & outside_quotes.rlike('(?:^|,)"')
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the accepted lines as raw visitor rows, with counts truncated toward zero."""
    accepted = validated.filter(
        F.col("problem").isNull() | (F.col("problem") == PADDED)
    )
    return accepted.withColumn("visitors", F.col("whole_visitors")).select(
        *schemas.RAW_VISITS.names
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines of a history folder, with their location and rejection reason."""
    return validated.filter(F.col("problem") != PADDED).select(
        *schemas.REJECTED_LINES.names
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header and empty lines from a DataFrame of numbered lines."""
    return lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))


class History:
    """Reader and writer for a history folder. A missing folder is treated as empty; other read failures raise."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._added = LoadTable(
            spark,
            folder,
            _CSV_SCHEMA,
            "csv",
            maxRecordsPerFile=MAX_RECORDS_PER_FILE,
            **_FILE_OPTIONS,
        )

    def deliveries(self) -> list[str]:
        """Return the names of the externally delivered files and folders."""
        return [
            name
            for name in files.list_child_names(self.spark, self.folder)
            if "=" not in name
        ]

    def loads(self) -> set[str]:
        """Return the names of the loads added so far."""
        return self._added.loads()

    @staticmethod
    def entry_of(load: str) -> str:
        """Return the directory name of a load."""
        return _LOAD_PREFIX + load

    def required_contents(self) -> dict[str, str]:
        """Map each delivery and load entry to a digest of its files' paths, sizes and modification times.

        Raises ``MissingHistoryError`` if there are no entries, for example because the folder name is mistyped.
        """
        self._added.complete()
        entries = [*self.deliveries(), *map(self.entry_of, self.loads())]
        if not entries:
            raise MissingHistoryError(f"there is no history in {self.folder}")
        listings = (
            files.list_data_files(self.spark, f"{self.folder}/{entry}")
            for entry in entries
        )
        return {
            entry: hashlib.sha256(repr(listing).encode()).hexdigest()
            for entry, listing in zip(entries, listings)
        }

    def add(
        self, visits: DataFrame, load: str, replaced_loads: Iterable[str] = ()
    ) -> None:
        """Atomically write raw visitor rows as one load, replacing ``replaced_loads`` and any load of the same name."""
        self._added.add(_to_csv_fields(visits), load, replaced_loads)

    def write_afresh(self, visits: DataFrame) -> None:
        """Overwrite the export with raw visitor rows, including any output left by an interrupted write.

        Only safe for a folder that has no readers yet.
        """
        writer = _to_csv_fields(visits).write.options(
            maxRecordsPerFile=MAX_RECORDS_PER_FILE, **_FILE_OPTIONS
        )
        writer.csv(f"{self.folder}/{self.entry_of(EXPORT)}", "overwrite")

    def read(self, entries: Iterable[str] | None = None) -> DataFrame:
        """Read the given entries (all by default) and validate their records as in ``validate_lines``.

        Line text and line number are retained only for records with a problem.
        """
        if entries is None:
            return union_by_name(self._delivered(self.deliveries()), self.read_loads())
        entries = sorted(entries)
        loads = [
            entry.removeprefix(_LOAD_PREFIX)
            for entry in entries
            if entry.startswith(_LOAD_PREFIX)
        ]
        return union_by_name(
            self._delivered(entry for entry in entries if "=" not in entry),
            self.read_loads(loads),
        )

    def read_loads(self, loads: Iterable[str] | None = None) -> DataFrame:
        """Read and validate the given loads (all by default). Like ``read``, but excludes deliveries."""
        records = self._added.read(loads).select(
            F.input_file_name().alias("file"), F.struct(*HEADER).alias("fields")
        )
        lines = records.withColumns(
            {
                "line_text": F.to_csv("fields", _CSV_DIALECT),
                "field_count": F.lit(len(HEADER)),
            }
        )
        return _clear_valid_line_text(
            _parse_and_validate(lines, open_quote=F.lit(False))
        )

    def written_records(self, load: str) -> DataFrame:
        """Return the ``line_text`` of each record in a load, exactly as written to its files."""
        # A single-field schema makes the reader treat records as corrupt, which exposes their raw text.
        raw_text_schema = schemas.schema(
            only_field=schemas.TEXT, line_text=schemas.TEXT
        )
        table = LoadTable(
            self.spark,
            self.folder,
            raw_text_schema,
            "csv",
            columnNameOfCorruptRecord="line_text",
            **_FILE_OPTIONS,
        )
        return table.read([load]).select(
            F.coalesce("line_text", "only_field").alias("line_text")
        )

    def _delivered(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in names]
        if not paths:
            return empty_frame(self.spark, schemas.REJECTED_LINES)
        lines = self.spark.read.text(paths, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
        # Positions are consecutive within a split. Materialize them before deriving line numbers,
        # because a second scan might split the files differently.
        return _filter_file_records(
            materialize(_clear_valid_line_text(validate_lines(lines)), "history")
        )


def export_history(
    visits: DataFrame,
    folder: str,
    included_loads: Iterable[str] = (),
    load: str = EXPORT,
) -> DataFrame:
    """Write raw visitor rows as history files and return the text of the written records.

    Replaces any earlier export and ``included_loads``, whose rows are already in ``visits``. Raises
    ``FileExistsError`` if the folder has external deliveries, since they would remain and be double-counted on reload.
    """
    history = History(visits.sparkSession, folder)
    if history.deliveries():
        raise FileExistsError(
            f"{folder} holds files from outside; export to another folder"
        )
    history.add(
        visits,
        load,
        [
            *included_loads,
            *(name for name in history.loads() if name.startswith(EXPORT)),
        ],
    )
    return history.written_records(load)


def sink_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw visitor table in ``data_dir`` as history files and return the written records."""
    return export_history(
        read_table(spark, data_dir, "visits"), scratch_folder(spark, "export")
    )


def check_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines in ``data_dir`` that a load would reject or pad."""
    validated = validate_lines(
        filter_data_lines(read_table(spark, data_dir, "history_lines"))
    )
    return validated.filter(F.col("problem").isNotNull()).select(
        *schemas.HISTORY_LINES.names, "field_count", "problem"
    )


def typed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the history lines in ``data_dir`` into raw visitor rows."""
    return get_valid_rows(
        validate_lines(filter_data_lines(read_table(spark, data_dir, "history_lines")))
    )


def _to_csv_fields(visits: DataFrame) -> DataFrame:
    formatted = visits.withColumn("visit_date", day_key("visit_date"))
    return formatted.select(
        *(
            empty_as_null(F.col(name).cast("string"))
            for name in schemas.RAW_VISITS.names
        )
    ).toDF(*HEADER)


def _filter_file_records(validated: DataFrame) -> DataFrame:
    """Drop empty lines and each file's first line, and number the problem lines. Valid lines need no shuffle."""
    is_valid = F.col("problem").isNull()
    splits = validated.groupBy("file", "split").agg(
        F.min("position").alias("first"),
        F.min_by(is_valid, "position").alias("starts_sound"),
        F.count("*").alias("n"),
    )
    lines_before = F.sum("n").over(Window.partitionBy("file").orderBy("split")) - F.col(
        "n"
    )
    splits = materialize(splits.withColumn("lines_before", lines_before), "splits")

    problem_lines = join_lookup(
        validated.filter(~is_valid & (F.col("line_text") != "")),
        splits,
        ["file", "split"],
    )
    numbered = problem_lines.selectExpr(
        *validated.columns, "lines_before + position - first + 1 AS line_no"
    )
    valid_lines = validated.filter(is_valid)
    # Headers fail validation. If a file starts with a valid record instead, its first line is still dropped.
    headerless_starts = splits.filter("split = 0 AND starts_sound").select(
        F.col("first").alias("position")
    )
    if not headerless_starts.isEmpty():
        valid_lines = join_lookup(
            valid_lines, headerless_starts, "position", "left_anti"
        )
    return union_by_name(valid_lines, numbered.filter(F.col("line_no") != 1)).drop(
        "split", "position"
    )


def _parse_and_validate(records: DataFrame, open_quote: Column) -> DataFrame:
    raw = {
        name: empty_as_null(f"fields.{field}")
        for name, field in zip(schemas.RAW_VISITS.names, HEADER)
    }
    parsed = {
        **raw,
        "visitors": F.when(
            is_count(raw["visitors"]), raw["visitors"].try_cast("double")
        ),
        "whole_visitors": parse_count(raw["visitors"]),
        "visit_date": parse_day(raw["visit_date"]),
    }
    flags = {
        "open": open_quote,
        "has_count": raw["visitors"].isNotNull(),
        "has_date": raw["visit_date"].isNotNull(),
    }
    problem = (
        F.when(F.col("open"), "open_quote")
        .when(F.col("field_count") > len(HEADER), "too_many_fields")
        .when(F.col("has_count") & F.col("visitors").isNull(), "bad_count")
        .when(F.col("has_date") & F.col("visit_date").isNull(), "bad_date")
        .when(F.col("field_count") < len(HEADER), PADDED)
    )
    return with_column_evaluated_once(
        records.withColumns(parsed | flags), "problem", problem
    ).drop("fields", *flags)


def _clear_valid_line_text(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "line_text", F.when(F.col("problem").isNotNull(), F.col("line_text"))
    )
