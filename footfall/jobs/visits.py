"""Load the visitor feed and the CSV history into the raw visitor table."""

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.dates import days_between, in_period
from footfall.operators.calendar import collect_distinct_days
from footfall.operators.joins import join_lookup
from footfall.plans.current_visits import (
    COUNT_KEY,
    current_visits,
    merge_counts,
    refetched_counts,
)
from footfall.session import run_concurrently
from footfall.sources.history import (
    EXPORT,
    History,
    get_valid_rows,
    export_history,
    rejected_lines,
)
from footfall.sources.history_store import open_history
from footfall.sources.inputs import read_tables
from footfall.sources.visitor_feed import (
    COMPLETE,
    filter_accepted_pages,
    get_fetch_outcomes,
    extract_fetched_visits,
    extract_page_visits,
    parse_pages,
    resolve_pagination,
)
from footfall.storage import files
from footfall.storage.scratch import materialize
from footfall.storage.tables import BatchId
from footfall.storage.warehouse import Warehouse, to_stored_visits

log = logging.getLogger(__name__)


class MalformedHistoryError(ValueError):
    """Raised when a strict load encounters malformed history lines."""


def ingest_visits(
    warehouse: Warehouse,
    pages: DataFrame,
    history_dir: str,
    start: date | None = None,
    end: date | None = None,
    incremental: bool = False,
) -> list[date]:
    """Run the daily visitor load: add the fetches from ``start`` to ``end`` to the history, then load from it.

    The raw table is overwritten with the full history or, with ``incremental``, only new entries are appended.
    Returns the days with no complete fetch. A missing history is treated as empty, but if the feed has no
    records either, this raises ``MissingHistoryError`` and leaves the table unchanged.
    """
    failed_days = save_fetches(warehouse, pages, history_dir, start, end)
    load_fn = load_visits_incrementally if incremental else reload_visits
    load_fn(warehouse, history_dir)
    return failed_days


def save_fetches(
    warehouse: Warehouse,
    pages: DataFrame,
    history_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> list[date]:
    """Append new complete fetches to the history and quarantine the failed ones.

    A load's fetch manifest is written before its data files and is only valid once those files exist.
    Each fetch is therefore added exactly once, even when retrying an interrupted run.
    """
    history = open_history(warehouse.spark, history_dir)
    if history.folder != history_dir:
        raise ValueError(
            f"{history_dir} is a published store; ingest into the history that is published to it"
        )
    parsed_pages = materialize(
        parse_pages(pages.filter(in_period("request_date", start, end))), "pages"
    )
    pagination = materialize(resolve_pagination(parsed_pages), "walk")

    def save_new_fetches() -> None:
        saved_fetches = warehouse.saved_fetches.read(history.loads())
        new_pages = join_lookup(
            filter_accepted_pages(pagination), saved_fetches, "fetch_id", "left_anti"
        )
        if not new_pages.isEmpty():
            load_id = f"feed-{uuid.uuid4().hex}"
            warehouse.saved_fetches.add(
                new_pages.filter(F.col("page_no") == 1), load_id
            )
            history.add(
                extract_page_visits(
                    join_lookup(parsed_pages, new_pages, "response_id", "left_semi")
                ),
                load_id,
            )

    requested_days = days_between(start, end) if start and end else []
    _, failed_days = run_concurrently(
        warehouse.spark,
        save_new_fetches,
        lambda: _report_failed_fetches(warehouse, pagination, requested_days),
    )
    return failed_days


def reload_visits(warehouse: Warehouse, history_dir: str, strict: bool = False) -> None:
    """Overwrite the raw visitor table with the parsed history, quarantining malformed lines.

    Fails and leaves the table unchanged if the history is missing or, with ``strict``, if any line is malformed.
    """
    history = open_history(warehouse.spark, history_dir)
    entries = history.required_contents()
    validated = history.read()
    warehouse.rejected_lines.overwrite(rejected_lines(validated))
    if rejected_count := warehouse.rejected_lines.read().count():
        if strict:
            raise MalformedHistoryError(
                f"{rejected_count} lines of {history_dir} can't be loaded; they are in the quarantine"
            )
        log.warning("quarantined %d lines of %s", rejected_count, history_dir)
    files.write_note(warehouse.spark, _load_checkpoint_path(warehouse), {})
    warehouse.visits.overwrite(get_valid_rows(validated))
    _write_load_checkpoint(
        warehouse, entries, BatchId(f"history-{uuid.uuid4().hex}", 0), entries
    )


def load_visits_incrementally(warehouse: Warehouse, history_dir: str) -> None:
    """Read only the history's new loads and deliveries and append them to the raw visitor table.

    Equivalent to a full reload provided nothing else wrote to the table. Falls back to a full reload if the last
    one didn't finish or read a different directory, or if a loaded file has since been modified or removed.
    """
    history = open_history(warehouse.spark, history_dir)
    entries = history.required_contents()
    loaded_entries, batch_id = _read_load_checkpoint(warehouse)
    if batch_id is None or not loaded_entries.items() <= entries.items():
        reload_visits(warehouse, history_dir)
    elif new_entries := entries.keys() - loaded_entries.keys():
        validated = history.read(new_entries)
        warehouse.rejected_lines.add(rejected_lines(validated), str(batch_id))
        _write_load_checkpoint(warehouse, loaded_entries, batch_id, entries)
        warehouse.visits.append(get_valid_rows(validated), batch_id)
    warehouse.visits.complete()


def export_visits(warehouse: Warehouse, folder: str) -> None:
    """Export the raw visitor table as history files, replacing the loads in ``folder`` that it was loaded from.

    Their fetches remain marked as saved, so a later ingest or reload creates no duplicates. Loads that are
    not yet in the table are kept alongside the export.
    """
    history = History(warehouse.spark, folder)
    superseded_loads = set()
    if loads := history.loads():
        loaded_entries = dict(
            _read_load_checkpoint(warehouse)[0].items()
            & history.required_contents().items()
        )
        superseded_loads = {
            load
            for load in loads
            if load.startswith(EXPORT) or history.entry_of(load) in loaded_entries
        }
        if not loaded_entries and superseded_loads != loads:
            raise ValueError(
                f"the raw visitor table wasn't loaded from {folder}; reload it, or export elsewhere"
            )
    export_id = f"{EXPORT}-{uuid.uuid4().hex}"
    warehouse.saved_fetches.add(
        warehouse.saved_fetches.read(superseded_loads), export_id
    )
    export_history(warehouse.visits.read(), folder, superseded_loads, export_id)


def replace_visit_days(warehouse: Warehouse, pages: DataFrame, load: str) -> None:
    """Overwrite each day of the raw table that is covered by a complete fetch in ``pages``.

    Records with a null date can't be assigned to a day and are quarantined under the name ``load``.
    """
    batch = materialize(to_stored_visits(extract_fetched_visits(pages)), "visits")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.undated_visits.add(
            batch.filter(F.col("visit_date").isNull()), load
        ),
        lambda: warehouse.visits.replace_days(
            batch, collect_distinct_days(batch, "visit_date") - {None}
        ),
    )


def store_current_counts(warehouse: Warehouse, visits: DataFrame) -> None:
    """Initialize the current counts table from raw visitor rows that include their arrival time."""
    current = current_visits(visits)
    warehouse.current_counts.overwrite(
        current.selectExpr(
            *COUNT_KEY,
            "visitors",
            "visitors AS previous_visitors",
            "'kept' AS merge_action",
        )
    )


def merge_refetched(warehouse: Warehouse, pages: DataFrame) -> None:
    """Upsert counts from complete fetches into the current counts table, rewriting only the affected days."""
    source = materialize(refetched_counts(extract_fetched_visits(pages)), "counts")
    days = collect_distinct_days(source, "visit_date")
    warehouse.current_counts.rewrite_days(
        days, lambda target: merge_counts(target, source)
    )


def sink_replace_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw visitor table from ``data_dir`` to scratch, reprocess the logged days, and return the table."""
    visits, pages = read_tables(spark, data_dir, "visits", "visitor_pages")
    warehouse = Warehouse.in_scratch(spark)
    warehouse.visits.overwrite(to_stored_visits(visits))
    replace_visit_days(warehouse, pages, load="rerun")
    return warehouse.visits.read()


def merge_refetched_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current counts from ``data_dir`` to scratch, merge the logged fetches, and return the table."""
    visits, pages = read_tables(spark, data_dir, "visits", "visitor_pages")
    warehouse = Warehouse.in_scratch(spark)
    store_current_counts(warehouse, visits)
    merge_refetched(warehouse, pages)
    return warehouse.current_counts.read()


def _read_load_checkpoint(
    warehouse: Warehouse,
) -> tuple[dict[str, str], BatchId | None]:
    """Return the history entries already loaded into the raw visitor table and the next batch ID."""
    checkpoint = files.read_json_metadata(
        warehouse.spark, _load_checkpoint_path(warehouse)
    )
    if "batch" not in checkpoint:
        return {}, None
    batch_id = BatchId(*checkpoint["batch"])
    if warehouse.visits.has_applied(batch_id):
        return checkpoint["after"], batch_id._replace(number=batch_id.number + 1)
    return checkpoint["before"], batch_id


def _write_load_checkpoint(
    warehouse: Warehouse,
    before: dict[str, str],
    batch_id: BatchId,
    after: dict[str, str],
) -> None:
    """Record the loaded entries before and after a batch. The table itself tracks whether the batch was applied."""
    files.write_note(
        warehouse.spark,
        _load_checkpoint_path(warehouse),
        {"before": before, "batch": batch_id, "after": after},
    )


def _load_checkpoint_path(warehouse: Warehouse) -> str:
    """Return the path of the checkpoint that tracks the history entries loaded into the raw visitor table."""
    return f"{warehouse.root}/_history.json"


def _report_failed_fetches(
    warehouse: Warehouse, pagination: DataFrame, requested_days: list[date]
) -> list[date]:
    outcomes = get_fetch_outcomes(pagination)
    is_complete = F.col("outcome") == COMPLETE
    daily_counts = sorted(
        outcomes.groupBy("request_date")
        .agg(F.count_if(is_complete), F.count("*"))
        .collect()
    )
    for day, complete_count, fetch_count in daily_counts:
        log.log(
            logging.INFO if complete_count else logging.ERROR,
            "%s: %d of %d fetches complete",
            day,
            complete_count,
            fetch_count,
        )
    warehouse.failed_fetches.replace_days(
        outcomes.filter(~is_complete), (row.request_date for row in daily_counts)
    )
    successful_days = {day for day, complete_count, _ in daily_counts if complete_count}
    return sorted(
        {*requested_days, *(row.request_date for row in daily_counts)} - successful_days
    )
