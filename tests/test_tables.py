import itertools
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.storage import files
from footfall.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    iterate_until_converged,
    materialize,
    scratch_scope,
)
from footfall.storage.tables import BatchId, DailyTable, LoadTable, SchemaMismatchError
from tests.builders import make_arrow_table, count_values, june_date
from tests.failures import expect_failure_at_commit

SCHEMA = schemas.schema(label=schemas.TEXT, day=schemas.DATE)
DAYS = {
    "1": june_date(1),
    "2": june_date(2),
    "3": june_date(3),
    "7": date(2024, 7, 1),
    "-": None,
}


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from labels, using each label's last character as a key into DAYS."""
    return lambda *labels: spark.createDataFrame(
        make_arrow_table(
            SCHEMA, ({"label": label, "day": DAYS[label[-1]]} for label in labels)
        ),
        SCHEMA,
    )


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(spark, str(tmp_path / "table"), SCHEMA, "day")


def labels(df) -> list[str]:
    return sorted(count_values(df, "label").elements())


def test_replace_days_preserves_other_days_and_clears_days_without_rows(daily, rows):
    assert daily.days() == set()
    daily.overwrite(rows("a1", "a2", "a3", "a7", "a-"))
    daily.replace_days(
        rows("b1", "b1", "outside3"), [june_date(1), june_date(2), DAYS["7"]]
    )
    assert labels(daily.read()) == ["a-", "a3", "b1", "b1"]
    assert labels(daily.read([june_date(3), None])) == ["a-", "a3"]
    assert daily.days() == {june_date(1), june_date(3), None}
    assert labels(daily.spark.read.parquet(daily.path)) == ["a-", "a3", "b1", "b1"]


def test_overwrite_with_no_rows_truncates_table(daily, rows):
    daily.overwrite(rows("a1", "a-"))
    daily.overwrite(rows())
    assert (daily.read().count(), daily.days()) == (0, set())
    daily.append(rows("b1"))
    assert daily.days() == {june_date(1)}


def test_failed_overwrite_preserves_existing_rows(daily, rows):
    daily.overwrite(rows("a1"))
    failing_df = materialize(rows("b1")).withColumn(
        "label", F.raise_error(F.col("label")).cast("string")
    )
    with pytest.raises(Exception, match="b1"):
        daily.overwrite(failing_df)
    assert labels(daily.read()) == ["a1"]


@pytest.mark.parametrize("written", [False, True])
def test_interrupted_append_is_atomic_and_idempotent(daily, rows, written):
    daily.overwrite(rows("a1"))
    with expect_failure_at_commit("table", written):
        daily.append(rows("b1", "b7"), BatchId("stream", 0))
    assert labels(daily.read()) == (["a1", "b1", "b7"] if written else ["a1"])
    assert daily.days() == ({june_date(1), DAYS["7"]} if written else {june_date(1)})
    daily.append(rows("b1", "b7"), BatchId("stream", 0))
    assert labels(daily.spark.read.parquet(daily.path)) == ["a1", "b1", "b7"]


@pytest.mark.parametrize("rewriting", [False, True])
def test_failure_between_partition_moves_causes_no_data_loss_or_duplicates(
    daily, rows, monkeypatch, rewriting
):
    daily.overwrite(rows("a1"))
    batch_df = rows("b1", "b7", "b-")
    original_move_children = files.move_children

    def write_batch():
        if rewriting:
            daily.rewrite_days(
                [june_date(1), DAYS["7"], None],
                lambda existing_df: existing_df.union(batch_df),
                BatchId("stream", 0),
            )
        else:
            daily.append(batch_df, BatchId("stream", 0))

    def move_first_then_fail(spark, source, target, names):
        original_move_children(spark, source, target, names[:1])
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(files, "move_children", move_first_then_fail)
        write_batch()
    assert labels(daily.read()) == ["a1", "b-", "b1", "b7"]
    write_batch()
    assert labels(daily.spark.read.parquet(daily.path)) == ["a1", "b-", "b1", "b7"]


def test_appends_preserve_existing_files_until_compaction(daily, rows):
    def list_parquet_files() -> set[Path]:
        return set(Path(daily.path).rglob("*.parquet"))

    daily.overwrite(rows("a1"))
    initial_files = list_parquet_files()
    daily.append(rows("b1"))
    daily.extend_days(
        [june_date(1)], lambda existing_df: rows("b1", "c1").subtract(existing_df)
    )
    assert initial_files < list_parquet_files()
    daily.compact([june_date(1), june_date(2)])
    assert (len(list_parquet_files()), labels(daily.read())) == (1, ["a1", "b1", "c1"])
    compacted_files = list_parquet_files()
    daily.compact([june_date(1)])
    assert list_parquet_files() == compacted_files


def test_list_part_files_handles_glob_characters_in_path(spark, tmp_path):
    (partition_dir := tmp_path / "a [b],{c}*" / "k=1").mkdir(parents=True)
    (partition_dir / "part-0").touch()
    assert files.list_part_files(spark, str(partition_dir.parent), ["k=1", "k=2"]) == [
        "k=1/part-0"
    ]


def test_batch_ids_are_tracked_per_writer(daily, rows):
    for batch_id in [BatchId("one", 0), BatchId("other", 0), BatchId("one", 0)]:
        daily.append(rows("a1"), batch_id)
    assert labels(daily.read()) == ["a1", "a1"]


def test_append_enforces_schema_regardless_of_column_order(daily, rows):
    daily.overwrite(rows("a1"))
    batch_df = rows("b2")
    invalid_batches = {
        ("extra",): batch_df.withColumn("extra", F.lit(1)),
        ("label",): batch_df.withColumn("label", F.lit(1)),
        ("label", "name"): batch_df.withColumnRenamed("label", "name"),
    }
    for mismatched_columns, invalid_df in invalid_batches.items():
        with pytest.raises(SchemaMismatchError) as exc_info:
            daily.append(invalid_df)
        assert tuple(exc_info.value.columns) == mismatched_columns
    daily.append(batch_df.select("day", "label"))
    assert labels(daily.read()) == ["a1", "b2"]


def test_overwrite_is_atomic_when_interrupted_at_any_step(daily, rows, monkeypatch):
    def inject_failure(operation, step_counter, failure_step):
        def run_or_fail(*args):
            if next(step_counter) == failure_step:
                raise InterruptedError
            operation(*args)

        return run_or_fail

    snapshots = []
    for failure_step in itertools.count():
        daily.overwrite(rows("a1", "a2", "a-"))
        assert labels(daily.spark.read.parquet(daily.path)) == ["a-", "a1", "a2"]
        with monkeypatch.context() as patch:
            step_counter = itertools.count()
            for name in ("write_note", "remove_own", "move_children"):
                patch.setattr(
                    files,
                    name,
                    inject_failure(getattr(files, name), step_counter, failure_step),
                )
            try:
                daily.overwrite(rows("b1", "b3"))
                break
            except InterruptedError:
                snapshots.append(labels(daily.read()))
    assert failure_step > 4 and snapshots == [
        ["a-", "a1", "a2"],
        *[["b1", "b3"]] * (failure_step - 1),
    ]


def test_overwrite_job_count_is_independent_of_stale_partition_count(
    spark, daily, rows
):
    def count_overwrite_jobs(num_days: int) -> int:
        daily.overwrite(
            spark.range(num_days).selectExpr(
                "'old' AS label", "date_add('2020-01-01', int(id)) AS day"
            )
        )
        spark.sparkContext.setJobGroup(f"replace-{num_days}", "")
        daily.overwrite(rows("b1"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"replace-{num_days}")
        )

    assert count_overwrite_jobs(40) == count_overwrite_jobs(1)
    assert [file.parent.name for file in Path(daily.path).glob("*=*/part-*")] == [
        "day=2024-06-01"
    ]


def test_upsert_publishes_staged_files_without_rewriting(daily, rows):
    daily.overwrite(rows("a1", "b1"))
    with expect_failure_at_commit("table", written=True):
        daily.upsert(rows("a1", "a2"), ["label"])
    staged_files = {
        file.name for file in Path(daily.path).glob("_staged/*/*/*.parquet")
    }
    daily.complete()
    assert {
        file.name for file in Path(daily.path).glob("day=*/*.parquet")
    } == staged_files
    assert labels(daily.read()) == ["a1", "a2", "b1"]


def test_read_prunes_partitions_to_requested_days(spark, tmp_path, rows):
    daily = DailyTable(spark, str(tmp_path), SCHEMA, "day")
    daily.overwrite(rows("a1", "a2", "a3"))
    assert [
        Path(path).parent.name for path in daily.read([june_date(2)]).inputFiles()
    ] == ["day=2024-06-02"]


def test_load_replaces_only_rows_with_same_load_id(spark, tmp_path, rows):
    table = LoadTable(spark, str(tmp_path), SCHEMA)
    for load_id, load_labels in [
        ("x", ["a1"]),
        ("y", ["b1"]),
        ("z", ["c1"]),
        ("x", ["d1"]),
        ("z", []),
    ]:
        table.add(rows(*load_labels), load_id)
    assert (table.loads(), labels(table.read())) == ({"x", "y"}, ["b1", "d1"])
    table.overwrite(rows("e1"))
    assert count_values(table.read(), "label") == Counter(["e1"])


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark, rows):
    with scratch_scope(spark, "test") as scratch_dir:
        rows("a1").write.parquet(scratch_dir)
        assert scratch_dir.startswith(
            spark.conf.get(CHECKPOINT_DIR_KEY, None)
            or spark.sparkContext.getCheckpointDir()
        )
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_iterate_until_converged_retains_only_last_iteration(spark):
    result_df = iterate_until_converged(
        spark.range(1), lambda df: df.union(df), lambda df: df.count() == 8, "pass"
    )
    scratch_root = Path(result_df.inputFiles()[0].removeprefix("file:")).parents[1]
    assert len(list(scratch_root.glob("footfall-pass-*"))) == 1
