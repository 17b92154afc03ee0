import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.cascade import (
    SampleOutcome,
    order_by_rejection_per_cost,
    first_failure,
)
from footfall.llm.equivalent_sql import QUALITY_VERDICTS
from footfall.llm.quality import (
    RULES,
    drop_low_quality,
    apply_quality_rules,
    plan_cascade,
)
from tests.compare import assert_same_table
from tests.llm.corpus import (
    sort_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic low-quality texts. Each one fails only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": (generate_text(2, 10) + " ") * 9,
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "ijklmnop"),
    "long_words": generate_text(3, 60).replace(" ", "lengthened "),
    "symbols": generate_text(4, 60).replace(" ", "# "),
    "duplicate_lines": generate_text(5, 80) + "\nhome" * 3,
    "few_letters": generate_text(6, 60).replace(" ", " --- "),
    "capitals": generate_text(7, 60).upper(),
    "digits": " ".join(f"no{number}" for number in range(100, 160)),
    "punctuation": generate_text(8, 60).replace(" ", "!! "),
}


def assert_query_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            queries.read_corpus_table(spark, data_dir)
            .select("doc_id", "text")
            .toArrow(),
        )
        expected = pa.table(connection.sql(QUALITY_VERDICTS))
        assert_same_table(queries.quality_cascade(spark, data_dir).toArrow(), expected)


def test_each_rule_rejects_its_example_without_python_udf_or_shuffle(spark):
    rows = [
        (1, text, rule_name)
        for rule_name, text in [
            *LOW_QUALITY_TEXTS.items(),
            (None, generate_text(9, 50)),
        ]
    ]
    result_df = apply_quality_rules(make_documents_df(spark, rows))
    assert LOW_QUALITY_TEXTS.keys() == RULES.keys()
    assert all(
        (row.rejected_by, row.kept) == (row.source, row.source is None)
        for row in result_df.collect()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )


def test_query_matches_sql_on_edge_case_rows(spark, tmp_path):
    repetitive_texts = [
        "a a a a",
        "a b c a b c d",
        "x\n\nx\n \n \nx\r\nx",
        "a b\x0bc a\x0cb c",
        "a " * 40_000,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*LOW_QUALITY_TEXTS.values(), *repetitive_texts]),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_query_matches_sql(spark, str(tmp_path))


def test_query_matches_sql_and_labels_on_sample_documents(spark, medium_data):
    assert_query_matches_sql(spark, medium_data)
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    result_df = queries.quality_cascade(spark, medium_data).join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        result_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_orders_rules_by_rejection_per_cost_on_remaining_rows():
    costs = [100, 10, 12, 1]
    failure_pattern_counts = {
        (True, False, False, False): 30,
        (False, True, True, False): 10,
        (False, False, False, False): 60,
    }
    outcomes = [
        SampleOutcome(failed, num_rows, [cost * num_rows for cost in costs])
        for failed, num_rows in failure_pattern_counts.items()
    ]
    steps = order_by_rejection_per_cost(
        ["costly", "cheap", "redundant", "idle"], outcomes
    )
    assert [step.name for step in steps] == ["cheap", "costly", "idle", "redundant"]
    assert steps[1].rejection == 30 / 90


def test_cheaper_rule_runs_first_when_rejection_rates_are_equal(spark):
    rules = {
        "costly": lambda get_metric: get_metric("n_repeat_words") > 0,
        "cheap": lambda get_metric: get_metric("n_words") > 0,
    }
    docs_df = make_documents_df(
        spark, [(doc_id, "a b c " * 5000) for doc_id in range(40)]
    )
    assert [step.name for step in plan_cascade(docs_df, rules)] == ["cheap", "costly"]


def test_first_failure_short_circuits_remaining_rules(spark):
    conditions = {
        "first": F.col("id") >= 0,
        "second": F.raise_error("reached").cast("boolean"),
    }
    assert spark.range(1).select(first_failure(conditions)).first()[0] == "first"


def test_drop_low_quality_preserves_passing_rows_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    assert sort_rows(drop_low_quality(docs_df).collect()) == sort_rows(
        docs_df.filter("length(text) > 200").collect()
    )
    assert drop_low_quality(make_documents_df(spark, [])).collect() == []
