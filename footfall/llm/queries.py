"""Queries that run each operator with its production settings on the tables in a data directory."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.credentials import SECRET_KINDS, PATTERN_KINDS
from footfall.llm.decontamination import find_benchmark_matches
from footfall.llm.documents import DOC_KEY_COLUMNS, text_or_empty
from footfall.llm.html_text import extract_text
from footfall.llm.licenses import scan_licenses
from footfall.llm.near_duplicates import cluster_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality import BASE_RULES, apply_quality_rules
from footfall.llm.repeats import bytes_outside_spans, repeated_spans
from footfall.llm.secret_scan import find_secrets
from footfall.llm.token_counts import count_tokens
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizer import get_tokenizer_path
from footfall.storage.scratch import scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
PASSAGE_WORDS = 50
PACKED_END_ID = 2
STORED_END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with different numbers, names and units."""
    return find_benchmark_matches(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop(*DOC_KEY_COLUMNS)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize substring deduplication per document, both removing all occurrences and keeping the first.

    A passage of many short words can fall below the byte threshold, so the last two columns count the bytes that
    would be removed with a word-based threshold.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        min_words=PASSAGE_WORDS,
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        sum_span_lengths("repeated_spans").alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans(F.col("repeated_spans")), 256).alias("kept_sha256"),
        sum_span_lengths("later_spans").alias("n_removed_keeping_first"),
        sum_span_lengths("repeated_word_spans").alias("n_removed_by_words"),
        sum_span_lengths("later_word_spans").alias("n_removed_by_words_keeping_first"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality measures, whether it fails a base rule, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = reduce(or_, (rule(F.col) for rule in BASE_RULES.values())).alias(
        "base_failed"
    )
    evaluated_df = apply_quality_rules(
        read_corpus_table(spark, data_dir), report=measures
    )
    return evaluated_df.select("doc_id", *measures, base_failed, "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the number of matching (block, template) pairs."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir))
    formatted_df = scanned_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )
    return formatted_df.withColumn("n_matches", F.size("matches").cast("bigint")).drop(
        "matches"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of the pattern-matched ones.

    A span covers the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_struct(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        span = F.concat_ws(":", kind, start, end).alias("span")
        return F.struct(start, F.array_position(F.lit(SECRET_KINDS), kind), end, span)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_struct))["span"], ","
        )

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir)).drop(
        *DOC_KEY_COLUMNS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(
        read_corpus_table(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    chunks_df = pack_documents(
        read_corpus_table(spark, data_dir),
        get_tokenizer_path(TRAINING_TOKENIZER),
        PACKED_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def addressable_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document back, with a checksum of its token ids."""
    path = scratch_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        get_tokenizer_path(TRAINING_TOKENIZER),
        STORED_END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
