"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns and
handle nulls, empty texts and duplicate rows as documented by their operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.decontamination import drop_contaminated
from footfall.llm.documents import text_or_empty
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import PACKED_END_ID, TRAINING_TOKENIZER, read_corpus_table
from footfall.llm.secret_scan import redact_secrets
from footfall.llm.tokenizer import get_tokenizer_path
from footfall.storage.scratch import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and adjust ``n_chars`` accordingly. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    n_chars = F.col("n_chars")
    length = F.length(text_or_empty())
    return redact_secrets(docs.withColumn("n_chars", n_chars - length)).withColumn(
        "n_chars", n_chars + length
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences that mirror the corpus mix, and return the segments with token ids."""
    segments = pack_documents(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), PACKED_END_ID
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark, "pipeline") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "sequences")
