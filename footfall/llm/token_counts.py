"""Count tokens per document without materializing the token ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.batches import BATCH_BYTES, make_arrow_udf, slice_by_bytes
from footfall.llm.documents import text_bytes
from footfall.llm.tokenizer import SharedTokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text. The count is 0 for a null or empty text.

    Texts are encoded in batches of ``batch_bytes``, regardless of row count. They are split at guaranteed token
    boundaries, so a long text can span several batches and a repeated word is encoded only once. Only the
    counts are returned from the Python workers, and no shuffle is needed.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        encoder = tokenizer.coder()
        counts = np.zeros(len(texts), np.int64)
        for batch_slice in slice_by_bytes(texts, batch_bytes):
            counts[batch_slice] = encoder.lengths(texts[batch_slice])
        return pa.array(counts)

    return docs.withColumn(
        "n_tokens",
        make_arrow_udf(docs.sparkSession, count_batch, "bigint")(text_bytes()),
    )
