"""Production settings shared by the audit queries and the pipeline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    get,
    lit,
    octet_length,
    row_number,
)

from spokehouse.llm.columns import sanitize_text

SHARD_COUNT = 8
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
BENCHMARK_WINDOW_WORDS = 10
REPEAT_WINDOW_WORDS = 35
MIX_SHARE = 1.0
MAX_COPIES = 3
SOURCE_WEIGHTS = (1, 2, 3)
FOLDS, HELD_OUT_FOLD = 4, 2


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus one separator."""
    return octet_length(sanitize_text("text")).cast("long") + 1


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return docs.select("source").distinct().withColumn("weight", weight)


def held_out() -> Column:
    """Return whether a document is in the fold excluded from all training. False for null ids."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
