"""Column helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    substring,
    unhex,
    xxhash64,
)

from spokehouse.functions.columns import ColumnOrName, as_column
from spokehouse.llm.arrays import slices_by_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BatchFunction = Callable[[pa.Array], pa.Array]


def scratch_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count the words matching ``WORD_PATTERN`` in the text; 0 for null."""
    # regexp_count copies every matched word; extracting an empty group avoids those copies.
    return size(regexp_extract_all(sanitize_text(text), lit(r"\S+()"), 1)).cast("long")


def digest(value: ColumnOrName) -> Column:
    """Return a 128-bit hash for use as a join or grouping key. Null hashes as an empty string."""
    return unhex(substring(sha2(sanitize_text(value), 256), 1, 32))


def document_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Hash the id and text into a key that distinguishes documents with null or duplicate ids."""
    return digest(concat(F.hex(sanitize_text(doc_id)), lit(":"), sanitize_text(text)))


def deterministic_uniform(seed: int, *columns: ColumnOrName) -> Column:
    """Hash the seed and columns to a uniform value in (0, 1) that is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / 2**52


def map_texts(
    text: ColumnOrName,
    setup: Callable[[], BatchFunction],
    result_type: str,
    batch_bytes: int,
) -> Column:
    """Apply an Arrow function to texts in size-limited batches, without a shuffle.

    ``setup`` runs once per task and returns the batch function. That function receives non-null
    texts, up to ``batch_bytes`` in total or a single oversized text, and returns one value each.
    """

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = setup()
        for texts in batches:
            for batch_slice in slices_by_bytes(texts, batch_bytes):
                yield batch_fn(texts[batch_slice])

    return process_batches(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    temp_col = scratch_name("result")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
