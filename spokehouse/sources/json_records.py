"""Ingest raw JSON text as documents, separating out invalid records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from spokehouse.functions.json_values import parse_numbers_as_strings, parse_object
from spokehouse.operators.documents import parse_valid_records
from spokehouse.sources.tables import save_table


class ParsedRecords(NamedTuple):
    """``documents`` replaces the raw text with a variant ``document``; ``rejected`` retains it."""

    documents: DataFrame
    rejected: DataFrame


def with_document(rows: DataFrame, text_column: str = "raw_json") -> DataFrame:
    """Add ``document`` (null for invalid records) and ``spellings`` (numbers parsed as strings)."""
    return rows.withColumns(
        {
            "document": parse_object(text_column),
            "spellings": parse_numbers_as_strings(text_column),
        }
    )


def store_records(
    rows: DataFrame, path: str, text_column: str = "raw_json"
) -> ParsedRecords:
    """Parse each row once and append the documents and rejected rows, partitioned by outcome.

    A valid record is a single JSON object without duplicate keys. Other columns are stored unchanged.
    """
    parsed = with_document(rows, text_column)
    is_rejected = isnull("document")
    classified = parsed.withColumns(
        {
            text_column: when(is_rejected, col(text_column)),
            "outcome": when(is_rejected, "rejected").otherwise("stored"),
        }
    )
    classified.write.mode("append").partitionBy("outcome").parquet(path)
    stored = rows.sparkSession.read.schema(classified.schema).parquet(path)
    return ParsedRecords(
        documents=stored.filter(col("outcome") == "stored").drop(
            "outcome", text_column
        ),
        rejected=stored.filter(col("outcome") == "rejected").select(rows.columns),
    )


def sift_records(
    rows: DataFrame, rejected_path: str, text_column: str = "raw_json"
) -> ParsedRecords:
    """Parse records, writing only rejected rows. Use when documents are read once and discarded."""
    rejected = save_table(
        rows.filter(parse_object(text_column).isNull()), rejected_path
    )
    return ParsedRecords(parse_valid_records(rows, text_column), rejected)
