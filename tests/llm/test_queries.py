"""Tests for the audit queries: fixed schemas, one row per document and parity with reference SQL."""

import duckdb
import pytest

from spokehouse.llm import queries, queries_sql
from tests.llm.corpora import to_multiset, read

EXPECTED_SCHEMAS = {
    "balanced_shards": "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    "token_counts": "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    "secret_spans": "n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    "toxicity_scores": "held_out:boolean,score:double,predicted:int",
    "near_duplicates": "fingerprint:string,component_id:bigint",
    "benchmark_overlap": "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean",
    "repeated_passages": "n_words:bigint,n_removed:bigint,kept_sha256:string",
    "quality_verdicts": "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    "source_mix": "size:bigint,source_size:bigint,target:double,taken:bigint,copies:int",
    "languages": "held_out:boolean,lang_pred:string,score:double",
}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_corpus_returns_expected_schema_and_no_rows(spark, empty_corpus, name):
    result_df = getattr(queries, name)(spark, empty_corpus)
    assert (
        result_df.schema.simpleString()
        == f"struct<doc_id:bigint,{EXPECTED_SCHEMAS[name]}>"
    )
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["toxicity_scores", "languages"])
def test_models_score_every_edge_case_row(spark, odd_corpus, name):
    rows = getattr(queries, name)(spark, odd_corpus).collect()
    assert to_multiset([row.doc_id] for row in rows) == to_multiset(
        read(odd_corpus, "documents", "doc_id")
    )
    assert all(None not in row[1:] and 0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "repeated_passages", "quality_verdicts"]
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper())).fetchall()
    assert to_multiset(getattr(queries, name)(spark, corpus_dir)) == to_multiset(
        expected
    )
