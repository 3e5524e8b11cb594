"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Each result is materialized to shared storage, so losing an executor recomputes at
most part of the current stage. When run as a script, it writes the shards to a directory.

No stage assumes an earlier one has cleaned its input. Each processes long texts without truncation,
returns no rows for empty input, and passes extra columns through regardless of names or nulls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import settings
from spokehouse.llm.corpus import read_corpus_table, read_documents
from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.mixing import mix_sources
from spokehouse.llm.quality import filter_by_quality
from spokehouse.llm.sharding import assign_shards, write_shards
from spokehouse.llm.simhash import drop_near_duplicates
from spokehouse.session import build_session
from spokehouse.sources.work import materialize, work_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.

    Null and empty texts fail as too short. Thresholds are inclusive, and duplicate rows are either
    all kept or all dropped.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each group of near-duplicates.

    Null and empty texts are duplicates of each other. Duplicate rows are reduced to one, and ties
    on id are broken by a row hash, so the result is deterministic.
    """
    return drop_near_duplicates(
        docs, settings.SHINGLE_WORDS, settings.MAX_DIFFERING_BITS
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with the benchmark.

    Null and empty texts never match and are kept. Duplicate rows are all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, settings.BENCHMARK_WINDOW_WORDS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the words.

    Null is treated as a separate source. Null and empty texts add no words and are sampled at their
    source's rate. Duplicate rows count individually, and a sample includes as many as fit.
    """
    return mix_sources(
        docs,
        settings.assign_source_weights(docs),
        settings.MIX_SHARE,
        settings.MAX_COPIES,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Rows with the same text share a shard, as do null and empty texts. Each duplicate row gets its
    own slot, and ties between equally loaded shards go to the lower shard number.
    """
    return assign_shards(
        docs, settings.SHARD_COUNT, size=settings.stored_size(), group="text"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Turn the documents in a folder of corpus tables into training shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    arguments = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with work_scope(spark):
        write_shards(run(spark, arguments.data), arguments.output)


if __name__ == "__main__":
    main()
