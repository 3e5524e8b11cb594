"""Tests for partition paths and directory listings against Spark's writer output."""

from spokehouse.sources.files import FileSystem


def test_partition_paths_match_spark_writer(spark, tmp_path):
    ascii_chunks = [
        "".join(map(chr, range(start, start + 32))) for start in (1, 32, 64, 96)
    ]
    partition_values = [*ascii_chunks, "../outside", "a b", "100%", "", None]
    table_path = str(tmp_path / "table")
    df = spark.createDataFrame(
        [(1, value) for value in partition_values], "n int, part string"
    )
    df.write.partitionBy("part").parquet(table_path)

    fs = FileSystem(spark, table_path)
    written_paths = {
        f"{table_path}/{name}"
        for name in fs.names(table_path)
        if name.startswith("part=")
    }
    assert written_paths == {
        fs.partition_folder(table_path, part=value) for value in partition_values
    }


def test_listing_empty_or_missing_directory_returns_empty_list(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    assert fs.names(str(tmp_path)) == fs.names(str(tmp_path / "missing")) == []
