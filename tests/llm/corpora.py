"""Helpers for building small test corpora. All texts, credentials and insults are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    id key label size shard slot rank count first end start words block routes anchor fingerprint
    component_id group lowest n_words n_bytes n_tokens n_hit n_removed item_id matches spans kept
    kept_text secrets toxic toxicity score held_out language copies target weight band source_size
""".split() + ["with.dot"]


def generate_words(seed, count):
    """Generate prose-like words: every third is a stop word and every twelfth ends a sentence."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if i % 3 == 0
            else "".join(
                rng.choices(["th", "er", "on", "an", "re", "he", "ble", "ing"], k=3)
            )
        )
        for i in range(count)
    ]
    return [word + "." * (i % 12 == 11) for i, word in enumerate(words)]


def join_words(*parts):
    return " ".join(word for part in parts for word in part)


def build_edge_case_tables():
    """Build tables with nulls, duplicate rows, IDs and texts, and empty to very long documents."""
    passage = generate_words("passage", 60)
    benchmark_item = generate_words("item", 30)
    near_duplicate = generate_words(1, 600)
    near_duplicate[300] = "changed"
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "12 34 !!",
        "Two Words",
        "a " * 400,
        "x" * 20_000,
        "漢字とかな" * 3000,
        "naïve İstanbul ẞ \U0001f600 non breaking\x85 \x00 nul \x1c ▁ <s> </s>",
        "same line\n\nsame line\r\nsame line\n \n \nother\n" * 30,
        '\U0001f600é Token = "'
        + "ab12" * 10
        + '" AKIA'
        + "Q" * 16
        + " password: short",
        join_words(generate_words(1, 600)),
        join_words(generate_words(1, 600)),
        join_words(generate_words(1, 600)).upper(),
        join_words(near_duplicate),
        join_words(generate_words(2, 80), passage, generate_words(3, 10)),
        join_words(passage[:35], generate_words(4, 90), passage[20:54]),
        join_words(
            generate_words(5, 70), benchmark_item[5:22], generate_words(6, 30)
        ).replace(" th", ",\tTH"),
        join_words(
            generate_words(7, 70), benchmark_item[:9], ["gap"], benchmark_item[21:]
        ),
        join_words(generate_words(8, 40_000), ["you", "blockhead"]),
        *[
            join_words(
                generate_words(100 + n, 60 + 7 * n), ["blockhead"] * (n % 4 == 0)
            )
            for n in range(24)
        ],
    ]
    languages = ["en", "xx", None]
    sources = ["b", "a", None, "Z", "é"]
    documents = [
        (n - 3, text, languages[n % 3], sources[n % 5], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    documents += [
        documents[30],
        documents[30],
        (documents[31][0], join_words(generate_words(9, 90)), "en", "a", None),
        (None, join_words(generate_words(10, 90)), "en", "a", None),
        (None, join_words(generate_words(11, 90)), None, None, None),
        (None, texts[32], "en", "b", 1),
        (2**62, None, None, "only empty", None),
        (None, None, None, None, None),
    ]
    benchmark = [
        (10, join_words(benchmark_item)),
        (10, join_words(benchmark_item)),
        (9, join_words(benchmark_item[8:20], generate_words(12, 5))),
        (3, "two... WORDS!"),
        (4, None),
        (5, "?!"),
        (None, "one"),
    ]
    labels = [(row[0], 1, int("blockhead" in (row[1] or ""))) for row in documents]
    labels += [(0, None, None), (999, 1, 1)]
    return {"documents": documents, "benchmark": benchmark, "labels": labels}


def write(folder, **tables):
    """Write the corpus tables (empty by default), adding conflicting columns to ``documents``."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column in CONFLICTING_COLUMN_NAMES if name == "documents" else []:
            table = table.append_column(
                column, pa.array(["theirs"] * len(rows), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def create_documents_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    data = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(data))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def values(df, column):
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.select("doc_id", column).collect())]


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
