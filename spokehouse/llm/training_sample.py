"""Bounded, stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, desc, lit, octet_length

from spokehouse.llm.columns import deterministic_uniform, sanitize_text
from spokehouse.operators.groups import first_per_key, top_per_key
from spokehouse.sources.work import materialize

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum text count and total bytes of a training sample, split evenly across labels."""

    texts: int = 4000
    bytes: int = 12 * 2**20


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> tuple[list[str], list]:
    """Sample full texts from ``docs`` (``id``, ``text``) with their ``labels`` (``id``, ``label``).

    Ids are sampled by hash, so the result is deterministic regardless of partitioning. Sampling
    happens before any text is read, so only sampled texts are shuffled. Rows with a null id, a null
    label or no text are excluded, as are texts larger than the per-label byte budget. Each id
    contributes at most one text, and duplicate texts count once.
    """
    valid_labels = materialize(
        labels.dropna().join(docs, "id", "left_semi").distinct(), "labels"
    )
    label_counts = valid_labels.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not label_counts:
        return [], []
    texts_per_label = max(1, limits.texts // len(label_counts))
    bytes_per_label = limits.bytes // len(label_counts)

    # Downsample to a few times the target size first, so no task has to rank all rows of a label.
    fractions = create_map(
        *[lit(x) for label, n in label_counts for x in (label, 3 * texts_per_label / n)]
    )
    sample_key = deterministic_uniform(seed, "id")
    candidates = valid_labels.filter(sample_key < fractions[col("label")])
    sampled_ids = top_per_key(
        candidates, ["label"], [sample_key, "id"], texts_per_label, "rank"
    )

    text_bytes = octet_length("text")
    rank_window = Window.partitionBy("label").orderBy("rank")
    texts = docs.withColumn("text", sanitize_text("text")).join(
        broadcast(sampled_ids), "id"
    )
    sample = (
        first_per_key(texts, ["label", "rank"], [desc("text")])
        .filter(text_bytes.between(1, bytes_per_label))
        .groupBy("label", "text")
        .agg(F.min("rank").alias("rank"))
        .withColumn("bytes", F.sum(text_bytes).over(rank_window))
        .filter(col("bytes") <= bytes_per_label)
    )
    rows = sorted(sample.select("rank", "label", "text").collect())
    return [row["text"] for row in rows], [row["label"] for row in rows]
