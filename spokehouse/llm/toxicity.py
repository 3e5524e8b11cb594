"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel between two sentences is the squared subsequence kernel (``string_kernel``) summed over
all word pairs, so toxic words still match with gaps or inserted characters. The Nyström method
approximates it with a few hundred landmark words. A sentence's SVM margin is then a sum of per-word
scores, which each task computes only once per distinct word. Sentence margins are pooled into a
document score using fitted weights (``sentence_pooling``).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.llm.columns import map_texts
from spokehouse.llm.toxicity_model import Scorer, ToxicityModel
from spokehouse.llm.toxicity_training import train
from spokehouse.llm.training_sample import SampleLimits, collect_labelled_sample

_BATCH_BYTES = 2**22


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    landmark_count: int = 512,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of sentences or documents with 0/1 labels, capped by ``limits``.

    Null labels are ignored, and an id with both labels is treated as toxic. If there are no toxic
    examples, the model classifies everything as clean.
    """
    is_toxic = F.max(col(label_column).cast("boolean"))
    texts, sample_labels = collect_labelled_sample(
        docs.select(id_column, text_column).toDF("id", "text"),
        labels.groupBy(id_column).agg(is_toxic).toDF("id", "label"),
        limits,
        seed,
    )
    return train(texts, np.array(sample_labels, dtype=bool), landmark_count, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1], pooled from the most toxic sentence and the others.

    Every sentence is scored, regardless of text length. Null and blank texts score 0. Duplicate
    rows are scored separately, other columns are preserved, and empty input returns no rows.
    """
    scores = map_texts(text_column, lambda: Scorer(model), "double", _BATCH_BYTES)
    return docs.withColumn("toxicity", scores)
