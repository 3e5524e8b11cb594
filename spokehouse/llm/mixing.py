"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its word count, every document gets two guaranteed copies. The
remaining 0.3 comes from fixed-size, unequal-probability samples: documents are ranked by their
random odds divided by their inclusion odds, and the lowest ranks get one extra copy.

Targets are measured in words but sample sizes in documents, so sampling is stratified by length
band. This keeps the word count close to the target and preserves the source's length distribution.
Only a small metadata row per document is shuffled to compute each stratum's rank cutoff; documents
are then compared with those cutoffs without shuffling their text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spokehouse.functions.columns import ColumnOrName, as_column, quoted
from spokehouse.llm.columns import (
    scratch_name,
    deterministic_uniform,
    sanitize_text,
    with_struct_fields,
    word_count,
)
from spokehouse.llm.numbering import with_row_numbers
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize, materialize_with_metrics

_BANDS_PER_DOUBLING = 3
_STRATUM_KEYS = ["source", "band"]
# Clamps probabilities away from 0 and 1 so that odds ratios stay finite.
_EPSILON = 1e-12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: ColumnOrName | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.

    ``weights`` has ``source`` and ``weight`` columns. A budget of ``share`` times the total word
    count is allocated by weight, with each source capped at ``max_copies`` times its size; see
    ``compute_source_targets``. Among documents of similar length, the probability of an extra copy
    is proportional to ``priority``, which defaults to the size.

    Null is treated as a regular source. Null or empty text has size 0, and a null or non-positive
    priority ranks last. Random draws depend only on the seed, ID and text, so reruns are
    deterministic. Rows with the same ID and text tie, and are selected until the sample is full.
    Empty input returns no rows.

    All other columns are preserved unless ``keep`` selects a subset, such as the ID. That subset is
    materialized with the word counts, so the text is scanned and counted once instead of twice.
    """
    metadata_expr = _build_sampling_metadata(
        id_column, text_column, source_column, priority, seed
    )
    plan_df, plan_column = _with_mix_plan(
        docs, metadata_expr, weights, share, max_copies, keep
    )
    return with_struct_fields(plan_df, col(plan_column)).drop(plan_column)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    priority: ColumnOrName | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row, unchanged, once for every copy that ``plan_mix`` assigns to it."""
    metadata_expr = _build_sampling_metadata(
        id_column, text_column, source_column, priority, seed
    )
    plan_df, plan_column = _with_mix_plan(
        docs, metadata_expr, weights, share, max_copies
    )
    exploded_copies = explode(array_repeat(lit(True), col(plan_column)["copies"]))
    return plan_df.withColumn(plan_column, exploded_copies).drop(plan_column)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count, given one (``source``, ``source_size``) row per source.

    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed to
    the other sources by weight. A source without a positive weight gets a target of 0. Multiple
    weights for the same source are summed.
    """
    source_weights = weights.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_copies
    # Water-filling: sources reach their caps in this order. `level` is the words per unit of weight
    # for the remaining sources if all earlier ones are capped. The actual level is the maximum.
    fill_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(global_window) * share - (
        F.sum(cap).over(fill_window) - cap
    )
    remaining_weight = F.sum(weight).over(global_window) - (
        F.sum(weight).over(fill_window) - weight
    )
    level = when(weight > 0, try_divide(remaining_budget, remaining_weight))
    levels = join_groups(sizes, source_weights, ["source"], "left").withColumn(
        "level", level
    )
    target = least(cap, coalesce(F.max("level").over(global_window), lit(0.0)) * weight)
    return levels.select("source", "source_size", target.alias("target"))


def _build_sampling_metadata(
    id_column: str,
    text_column: str,
    source_column: str,
    priority: ColumnOrName | None,
    seed: int,
) -> Column:
    """Build the sampling metadata struct as a generator expression, so words are counted once."""
    text = sanitize_text(text_column)

    def build_struct(size: Column) -> Column:
        raw_priority = size if priority is None else as_column(priority)
        return struct(
            col(source_column).cast("string").alias("source"),
            floor(log2(size + 0.5) * _BANDS_PER_DOUBLING).alias("band"),
            size.alias("size"),
            greatest(nanvl(raw_priority.cast("double"), lit(0)), lit(_EPSILON)).alias(
                "priority"
            ),
            deterministic_uniform(seed, id_column, text).alias("draw"),
        )

    return explode(transform(array(word_count(text_column)), build_struct))


def _with_mix_plan(
    docs: DataFrame,
    metadata_expr: Column,
    weights: DataFrame,
    share: float,
    max_copies: int,
    keep: Sequence[str] | None = None,
) -> tuple[DataFrame, str]:
    """Add the mix plan as a struct column; return the DataFrame and column name."""
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    metadata_column, stratum_column, tiebreak_column, plan_column = map(
        scratch_name, ["unit", "sample", "turn", "plan"]
    )
    metadata = col(metadata_column)
    stratum = col(stratum_column)
    annotated_df = docs.withColumn(metadata_column, metadata_expr)
    materialized_df = materialize(
        annotated_df.select(*map(quoted, keep or ()), metadata_column), "units"
    )
    metadata_df = materialized_df.select(f"{metadata_column}.*")
    strata = materialize(
        _plan_strata(metadata_df, weights, share, max_copies), "samples"
    )
    strata_with_cutoffs = join_groups(
        strata, _compute_rank_cutoffs(metadata_df, strata), _STRATUM_KEYS, "left"
    )
    cutoffs, metrics = materialize_with_metrics(
        strata_with_cutoffs.select(struct("*").alias(stratum_column)),
        "cutoffs",
        split_ties=count_if(stratum["tied"] > stratum["tied_taken"]),
    )

    join_condition = metadata["source"].eqNullSafe(stratum["source"]) & (
        metadata["band"] == stratum["band"]
    )
    joined_df = (annotated_df if keep is None else materialized_df).join(
        cutoffs, join_condition, "left"
    )
    joined_df = joined_df.withColumn(tiebreak_column, lit(0))
    rank = _pareto_rank(
        metadata["draw"], metadata["priority"] * stratum["chance_per_priority"]
    )
    if metrics["split_ties"]:
        # A cutoff falls within a group of duplicate rows. Number only those rows to break the tie.
        needs_tiebreak = rank.eqNullSafe(stratum["cutoff"]) & (
            stratum["tied"] > stratum["tied_taken"]
        )
        tied_df = joined_df.filter(needs_tiebreak).withColumn(
            tiebreak_column, xxhash64(to_json(struct("*")))
        )
        joined_df = joined_df.filter(~needs_tiebreak).union(
            with_row_numbers(
                tied_df, tiebreak_column, [stratum_column], [tiebreak_column]
            )
        )
    selected_at_cutoff = (rank == stratum["cutoff"]) & (
        col(tiebreak_column) < stratum["tied_taken"]
    )
    copies = stratum["certain_copies"] + when(
        (rank < stratum["cutoff"]) | selected_at_cutoff, 1
    ).otherwise(0)
    plan = struct(
        metadata["size"].alias("size"),
        stratum["source_size"].alias("source_size"),
        stratum["target"].alias("target"),
        copies.cast("int").alias("copies"),
    )
    return (
        joined_df.withColumn(plan_column, plan).drop(
            metadata_column, stratum_column, tiebreak_column
        ),
        plan_column,
    )


def _plan_strata(
    metadata_df: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute the guaranteed copies, inclusion rate and sample size for each source and band."""
    strata = metadata_df.groupBy(*_STRATUM_KEYS).agg(
        count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum("priority").alias("priorities"),
        F.sum(col("priority") * col("size")).alias("weighted_words"),
    )
    sizes = metadata_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    strata = join_groups(
        strata, compute_source_targets(sizes, weights, share, max_copies), ["source"]
    )

    copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    # At this rate, the expected sampled word count is the stratum's share of the remaining target.
    rate = (copies - floor(copies)) * coalesce(
        try_divide("words", "weighted_words"), col("documents") / col("priorities")
    )
    band_stats = struct(
        (rate * col("priorities")).alias("expected"),
        (col("weighted_words") / col("priorities")).alias("mean_size"),
        "documents",
    )
    longest_first = Window.partitionBy("source").orderBy(desc("band"))
    return strata.select(
        *_STRATUM_KEYS,
        "source_size",
        "target",
        floor(copies).alias("certain_copies"),
        rate.alias("chance_per_priority"),
        _last_sample_size(collect_list(band_stats).over(longest_first)).alias(
            "sample_size"
        ),
    )


def _last_sample_size(bands: Column) -> Column:
    """Round each band's expected sample size in order and return the size for the last band.

    The rounding residual, in words, is carried forward so that shorter documents compensate for it.
    """

    def round_with_carry(acc: Column, band: Column) -> Column:
        adjustment = coalesce(try_divide(acc["owing"], band["mean_size"]), lit(0))
        size = least(
            greatest(F.round(band["expected"] + adjustment), lit(0)), band["documents"]
        )
        residual = acc["owing"] + (band["expected"] - size) * band["mean_size"]
        return struct(size.alias("size"), residual.alias("owing"))

    initial = struct(lit(0.0).alias("size"), lit(0.0).alias("owing"))
    return aggregate(bands, initial, round_with_carry)["size"].cast("long")


def _compute_rank_cutoffs(metadata_df: DataFrame, strata: DataFrame) -> DataFrame:
    """Return each stratum's cutoff rank, the count of rows ``tied`` at it, and how many to select."""
    rank = _pareto_rank(col("draw"), col("priority") * col("chance_per_priority"))
    candidates = join_groups(
        metadata_df, strata.filter(col("sample_size") > 0), _STRATUM_KEYS
    )
    ranked_df = candidates.select(*_STRATUM_KEYS, "sample_size", rank.alias("cutoff"))
    numbered_df = with_row_numbers(ranked_df, "place", _STRATUM_KEYS, ["cutoff"])
    ties = numbered_df.groupBy(*_STRATUM_KEYS, "cutoff").agg(
        count("*").alias("tied"),
        F.max(col("sample_size") - col("place")).alias("tied_taken"),
    )
    return ties.filter(col("tied_taken").between(1, col("tied")))


def _pareto_rank(draw: Column, probability: Column) -> Column:
    probability = greatest(least(probability, lit(1 - _EPSILON)), lit(_EPSILON))
    return (draw / (1 - draw)) / (probability / (1 - probability))
