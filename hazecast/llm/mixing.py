"""Mix sources according to target weights, using built-in Spark functions.

Documents are sorted by a pseudo-random hash key within each source. A source's budget is filled
with full passes (epochs), followed by a prefix of that order, truncated at the exact word. The keys
are uniform, so equal-width key ranges partition a source of any size evenly without sampling. The
prefix sum is the running sum within a range plus the totals of the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.llm.corpus import WORD_PATTERN, sanitize_text
from hazecast.llm.steps import range_sort, pin_and_clean_shuffle

_RANGES_PER_TASK = 4

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, delimited by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("bigint")


def plan_mixture(
    df: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row (``doc_id``, ``source``, ``size``) to include in a mixture.

    A budget of ``total`` times the sum of all sizes is allocated to the sources by ``weights``:
    either a mapping, in which missing sources have weight 0, or a sequence assigned round-robin to
    the sources in code point order. Each target is capped at ``max_epochs`` times its source's
    size, and the excess is redistributed. Each source contributes exactly its target, rounded down.

    Returns all rows and columns, with ``source_size``, ``target`` and ``taken`` added or replaced.
    At most one row per source is partially included. A null source is a separate source that sorts
    last, and a null size counts as 0. Rows with the same id (including null) are selected
    consecutively. The result depends on ``seed`` but not on row order or partitioning.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = df.select(
        F.struct("*").alias("row"),
        # Keep this key non-null so that the join and the window below share one shuffle.
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("null")).alias("group"),
        F.shiftright(
            key, 64 - (_RANGES_PER_TASK * n_partitions - 1).bit_length()
        ).alias("range"),
        key.alias("key"),
        F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
    )
    ranges = pin_and_clean_shuffle(
        keyed.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    sources = ranges.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = range_sort(sources, "group").withColumn("weight", _source_weight(weights))
    targets = sources.select(
        "group", "source_size", _allocate_target_size(sources, total, max_epochs)
    )
    source_window = Window.partitionBy("group").orderBy("range")
    offsets = ranges.select(
        "group", "range", _preceding_size_sum(source_window).alias("range_start")
    )

    range_window = Window.partitionBy("group", "range").orderBy("key", "size")
    budget = F.floor(F.col("target") + 1e-6)
    epoch_size = F.greatest("source_size", F.lit(1))
    remaining = (
        budget % epoch_size - F.col("range_start") - _preceding_size_sum(range_window)
    )
    epochs = F.call_function("div", budget, epoch_size)
    sampled_size = epochs * F.col("size") + F.least(
        "size", F.greatest(remaining, F.lit(0))
    )
    passthrough = F.col("row").dropFields("source_size", "target", "taken")
    return (
        keyed.join(
            offsets.join(targets, "group").hint("shuffle_hash"), ["group", "range"]
        )
        .select(
            passthrough.alias("row"),
            "source_size",
            "target",
            sampled_size.alias("taken"),
        )
        .select("row.*", "source_size", "target", "taken")
    )


def apply_mixture_plan(plan: DataFrame) -> DataFrame:
    """Expand a mixture plan into one row per sampled copy. Sizes must come from ``word_count``.

    The last copy of a partially included row has its ``text`` truncated after the last sampled
    word. Rows with nothing sampled, including those without words, are dropped.
    """
    size = F.col("size")
    sampled_size = F.col("taken")
    n_words = F.col("words")
    offsets = F.sequence(F.lit(0), sampled_size - 1, size)
    copy_sizes = F.transform(
        offsets, lambda offset: F.least(size, sampled_size - offset)
    )
    text = F.col("row.text")
    suffix = F.element_at(F.split(text, WORD_PATTERN, (n_words + 1).cast("int")), -1)
    truncated = F.when(
        n_words < F.col("row.size"), F.left(text, F.length(text) - F.length(suffix))
    )
    return (
        plan.where(sampled_size > 0)
        .select(F.struct("*").alias("row"), F.explode(copy_sizes).alias("words"))
        .select(F.col("row").withField("text", truncated.otherwise(text)).alias("row"))
        .select("row.*")
    )


def _preceding_size_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        "size"
    )


def _source_weight(weights: Weights) -> Column:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return F.lit(values)[(F.col("position") % len(values)).cast("int")]
    group_keys = F.lit(
        ["null" if source is None else f"+{source}" for source in weights]
    )
    return F.coalesce(
        F.map_from_arrays(group_keys, F.lit(values))[F.col("group")], F.lit(0.0)
    )


def _allocate_target_size(
    sources: DataFrame, total: float, max_epochs: float
) -> Column:
    """Allocate targets by water-filling: scale up the weights until no more sources are capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * scale >= cap
        n_capped, corpus_size, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(weight * scale, cap).alias("target")
        scale = max(scale, (total * corpus_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped
