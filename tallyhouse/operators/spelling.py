"""Fuzzy matching of town names at edit distance 1 within a province, without a pairwise join.

Two names are one edit apart if and only if they are equal after masking one position. For an
insertion, the shorter name is aligned to the length of the longer one (the frame), leaving a gap
at that position. Names can thus be matched on blocking keys, each of which is shared by at most
one name per masked character.

Generating a key for every position would multiply the row count by the name length. Names are
instead shuffled with a whole half masked, which produces four rows per name regardless of how
many similar names exist. Each masked span is then narrowed within its task for as long as another
name shares its prefix and suffix. This loses no matches and never truncates a name.

When matching two lists, only the smaller one is replicated to the adjacent lengths. Each name in
the larger list produces one row, or two in a large province.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.validation import uppercase_names, filter_named_towns
from tallyhouse.workspace import broadcast_if_small, checkpoint, checkpoint_and_measure

_TASK_BYTES = 32 * 1024**2
_BUCKETS_PER_TASK = 64
_SPAN_OVERHEAD_BYTES = 64
_SPANS_PER_NAME = 4
_LARGEST_WHOLE_SHARE = 1 / 256
_MIN_SKEWED_BUCKET_SIZE = 64
_SKEW_SPLIT_FACTOR = 4
_INITIAL_SPLIT_FACTOR = 2
_SUBSEQUENT_SPLIT_FACTOR = 16
_BLOCKING_KEYS = ["province", "before", "after"]


def propose_registered_names(trimmed_df: DataFrame, records: DataFrame) -> DataFrame:
    """For each unregistered town, count the registered names one edit away and propose one."""
    town_keys = ["province", "town"]
    reported = uppercase_names(filter_named_towns(trimmed_df)).selectExpr(
        *town_keys, "false AS registered"
    )
    combined = reported.union(records.selectExpr(*town_keys, "true"))
    names = _checkpoint_names(
        combined.groupBy(*town_keys).agg(
            F.bool_or("registered").alias("registered"), F.count("*").alias("row_count")
        )
    )
    masked = checkpoint(
        _generate_masked_positions(
            names.drop("row_count"), "registered", two_lists=True
        )
    )
    join_keys = [*_BLOCKING_KEYS, "host_length"]
    candidates = masked.filter("registered").groupBy(
        *join_keys, F.col("blank").alias("offered_blank")
    )
    candidates = candidates.agg(
        F.count("*").alias("names"), F.min("town").alias("first_name")
    )
    # Deleting any character in a run of repeats yields the same name, so count that match once.
    matches = (
        masked.filter("NOT registered")
        .join(candidates, join_keys)
        .filter(
            "NOT (blank = 'gap' AND offered_blank = 'repeat') "
            "AND NOT (blank = 'repeat' AND offered_blank = 'gap')"
        )
    )
    proposals = matches.groupBy(*town_keys).agg(
        F.sum("names").alias("candidate_count"),
        F.min("first_name").alias("proposed_town"),
    )
    unregistered = names.filter("NOT registered").drop("registered")
    return unregistered.join(proposals, town_keys, "left").fillna(
        0, ["candidate_count"]
    )


def cluster_spellings(trimmed_df: DataFrame) -> DataFrame:
    """Cluster spellings linked by chains of single edits, with the most frequent as canonical."""
    by_town = uppercase_names(filter_named_towns(trimmed_df)).groupBy(
        "province", "town"
    )
    names = _checkpoint_names(
        by_town.agg(F.min("return_id").alias("vertex"), F.count("*").alias("row_count"))
    )
    # Names sharing a blocking key form a clique; a star gives the same connected components.
    hub = F.min("vertex").over(Window.partitionBy("lane", *_BLOCKING_KEYS))
    masked = _generate_masked_positions(names, side="vertex")
    links = checkpoint(masked.select(*names.columns, hub.alias("hub")))
    edges = links.selectExpr("vertex AS a", "hub AS b").filter("a <> b")

    components = broadcast_if_small(connected_components(edges))
    members = checkpoint(links.drop("hub").join(components, "vertex").distinct())
    clusters = members.groupBy("component").agg(
        F.expr("min(struct(-row_count, town)).town AS canonical_town"),
        F.count("*").alias("group_size"),
    )
    return members.join(broadcast_if_small(clusters), "component").select(
        "province", "town", "canonical_town", "row_count", "group_size"
    )


def _checkpoint_names(names: DataFrame) -> DataFrame:
    """Checkpoint with similar names sorted together, for better disk and shuffle compression."""
    return checkpoint(names.sortWithinPartitions("province", F.length("town"), "town"))


def _generate_masked_positions(
    names: DataFrame, side: str, two_lists: bool = False
) -> DataFrame:
    """Return a row per position where a name may be one edit from a name on another ``side``.

    ``before`` and ``after`` hold the prefix and suffix. ``blank`` classifies the masked position
    as a 'gap', a 'repeat' of the previous character, or any other 'letter'. Rows are partitioned
    by the hash bucket ``lane``, which is equal for rows with the same province, prefix and suffix.

    With ``two_lists``, ``side`` is a boolean column and rows match only within a ``host_length``.
    """
    byte_count, max_length = names.agg(
        F.sum(_span_bytes()), F.max(F.length("town"))
    ).first()
    max_span_width = math.ceil(((max_length or 0) + 1) / (2 * _INITIAL_SPLIT_FACTOR))
    if two_lists:
        spans = _expand_spans_for_insertions(
            _match_spans_to_larger_side(names, side, byte_count or 0)
        )
        max_span_width += 1
    else:
        initial_spans = _create_initial_spans(
            names, F.expr("array(length(town), length(town) + 1)")
        )
        spans = _repartition_by_bucket(
            _split_spans(initial_spans, 2), _SPANS_PER_NAME * (byte_count or 0)
        )
        spans = _filter_shared_spans(_split_spans(spans, _INITIAL_SPLIT_FACTOR), side)

    while max_span_width > 1:
        spans = _filter_shared_spans(
            _split_spans(spans, _SUBSEQUENT_SPLIT_FACTOR), side
        )
        max_span_width = math.ceil(max_span_width / _SUBSEQUENT_SPLIT_FACTOR)

    mask_types = {
        "gap": F.expr("frame > length(town)"),
        "repeat": F.expr(
            "start > 0 AND substr(town, start, 1) = substr(town, stop, 1)"
        ),
    }
    return spans.withColumns(
        {
            "before": _before(),
            "after": _text_after_span(),
            "blank": first_match(mask_types, otherwise="letter"),
        }
    )


def _match_spans_to_larger_side(
    names: DataFrame, side: str, byte_count: int
) -> DataFrame:
    """Return the spans shared by both lists, replicating only the smaller list.

    Names in the larger list use their own length as the frame. Names in the smaller list are
    replicated to the three lengths reachable by one edit. Spans are shuffled whole, but are halved
    first if their (province, frame) group would exceed a quarter of the target task size or a
    significant share of the total size.
    """
    flagged_bytes = names.filter(side).agg(F.sum(_span_bytes())).first()[0] or 0
    smaller_side_bytes = min(flagged_bytes, byte_count - flagged_bytes)
    is_smaller_side = (
        F.col(side) if smaller_side_bytes == flagged_bytes else ~F.col(side)
    )
    length = F.length("town")
    length_delta = is_smaller_side.cast("int")
    initial_spans = _create_initial_spans(
        names, F.sequence(length - length_delta, length + length_delta)
    ).filter("frame > 0")

    group_keys = ["province", "frame"]
    total_parts = 2 * _INITIAL_SPLIT_FACTOR
    total_bytes = total_parts * (byte_count + 2 * smaller_side_bytes)
    max_group_bytes = min(_TASK_BYTES // 4, _LARGEST_WHOLE_SHARE * total_bytes)
    group_sizes = initial_spans.groupBy(*group_keys).agg(
        (total_parts * F.sum(_span_bytes())).alias("load")
    )
    large_groups = broadcast_if_small(
        group_sizes.filter(F.col("load") > max_group_bytes)
    )

    pre_shuffle_parts = F.when(F.isnull("load"), 1).otherwise(2)
    spans = _split_spans(
        initial_spans.join(large_groups, group_keys, "left"), pre_shuffle_parts
    ).drop("load")
    spans = _repartition_by_bucket(spans, total_bytes)
    post_shuffle_parts = F.when(F.expr("stop - start = frame"), total_parts).otherwise(
        _INITIAL_SPLIT_FACTOR
    )
    return _filter_shared_spans(_split_spans(spans, post_shuffle_parts), side)


def _expand_spans_for_insertions(spans: DataFrame) -> DataFrame:
    """Expand each span to frames ``host_length`` and ``host_length + 1``, where its name fits.

    The last span is extended to cover the extra position.
    """
    return (
        spans.withColumnRenamed("frame", "host_length")
        .withColumn("frame", F.expr("explode(array(host_length, host_length + 1))"))
        .filter("frame - length(town) IN (0, 1)")
        .withColumn("stop", F.expr("IF(stop = host_length, frame, stop)"))
    )


def _repartition_by_bucket(spans: DataFrame, byte_count: int) -> DataFrame:
    """Repartition spans into tasks of bounded size by ``lane``, a hash bucket of the span key.

    Names with long common prefixes or suffixes, such as numbered districts, cause skew. If a
    bucket would exceed a quarter of the target task size, its spans are split until the unmasked
    text spreads them across buckets. A bucket holding only a few very long names is not treated
    as skewed, since splitting would only replicate them.
    """
    default_parallelism = spans.sparkSession.sparkContext.defaultParallelism
    while True:
        num_partitions = max(default_parallelism, math.ceil(byte_count / _TASK_BYTES))
        spans = spans.withColumn(
            "lane", F.pmod(_span_key(), F.lit(num_partitions * _BUCKETS_PER_TASK))
        )
        buckets = spans.filter("stop - start > 1").groupBy("lane")
        buckets = buckets.agg(
            F.sum(_span_bytes()).alias("load"), F.count("*").alias("spans")
        )
        is_skewed = (F.col("load") > _TASK_BYTES // 4) & (
            F.col("spans") >= _MIN_SKEWED_BUCKET_SIZE
        )
        skewed_buckets = checkpoint_and_measure(
            buckets.filter(is_skewed).drop("spans"), load=F.sum("load")
        )
        if skewed_buckets.facts.row_count == 0:
            return spans.repartition(num_partitions, "lane")
        parts = F.when(F.isnull("load"), 1).otherwise(_SKEW_SPLIT_FACTOR)
        spans = _split_spans(
            spans.join(skewed_buckets.lookup, "lane", "left"), parts
        ).drop("load")
        byte_count += (_SKEW_SPLIT_FACTOR - 1) * skewed_buckets.facts.load


def _filter_shared_spans(spans: DataFrame, side: str) -> DataFrame:
    """Keep the spans whose prefix and suffix also occur in a name on another ``side``.

    Matching names are already in the same bucket, so the window needs no shuffle.
    """
    key_window = Window.partitionBy("key", "lane")
    return (
        spans.withColumn("key", _span_key())
        .withColumn(
            "shared", F.min(side).over(key_window) != F.max(side).over(key_window)
        )
        .filter("shared")
        .drop("key", "shared")
    )


def _create_initial_spans(names: DataFrame, frame_lengths: Column) -> DataFrame:
    """Create a span masking the entire name for each of its ``frame_lengths``."""
    exploded = names.withColumn("frame", F.explode(frame_lengths))
    return exploded.withColumns({"start": F.lit(0), "stop": F.col("frame")})


def _split_spans(spans: DataFrame, parts: int | Column) -> DataFrame:
    """Split each span ``[start, stop)`` into at most ``parts`` spans of equal width."""
    step = F.ceil((F.col("stop") - F.col("start")) / parts).cast("int")
    return (
        spans.withColumn("step", step)
        .withColumn("start", F.expr("explode(sequence(start, stop - 1, step))"))
        .withColumn("stop", F.expr("least(start + step, stop)"))
        .drop("step")
    )


def _span_key() -> Column:
    return F.xxhash64("province", "frame", _before(), _text_after_span())


def _span_bytes() -> Column:
    return F.octet_length(F.concat_ws("", "province", "town")) + _SPAN_OVERHEAD_BYTES


def _before() -> Column:
    return F.expr("left(town, start)")


def _text_after_span() -> Column:
    return F.expr("right(town, frame - stop)")
