"""Deterministic sampling for model training, with size limits independent of corpus size."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of

_LEVELS_PER_HALVING = 64
_ROW_OVERHEAD_BYTES = 64


def sample_by_id(
    df: DataFrame, count: int, distinct_id_count: int, salt: str
) -> DataFrame:
    """Return up to ``count`` rows with the smallest hashes of ``salt`` and ``id``.

    ``distinct_id_count`` may be approximate. It sets a hash threshold that prefilters to a few
    times ``count`` ids. Otherwise every partition would send ``count`` rows to the single task
    that applies the limit.
    """
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(salt), "id"), 1)
    threshold = 2.0**63 * (2 * count + 64) / max(distinct_id_count, 1)
    return df.filter(id_hash <= threshold).orderBy(id_hash, *df.columns).limit(count)


def bounded_sample(
    df: DataFrame, max_bytes: int, stratum: Column | None = None
) -> DataFrame:
    """Sample whole rows by ``text`` hash, up to ``max_bytes`` per stratum.

    Rows are hashed into fewer than 4,096 buckets of geometrically decreasing probability. Buckets
    are selected greedily, rarest first, skipping any that exceed the remaining byte budget. The
    limit is therefore strict, a stratum within budget is kept in full, and a large group of
    duplicates cannot crowd out other rows.
    """
    stratum = F.lit("") if stratum is None else stratum
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1) + 1.0
    bucket = F.floor(F.log2(text_hash) * _LEVELS_PER_HALVING)
    total_bytes = F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES)
    bucket_sizes = df.groupBy(stratum.alias("stratum"), bucket.alias("level")).agg(
        total_bytes
    )

    used_bytes, selected_buckets = Counter(), {}
    for name, bucket_id, byte_count in sorted(bucket_sizes.collect()):
        if used_bytes[name] + byte_count <= max_bytes:
            used_bytes[name] += byte_count
            selected_buckets.setdefault(name, []).append(bucket_id)
    predicates = [
        (stratum == name) & bucket.isin(ids) for name, ids in selected_buckets.items()
    ]
    return df.filter(any_of([F.lit(False), *predicates]))
