"""Data profiling for raw returns: column statistics and data quality checks."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, first_match, stack_rows
from tallyhouse.functions.frames import unpivot_columns, count_rows, create_literal_df
from tallyhouse.functions.numbers import (
    doubling_bucket,
    is_decimal,
    is_digits,
    is_missing,
    parse_integer,
    quotient,
)
from tallyhouse.functions.records import semicolon_field_count
from tallyhouse.functions.text import BYTE_ORDER_MARK, is_blank, trim_name
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.operators.statistics import describe_frequencies, count_frequencies
from tallyhouse.operators.validation import has_status, cast_counts
from tallyhouse.schema import (
    COUNT_COLUMNS,
    FIELDS,
    FILE_HEADER,
    DIGITS_ONLY_COLUMNS,
    NAME_COLUMNS,
)
from tallyhouse.workspace import broadcast_if_small

# Statuses retained after each cleaning stage.
CLEANING_STAGES = {
    "typed": ("unbalanced", "zero", "clean"),
    "balanced": ("zero", "clean"),
    "clean": ("clean",),
}
# Ordered from narrowest to widest. A column gets the widest type that any of its values needs.
INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def describe_counts(raw_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics over the integer values of each count column."""
    freq_df = count_frequencies(
        unpivot_columns(cast_counts(raw_df), COUNT_COLUMNS), ["column_name"]
    )
    return _describe_all_groups(freq_df, {"column_name": COUNT_COLUMNS})


def describe_cleaning_stages(classified_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each count column after each cleaning stage.

    The stages are nested, so frequencies are computed once per status and reused across stages.
    """
    typed_df = classified_df.filter(has_status(*CLEANING_STAGES["typed"]))
    freq_df = count_frequencies(
        unpivot_columns(typed_df, COUNT_COLUMNS, ["status"]), ["status", "column_name"]
    )
    stages = {
        stage: {"is_in": has_status(*statuses)}
        for stage, statuses in CLEANING_STAGES.items()
    }
    stage_freq_df = freq_df.select(
        "column_name", "value", "frequency", stack_rows("stage", stages)
    )
    groups = {"stage": list(CLEANING_STAGES), "column_name": COUNT_COLUMNS}
    return _describe_all_groups(stage_freq_df.filter("is_in"), groups)


def describe_segments(typed_df: DataFrame, segments: Mapping[str, Column]) -> DataFrame:
    """Compute summary statistics per segment, assigning each row to the first that it matches."""
    segmented_df = typed_df.withColumn("segment", first_match(segments)).dropna(
        subset="segment"
    )
    freq_df = count_frequencies(
        unpivot_columns(segmented_df, COUNT_COLUMNS, ["segment"]),
        ["segment", "column_name"],
    )
    return _describe_all_groups(
        freq_df, {"segment": list(segments), "column_name": COUNT_COLUMNS}
    )


def _describe_all_groups(
    freq_df: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute statistics for every combination of group labels, including empty groups."""
    keys = list(groups)
    all_groups_df = create_literal_df(
        freq_df.sparkSession, keys, itertools.product(*groups.values())
    )
    return all_groups_df.join(describe_frequencies(freq_df, keys), keys, "left").fillna(
        0, ["value_count"]
    )


def describe_text(raw_df: DataFrame) -> DataFrame:
    """Return the value count, distinct count and most frequent value of each field."""
    freq_df = count_frequencies(unpivot_columns(raw_df, FIELDS), ["column_name"])
    stats_df = freq_df.groupBy("column_name").agg(
        F.sum("frequency").alias("value_count"),
        F.count("*").alias("distinct_count"),
        F.expr("min(struct(-frequency, value)).value AS top_value"),
        F.max("frequency").alias("top_count"),
    )
    all_fields_df = create_literal_df(raw_df.sparkSession, ["column_name"], zip(FIELDS))
    return all_fields_df.join(stats_df, "column_name", "left").fillna(0)


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-missing values per file and field."""
    file_stats_df = raw_df.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        *(F.max(_type_index(field)).alias(f"{field}_type") for field in FIELDS),
        *(F.count_if(~is_missing(field)).alias(f"{field}_present") for field in FIELDS),
    )
    field_stats = {
        field: {
            "type_index": F.col(f"{field}_type"),
            "present_count": F.col(f"{field}_present"),
        }
        for field in FIELDS
    }
    inferred_type = F.get(F.lit(list(INFERRED_TYPES)), F.col("type_index")).alias(
        "inferred_type"
    )
    return file_stats_df.select(
        "source_file", "row_count", stack_rows("column_name", field_stats)
    ).select("source_file", "column_name", inferred_type, "row_count", "present_count")


def _type_index(field: str) -> Column:
    is_integer = F.isnotnull(parse_integer(field))
    return (
        F.when(is_missing(field), 0)
        .when(is_integer, 1)
        .when(is_decimal(field), 2)
        .otherwise(3)
    )


def count_cell_kinds(raw_df: DataFrame) -> DataFrame:
    """Count the missing, digits-only and other values in each count column."""
    totals_df = raw_df.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(is_missing(column)).alias(f"{column}_missing")
            for column in COUNT_COLUMNS
        ),
        *(
            F.count_if(is_digits(column)).alias(f"{column}_digits")
            for column in COUNT_COLUMNS
        ),
    )
    cell_counts = {
        column: {
            "missing_cells": F.col(f"{column}_missing"),
            "digit_cells": F.col(f"{column}_digits"),
        }
        for column in COUNT_COLUMNS
    }
    return (
        totals_df.select("row_count", stack_rows("column_name", cell_counts))
        .withColumn("other_cells", F.expr("row_count - missing_cells - digit_cells"))
        .drop("row_count")
    )


def find_dirty_cells(raw_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell in the digits-only columns, with its text as ``token``."""
    cells_df = unpivot_columns(
        raw_df, DIGITS_ONLY_COLUMNS, ["return_id", "source_file"]
    )
    return cells_df.filter(~is_digits("value")).withColumnRenamed("value", "token")


def summarize_tokens(dirty_cells_df: DataFrame) -> DataFrame:
    """Return the frequency and first occurrence of each distinct token per column."""
    aggs = aliased(cell_count=F.count("*"), first_return_id=F.min("return_id"))
    return dirty_cells_df.groupBy("column_name", "token").agg(*aggs)


def with_token_counts(dirty_cells_df: DataFrame) -> DataFrame:
    """Annotate each dirty cell with the number of cells and files containing the same token."""
    per_file_df = count_rows(
        dirty_cells_df, F.col("token").alias("same_token"), "source_file"
    )
    token_counts_df = per_file_df.groupBy("same_token").agg(
        *aliased(token_cells=F.sum("row_count"), token_files=F.count("*"))
    )
    return dirty_cells_df.join(
        broadcast_if_small(token_counts_df), F.expr("token <=> same_token")
    ).select("return_id", "column_name", "token", "token_cells", "token_files")


def count_name_lengths(raw_df: DataFrame) -> DataFrame:
    """Count rows by raw and trimmed length for each name column."""
    lengths = aliased(
        raw_length=F.length("value"), trimmed_length=F.length(trim_name("value"))
    )
    return count_rows(
        unpivot_columns(raw_df, NAME_COLUMNS).fillna(""), "column_name", *lengths
    )


def compute_histograms(raw_df: DataFrame) -> DataFrame:
    """Compute a histogram of each count column's integers, using buckets that double in width."""
    values_df = unpivot_columns(cast_counts(raw_df), COUNT_COLUMNS).dropna()
    return values_df.groupBy(
        "column_name", doubling_bucket("value").alias("bucket_start")
    ).agg(
        *aliased(
            value_count=F.count("*"), min_value=F.min("value"), max_value=F.max("value")
        )
    )


def downsample_counts(raw_df: DataFrame, max_buckets: int = 200) -> DataFrame:
    """Downsample each count column, in input order, to at most ``max_buckets`` equal-size buckets.

    The per-bucket min and max preserve every spike that a full-resolution plot would show. Only
    the ids are sorted, to find the bucket boundaries.
    """
    ids_df = raw_df.select("return_id", F.lit(1).alias("rows"))
    bucket = quotient(F.col("rows_before") * max_buckets, F.col("rows_total"))
    numbered_df = add_running_totals(ids_df, [], ["return_id"], ["rows"])
    boundaries_df = numbered_df.groupBy(bucket).agg(F.min("return_id"))
    start_ids = sorted(start_id for _, start_id in boundaries_df.collect()) or [0]
    bucketed_df = cast_counts(raw_df).withColumn(
        "from_return_id", F.expr(_build_bucket_start_sql(start_ids))
    )
    values_df = unpivot_columns(bucketed_df, COUNT_COLUMNS, ["from_return_id"]).dropna()
    return values_df.groupBy("column_name", "from_return_id").agg(
        F.count("*").alias("value_count"),
        *aliased(
            min_value=F.min("value"), mean=F.avg("value"), max_value=F.max("value")
        ),
    )


def _build_bucket_start_sql(start_ids: Sequence[int]) -> str:
    """Build SQL that binary-searches the sorted ids for the largest one <= ``return_id``."""
    if len(start_ids) == 1:
        return f"{start_ids[0]}L"
    middle = len(start_ids) // 2
    left_sql = _build_bucket_start_sql(start_ids[:middle])
    right_sql = _build_bucket_start_sql(start_ids[middle:])
    return f"IF(return_id < {start_ids[middle]}L, {left_sql}, {right_sql})"


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Check that each file starts with the standard header and count its other lines by class.

    All lines are counted in one pass, then the first line is subtracted from its class.
    """
    text = F.col("line_text")
    line_classes = (
        "blank_lines",
        "header_copies",
        "short_lines",
        "long_lines",
        "regular_lines",
    )
    field_count = F.col("field_count")
    class_index = (
        F.when(is_blank(text), 0)
        .when(text == FILE_HEADER, 1)
        .when(field_count < len(FIELDS), 2)
        .when(field_count > len(FIELDS), 3)
        .otherwise(4)
    )
    classified_df = lines_df.withColumn("field_count", semicolon_field_count(text))
    classified_df = classified_df.withColumn("class_index", class_index)

    def count_body_lines(index: int) -> Column:
        includes_first_line = F.min_by("class_index", "line_id") == index
        return F.count_if(F.col("class_index") == index) - includes_first_line.cast(
            "int"
        )

    is_header = text.isin(FILE_HEADER, BYTE_ORDER_MARK + FILE_HEADER)
    return classified_df.groupBy("source_file").agg(
        F.min_by(is_header, "line_id").alias("header_ok"),
        F.count("*").alias("line_count"),
        *(
            count_body_lines(index).alias(name)
            for index, name in enumerate(line_classes)
        ),
    )
