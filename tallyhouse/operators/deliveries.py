"""Fingerprint deliveries of returns to detect duplicate deliveries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased
from tallyhouse.functions.numbers import wide


@dataclass(frozen=True)
class Delivery:
    """A delivery's ID range and ``name``, which is derived from an order-independent row hash."""

    name: str
    first_id: int
    last_id: int

    @classmethod
    def of(cls, df: DataFrame) -> "Delivery":
        """Build a delivery from a DataFrame with a ``return_id``. Triggers a separate scan."""
        return cls.from_facts(
            with_delivery_metadata(df)
            .agg(*aliased(**delivery_metadata_aggregates()))
            .first()
        )

    @classmethod
    def from_facts(cls, metadata: Row) -> "Delivery":
        """Build a delivery from a row of aggregated delivery metadata."""
        name = f"rows{metadata.digest or 0}"
        return cls(name, metadata.first_return_id or 0, metadata.last_return_id or 0)


def with_delivery_metadata(df: DataFrame) -> DataFrame:
    """Add digest and ID range columns, treating each row as a single-row delivery."""
    digest = wide(F.xxhash64(*df.columns))
    return_id = F.col("return_id")
    return df.withColumns(
        {"digest": digest, "first_return_id": return_id, "last_return_id": return_id}
    )


def delivery_metadata_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that merge delivery metadata.

    They can be applied in one or several stages, so they can be added to existing aggregations.
    """
    return {
        "digest": F.sum("digest"),
        "first_return_id": F.min("first_return_id"),
        "last_return_id": F.max("last_return_id"),
    }
