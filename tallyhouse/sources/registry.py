"""Read and parse the official town registry, stored as pages of nested JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.numbers import salvage_digits
from tallyhouse.sources.datasets import TABLE_SCHEMAS, is_table

# JSON keys of a registry record: ID, town, province and region.
RECORD_KEYS = ("_id", "Comune", "Provincia", "Regione")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_registry_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from a ``.parquet`` table of saved responses, or from one JSON file per page.

    A file's ``page_id`` is the number in its name, or 0 if there is none.
    """
    if is_table(path):
        return spark.read.schema(TABLE_SCHEMAS["registry_pages"]).parquet(path)
    files = spark.read.text(path, wholetext=True)
    return files.select(salvage_digits("_metadata.file_name"), "value").toDF(
        "page_id", "body"
    )


def with_records(pages: DataFrame, keys: Sequence[str] = RECORD_KEYS) -> DataFrame:
    """Parse each page into a ``records`` column, keeping only the fields in ``keys``.

    The column is null for truncated pages, invalid JSON and error responses without a result.
    Array elements that are not objects become null without affecting the other records.
    """
    record_type = f"struct<{', '.join(f'{key}: string' for key in keys)}>"
    # One mistyped element fails the typed parse. Only those pages are parsed again as variants.
    fallback_records = _parse_records("variant").try_cast(f"array<{record_type}>")
    return compute_once(
        pages, records=F.coalesce(_parse_records(record_type), fallback_records)
    )


def _parse_records(element_type: str) -> Column:
    page_type = f"struct<result: struct<records: array<{element_type}>>>"
    # from_json stops after the first value and would miss trailing garbage. Wrapping the body in
    # an envelope forces the parser to consume all of it to reach the "closed" flag.
    envelope = F.concat(F.lit('{"pages": ['), "body", F.lit('], "closed": true}'))
    schema = f"pages array<{page_type}>, closed boolean, corrupt string"

    def extract_if_valid(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"]
            & F.isnull(parsed["corrupt"])
            & (F.size(parsed["pages"]) == 1)
        )
        return F.when(is_valid, parsed["pages"][0]["result"]["records"])

    # Bind the result through transform so the body is parsed once for all four references.
    return F.transform(
        F.array(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]
