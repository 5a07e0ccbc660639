"""Parse and format delimited records with double-quoted fields.

``from_csv`` is unsuitable because it repairs malformed quoting and hides the field count, both
of which determine whether a message is valid. ``to_csv`` quotes more than necessary.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'{_QUOTED}|(?!")[^,\n]*+'


def quote_field(field: Column) -> Column:
    """Quote a field only if it contains a comma, a double quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(field, quote, F.lit('""')), quote)
    return F.when(any_of(map(field.contains, ',"\r\n')), quoted).otherwise(field)


def unquote_field(field: Column) -> Column:
    """If a field is quoted, strip the enclosing quotes and unescape the inner ones."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def join_record(fields: Iterable[Column]) -> Column:
    """Serialize non-null fields as a newline-terminated CSV record."""
    return F.concat(F.concat_ws(",", *map(quote_field, fields)), F.lit("\n"))


def split_record(text: Column) -> Column:
    """Split CSV text into fields, preserving quotes; null unless it is one well-formed record."""
    line = F.substring_index(text, "\n", 1)
    is_unquoted_line = ~text.contains('"') & (
        F.octet_length(text) - F.octet_length(line) <= 1
    )
    terminated = F.concat(F.regexp_replace(text, r"\r?\n\z", ""), F.lit(","))
    return F.when(is_unquoted_line, F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD}),)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),")),
    )


def split_semicolons(line: Column, count: int) -> Column:
    """Split at least the first ``count`` semicolon-delimited fields, if present, keeping quotes."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(f"({_QUOTED}|[^;]*+);")
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ";", count + 1))


def semicolon_field_count(line: Column) -> Column:
    """Count a line's semicolon-delimited fields, ignoring semicolons inside quoted fields."""
    without_quoted = F.regexp_replace(line, rf"(?<![^;]){_QUOTED}", "")
    return F.size(
        F.split(F.when(line.contains('"'), without_quoted).otherwise(line), ";")
    )
