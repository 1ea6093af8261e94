"""Helpers for parsing strings into typed values and quoting SQL identifiers and literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for the accepted format of each data type in text files.
TYPE_PATTERNS = {
    "bigint": "^[+-]?[0-9]++$",
    "double": "^[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?$",
    "timestamp": "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def quote_name(name: str) -> str:
    """Quote a column name, or one part of a table name, as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote each part of a qualified table or database name."""
    return ".".join(quote_name(part) for part in name.split("."))


def quote_text(text: str | None) -> str:
    """Quote a string as a SQL literal, mapping None to NULL."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_parse_sql(column: str, type_name: str) -> str:
    """Build SQL that casts a string column to `type_name`, returning null for malformed values.

    Spark's casts alone are too lenient: they accept '12f' and '0x1p3' as doubles and '2025' as a
    timestamp, which would turn meter faults into plausible values. The numeric guards reject only
    those extra formats and are much cheaper than a regex. Timestamps are parsed as UTC.
    """
    quoted_col = cast_input = quote_name(column)
    match type_name:
        case "int" | "bigint":
            is_invalid = f"contains({quoted_col}, ' ') OR contains({quoted_col}, '\t')"
        case "double":
            # Java allows one type suffix, so appending 'd' rejects values that already have one.
            is_invalid = f"contains({quoted_col}, 'x') OR contains({quoted_col}, 'X')"
            cast_input = f"concat({quoted_col}, 'd')"
        case "timestamp":
            is_invalid = f"{quoted_col} NOT RLIKE '{TYPE_PATTERNS[type_name]}'"
            cast_input = f"concat({quoted_col}, 'Z')"
        case _:
            is_invalid = "false"
    return f"if({is_invalid}, NULL, try_cast({cast_input} AS {type_name}))"


def normalize_id(text: Column | str) -> Column:
    """Trim and uppercase a manually entered ID, returning null if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", F.upper(trimmed))


def decode_path(path: Column) -> Column:
    """Decode a percent-encoded file path reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
