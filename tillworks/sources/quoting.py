"""Quoting helpers for Spark SQL identifiers and literals."""

import re
from collections.abc import Mapping


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string(text: str) -> str:
    """Quote `text` as a SQL string literal, also escaping Spark's ${variable} substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def format_properties(properties: Mapping[str, str]) -> str:
    """Format key-value pairs as a parenthesized list for OPTIONS or TBLPROPERTIES."""
    return (
        "("
        + ", ".join(
            f"{quote_string(key)} = {quote_string(value)}"
            for key, value in properties.items()
        )
        + ")"
    )
