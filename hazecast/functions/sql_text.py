"""Spark SQL string builders for expressions too large to build with the Column API."""

import math
from collections.abc import Sequence


def quoted_name(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a SQL double literal that round-trips exactly, including NaN and infinity."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string_literal(text: str) -> str:
    """Hex-encode a SQL string so quotes, backslashes and parser settings cannot affect it."""
    return f"string(X'{text.encode().hex()}')"


def balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
