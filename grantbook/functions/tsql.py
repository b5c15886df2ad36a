"""Render T-SQL templates from column values, escaping string literals and bracketed identifiers."""

from __future__ import annotations

import re

from grantbook.functions.expressions import text_literal

_PLACEHOLDER = re.compile(r"\{(\w+)\}")
_CLOSING_DELIMITERS = {"'": "'", "[": "]"}


def render(template: str, **substitutions: str) -> str:
    """Build a Spark SQL expression that renders ``template`` for each row.

    ``{x}`` is replaced by the expression ``substitutions[x]``, defaulting to column ``x``. To prevent SQL
    injection, single quotes are doubled inside ``'{x}'`` and closing brackets are doubled inside ``[{x}]``.
    The result is null if any value is null.
    """
    tokens = _PLACEHOLDER.split(template)
    literals = tokens[0::2]
    placeholders = tokens[1::2]
    concat_args = [text_literal(literals[0])]
    for prefix, placeholder, suffix in zip(literals, placeholders, literals[1:]):
        value_expr = substitutions.get(placeholder, placeholder)
        delimiter = _CLOSING_DELIMITERS.get(prefix[-1:])
        if delimiter and suffix.startswith(delimiter):
            value_expr = f"replace({value_expr}, {text_literal(delimiter)}, {text_literal(delimiter * 2)})"
        concat_args += [value_expr, text_literal(suffix)]
    return f"concat({', '.join(concat_args)})"


def render_optional(template: str, **substitutions: str) -> str:
    """Render an optional clause like :func:`render`, but produce an empty string if any value is null."""
    return f"coalesce({render(template, **substitutions)}, '')"
