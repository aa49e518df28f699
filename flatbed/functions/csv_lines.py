"""Split CSV lines with an unknown number of fields, which ``from_csv`` doesn't support."""

from __future__ import annotations

from flatbed.functions.sql_text import literal

_QUOTED_FIELD = r'"(?:[^"\\]++|\\[\s\S])*+"'
_FIELD_AFTER_COMMA = literal(rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
_FULLY_QUOTED_FIELD = literal(rf"\A{_QUOTED_FIELD}\z")
_ESCAPED_QUOTE = literal('\\"')


def split_csv_sql(line_expr: str) -> str:
    """Build SQL that splits the CSV line in ``line_expr`` into an array of fields.

    Fields are comma-delimited and may be double-quoted, with embedded quotes escaped by a
    backslash. Empty fields become null. Quotes that don't enclose a whole field are preserved.
    """
    return f"""
        transform(
            regexp_extract_all(concat(',', {line_expr}), {_FIELD_AFTER_COMMA}, 1),
            field -> CASE
                WHEN field IN ('', '""') THEN NULL
                WHEN field RLIKE {_FULLY_QUOTED_FIELD}
                    THEN replace(substr(field, 2, length(field) - 2), {_ESCAPED_QUOTE}, '"')
                ELSE field END)"""
