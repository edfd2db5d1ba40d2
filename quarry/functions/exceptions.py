"""Exception records from application-server log lines, as Spark SQL expressions.

The parsers are built as SQL expression text over a line expression, so the
same logic runs as DataFrame columns (``F.expr``) and as a temporary SQL
function callable from queries. Everything is native: string search, split,
higher-order ``filter`` and ``regexp_extract``.

Two line shapes are read:

keyed
    ``... <pkg>.<Category> - Type: n, ErrorDateTime: ..., ClassName: ..., MethodName: ...,
    SeverName: ..., WorkItemId: ..., Description: ...``; the category is the
    first configured name the line contains. The text from the category on is
    split on commas; each field is the text after ``Key:`` in the first piece
    holding it. With a single piece, all fields are null.
positional
    ``... )) %%f1%%f2...`` fields; 7, 8 and 9 are time, class and method, and
    field 13 is ``[server] exception: description Type-code: ...``.
"""

from __future__ import annotations

from collections.abc import Sequence

# Keyed fields: output column and the key that introduces it in the line (spelled as in the logs).
KEYED_FIELDS = [
    ("type", "Type"),
    ("error_time", "ErrorDateTime"),
    ("class_name", "ClassName"),
    ("method_name", "MethodName"),
    ("description", "Description"),
    ("server_name", "SeverName"),
]

DETAIL_FIELDS = ["type", "error_time", "class_name", "method_name", "description", "server_name"]
RECORD_FIELDS = ["exception"] + DETAIL_FIELDS

SEVERE = "SEVERE"


def sql_string(s: str) -> str:
    """A SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip(x: str) -> str:
    return f"trim(BOTH ' \\t\\n\\r\\u000c\\u000b' FROM {x})"


def first_category_sql(line: str, categories: Sequence[str]) -> str:
    """The first category, in list order, that the line contains; null when none."""
    if not categories:
        return "CAST(NULL AS STRING)"
    arr = ", ".join(sql_string(c) for c in categories)
    return f"get(filter(array({arr}), c_ -> instr({line}, c_) > 0), 0)"


def _once(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once per line."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _struct(fields: dict[str, str]) -> str:
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"


def keyed_record_sql(line: str, category: str) -> str:
    """The record of ``line`` read from the first occurrence of ``category``; details null if nothing follows a comma."""
    fields = {"exception": category}
    for col, key in KEYED_FIELDS:
        tag = sql_string(key + ":")
        piece = f"get(filter(pieces_, p_ -> instr(p_, {tag}) > 0), 0)"
        value = _strip(_once(piece, "k_", f"substr(k_, instr(k_, {tag}) + {len(key) + 1})"))
        fields[col] = f"CASE WHEN size(pieces_) > 1 THEN {value} END"
    ordered = {k: fields[k] for k in RECORD_FIELDS}
    return _once(f"split(substr({line}, instr({line}, {category})), ',', -1)", "pieces_", _struct(ordered))


def positional_record_sql(line: str) -> str:
    """The record of ``line`` in the positional layout, or null when it does not have that shape."""
    bracket = "'(?s)^\\\\s*\\\\[([^\\\\]]*)\\\\](.*)$'"
    type_text = _strip("substring_index(substr(tail_, instr(tail_, 'Type-') + 5), ':', 1)")
    record = _struct({
        "exception": _strip("substring_index(rest_, ':', 1)"),
        "type": f"CASE WHEN instr(tail_, 'Type-') > 0 THEN {type_text} END",
        "error_time": _strip("get(cells_, 7)"),
        "class_name": _strip("get(cells_, 8)"),
        "method_name": _strip("get(cells_, 9)"),
        "description": _strip("CASE WHEN instr(tail_, 'Type-') > 0 THEN substr(tail_, 1, instr(tail_, 'Type-') - 1) ELSE tail_ END"),
        "server_name": _strip(f"regexp_extract(get(cells_, 13), {bracket}, 1)"),
    })
    tail = "CASE WHEN instr(rest_, ':') > 0 THEN substr(rest_, instr(rest_, ':') + 1) END"
    found = _once(f"regexp_extract(get(cells_, 13), {bracket}, 2)", "rest_", _once(tail, "tail_", record))
    return _once(f"split(substr({line}, instr({line}, '))') + 2), '%%', -1)", "cells_",
                 f"CASE WHEN instr({line}, '))') > 0 AND get(cells_, 13) RLIKE {bracket} THEN {found} END")


def exception_word_sql(line: str) -> str:
    """The line mentions ``exception`` or ``Exception``."""
    return f"(instr({line}, 'exception') > 0 OR instr({line}, 'Exception') > 0)"


def record_sql(line: str, categories: Sequence[str]) -> str:
    """A struct of the seven record fields, or null when the line yields no record.

    SEVERE lines only; the keyed reading when a category matches (first in
    list order), else the positional reading when the line mentions an
    exception and has the positional shape.
    """
    reading = _once(first_category_sql(line, categories), "category_",
                    f"CASE WHEN category_ IS NOT NULL THEN {keyed_record_sql(line, 'category_')} "
                    f"WHEN {exception_word_sql(line)} THEN {positional_record_sql(line)} END")
    return f"CASE WHEN instr({line}, '{SEVERE}') > 0 THEN {reading} END"


def summary_sql(line: str, category: str | None) -> str:
    """One-line summary of a complete record for one category, else null.

    The seven fields joined by ``', '`` when all six detail fields are present.
    """
    rec = record_sql(line, [category] if category else [])
    parts = ", ".join(f"r_.{k}" for k in RECORD_FIELDS)
    complete = " AND ".join(f"r_.{k} IS NOT NULL" for k in DETAIL_FIELDS)
    return (f"transform(array({rec}), r_ -> CASE WHEN r_ IS NOT NULL AND {complete} "
            f"THEN concat_ws(', ', {parts}) END)[0]")
