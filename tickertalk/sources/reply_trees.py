"""Flatten the nested replies of an exported thread into individual JSON objects.

Spark schemas cannot be recursive, and unnesting one level per job would read the tree once per level.
This step therefore runs in Python on the executors. Spark validates the JSON beforehand and parses
the flattened elements into typed columns afterwards.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa

from tickertalk.functions.numbers import SCIENTIFIC
from tickertalk.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_LONGEST_INTEGER = len(str(-(2**63)))
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|([\[{])|([\]}])')


def cut_batches(
    batches: Iterator[pa.RecordBatch], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode each thread into one row per tree element, with its `line`, `position` and `kept` validity flag."""
    for batch in batches:
        elements = [
            (row_index, element, position, is_valid)
            for row_index, line in enumerate(batch.column("line"))
            for position, (element, is_valid) in enumerate(
                flatten_thread(line.as_py(), required)
            )
        ]
        if elements:
            row_indices, *new_cols = map(pa.array, zip(*elements))
            passthrough = batch.drop_columns("line").take(row_indices)
            yield pa.record_batch(
                [*passthrough.columns, *new_cols],
                [*passthrough.column_names, "line", "position", "kept"],
            )


def flatten_thread(line: str, required: Sequence[str]) -> Iterator[tuple[str, bool]]:
    """Yield each element's scalar attributes as JSON with a validity flag, in document order.

    An element is valid if it and all of its ancestors have the `required` attributes.
    """
    stack = _get_child_entries(_decode_json(line).get("comments"), True)
    while stack:
        element, ancestors_valid = stack.pop()
        node = element if isinstance(element, dict) else {"value": element}
        scalars = {
            name: value
            for name, value in node.items()
            if not isinstance(value, (dict, list))
        }
        is_valid = ancestors_valid and all(
            _is_attribute_present(name, scalars.get(name)) for name in required
        )
        yield json.dumps(scalars), is_valid
        stack += _get_child_entries(node.get("replies"), is_valid)


def _get_child_entries(elements: Any, ancestors_valid: bool) -> list[tuple[Any, bool]]:
    return (
        [(element, ancestors_valid) for element in reversed(elements)]
        if isinstance(elements, list)
        else []
    )


def _is_attribute_present(attribute: str, value: Any) -> bool:
    if attribute == "created":
        return re.fullmatch(SCIENTIFIC, str(value)) is not None and math.isfinite(
            float(str(value))
        )
    return value is not None


def _parse_json_integer(digits: str) -> int | str:
    """Parse an integer, leaving values too long for a bigint as strings to avoid Python's integer digit limit."""
    return int(digits) if len(digits) <= _LONGEST_INTEGER else digits


def _decode_json(text: str) -> Any:
    try:
        return json.loads(text, parse_int=_parse_json_integer)
    except RecursionError:
        return _decode_json_iteratively(text)


def _decode_json_iteratively(text: str) -> Any:
    """Decode arrays and objects bottom-up, using `NaN` (not valid JSON) as a placeholder for decoded children."""
    fragments, children, stack, cursor = [], [], [], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        open_bracket, close_bracket = token.groups()
        if open_bracket:
            fragments += [text[cursor : token.start()], "NaN"]
            stack.append((fragments, children))
            fragments, children, cursor = [], [], token.start()
        elif close_bracket:
            children.reverse()
            node_json = "".join(fragments) + text[cursor : token.end()]
            value = json.loads(
                node_json,
                parse_int=_parse_json_integer,
                parse_constant=lambda _, pending=children: pending.pop(),
            )
            (fragments, children), cursor = stack.pop(), token.end()
            children.append(value)
    return children[0]
