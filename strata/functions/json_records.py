"""Splitting JSON array text into records and matching records to the 16 fields.

Spark's JSON reader accepts text after the array and rewrites numbers, so arrays are split by a strict
parser in Arrow batches. Every value keeps the text that it was served as.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from strata.schemas import RAW_SCHEMA, RECORD_FIELDS
from strata.session import ship_package

_SPACE = re.compile(r"[ \t\n\r]*")
#: Half of a character that takes two `\\u` escapes; no UTF-8 text can hold it.
_UNPAIRED = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A number as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} isn't JSON")


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)


def parse_json(text: str) -> object:
    """The value of a strict JSON text; ValueError for anything else, nesting too deep to read included."""
    try:
        return _DECODER.decode(text)
    except RecursionError as error:
        raise ValueError("nested too deep") from error


def split_array(text: str | bytes | None) -> list[str] | None:
    """The source text of each element; None unless the text is one valid JSON array, in UTF-8 where
    it comes as bytes."""
    if text is None:
        return None
    if isinstance(text, bytes):
        try:
            text = text.decode()
        except UnicodeDecodeError:
            return None
    skip = lambda i: _SPACE.match(text, i).end()
    at, found = skip(0), []
    if text[at : at + 1] != "[":
        return None
    at = skip(at + 1)
    try:
        while found or text[at : at + 1] != "]":
            _, end = _DECODER.raw_decode(text, at)
            found.append(text[at:end])
            at = skip(end)
            if text[at : at + 1] != ",":
                break
            at = skip(at + 1)
    except (ValueError, RecursionError):
        return None
    return found if text[at : at + 1] == "]" and skip(at + 1) == len(text) else None


def split_arrays(texts: pa.Array) -> pa.Array:
    """`split_array` of each text. Only one text's elements are held as Python strings at a time."""
    kind = pa.list_(pa.string())
    return pa.concat_arrays([pa.array([], kind), *(pa.array([split_array(t.as_py())], kind) for t in texts)])


def _as_text(value: object) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_as_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_text, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def match_record(element: str | None) -> dict[str, str | None] | None:
    """The 16 fields of an object's text, each as text; None for anything but an object.

    An unpaired surrogate escape becomes the replacement character U+FFFD.
    """
    try:
        record = parse_json(element or "")
    except ValueError:
        return None
    if not isinstance(record, dict):
        return None
    plain = lambda v: v if v is None else _UNPAIRED.sub("\ufffd", v if isinstance(v, str) else _as_text(v))
    return {f: plain(record.get(f)) for f in RECORD_FIELDS}


def json_array_elements(text: Column) -> Column:
    """Elements of a JSON array (text or UTF-8 bytes) as their source text; NULL when it is not one."""
    ship_package()

    @F.arrow_udf(ArrayType(StringType()))
    def elements(texts: pa.Array) -> pa.Array:
        return split_arrays(texts)

    return elements(text)


def is_json_object(element: Column) -> Column:
    """True when an element, the source text of one JSON value, is an object."""
    return element.startswith("{")


def record_fields(element: Column) -> Column:
    """The element matched to the 16 record fields by exact key name, every value as text.

    Unknown keys are dropped, missing keys and explicit nulls give NULL, a string keeps its
    exact text, a number its spelling, and a boolean, array or object becomes its JSON text.
    """
    ship_package()

    @F.arrow_udf(RAW_SCHEMA)
    def fields(elements: pa.Array) -> pa.Array:
        return pa.array([match_record(e.as_py()) for e in elements], pa.struct([(f, pa.string()) for f in RECORD_FIELDS]))

    return fields(element)
