"""Arrow-batched tokenizing of JSON payload lines.

Spark's own JSON functions are lenient where the payload rules are strict:
they accept single quotes and trailing text, keep only one of two repeated
keys and do not tell ``1`` from ``1.0``.  This module therefore does the one
thing Spark cannot express: it parses each line with the standard JSON
grammar (bare ``NaN`` and infinities allowed) and lays the result out as
plain columns: of each record its label and its features in order or, where
asked for, every field.  Which records are rejected, and why, is written as
Spark expressions in :mod:`marginflow.operators.payloads`.

The tokenizer runs through ``mapInArrow``: rows stay in the Spark partition
they came from and cross into Python as Arrow batches.  Parsed values take
far more memory than their text, so batches are parsed in slices.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

FIELD_TYPE = StructType([
    StructField("key", StringType()),
    # 'int', 'float', 'null', 'string', 'bool', 'object' or 'array'
    StructField("kind", StringType()),
    StructField("num", DoubleType()),
    StructField("ival", LongType()),
    # the key stands earlier in the record as well
    StructField("repeated", BooleanType()),
])
MEMBER_FIELDS = [
    StructField("position", IntegerType()),
    StructField("row_key", StringType()),
    StructField("is_record", BooleanType()),
]
SAMPLE_FIELDS = [
    StructField("repeats_key", BooleanType()),
    # of the first 'label': 'ok', 'missing', 'null' or 'invalid'; the label itself is null unless that is 'ok'
    StructField("label_status", StringType()),
    StructField("label", IntegerType()),
    # null unless the feature keys are feature-0, feature-1 and so on without a gap
    StructField("n_features", IntegerType()),
    # in the order of their numbers; null if one of them isn't a finite number
    StructField("features", ArrayType(DoubleType())),
]


def _token_fields(every_field: bool) -> list[StructField]:
    member = MEMBER_FIELDS + ([StructField("fields", ArrayType(FIELD_TYPE))] if every_field else SAMPLE_FIELDS)
    return [
        # 'object', 'empty', 'not_json' or 'not_object'
        StructField("line_status", StringType()),
        StructField("n_members", IntegerType()),
        StructField("members", ArrayType(StructType(member))),
    ]


#: Text bytes that are parsed at once, about; a longer line is parsed by itself.
SLICE_BYTES = 1 << 19

_INT64_MIN, _INT64_MAX = -(2 ** 63), 2 ** 63 - 1
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1

FEATURE_PREFIX = "feature-"
#: A feature key: 'feature-' followed by decimal digits.
FEATURE_KEY = r"^feature-[0-9]+\z"
_is_feature = re.compile("feature-[0-9]+").fullmatch


class _Obj(list):
    """A JSON object as its list of (key, value) pairs, repeated keys kept."""


#: An integer of more digits is beyond every double, and Python reads none of over 4300 digits.
_MAX_DIGITS = 400
_json_parts = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]]|[^"{}\[\]]+|"', re.DOTALL).finditer


def _integer(digits: str) -> int:
    return int(digits) if len(digits) < _MAX_DIGITS else 10 ** _MAX_DIGITS


def _loads(text: str):
    return json.loads(text, object_pairs_hook=_Obj, parse_int=_integer)


def _shallow(text: str) -> str:
    """JSON text with everything inside the values of records emptied, each level checked by itself.

    Records ignore what their objects and arrays hold, which may be nested deeper than the JSON reader can follow.
    """
    open_: list[list[str]] = [[]]
    for part in _json_parts(text):
        if part[0] in ("{", "["):
            open_.append([part[0]])
        elif part[0] in ("}", "]"):
            whole = "".join(open_.pop()) + part[0]
            if not open_:
                raise ValueError("a bracket closes nothing")
            if len(open_) > 2:
                _loads(whole)
                whole = whole[0] + whole[-1]
            open_[-1].append(whole)
        else:
            open_[-1].append(part[0])
    if len(open_) > 1:
        raise ValueError("a bracket stays open")
    return "".join(open_[0])


def _text(key: str) -> str:
    """The key as valid Unicode: half a surrogate pair, which JSON can spell but UTF-8 can't, stays an escape."""
    return key if key.isascii() else key.encode("utf-8", "backslashreplace").decode()


def _fields(pairs: list) -> list[dict]:
    seen: set[str] = set()
    out = []
    for key, v in pairs:
        out.append(_field(_text(key), v) | {"repeated": key in seen})
        seen.add(key)
    return out


def _field(key: str, v) -> dict:
    if v is None:
        return {"key": key, "kind": "null", "num": None, "ival": None}
    if isinstance(v, bool):
        return {"key": key, "kind": "bool", "num": None, "ival": None}
    if isinstance(v, int):
        try:
            num = float(v)
        except OverflowError:
            num = None
        ival = v if _INT64_MIN <= v <= _INT64_MAX else None
        return {"key": key, "kind": "int", "num": num, "ival": ival}
    if isinstance(v, float):
        return {"key": key, "kind": "float", "num": v, "ival": None}
    if isinstance(v, str):
        return {"key": key, "kind": "string", "num": None, "ival": None}
    if isinstance(v, _Obj):
        return {"key": key, "kind": "object", "num": None, "ival": None}
    return {"key": key, "kind": "array", "num": None, "ival": None}


def _layout(keys: tuple[str, ...]) -> tuple[bool, int | None, list[int] | None]:
    """Whether a key repeats, where the label is, and where the features are in order if none is missing."""
    first: dict[str, int] = {}
    for i, key in enumerate(keys):
        first.setdefault(key, i)
    order = [first.get(f"{FEATURE_PREFIX}{n}") for n in range(sum(_is_feature(k) is not None for k in first))]
    return len(first) < len(keys), first.get("label"), None if None in order else order


def _finite(v) -> float | None:
    if type(v) not in (int, float):
        return None
    try:
        return float(v) if math.isfinite(v) else None
    except OverflowError:
        return None


def _sample(pairs: list, layouts: dict[tuple, tuple]) -> dict:
    """SAMPLE_FIELDS of a record; ``layouts`` keeps those of the keys seen so far."""
    keys, values = zip(*pairs) if pairs else ((), ())
    if keys not in layouts:
        layouts[keys] = _layout(keys)
    repeats, label_at, order = layouts[keys]
    label = None if label_at is None else values[label_at]
    whole = type(label) is int and _INT_MIN <= label <= _INT_MAX
    status = "missing" if label_at is None else "null" if label is None else "ok" if whole else "invalid"
    features = None if order is None else [_finite(values[i]) for i in order]
    return {"repeats_key": repeats, "label_status": status, "label": label if whole else None,
            "n_features": None if order is None else len(order),
            "features": None if features is None or None in features else features}


def tokenize_line(text: str | None, layouts: dict[tuple, tuple] | None = None) -> tuple[str, int | None, list | None]:
    """(line_status, n_members, members) of one payload line.

    Members have all their fields or, given a dictionary that keeps the ``layouts`` of records, only their sample.
    """
    if text is None or text.strip() == "":
        return "empty", None, None
    try:
        try:
            doc = _loads(text)
        except RecursionError:
            doc = _loads(_shallow(text))
    except ValueError:
        return "not_json", None, None
    if not isinstance(doc, _Obj):
        return "not_object", None, None
    members = []
    for pos, (key, val) in enumerate(doc):
        rec = isinstance(val, _Obj)
        member = {"position": pos, "row_key": _text(key), "is_record": rec}
        if layouts is None:
            member["fields"] = _fields(val) if rec else None
        elif rec:
            member |= _sample(val, layouts)
        members.append(member)
    return "object", len(doc), members


def _arrow_type(spark_type) -> pa.DataType:
    if isinstance(spark_type, StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in spark_type.fields])
    if isinstance(spark_type, ArrayType):
        return pa.list_(_arrow_type(spark_type.elementType))
    return {StringType: pa.string(), DoubleType: pa.float64(), LongType: pa.int64(),
            IntegerType: pa.int32(), BooleanType: pa.bool_()}[type(spark_type)]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about SLICE_BYTES of text."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def tokenize(lines: DataFrame, value_col: str = "value", every_field: bool = True) -> DataFrame:
    """``lines`` plus line_status, n_members and members, one row per input row.

    Members list every field or, which is far less data, only their sample.
    Works on batch and streaming DataFrames alike; the other columns pass
    through untouched.
    """
    added = _token_fields(every_field)
    out_schema = StructType(list(lines.schema.fields) + added)
    arrow = [(f.name, _arrow_type(f.dataType)) for f in added]

    def run(batches):
        for batch in batches:
            for rows in _slices(batch, value_col):
                layouts = None if every_field else {}
                parsed = [tokenize_line(t, layouts) for t in rows.column(value_col).to_pylist()]
                extra = [pa.array([p[i] for p in parsed], type=typ)
                         for i, (_, typ) in enumerate(arrow)]
                yield pa.RecordBatch.from_arrays(
                    list(rows.columns) + extra,
                    names=list(rows.schema.names) + [n for n, _ in arrow])

    return lines.mapInArrow(run, out_schema)
