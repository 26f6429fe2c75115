"""Strict JSON reading for landing lines and fetched payloads.

Spark's JSON functions stop at the end of the first value and ignore any
text after it, and the variant type sorts object keys and drops the
difference between ``53`` and ``53.0``. Deciding whether a text is *exactly
one* JSON value, which kind each member has and which of two colliding paths
comes later in the document needs a real parse, so these vectorised
(Arrow-batched) UDFs run Python's standard ``json`` parser on each value and
return plain arrays. They take a batch in slices of some text each, as parsed
values need many times the memory of their text. Everything after that —
typing, grouping, pivots, writes — is done with Spark's own operators.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Kinds of a JSON value as reported for landing-line members.
NULL, INTEGER, FRACTION, STRING, BOOLEAN, CONTAINER = (
    "null", "integer", "fraction", "string", "boolean", "container",
)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _number(text: str) -> float | str:
    """A number beyond the range of doubles stays as its text."""
    value = float(text)
    return value if math.isfinite(value) else text


_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_float=_number)


def parse_strict(text: str):
    """Parse ``text`` as exactly one JSON value (surrounding JSON white space
    allowed); raises ValueError otherwise. NaN and Infinity are rejected, and
    so is a value nested deeper than the parser can follow."""
    try:
        value, end = _DECODER.raw_decode(text, _skip_ws(text, 0))
    except RecursionError as exc:
        raise ValueError("nested too deeply") from exc
    if _skip_ws(text, end) != len(text):
        raise ValueError("extra data after the JSON value")
    return value


def _skip_ws(text: str, i: int) -> int:
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    return i


def kind_of(value) -> str:
    if value is None:
        return NULL
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, int):
        # An integer that no 64-bit column holds is stored as a double.
        return INTEGER if -(2**63) <= value < 2**63 else FRACTION
    if isinstance(value, float):
        return FRACTION
    if isinstance(value, str):
        return STRING
    return CONTAINER


def flatten(value) -> dict:
    """Dotted path -> leaf. Object members add their key, array elements
    their 0-based position; empty objects and arrays vanish; a top-level
    scalar has path ``""``; a later leaf on the same path replaces an
    earlier one."""
    out: dict = {}
    todo = [(None, value)]
    while todo:
        prefix, v = todo.pop()
        if isinstance(v, (dict, list)):
            members = v.items() if isinstance(v, dict) else enumerate(v)
            todo += reversed([(str(k) if prefix is None else f"{prefix}.{k}", child) for k, child in members])
        else:
            out["" if prefix is None else prefix] = v
    return out


def containers(value) -> tuple[list[str], list[str]]:
    """Dotted paths of the arrays and of the objects below the top-level
    value, empty ones too, which :func:`flatten` cannot tell apart."""
    found: tuple[list[str], list[str]] = ([], [])
    todo = [(None, value)]
    while todo:
        prefix, v = todo.pop()
        if prefix is not None:
            found[isinstance(v, dict)].append(storable(prefix))
        members = v.items() if isinstance(v, dict) else enumerate(v) if isinstance(v, list) else ()
        todo += [(str(k) if prefix is None else f"{prefix}.{k}", c) for k, c in members if isinstance(c, (dict, list))]
    return found


def storable(text: str) -> str:
    """``text`` with a question mark for each half of a surrogate pair that
    stands alone, which no table can store."""
    return text.encode("utf-8", "replace").decode("utf-8")


def to_json(value) -> str:
    """JSON text; lone surrogates, which no table can store, are escaped."""
    text = json.dumps(value, ensure_ascii=False)
    return text if text.isascii() or storable(text) == text else json.dumps(value)


def leaf_text(v) -> str | None:
    """A leaf as text: strings as they are, other scalars as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return storable(v)
    return json.dumps(v)


def json_type(v) -> str:
    k = kind_of(v)
    return {INTEGER: "number", FRACTION: "number"}.get(k, k)


# ----------------------------------------------------------------- batches

# Bytes of text parsed at once; a longer text is parsed alone.
SLICE_BYTES = 1 << 20


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, length) of neighbouring texts that have about SLICE_BYTES together."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield start, stop - start
        start = stop


def read_slices(batches: Iterator[tuple[pa.Array, ...]], read: Callable[..., tuple], schema: StructType) -> Iterator[pa.Array]:
    """``read`` of every row as structs of ``schema`` (texts and arrays of texts),
    one slice after another. The last column has the texts."""
    kinds = [pa.list_(pa.string()) if isinstance(f.dataType, ArrayType) else pa.string() for f in schema.fields]
    struct = pa.struct(list(zip(schema.names, kinds)))
    for columns in batches:
        for start, length in _slices(columns[-1]):
            values = [column.slice(start, length).to_pylist() for column in columns]
            yield pa.array([read(*row) for row in zip(*values)], struct)


# ------------------------------------------------------------ landing lines

LINE_SCHEMA = StructType([
    StructField("status", StringType()),
    StructField("keys", ArrayType(StringType())),
    StructField("kinds", ArrayType(StringType())),
])


def classify_line(line: str | None) -> tuple[str, list | None, list | None]:
    """('blank'|'bad'|'ok', member keys, member kinds) for one landing line."""
    if line is None or line.strip() == "":
        return "blank", None, None
    try:
        value = parse_strict(line.strip())
    except ValueError:
        return "bad", None, None
    if not isinstance(value, dict):
        return "bad", None, None
    return "ok", [storable(k) for k in value], [kind_of(v) for v in value.values()]


@F.arrow_udf(LINE_SCHEMA)
def classify_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    yield from read_slices(((lines,) for lines in batches), classify_line, LINE_SCHEMA)


# --------------------------------------------------------------- payloads

SCREEN_SCHEMA = StructType([
    StructField("reason", StringType()),
    StructField("root", StringType()),
])


def has_leaf(value) -> bool:
    """True if flattening ``value`` gives at least one leaf (stops early)."""
    todo = [value]
    while todo:
        v = todo.pop()
        if not isinstance(v, (dict, list)):
            return True
        todo += v.values() if isinstance(v, dict) else v
    return False


def screen_body(status, body) -> tuple[str | None, str | None]:
    """(reason, root) as :func:`read_body` gives them, without flattening."""
    if status != 200:
        return "status", None
    if body is None or body.strip() == "":
        return "no_body", None
    try:
        value = parse_strict(body)
    except ValueError:
        return "bad_json", None
    root = "object" if isinstance(value, dict) else "array" if isinstance(value, list) else "scalar"
    return (None if has_leaf(value) else "no_leaves"), root


@F.arrow_udf(SCREEN_SCHEMA)
def screen_bodies(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    yield from read_slices(batches, screen_body, SCREEN_SCHEMA)


BODY_SCHEMA = StructType([
    StructField("reason", StringType()),
    StructField("root", StringType()),
    StructField("record", StringType()),
    StructField("paths", ArrayType(StringType())),
    StructField("values_json", ArrayType(StringType())),
    StructField("types", ArrayType(StringType())),
    StructField("texts", ArrayType(StringType())),
    StructField("arrays", ArrayType(StringType())),
    StructField("objects", ArrayType(StringType())),
])


def read_body(status, body, fields: tuple[str, ...] | None = None):
    """Screen one response and flatten its body.

    ``reason`` is the first refusal that applies ('status', 'no_body',
    'bad_json', 'no_leaves') or None when accepted; ``root`` is the kind of
    the top-level value ('object', 'array' or 'scalar') when it parses.
    ``fields`` limits which of the remaining outputs are built.
    """
    names = [f.name for f in BODY_SCHEMA.fields]
    wanted = set(names if fields is None else fields)
    empty = tuple(None for _ in names)
    if status != 200:
        return ("status",) + empty[1:]
    if body is None or body.strip() == "":
        return ("no_body",) + empty[1:]
    try:
        value = parse_strict(body)
    except ValueError:
        return ("bad_json",) + empty[1:]
    root = "object" if isinstance(value, dict) else "array" if isinstance(value, list) else "scalar"
    flat = flatten(value)
    leaves_by_path = {storable(k): v for k, v in flat.items()}
    leaves = list(leaves_by_path.values())
    arrays, objects = containers(value) if wanted & {"arrays", "objects"} else (None, None)
    out = {
        "reason": None if flat else "no_leaves",
        "root": root,
        "record": (to_json(flat) if flat else None) if "record" in wanted else None,
        "paths": list(leaves_by_path) if "paths" in wanted else None,
        "values_json": [to_json(v) for v in leaves] if "values_json" in wanted else None,
        "types": [json_type(v) for v in leaves] if "types" in wanted else None,
        "texts": [leaf_text(v) for v in leaves] if "texts" in wanted else None,
        "arrays": arrays if "arrays" in wanted else None,
        "objects": objects if "objects" in wanted else None,
    }
    return tuple(out[n] for n in names)


_READERS: dict = {}


def body_reader(fields: tuple[str, ...] | None = None):
    """A vectorised UDF (status, body) -> struct of ``fields`` (all by
    default); only the requested outputs are built and shipped."""
    key = tuple(f.name for f in BODY_SCHEMA.fields) if fields is None else tuple(fields)
    if key not in _READERS:
        schema = StructType([f for f in BODY_SCHEMA.fields if f.name in key])
        places = [i for i, f in enumerate(BODY_SCHEMA.fields) if f.name in key]

        def wanted(status, body) -> tuple:
            full = read_body(status, body, key)
            return tuple(full[i] for i in places)

        @F.arrow_udf(schema)
        def read(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            yield from read_slices(batches, wanted, schema)

        _READERS[key] = read
    return _READERS[key]
