"""Landed API response bodies: validate, classify and unwrap them into records.

A body is valid when, after trimming white space, it is a JSON object whose ``data`` is a
list, or a JSON list. Its records are that list's objects; an empty list gives none. Any
other body is rejected with a reason, so it can be quarantined instead of failing the load.

Spark's own JSON functions ignore text after a value and rewrite numbers, so bodies are parsed
in Arrow batches by a small Python function that keeps both right.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridmart.session import checkpoint_root

SHAPE_RECORDS = "records"
SHAPE_EMPTY = "empty"
SHAPE_NO_DATA = "no_data"
SHAPE_SCALAR = "scalar"
SHAPE_MALFORMED = "malformed"

_PARSED = "__parsed"


class Number(str):
    """A JSON number as written."""


def _not_json(text: str):
    raise ValueError(text)


def _json(value) -> str:
    """Compact JSON text with every number as written."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(name, ensure_ascii=False)}:{_json(inner)}" for name, inner in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def parse_body(body: str | None) -> tuple[str, list[dict] | None]:
    """The kind of a body (``list`` when valid) and its records."""
    try:
        value = json.loads((body or "").strip(), parse_float=Number, parse_int=Number, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return SHAPE_MALFORMED, None
    if isinstance(value, dict):
        value = value.get("data")
        if not isinstance(value, list):
            return SHAPE_NO_DATA, None
    elif not isinstance(value, list):
        return SHAPE_SCALAR, None
    records = [record for record in value if isinstance(record, dict)]
    return (SHAPE_RECORDS if records else SHAPE_EMPTY), records


def flat_fields(record: dict, prefix: str = "") -> dict:
    """Field values by name; those of nested objects under dotted names, an empty object under none."""
    fields = {}
    for name, value in record.items():
        if isinstance(value, dict):
            fields |= flat_fields(value, f"{prefix}{name}.")
        else:
            fields[prefix + name] = value
    return fields


def _value_text(value) -> str | None:
    return value if value is None or type(value) is str else _json(value)


# A parsed body takes many times the memory of its text, so a task parses about this much text at a time.
PIECE_BYTES = 1_000_000


def _pieces(bodies: pa.Array) -> Iterator[pa.Array]:
    """The bodies in order, cut so that each piece holds at most ``PIECE_BYTES`` of text besides one body."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // PIECE_BYTES)) + 1), len(bodies)]
    for first, end in zip(cuts, cuts[1:]):
        yield bodies.slice(first, end - first)


def _parser(element: str, convert):
    """A UDF from bodies to their shape and records, each record converted."""
    returned = f"shape string, records array<{element}>"
    fields = to_arrow_schema(T.StructType.fromDDL(returned))

    @F.arrow_udf(returned)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            for piece in _pieces(bodies):
                parsed = [parse_body(body) for body in piece.to_pylist()]
                shapes = [shape for shape, _ in parsed]
                converted = [None if records is None else [convert(record) for record in records] for _, records in parsed]
                yield pa.StructArray.from_arrays(
                    [pa.array(values, field.type) for values, field in zip((shapes, converted), fields)], fields=list(fields)
                )

    return parse


def _flat_text(record: dict) -> list[tuple[str, str | None]]:
    return [(name, _value_text(value)) for name, value in flat_fields(record).items()]


KINDS = {"b": "boolean", "l": "list", "n": "number", "s": "string"}


def _typed_text(record: dict) -> list[tuple[str, str | None]]:
    """Field text by dotted name, the first letter telling the value's kind."""
    fields = flat_fields(record).items()
    return [(name, None if value is None else _kind(value) + _value_text(value)) for name, value in fields]


def _kind(value) -> str:
    return {bool: "b", list: "l", Number: "n"}.get(type(value), "s")


def classify_bodies(responses: DataFrame, body: str = "body", *, flat: bool = False, typed: bool = False) -> DataFrame:
    """Add ``shape``, ``records``, ``record_count`` and ``is_valid`` to each response row.

    ``records`` holds each record as compact JSON text or, with ``flat``, as a map from dotted
    field names to the values' text (a number as written, a string without its quotes); with
    ``typed``, a letter of ``KINDS`` comes before each text. It is NULL for a rejected body, so
    exploding it needs no filter. A NULL body is malformed.
    """
    convert = _typed_text if typed else _flat_text
    parse = _parser("map<string,string>", convert) if flat or typed else _parser("string", _json)
    parsed = responses.withColumn(_PARSED, parse(F.col(body)))
    return parsed.select(
        *responses.columns,
        F.col(f"{_PARSED}.shape").alias("shape"),
        F.col(f"{_PARSED}.records").alias("records"),
        F.coalesce(F.size(f"{_PARSED}.records"), F.lit(0)).cast("bigint").alias("record_count"),
        F.col(f"{_PARSED}.shape").isin(SHAPE_RECORDS, SHAPE_EMPTY).alias("is_valid"),
    )


def parse_once(responses: DataFrame) -> DataFrame:
    """The responses classified with flat records, parsed now and kept below the shared checkpoint folder.

    A load takes rows, load times and rejected bodies from the same parse, however many writes it
    makes. Responses that hold their records already are returned as they are. Only rejected bodies
    keep their text.
    """
    if "records" in responses.columns:
        return responses
    checkpoint_root(responses.sparkSession)
    text = F.when(~F.col("is_valid"), F.col("body"))
    return classify_bodies(responses, flat=True).withColumn("body", text).checkpoint()


_REASONS = {
    SHAPE_NO_DATA: "object without a list under data",
    SHAPE_SCALAR: "JSON value that is neither an object nor a list",
    SHAPE_MALFORMED: "not JSON",
}


def rejection_reason(shape: Column) -> Column:
    expr = None
    for key, reason in _REASONS.items():
        expr = (F.when(shape == key, F.lit(reason)) if expr is None else expr.when(shape == key, F.lit(reason)))
    return expr


def quarantine(classified: DataFrame) -> DataFrame:
    """The rejected bodies with their id, dataset, request and the reason."""
    return classified.where(~F.col("is_valid")).select(
        "response_id",
        "dataset",
        "request_date",
        "request_period",
        "page",
        "received_at",
        "shape",
        rejection_reason(F.col("shape")).alias("reason"),
        "body",
    )


def response_shape_report(responses: DataFrame) -> DataFrame:
    """One row per landed body: its shape and how many records it holds."""
    classified = classify_bodies(responses.select("response_id", "dataset", "request_date", "body"))
    return classified.select(
        "response_id",
        "dataset",
        "request_date",
        "shape",
        F.when(F.col("shape") == SHAPE_RECORDS, F.col("record_count"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("records"),
    )


def explode_records(classified: DataFrame, *keep: str) -> DataFrame:
    """One row per record of every valid body: ``ordinal`` from 1 in body order, and
    ``record`` as the record's JSON text.

    The outer form of the generator is used, with the empty rows it makes for bodies
    without records dropped afterwards: the plain form makes Catalyst infer a
    ``size(records) > 0`` filter and push it below the parse, which would then run twice.
    """
    exploded = classified.select(
        *keep, F.posexplode_outer(F.col("records")).alias("ordinal", "record")
    )
    return exploded.where(F.col("record").isNotNull()).withColumn(
        "ordinal", (F.col("ordinal") + 1).cast("int")
    )


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Every record of every valid body, as compact JSON text, with its position."""
    classified = classify_bodies(responses.select("response_id", "dataset", "body"))
    return explode_records(classified, "response_id", "dataset").select(
        "response_id", "dataset", "ordinal", "record"
    )


def flatten_records(records: DataFrame, fields, record: str = "record") -> DataFrame:
    """Records (maps of field text) to one column per field, by exact name; an absent field is NULL.

    Typed fields are cast from the value's text. Extra fields in a record are ignored.
    """
    columns = [F.col(record)[F.lit(name)].try_cast(kind).alias(name) for name, kind in fields]
    return records.select(*[c for c in records.columns if c != record], *columns)


def field_report(typed: DataFrame) -> DataFrame:
    """The columns that each dataset's records have when nested objects become dotted columns.

    ``typed`` comes from ``classify_bodies(..., typed=True)``. One row per dataset and column: records
    that have it, records where it isn't null, and the sorted JSON types of its values, so that a
    change of a feed shows.
    """
    records = typed.select("dataset", F.explode_outer("records").alias("record"))
    fields = records.select("dataset", F.explode("record").alias("column_name", "value"))
    kinds = F.create_map(*[F.lit(part) for kind in KINDS.items() for part in kind])
    return fields.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("filled"),
        F.array_sort(F.collect_set(kinds[F.substring("value", 1, 1)])).alias("json_types"),
    )


def flat_table(typed: DataFrame, columns: list[str]) -> DataFrame:
    """All records of valid bodies with exactly the given dotted columns, values as text.

    Names that differ in case are different columns, so ``typed`` has to come from a session that
    tells them apart (``session.exact_names``) if there are such names.
    """
    records = typed.select(F.explode_outer("records").alias("record")).where(F.col("record").isNotNull())
    return records.select(*[F.substring(F.col("record")[F.lit(name)], 2, 2**31 - 1).alias(name) for name in columns])
