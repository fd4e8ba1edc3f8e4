"""Strict decoding of JSON documents into typed columns.

Documents are parsed once into Spark's VARIANT type.  Each declared field is
then checked on the variant: an absent field takes its default, while an
explicit null, a wrong JSON type (a quoted number, a fraction, a number that
does not fit) or a missing required field is an error.  Decoding yields a
value column and an error column; the first error found names the field.
Everything stays in JVM-side expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scalar:
    """A JSON scalar decoded as ``sql_type`` (bigint, int, string, boolean)."""

    sql_type: str


@dataclass(frozen=True)
class Field:
    name: str
    kind: Any
    default: Any = None
    required: bool = False


@dataclass(frozen=True)
class Obj:
    fields: tuple

    def default_value(self) -> Column:
        return F.struct(*[_literal(f.default, f.kind).alias(f.name) for f in self.fields])


@dataclass(frozen=True)
class Arr:
    element: Any


def _literal(value: Any, kind: Any) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(kind, Scalar):
        return F.lit(value).cast(kind.sql_type)
    if isinstance(kind, Obj):
        value = value or {}
        return F.struct(
            *[_literal(value.get(f.name, f.default), f.kind).alias(f.name) for f in kind.fields]
        )
    if isinstance(kind, Arr):
        if not value:
            return F.array().cast(ddl(kind))
        return F.array(*[_literal(v, kind.element) for v in value])
    raise TypeError(kind)


def ddl(kind: Any) -> str:
    """Spark DDL type of a decoded ``kind``."""
    if isinstance(kind, Scalar):
        return kind.sql_type
    if isinstance(kind, Obj):
        return "struct<" + ",".join(f"`{f.name}`:{ddl(f.kind)}" for f in kind.fields) + ">"
    if isinstance(kind, Arr):
        return f"array<{ddl(kind.element)}>"
    raise TypeError(kind)


def _scalar(v: Column, kind: Scalar, path: str) -> tuple[Column, Column]:
    schema = F.schema_of_variant(v)
    t = kind.sql_type
    if t == "bigint":
        ok = schema == "BIGINT"
        value = F.try_variant_get(v, "$", "bigint")
    elif t == "int":
        value = F.try_variant_get(v, "$", "int")
        ok = (schema == "BIGINT") & value.isNotNull()
    elif t == "string":
        ok = schema == "STRING"
        value = F.try_variant_get(v, "$", "string")
    elif t == "boolean":
        ok = schema == "BOOLEAN"
        value = F.try_variant_get(v, "$", "boolean")
    else:
        raise ValueError(t)
    return F.when(ok, value), F.when(~ok, F.lit(f"wrong type: {path}"))


class _Plan:
    """Sub-variants extracted once each, as columns of one projection.

    Decoding refers to them by name, so a document is parsed once and each
    field is looked up once, instead of once per use in the value and error
    expressions.
    """

    def __init__(self, prefix: str):
        self.prefix = prefix
        self.columns: list[Column] = []
        self.n = 0

    def extract(self, parent: Column, field: str) -> Column:
        name = f"{self.prefix}{self.n}"
        self.n += 1
        self.columns.append(F.try_variant_get(parent, f"$.{field}", "variant").alias(name))
        return F.col(name)


def _present(v: Column, kind: Any, path: str, plan: _Plan | None) -> tuple[Column, Column]:
    """Decode a variant known to be present and not JSON null."""
    if isinstance(kind, Scalar):
        return _scalar(v, kind, path)
    if isinstance(kind, Obj):
        is_obj = F.try_variant_get(v, "$", "struct<>").isNotNull()
        values, errors = [], []
        for f in kind.fields:
            if plan is not None:
                sub = plan.extract(v, f.name)
            else:
                sub = F.try_variant_get(v, f"$.{f.name}", "variant")
            val, err = _field(sub, f, f"{path}.{f.name}" if path else f.name, plan)
            values.append(val.alias(f.name))
            errors.append(err)
        error = F.when(~is_obj, F.lit(f"not an object: {path or 'value'}")).otherwise(F.coalesce(*errors))
        return F.struct(*values), error
    if isinstance(kind, Arr):
        elems = F.try_variant_get(v, "$", "array<variant>")
        epath = f"{path}[]"

        def elem_value(e: Column) -> Column:
            return _element(e, kind.element, epath)[0]

        def elem_error(e: Column) -> Column:
            return _element(e, kind.element, epath)[1]

        errs = F.filter(F.transform(elems, elem_error), lambda x: x.isNotNull())
        error = F.when(elems.isNull(), F.lit(f"not an array: {path}")).otherwise(F.get(errs, 0))
        return F.transform(elems, elem_value), error
    raise TypeError(kind)


def _element(e: Column, kind: Any, path: str) -> tuple[Column, Column]:
    val, err = _present(e, kind, path, None)
    return val, F.when(F.is_variant_null(e), F.lit(f"null: {path}")).otherwise(err)


def _field(sub: Column, f: Field, path: str, plan: _Plan | None) -> tuple[Column, Column]:
    absent = sub.isNull()
    val, err = _present(sub, f.kind, path, plan)
    default = _literal(f.default, f.kind)
    value = F.when(absent, default).otherwise(val)
    missing = F.lit(f"missing: {path}") if f.required else F.lit(None).cast("string")
    error = F.when(absent, missing).when(F.is_variant_null(sub), F.lit(f"null: {path}")).otherwise(err)
    return value, error


_END = "end of document"


def parse_document(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the one JSON document that the column ``text`` holds, as a variant; null when it holds anything else.

    The parser stops after a complete document and ignores what follows. The text is therefore read as the first element
    of an array that a marker closes: with anything after the document, the marker is not the second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f',"{_END}"]')))
    doc = F.col("_listed")
    alone = (F.try_variant_get(doc, "$[1]", "string") == _END) & F.try_variant_get(doc, "$[2]", "variant").isNull()
    return df.withColumn("_listed", listed).withColumn(out, F.when(alone, F.try_variant_get(doc, "$[0]", "variant"))).drop("_listed")


def _read_plain(df: DataFrame, text: str, kind: Obj, out: str) -> DataFrame:
    """Add ``out``, the document in ``text`` if it is written as :mod:`orderflow.sources.sinks` writes it, else null.

    Text that the typed value writes back unchanged, with nothing null, has every declared field once, of the declared
    type, and nothing else.  It needs no closer look, which saves most of the time of decoding.
    """
    typed = df.withColumn(out, F.from_json(text, ddl(kind), {"mode": "PERMISSIVE"}))
    same = F.to_json(out, {"ignoreNullFields": "false"}) == F.col(text)
    return typed.withColumn(out, F.when(same & ~F.col(text).contains("null"), F.col(out)))


def decode_document(df: DataFrame, text: str, kind: Obj, value: str, reason: str, keep: list[str]) -> DataFrame:
    """Decode the JSON text column ``text`` of ``df`` as the object type ``kind``.

    Returns ``keep`` plus ``value`` (a struct of the declared fields with
    defaults filled in, null when rejected) and ``reason`` (the first error
    found, null when accepted).
    """
    prefix = f"_{value}_v"
    plain, other, root = F.col(f"{prefix}p"), f"{prefix}t", F.col(f"{prefix}r")
    read = _read_plain(df, text, kind, f"{prefix}p").withColumn(other, F.when(plain.isNull(), F.col(text)))
    kept = [*keep, f"{prefix}p"]
    parsed = parse_document(read, other, f"{prefix}r").select(*kept, F.col(other).isNull().alias("_null_text"), f"{prefix}r")
    plan = _Plan(prefix)
    val, err = _present(root, kind, "", plan)
    staged = parsed.select(*kept, "_null_text", root, *plan.columns)
    why = F.when(F.col("_null_text"), F.lit("null value")).when(root.isNull(), F.lit("not valid JSON")).otherwise(err)
    examined = staged.select(*kept, F.when(plain.isNull(), why).alias(reason), F.when(root.isNotNull(), val).alias(value))
    return examined.select(*keep, F.when(F.col(reason).isNull(), F.coalesce(plain, F.col(value))).alias(value), reason)


def lenient_field(v: Column, path: str, kind: Scalar) -> Column:
    """Read one field leniently: null when absent, null or of another JSON type."""
    sub = F.try_variant_get(v, path, "variant")
    val, err = _scalar(sub, kind, path)
    return F.when(sub.isNotNull() & ~F.is_variant_null(sub) & err.isNull(), val)
