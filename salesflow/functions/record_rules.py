"""Checks that hold JSON sales records to the four-field record schema.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types apart
(a string stays a string, ``1`` is an integer, ``1.0`` a decimal, ``1e3`` a
double). Every check here is a built-in JVM expression, so staging runs inside
whole-stage code generation with no Python worker.

A record conforms when it is a JSON object holding ``client``,
``purchase_date`` and ``product`` as JSON strings and ``price`` as a JSON
integer (no fraction, no exponent) within the signed 32-bit range. Fields are
matched by name; other fields are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The sales record schema: field name, Avro type.
SALES_FIELDS: tuple[tuple[str, str], ...] = (
    ("client", "string"),
    ("purchase_date", "string"),
    ("product", "string"),
    ("price", "int"),
)

INT_MIN = -2147483648
INT_MAX = 2147483647


#: Follows a text inside brackets; new for each process, so that no text can hold it on purpose.
_MARK = uuid.uuid4().hex


def parse_json(text: Column) -> Column:
    """VARIANT of the text, or NULL when the text is not one valid JSON value.

    Spark's parser stops after the first value. The text is therefore parsed as the first
    of two elements: whatever else it holds makes more elements, an error or hides the second.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_MARK}"]'))), "$", "array<variant>")
    alone = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == _MARK)
    return F.when(alone, F.get(pair, F.lit(0)))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Valid JSON may repeat a key in an object; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def as_array(v: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def _field(e: Column, name: str) -> Column:
    return F.try_variant_get(e, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def record_problem(e: Column, fields=SALES_FIELDS) -> Column:
    """NULL when the element conforms, else ``struct(reason, field)`` of the first problem.

    Reasons: ``not_object`` (including JSON null), ``missing_field``,
    ``null_field``, ``wrong_type`` and ``out_of_range``; fields are checked in
    schema order.
    """
    def problem(reason: str, field: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(field).cast("string").alias("field"))

    not_object = e.isNull() | F.is_variant_null(e) | ~_kind(e).startswith("OBJECT")
    expr = F.when(not_object, problem("not_object", None))
    for name, avro_type in fields:
        sub = _field(e, name)
        expr = expr.when(sub.isNull(), problem("missing_field", name))
        expr = expr.when(F.is_variant_null(sub), problem("null_field", name))
        if avro_type == "string":
            expr = expr.when(_kind(sub) != F.lit("STRING"), problem("wrong_type", name))
        else:
            whole = F.try_variant_get(sub, "$", "decimal(38,0)")
            beyond = _kind(sub).rlike(r"^DECIMAL\(\d+,0\)$") & (F.abs(whole) > F.lit(2**63 - 1))
            expr = expr.when(beyond, problem("out_of_range", name))
            expr = expr.when(_kind(sub) != F.lit("BIGINT"), problem("wrong_type", name))
            value = F.try_variant_get(sub, "$", "bigint")
            expr = expr.when(
                value.isNull() | (value < F.lit(INT_MIN)) | (value > F.lit(INT_MAX)),
                problem("out_of_range", name),
            )
    return expr


def array_conforms(arr: Column) -> Column:
    """True when every element of a JSON array conforms (an empty array conforms)."""
    return F.forall(arr, lambda e: record_problem(e).isNull())


def first_problem(arr: Column) -> Column:
    """Position of the first element that does not conform; NULL if all do or it is no array."""
    return F.nullif(F.array_position(F.transform(arr, lambda e: record_problem(e).isNull()), False), F.lit(0)).cast("int") - 1


def array_problems(arr: Column) -> Column:
    """``array<struct<position, reason, field>>`` of the failing elements, in order."""
    tagged = F.transform(
        arr,
        lambda e, i: F.struct(i.alias("position"), record_problem(e).alias("p")),
    )
    failing = F.filter(tagged, lambda x: x["p"].isNotNull())
    return F.transform(
        failing,
        lambda x: F.struct(
            x["position"].alias("position"), x["p"]["reason"].alias("reason"), x["p"]["field"].alias("field")
        ),
    )


def typed_record(e: Column) -> list[Column]:
    """The four typed columns of a conforming element, values exactly as sent."""
    return [
        F.try_variant_get(e, "$.client", "string").alias("client"),
        F.try_variant_get(e, "$.purchase_date", "string").alias("purchase_date"),
        F.try_variant_get(e, "$.product", "string").alias("product"),
        F.try_variant_get(e, "$.price", "int").alias("price"),
    ]
