"""Ordered field lists with defaults, as given by a field-defaults table.

The table has one row per (post_type, position, field, spark_type,
default_json).  It describes a schema, so it is small; it is read once on the
driver behind a size check and turned into column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FIELDS = 10_000
SPARK_TYPES = {"string", "bigint", "boolean", "int", "double"}


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: str
    default: object  # decoded JSON literal, None when the field has no default

    def default_col(self) -> Column:
        if self.default is None:
            return F.lit(None).cast(self.spark_type)
        return F.lit(self.default).cast(self.spark_type)


def load_fields(field_defaults: DataFrame, post_type: str) -> list[Field]:
    """The post type's fields in position order, with decoded defaults."""
    rows = (field_defaults.filter(F.col("post_type") == F.lit(post_type))
            .select("position", "field", "spark_type", "default_json").distinct()
            .limit(MAX_FIELDS + 1).collect())
    if len(rows) > MAX_FIELDS:
        raise ValueError(f"more than {MAX_FIELDS} fields for {post_type!r}")
    out = []
    for r in sorted(rows, key=lambda r: r["position"]):
        t = r["spark_type"]
        if t not in SPARK_TYPES:
            raise ValueError(f"unsupported type {t!r} for field {r['field']!r}")
        default = json.loads(r["default_json"]) if r["default_json"] is not None else None
        out.append(Field(r["field"], t, default))
    return out


def struct_type_ddl(fields: list[Field]) -> str:
    return ", ".join(f"`{f.name}` {f.spark_type}" for f in fields)


def text_to_type(text: Column, spark_type: str) -> Column:
    """Read a text value as the given type; null when it cannot be read."""
    if spark_type == "string":
        return text
    if spark_type in ("bigint", "int"):
        trimmed = F.trim(text)
        integral = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
        as_double = trimmed.try_cast("double")
        whole = F.when(~F.isnan(as_double) & (F.floor(as_double) == as_double) & (F.abs(as_double) < 9.0e15),
                       as_double.cast("bigint"))
        return F.coalesce(integral, whole).cast(spark_type)
    if spark_type == "double":
        return F.trim(text).try_cast("double")
    if spark_type == "boolean":
        low = F.lower(F.trim(text))
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    raise ValueError(spark_type)
