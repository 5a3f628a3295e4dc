"""Column expressions shared by several jobs. All of them stay on the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.config import TRAINING_FEATURES, is_count_feature


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ts_micros(col: Column | str) -> Column:
    """Microseconds since the epoch, the ordering key of every time frame."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def round_half_up(col: Column, places: int) -> Column:
    """Round a double half away from zero at ``places`` decimals, via an exact decimal."""
    return F.round(col.cast(T.DecimalType(38, 12)), places).cast("double")


def psi_label(psi: Column, moderate: float = 0.1, severe: float = 0.2) -> Column:
    """Severity label of a population stability index."""
    return (
        F.when(psi.isNull(), F.lit(None).cast("string"))
        .when(psi < moderate, F.lit("no_drift"))
        .when(psi < severe, F.lit("moderate_drift"))
        .otherwise(F.lit("severe_drift"))
    )


# Each training feature read as a double from the JSON vector. A JSON number
# parses; text (even numeric text), booleans, null and absent keys give null;
# the token NaN gives NaN. Malformed text gives all nulls.
FEATURE_DOUBLE_SCHEMA = T.StructType([T.StructField(name, T.DoubleType(), True) for name in TRAINING_FEATURES])


def parse_features(json_col: Column | str, names=TRAINING_FEATURES) -> Column:
    """Struct of the named features as doubles (NaN kept)."""
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    schema = T.StructType([T.StructField(name, T.DoubleType(), True) for name in names])
    return F.from_json(c, schema)


def feature_columns(struct_col: str, names=TRAINING_FEATURES, nan_as_null: bool = True, typed: bool = False) -> list[Column]:
    """Spread a parsed feature struct into columns, optionally typing counts as BIGINT."""
    cols = []
    for name in names:
        c = F.col(f"{struct_col}.{name}")
        if nan_as_null:
            c = nan_to_null(c)
        if typed and is_count_feature(name):
            c = c.cast("bigint")
        cols.append(c.alias(name))
    return cols


def strip_keys_with_prefix(json_col: Column, prefix: str) -> Column:
    """Remove top-level ``"prefix...": <scalar>`` members from JSON object text."""
    member = r'"' + prefix + r'[^"]*"\s*:\s*(?:-?[0-9][0-9.eE+\-]*|null|true|false|NaN|-?Infinity|"(?:[^"\\]|\\.)*")'
    out = F.regexp_replace(json_col, r",\s*" + member, "")
    out = F.regexp_replace(out, r"\{\s*" + member + r"\s*,?\s*", "{")
    return out


def registry_type(name: Column) -> Column:
    """Inferred feature type, first rule that matches wins."""
    return (
        F.when(name.startswith("emb_"), F.lit("float"))
        .when(name.contains("count") | name.contains("unique"), F.lit("int"))
        .when(name.contains("price") | name.contains("spend"), F.lit("float"))
        .otherwise(F.lit("str"))
    )


def registry_description(name: Column) -> Column:
    """Inferred description that goes with :func:`registry_type`."""
    return (
        F.when(name.startswith("emb_"), F.concat(F.lit("Embedding dimension "), name.substr(F.instr(name, "_") + 1, F.lit(1 << 30))))
        .when(name.contains("count") | name.contains("unique"), F.concat(F.lit("Windowed count feature: "), name))
        .when(name.contains("price") | name.contains("spend"), F.concat(F.lit("Windowed price feature: "), name))
        .otherwise(name)
    )
