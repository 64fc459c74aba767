"""Schema operators: rename and cast, select, conform to a catalog type, split
mixed-type columns, drop empty columns, and row filters.

All take and return a DataFrame. Those that depend only on the spec compile
into one projection; the two data-dependent ones (``split_choices`` and
``drop_null_fields``) run a single aggregate pass first to learn the shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions.casts import cast_text
from feedyard.spec import Field


def _q(name: str) -> str:
    """Quote a column name for ``F.col`` (headers may hold spaces or dots)."""
    return "`" + name.replace("`", "``") + "`"


def apply_mapping(df: DataFrame, fields: Iterable[Field], on_error: str = "null") -> DataFrame:
    """Rename and cast in one ``select``, in mapping order.

    A source field absent from ``df`` gives a typed NULL column; fields without
    a mapping are dropped. ``on_error='null'`` keeps the row with NULL for text
    the cast rejects; ``'fail'`` raises an error instead.
    """
    present = set(df.columns)
    cols = []
    targets = []
    for f in fields:
        if f.target in targets:
            raise ValueError(f"duplicate target column {f.target}")
        targets.append(f.target)
        src = f.source if f.source is not None else f.target
        if src not in present:
            cols.append(F.lit(None).cast(f.type).alias(f.target))
            continue
        c = F.col(_q(src))
        if dict(df.dtypes)[src] != "string" or f.type.lower() == "string":
            expr = c.cast(f.type)
        elif on_error == "fail":
            refused = F.raise_error(F.concat(F.lit(f"{src} is not a readable {f.type}: "), c)).cast(f.type)
            expr = F.when(cast_text(c, f.type).isNull() & c.isNotNull() & (c != ""), refused).otherwise(cast_text(c, f.type))
        else:
            expr = cast_text(c, f.type)
        cols.append(expr.alias(f.target))
    return df.select(*cols)


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in the listed order; names that do not exist are skipped."""
    present = set(df.columns)
    return df.select(*[F.col(_q(n)) for n in names if n in present])


def match_schema(df: DataFrame, target: T.StructType | dict[str, str]) -> DataFrame:
    """Cast each column the target also has to the target's type; leave the rest.

    No column is added and the input order is kept. Text is cast by the feed
    cast rules; a variant column is read with ``try_variant_get``.
    """
    if isinstance(target, T.StructType):
        types = {f.name: f.dataType.simpleString() for f in target.fields}
    else:
        types = dict(target)
    out = []
    for name, dtype in df.dtypes:
        c = F.col(_q(name))
        if name not in types or dtype == types[name]:
            out.append(c)
        elif dtype == "string":
            out.append(cast_text(c, types[name]).alias(name))
        elif dtype == "variant":
            out.append(F.try_variant_get(c, "$", types[name]).alias(name))
        else:
            out.append(c.try_cast(types[name]).alias(name))
    return df.select(*out)


# Families of variant type tags, and the column suffix each becomes.
_FAMILIES = {
    "BOOLEAN": "boolean",
    "TINYINT": "long", "SMALLINT": "long", "INT": "long", "BIGINT": "long",
    "FLOAT": "double", "DOUBLE": "double",
    "DECIMAL": "decimal",
    "STRING": "string",
}
_SUFFIX_TYPE = {"boolean": "boolean", "long": "bigint", "double": "double", "decimal": "decimal(38,18)", "string": "string"}


def _family(tag: Column) -> Column:
    """Type family of a ``schema_of_variant`` tag; NULL for JSON null (``VOID``), ``?`` and the type for one without a family."""
    base = F.regexp_extract(tag, r"^([A-Z]+)", 1)
    expr = F.when(base != "VOID", F.concat(F.lit("?"), base))
    for k, v in _FAMILIES.items():
        expr = F.when(base == k, F.lit(v)).otherwise(expr)
    return expr


def split_choices(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Split each variant column into ``<name>_<type>`` columns, at most one set per row.

    One aggregate pass collects the type families present per column; suffix
    columns follow in type-name order. Numeric-looking text stays text because
    the type tag is tested before any value is read. Objects, arrays, dates
    and other types without a column of their own raise an error.
    """
    cols = [n for n, t in df.dtypes if t == "variant"] if columns is None else list(columns)
    if not cols:
        return df
    tagged = df.select(*[_family(F.schema_of_variant(F.col(_q(c)))).alias(c) for c in cols])
    found = tagged.agg(*[F.collect_set(F.col(_q(c))).alias(c) for c in cols]).first()
    if other := {c: sorted(x[1:] for x in found[c] if x[0] == "?") for c in cols if any(x[0] == "?" for x in found[c])}:
        raise ValueError(f"no column type for values of these types: {other}")
    out = []
    for name in df.columns:
        if name not in cols:
            out.append(F.col(_q(name)))
            continue
        fam = _family(F.schema_of_variant(F.col(_q(name))))
        for suffix in sorted(found[name]):
            new = f"{name}_{suffix}"
            if new in df.columns:
                raise ValueError(f"column {new} already exists")
            out.append(F.when(fam == suffix, F.try_variant_get(F.col(_q(name)), "$", _SUFFIX_TYPE[suffix])).alias(new))
    return df.select(*out)


def drop_null_fields(df: DataFrame) -> DataFrame:
    """Drop columns with no non-NULL value anywhere; never drops rows.

    One aggregate pass counts non-NULL values of every column. An empty string
    is a value. With zero rows every typed column is kept.
    """
    void = [n for n, t in df.dtypes if t == "void"]
    rest = [n for n in df.columns if n not in void]
    if not rest:
        return df.drop(*void)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(_q(n))).alias(f"c{i}") for i, n in enumerate(rest)]).first()
    if counts["__rows"] == 0:
        return df.drop(*void)
    empty = [n for i, n in enumerate(rest) if counts[f"c{i}"] == 0]
    return df.drop(*void, *empty)


def filter_rows(df: DataFrame, predicate: Column | Callable[[dict], bool]) -> DataFrame:
    """Keep rows for which the predicate is true; false or NULL drops the row.

    A ``Column`` predicate stays in the JVM and can be pushed to the scan. A
    Python function of one row (a dict of field values) runs in Arrow batches
    through a pandas UDF, for logic that has no Column form.
    """
    if isinstance(predicate, Column):
        return df.where(F.coalesce(predicate, F.lit(False)))
    fn = predicate

    @F.pandas_udf(T.BooleanType())
    def _keep(rows: pd.DataFrame) -> pd.Series:
        records = rows.astype(object).where(rows.notna(), None).to_dict("records")
        return pd.Series([_truthy(fn, r) for r in records], dtype=bool)

    return df.where(_keep(F.struct(*[F.col(_q(c)) for c in df.columns])))


def _truthy(fn, record) -> bool:
    out = fn(record)
    return bool(out) if out is not None else False


def only_files(df: DataFrame, files: DataFrame | Sequence[str], file_col: str = "load_file", key_col: str | None = None) -> DataFrame:
    """Rows whose file equals one of ``files`` exactly (no substring or prefix match).

    A short list becomes an ``IN`` filter that reaches the scan; a DataFrame of
    keys becomes a left-semi join whose key side is broadcast when a count
    bounds it (the lines are then never shuffled) and shuffled otherwise.
    """
    if isinstance(files, DataFrame):
        from feedyard.operators.joins import broadcast_if_small

        k = key_col or files.columns[0]
        keys = files.select(F.col(_q(k)).alias("__key")).distinct()
        return df.join(broadcast_if_small(keys), F.col(_q(file_col)) == F.col("__key"), "left_semi")
    return df.where(F.col(_q(file_col)).isin(list(files)))
