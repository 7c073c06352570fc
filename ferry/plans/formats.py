"""Record formats: CSV and record text (``{name=value,...}``) in both
directions, plus the binary round trip, over typed person rows.

Parsing and formatting are Spark column expressions except one Arrow-batched
helper: printing a float or double as the shortest decimal that reads back to
the same value, in plain notation (the JVM's own printing uses exponents).
Lines that do not parse are returned apart, with a reason, for quarantine.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.plans.workspace import run_dir
from ferry.session import ship_package

PERSON_FIELDS = [("id", "bigint"), ("fname", "string"), ("lname", "string"), ("age", "int"),
                 ("gender", "string"), ("score", "float"), ("total", "double")]
ROSTER_FIELDS = [("person_id", "bigint")] + PERSON_FIELDS[1:]

_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?(NaN|Infinity|[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?)$"


def _typed(value: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for a text field that is non-null."""
    if kind == "string":
        return value, F.lit(True)
    pattern = _INT if kind in ("bigint", "int") else _FLOAT
    cast = value.try_cast(kind)
    return cast, value.rlike(pattern) & cast.isNotNull()


# -- CSV -----------------------------------------------------------------------

_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_CSV_LINE = r'^(?:' + _CSV_FIELD + r')(?:,(?:' + _CSV_FIELD + r'))*$'


def parse_person_csv(lines: DataFrame, *, keep: list[str], fields=PERSON_FIELDS,
                     line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (kept typed rows, quarantined rows).

    A record is commas between fields; a field in double quotes may hold commas
    and doubled quotes; nothing is trimmed; an unquoted empty field is null.
    A record is kept when it has exactly ``len(fields)`` fields that all parse.
    Blank lines are skipped.  Quarantine rows: ``keep``, ``line``, ``reason``.
    """
    ln = F.col(line_col)
    df = lines.where(ln != "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), ln), F.lit(r',(' + _CSV_FIELD + r')'), 1)
    df = df.withColumn("_raw", raw).withColumn("_shape", ln.rlike(_CSV_LINE))
    checks = []
    values = []
    for i, (name, kind) in enumerate(fields):
        f = F.element_at("_raw", i + 1)
        quoted = f.startswith('"')
        text = F.when(quoted, F.regexp_replace(F.expr(f"substring(element_at(_raw, {i + 1}), 2, "
                                                     f"length(element_at(_raw, {i + 1})) - 2)"), '""', '"')) \
            .when(f == "", F.lit(None).cast("string")).otherwise(f)
        typed, ok = _typed(text, kind)
        if kind != "string":
            ok = ok & ~quoted
        values.append(F.when(text.isNull(), F.lit(None).cast(kind)).otherwise(typed).alias(name))
        checks.append(text.isNull() | ok)
    good_fields = F.lit(True)
    for c in checks:
        good_fields = good_fields & c
    reason = F.when(~F.col("_shape"), F.lit("malformed")) \
        .when(F.size("_raw") != len(fields), F.lit("field_count")) \
        .when(~good_fields, F.lit("bad_value"))
    df = df.withColumn("_reason", reason)
    good = df.where(F.col("_reason").isNull()).select(*keep, *values)
    bad = df.where(F.col("_reason").isNotNull()).select(*keep, ln.alias("line"), F.col("_reason").alias("reason"))
    return good, bad


# -- record text ---------------------------------------------------------------

_REC_VALUE = r'"[^"\\]*+(?:\\["\\nrt][^"\\]*+)*+"|[^,{}"=]*+'
_REC_PAIR = r'[A-Za-z_][A-Za-z0-9_]*=(?:' + _REC_VALUE + r')'
_REC_LINE = r'^\{' + _REC_PAIR + r'(?:,' + _REC_PAIR + r')*\}$'


def _unescape(quoted: Column) -> Column:
    body = F.substring(quoted, F.lit(2), F.length(quoted) - 2)

    def plain(s: Column) -> Column:
        for escaped, char in (('\\"', '"'), ("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t")):
            s = F.replace(s, F.lit(escaped), F.lit(char))
        return s

    # between escaped backslashes every backslash starts another escape
    return F.array_join(F.transform(F.split(body, r"\\\\"), plain), "\\")


def parse_record_text(lines: DataFrame, *, keep: list[str], fields=PERSON_FIELDS,
                      line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into (kept typed rows, quarantined rows).

    A line is ``{`` then name=value pairs separated by commas then ``}``,
    naming every field once in any order.  Strings are double-quoted with
    backslash escapes for quote, backslash, n, r and t; numbers are bare;
    ``null`` is bare.  Blank lines are skipped.
    """
    ln = F.col(line_col)
    df = lines.where(ln != "")
    names = F.regexp_extract_all(ln, F.lit(r'([A-Za-z_][A-Za-z0-9_]*)=(?:' + _REC_VALUE + r')'), 1)
    vals = F.regexp_extract_all(ln, F.lit(r'[A-Za-z_][A-Za-z0-9_]*=(' + _REC_VALUE + r')'), 1)
    df = df.withColumn("_n", names).withColumn("_v", vals).withColumn("_shape", ln.rlike(_REC_LINE))
    expected = F.array(*[F.lit(n) for n, _ in sorted(fields)])
    names_ok = (F.size("_n") == len(fields)) & (F.array_sort("_n") == expected)
    checks, values = [], []
    for name, kind in fields:
        v = F.element_at("_v", F.array_position("_n", F.lit(name)).cast("int"))
        is_null = v == "null"
        quoted = v.startswith('"')
        if kind == "string":
            text = _unescape(v)
            ok = quoted
            typed = text
        else:
            typed, ok = _typed(v, kind)
            ok = ok & ~quoted
        values.append(F.when(is_null, F.lit(None).cast(kind)).otherwise(typed).alias(name))
        checks.append(is_null | ok)
    good_fields = F.lit(True)
    for c in checks:
        good_fields = good_fields & c
    reason = F.when(~F.col("_shape"), F.lit("malformed")).when(~names_ok, F.lit("fields")) \
        .when(~good_fields, F.lit("bad_value"))
    df = df.withColumn("_reason", reason)
    good = df.where(F.col("_reason").isNull()).select(*keep, *values)
    bad = df.where(F.col("_reason").isNotNull()).select(*keep, ln.alias("line"), F.col("_reason").alias("reason"))
    return good, bad


def _shortest(kind: str):
    """Arrow-batched printer of float (``float``) or double values."""
    import numpy as np

    width = np.float32 if kind == "float" else np.float64

    @F.pandas_udf("string")
    def shortest(v: pd.Series) -> pd.Series:
        return v.map(lambda x: None if x is None else _fmt(width(x)))

    return shortest


def _fmt(x) -> str:
    import numpy as np
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return np.format_float_positional(x, unique=True, trim="0")


def format_record_text(df: DataFrame, fields=ROSTER_FIELDS) -> Column:
    """The ``{name=value,...}`` line of each row, fields in the given order."""
    ship_package(df.sparkSession)
    parts = []
    for i, (name, kind) in enumerate(fields):
        c = F.col(name)
        if kind == "string":
            esc = F.replace(c, F.lit("\\"), F.lit("\\\\"))
            esc = F.replace(esc, F.lit('"'), F.lit('\\"'))
            esc = F.replace(esc, F.lit("\n"), F.lit("\\n"))
            esc = F.replace(esc, F.lit("\r"), F.lit("\\r"))
            esc = F.replace(esc, F.lit("\t"), F.lit("\\t"))
            txt = F.concat(F.lit('"'), esc, F.lit('"'))
        elif kind == "float":
            txt = F.when(c.isNotNull(), _shortest("float")(c))
        elif kind == "double":
            txt = F.when(c.isNotNull(), _shortest("double")(c))
        else:
            txt = c.cast("string")
        parts.append(F.lit(("," if i else "{") + name + "="))
        parts.append(F.coalesce(txt, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


# -- jobs over the roster table -----------------------------------------------------

def _roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/roster.parquet")


ROSTER_SCHEMA = ", ".join(f"{n} {k}" for n, k in ROSTER_FIELDS)


def export_csv(df: DataFrame, out_dir: str) -> None:
    """Headerless gzip CSV; fields needing it are quoted with doubled quotes;
    null is an empty field and an empty string is ``""``."""
    def field(name: str, kind: str):
        text = F.col(f"`{name}`").cast("string")
        if kind != "string":
            return F.coalesce(text, F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), "").when((text == "") | text.rlike(r'[,"\r\n\t]|^\s|\s$'), quoted).otherwise(text)

    df.select(F.concat_ws(",", *(field(n, k) for n, k in df.dtypes)).alias("value")) \
        .write.mode("overwrite").option("compression", "gzip").text(out_dir)


def import_csv(spark: SparkSession, in_dir: str, schema: str) -> DataFrame:
    """Read CSV files with a declared schema (never inferred)."""
    return spark.read.schema(schema).option("header", False).option("multiLine", True) \
        .option("quote", '"').option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("nullValue", "\u0000").option("emptyValue", "") \
        .option("nanValue", "NaN").option("mode", "FAILFAST").csv(in_dir)


def export_csv_gzip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roster rows to gzip CSV files and back with the declared schema."""
    out = run_dir(spark, "export_csv_gzip") + "/csv"
    export_csv(_roster(spark, sf_dir), out)
    return import_csv(spark, out, ROSTER_SCHEMA)


def _write_record_text(spark: SparkSession, sf_dir: str, name: str) -> str:
    out = run_dir(spark, name) + "/text"
    df = _roster(spark, sf_dir)
    df.select(format_record_text(df).alias("value")).write.mode("overwrite").text(out)
    return out


def export_record_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roster rows written as record-text lines; returns the lines as read
    back from the files, with the person_id each begins with."""
    out = _write_record_text(spark, sf_dir, "export_record_text")
    back = spark.read.text(out)
    return back.select(F.regexp_extract("value", r"^\{person_id=(-?[0-9]+|null),", 1).try_cast("bigint")
                       .alias("person_id"), F.col("value").alias("line"))


def record_text_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roster rows to record text files and parsed back from the files alone."""
    out = _write_record_text(spark, sf_dir, "record_text_roundtrip")
    good, _bad = parse_record_text(spark.read.text(out).withColumnRenamed("value", "line"), keep=[],
                                   fields=ROSTER_FIELDS)
    return good


def binary_record_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roster rows stored in a binary columnar form (Parquet) and restored."""
    out = run_dir(spark, "binary_record_roundtrip") + "/bin"
    _roster(spark, sf_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)

