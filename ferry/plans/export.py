"""Rolling export: assign rows to files by a policy, name, write and publish.

``export(...)`` is the one entry for every rolling sink.  Closed-form policies
(count, marker, name change, marker with count, one file per group, shards)
assign ``file_no`` with distributed scans and then use the parallel writer;
byte-size and time policies cut and write in one ordered pass per channel, or
in parallel chunks where a channel is large.
All of them stage files, store a manifest, publish by rename and return the
stored receipts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry import fs as ffs
from ferry.functions import templates
from ferry.operators import chained, rolling, scan, writer


@dataclass(frozen=True)
class Count:
    rows: int


@dataclass(frozen=True)
class Marker:
    column: str


@dataclass(frozen=True)
class NameChange:
    column: str


@dataclass(frozen=True)
class MarkerCount:
    column: str
    rows: int


@dataclass(frozen=True)
class Single:
    """One file per group."""


@dataclass(frozen=True)
class Bytes:
    limit: int
    marker: str | None = None


@dataclass(frozen=True)
class Time:
    ts: str
    seconds: float
    marker: str | None = None


SEQUENTIAL = (Bytes, Time)


def assign(df: DataFrame, policy, *, by: list[str], order: str) -> DataFrame:
    """Add ``file_no`` per the policy (closed-form policies only)."""
    if isinstance(policy, Count):
        return rolling.assign_by_count(df, policy.rows, by=by, order=order)
    if isinstance(policy, Marker):
        return rolling.assign_on_marker(df, policy.column, by=by, order=order)
    if isinstance(policy, NameChange):
        return rolling.assign_on_change(df, policy.column, by=by, order=order)
    if isinstance(policy, MarkerCount):
        return rolling.assign_marker_count(df, policy.column, policy.rows, by=by, order=order)
    if isinstance(policy, Single):
        return df.withColumn("file_no", F.lit(0).cast("long"))
    raise ValueError(f"{policy!r} is not a closed-form policy")


def _name_column(template: str | None, name_col: str | None, by: list[str]) -> Column:
    if name_col is not None:
        return F.col(name_col)
    templates.validate_template(template)
    parts = []
    import re
    pos = 0
    for m in re.finditer(r"\{([A-Za-z_][A-Za-z0-9_]*)\}", template):
        parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.col(m.group(1)).cast("string"))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def _literal_name(template: str, by: list[str]) -> Column | None:
    """The name as an expression of ``by`` and ``file_no``, if the template needs nothing else of a file."""
    rest = template.replace("%FILENUM", "")
    fields = templates.field_names(template)
    if any(t in rest for t in templates.TOKENS) or not set(fields) <= set(by):
        return None
    return F.replace(_name_column(template, None, by), F.lit("%FILENUM"), F.col("file_no").cast("string"))


def _cut_in_chunks(df: DataFrame, mounts: ffs.MountTable, staging_dir: str, rule, chunks: int, *, by: list[str], order: str,
                   payload: str, template: str, mode: str, encoding: str, partitions: int | None) -> DataFrame:
    """Stage files by a byte or time rule with many tasks for each group; rows as from :func:`rolling.stage_sequential`."""
    wide = mode == "lines" and encoding.upper().replace("_", "-") not in ("UTF-8", "UTF8")
    need = df.select(*dict.fromkeys([*by, order, payload, *rule.columns()]),
                     (F.length(payload) if wide else F.octet_length(payload)).cast("long").alias(rolling.LENGTH))
    named = chained.assign_by_rule(need, rule, by=by, order=order, chunks=chunks).withColumn("file_name", _literal_name(template, by))
    files = writer.stage_files(named, mounts, staging_dir, file_cols=by + ["file_no"], name_col="file_name", order_col=order,
                               payload_col=payload, mode=mode, encoding=encoding, partitions=partitions, shared=True,
                               last_cols=("open_ts", *([rule.marker] if rule.marker else [])))
    marked = F.coalesce(F.col(rule.marker), F.lit(False)) if rule.marker else F.lit(False)
    return files.withColumn("by_marker", marked).drop(*([rule.marker] if rule.marker else []))


def with_file_names(assigned: DataFrame, *, by: list[str], order: str, template: str | None = None,
                    name_col: str | None = None, ts: str | None = None, channel: str | None = None,
                    time_if_null: str | None = "19700101_000000", **literals) -> DataFrame:
    """Add ``file_name``: the template (literal with ``{column}`` fields, or a
    column) expanded on each file's first row.  ``%TIME`` is the first non-null
    ``ts`` of the file, found with one aggregate over files."""
    spark = assigned.sparkSession
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    keys = list(by) + ["file_no"]
    raw = _name_column(template, name_col, by)
    first = assigned.groupBy(*keys).agg(F.min_by(raw, F.col(order)).alias("_tmpl"),
                                        *([F.min_by(F.col(ts), F.when(F.col(ts).isNotNull(), F.col(order)))
                                           .alias("_open")] if ts else []))
    open_col = F.col("_open") if ts else F.lit(None).cast("timestamp")
    named = first.select(*keys, templates.expand_template(
        F.col("_tmpl"), F.col("file_no"), open_col, session_tz=tz,
        channel=F.col(channel) if channel else None, time_if_null=time_if_null, **literals
    ).alias("file_name"))
    return scan.join_groups(assigned.drop("file_name"), named, keys)


def export(df: DataFrame, mounts: ffs.MountTable, out_dir: str, job_dir: str, policy, *,
           by: list[str] = (), order: str = "seq", payload: str = "payload",
           template: str | None = None, name_col: str | None = None, ts: str | None = None,
           mode: str = "lines", encoding: str = "UTF-8", collisions: str = "last",
           partitions: int | None = None, chunk_rows: int = chained.CHUNK_ROWS) -> DataFrame:
    """Write ``df`` as rolling files under ``out_dir`` and return the receipts:
    ``by``, ``file_no``, ``file_name`` (relative), ``n_rows``, ``size``,
    ``md5``, ``first_<order>``, ``last_<order>``, ``published`` and, where the
    policy defines them, ``open_ts`` and ``by_marker``.

    With ``collisions='last'`` a later file that resolves to an earlier file's
    name replaces it and only the later one is reported.  That holds within a
    group of ``by``; a name shared by two groups is an error.

    Byte and time policies take a group of up to ``chunk_rows`` rows in one
    pass and cut larger ones in chunks of that size; the files are the same.
    """
    by = list(by)
    spark = df.sparkSession
    precedence = by + ["file_no"] if collisions == "last" else None
    if isinstance(policy, SEQUENTIAL):
        if template is None or name_col is not None:
            raise ValueError("byte and time policies name files from a literal template")
        templates.validate_template(template)
        if "%TIME" in template:
            raise ValueError("byte and time policies support %FILENUM and {column} fields")
        rule = (rolling.BytesRule(policy.limit, 1 if mode == "lines" else 0, policy.marker)
                if isinstance(policy, Bytes) else rolling.TimeRule(policy.ts, policy.seconds, policy.marker))
        if _literal_name(template, by) is None:
            raise ValueError("byte and time policies name files by %FILENUM and the columns of by")
        largest = (df.groupBy(*by).count().agg(F.max("count")).first()[0] if by else df.count()) or 0
        chunks = -(-largest // chunk_rows)

        def namer(group: dict, no: int, _t=template) -> str:
            return templates.expand_literal(templates.fill_fields(_t, group), no)

        def make(staging_dir):
            if chunks > 1:
                return _cut_in_chunks(df, mounts, staging_dir, rule, chunks, by=by, order=order, payload=payload,
                                      template=template, mode=mode, encoding=encoding, partitions=partitions)
            return rolling.stage_sequential(df, mounts, staging_dir, rule, by=by, order=order,
                                            payload=payload, namer=namer, mode=mode, encoding=encoding,
                                            partitions=partitions)

        return writer.commit(spark, mounts, out_dir, job_dir, make, precedence=precedence,
                             partitions=partitions)

    assigned = assign(df, policy, by=by, order=order)
    name = _literal_name(template, by) if template and name_col is None else None
    named = assigned.withColumn("file_name", name) if name is not None else with_file_names(
        assigned, by=by, order=order, template=template, name_col=name_col, ts=ts, channel=by[0] if by else None)
    last_cols = (policy.column,) if isinstance(policy, MarkerCount) else ()
    receipts = writer.write_files(named, mounts, out_dir, job_dir, file_cols=by + ["file_no"],
                                  name_col="file_name", order_col=order, payload_col=payload, mode=mode,
                                  encoding=encoding, last_cols=last_cols, precedence=precedence,
                                  partitions=partitions, shared=not isinstance(policy, (Count, MarkerCount)))
    if last_cols:
        receipts = receipts.withColumn("by_marker", F.coalesce(F.col(policy.column), F.lit(False))) \
            .drop(policy.column)
    return receipts
