"""File-name templates.

Tokens, expanded on a file's first row:

- ``%FILENUM``     the file number, unpadded
- ``%TIME``        the file's opening time, formatted with ``time_format`` in UTC
- ``%HOST``, ``%PROCID``, ``%PELAUNCHNUM``  caller-supplied literals
- ``%PEID``        the writer's channel

Everything else in the name stays as written.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENS = ("%FILENUM", "%TIME", "%HOST", "%PROCID", "%PEID", "%PELAUNCHNUM")
DEFAULT_TIME_FORMAT = "yyyyMMdd_HHmmss"


def validate_template(template: str, time_format: str = DEFAULT_TIME_FORMAT) -> None:
    """A literal name containing ``%`` must hold a known token; the time
    format must not be empty."""
    if not time_format:
        raise ValueError("time_format must not be empty")
    if template is None or template == "":
        raise ValueError("the file name must not be empty")
    if "%" in template and not any(t in template for t in TOKENS):
        raise ValueError(f"file name {template!r} holds '%' but no known token")


def format_utc(ts: Column, time_format: str, session_tz: str) -> Column:
    """``date_format`` of an instant rendered in UTC whatever the session zone."""
    if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        ts = F.to_utc_timestamp(ts, session_tz)
    return F.date_format(ts, time_format)


def expand_template(template: Column, file_no: Column, open_time: Column, *, session_tz: str,
                    channel: Column | None = None, host: str = "host", procid: str = "app",
                    launch: str = "0", time_format: str = DEFAULT_TIME_FORMAT,
                    time_if_null: str | None = "19700101_000000") -> Column:
    """Expand the tokens of ``template`` (a column) for one file."""
    t = format_utc(open_time, time_format, session_tz)
    if time_if_null is not None:
        t = F.coalesce(t, F.lit(time_if_null))
    out = F.replace(template, F.lit("%FILENUM"), file_no.cast("string"))
    out = F.replace(out, F.lit("%TIME"), t)
    out = F.replace(out, F.lit("%HOST"), F.lit(host))
    out = F.replace(out, F.lit("%PROCID"), F.lit(procid))
    out = F.replace(out, F.lit("%PELAUNCHNUM"), F.lit(launch))
    out = F.replace(out, F.lit("%PEID"), channel.cast("string") if channel is not None else F.lit("0"))
    return out


def expand_literal(template: str, file_no: int) -> str:
    """Python twin for writers that name files while they scan."""
    return template.replace("%FILENUM", str(file_no))


_BRACES = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def fill_fields(template: str, values: dict) -> str:
    """Replace ``{column}`` placeholders with the given values."""
    return _BRACES.sub(lambda m: str(values[m.group(1)]), template)


def field_names(template: str) -> list[str]:
    """The columns that a template's ``{column}`` placeholders name."""
    return _BRACES.findall(template)
