"""String expressions with the exact text rules of the audit.

The job service's client code is Python, so "strip" means Python's
``str.strip()``: every Unicode whitespace character, which is Java's
Unicode ``\\s`` plus the four information separators U+001C..U+001F. Java's
``$`` also matches before a final newline, so patterns anchor with ``\\A`` and
``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP = rf"(?U)\A{_WS}+|{_WS}+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``strip``)."""
    return F.regexp_replace(col, _STRIP, "")


def tag_body(text: Column, tag: str) -> Column:
    """Body of ``<TAG>…</TAG>``, stripped; NULL when absent.

    The first opening tag and the first closing tag are found independently;
    the body exists only when the opening one starts before the closing one.
    """
    opening, closing = f"<{tag}>", f"</{tag}>"
    start = F.instr(text, opening)
    end = F.instr(text, closing)
    body_start = start + F.lit(len(opening))
    length = F.greatest(end - body_start, F.lit(0))
    return F.when((start > 0) & (start < end), strip_ws(text.substr(body_start, length)))


def truncate(col: Column, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(col, 1, n)


def display_job_name(job_id: Column, job_name: Column, empty_as_missing: bool = False) -> Column:
    """A job's shown name: its name, or ``Job <id>`` when it has none."""
    missing = job_name.isNull()
    if empty_as_missing:
        missing = missing | (job_name == "")
    return F.when(missing, F.concat(F.lit("Job "), job_id.cast("string"))).otherwise(job_name)


VERSION_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,31}\z"


def valid_version(version: Column) -> Column:
    """A policy version label: 1 to 32 of ``A-Za-z0-9._-``, starting alphanumeric."""
    return F.coalesce(version.rlike(VERSION_PATTERN), F.lit(False))


def actor(email: Column, user_name: Column, fallback: str = "app-service-principal") -> Column:
    """Who issued a console command: email, else user name, else the service principal."""
    chosen = F.coalesce(F.nullif(email, F.lit("")), F.nullif(user_name, F.lit("")), F.lit(fallback))
    return truncate(chosen, 255)


def sha256_hex(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col, 256)
