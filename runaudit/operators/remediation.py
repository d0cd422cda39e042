"""Fixes for source owners: which notebooks have a verified fix, and the corrected text.

Thousands of runs share a few notebooks and a few proposed fixes. So a diff is
compared once with each distinct source, not once per run. Before any text is
read, a fingerprint rules out sources that cannot contain the diff's removed
lines: one bit for the hash of each three consecutive characters. A text that
contains a line has all of the line's bits, so no match is lost.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bits of a fingerprint; a notebook of 50,000 characters sets some thousands of them.
FINGERPRINT_BITS = 1 << 15


def _bits(text: str) -> np.ndarray:
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = (c[:-2] * np.uint64(0x9E3779B1) ^ c[1:-1] * np.uint64(0x85EBCA77) ^ c[2:] * np.uint64(0xC2B2AE3D)) * np.uint64(0x27D4EB2F165667C5)
    return (mixed >> np.uint64(40)).astype(np.int64) % FINGERPRINT_BITS


@F.pandas_udf(T.BinaryType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Bits of all three-character sequences of a text; NULL for NULL."""
    def one(text: str | None) -> bytes | None:
        if text is None:
            return None
        marks = np.zeros(FINGERPRINT_BITS, bool)
        marks[_bits(text)] = True
        return np.packbits(marks).tobytes()
    return texts.map(one)


@F.pandas_udf(T.BooleanType())
def may_contain(marks: pd.Series, lines: pd.Series) -> pd.Series:
    """Whether a text with this fingerprint can contain every line."""
    def one(mark: bytes | None, wanted: np.ndarray | None) -> bool:
        if mark is None or wanted is None:
            return False
        known = np.unpackbits(np.frombuffer(mark, np.uint8)).astype(bool)
        return all(known[_bits(line)].all() for line in wanted)
    return pd.Series([one(m, w) for m, w in zip(marks, lines, strict=True)], dtype=bool)


def fixed_sources(diffs: DataFrame, tasks: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source_run_id, source_path)``: the notebooks of a run that its diff fixes, each once.

    ``diffs`` has ``header`` and ``removed_lines``; ``tasks`` the notebooks of
    each run; ``sources`` one captured ``source_text`` per ``source_path``. A
    diff fixes a notebook that its header names and that contains every
    removed line; a diff that removes nothing fixes none.
    """
    keyed = diffs.where(F.size("removed_lines") > 0).withColumn("fix", F.sha2(F.to_json(F.struct("header", "removed_lines")), 256))
    used = keyed.select("source_run_id", "fix").join(tasks.select("source_run_id", "source_path").distinct(), "source_run_id")
    name = F.substring_index("source_path", "/", -1)
    named = F.col("header").contains(F.col("source_path")) | F.col("header").contains(name)  # also name + ".py"
    pairs = used.select("fix", "source_path").distinct() \
        .join(keyed.select("fix", "header", "removed_lines").dropDuplicates(["fix"]), "fix").where(named)
    marks = sources.select("source_path", fingerprint("source_text").alias("marks"))
    possible = pairs.join(marks, "source_path").where(may_contain("marks", "removed_lines")).select("fix", "source_path", "removed_lines")
    fixes = possible.join(sources, "source_path").where(
        F.forall("removed_lines", lambda line: F.col("source_text").contains(line))).select("fix", "source_path")
    return used.join(fixes, ["fix", "source_path"]).select("source_run_id", "source_path")


def remediation_queue(fixed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per notebook: the runs and jobs that its fixes affect, and the newest run's diff.

    ``runs`` has ``source_run_id``, ``job_id``, ``end_time``, ``semantic_failed`` and ``suggested_diff``.
    """
    newest = F.struct("end_time", "source_run_id")
    return fixed.join(runs, "source_run_id").groupBy("source_path").agg(
        F.count("*").alias("affected_runs"), F.count_distinct("job_id").alias("affected_jobs"),
        F.count_if("semantic_failed").alias("violating_runs"), F.max_by("source_run_id", newest).alias("latest_run_id"),
        F.max_by("suggested_diff", newest).alias("suggested_diff"))


_LINES = re.compile(r"\r\n|\n|\r")
_PLACE = re.compile(r"@@ -(\d+)")


def apply_diff(diff: str, source: str) -> tuple[int, int | None, str | None]:
    """Hunks of a unified diff, the first that does not fit, and the patched source (None with a misfit).

    A hunk stands where its context and removed lines follow each other in the
    source: at the place nearest to the line number that it names, the earliest
    of equals. The place is voted for: each hunk line adds the offset at which
    the source has that line, and an offset with all votes is a place.
    """
    hunks: list[tuple[int | None, list[str]]] = []
    for line in _LINES.split(diff):
        if line.startswith("@@"):
            place = _PLACE.match(line)
            hunks.append((int(place[1]) - 1 if place else None, []))
        elif hunks and not line.startswith("\\"):
            hunks[-1][1].append(line or " ")
    lines = _LINES.split(source)
    where: dict[str, list[int]] = {}
    for at, line in enumerate(lines):
        where.setdefault(line, []).append(at)
    placed: list[tuple[int, int, list[str]]] = []
    for number, (near, body) in enumerate(hunks, 1):
        old = [line[1:] for line in body if line[0] in " -"]
        votes = np.concatenate([np.array(where.get(line, []), np.int64) - k for k, line in enumerate(old)]) if old else np.zeros(0, np.int64)
        offsets, count = np.unique(votes, return_counts=True)
        fits = offsets[count == len(old)]
        if not len(fits) or any(line[0] not in " -+" for line in body):
            return len(hunks), number, None
        at = int(fits[np.abs(fits - near).argmin()] if near is not None else fits[0])
        if any(at < end and start < at + len(old) for start, end, _ in placed):
            return len(hunks), number, None
        placed.append((at, at + len(old), [line[1:] for line in body if line[0] in " +"]))
    for start, end, new in sorted(placed, reverse=True):
        lines[start:end] = new
    return len(hunks), None, "\n".join(lines)


def patch_sources(fixed: DataFrame, diffs: DataFrame, sources: DataFrame) -> DataFrame:
    """The corrected text of each notebook that a run's diff fixes, or the hunk that does not fit.

    ``sources`` has the whole ``source_text`` of each exported notebook. Equal
    pairs of diff and notebook are patched once.
    """
    @F.pandas_udf("hunks int, misfit_hunk int, patched_text string")
    def patched(diff: pd.Series, source: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([apply_diff(d, s) for d, s in zip(diff, source, strict=True)], columns=["hunks", "misfit_hunk", "patched_text"])
        return out.astype({"misfit_hunk": "Int32"})

    keyed = diffs.select("source_run_id", "diff", F.sha2("diff", 256).alias("fix"))
    wanted = fixed.join(keyed, "source_run_id")
    once = wanted.dropDuplicates(["fix", "source_path"]).select("fix", "source_path", "diff").join(sources, "source_path") \
        .select("fix", "source_path", patched("diff", "source_text").alias("p"))
    return wanted.select("source_run_id", "source_path", "fix").join(once, ["fix", "source_path"]).select("source_run_id", "source_path", "p.*")
