"""Splitting typed rows from rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def or_fail(value: F.Column, valid_col: str = "valid", id_col: str = "id") -> F.Column:
    """``value`` of a valid row; any other row fails the job.

    The check is part of a written column, so no filter can come before it.
    """
    msg = F.concat(F.lit("invalid row, id="), F.coalesce(F.col(id_col).cast("string"), F.lit("null")))
    return F.when(F.col(valid_col), value).otherwise(F.raise_error(msg))


def write_split(flagged: DataFrame, typed_cols: list, raw: dict[str, F.Column] | list[str],
                typed_path: str, quarantine_path: str, valid_col: str = "valid",
                strict: bool = False) -> None:
    """Write valid rows to ``typed_path`` (parquet) and invalid ones, with their
    raw text, to ``quarantine_path``.

    Each write is its own scan of the input that reads only the columns it
    needs, with the validity test evaluated in the scan stage. At scale that is
    cheaper than caching the whole flagged table between the two writes. In
    ``strict`` mode the first invalid row fails the write job, and the job's
    commit protocol leaves no output behind.
    """
    if strict:
        names = flagged.select(*typed_cols).columns
        first = F.col(typed_cols[0]) if isinstance(typed_cols[0], str) else typed_cols[0]
        typed = flagged.select(or_fail(first, valid_col).alias(names[0]), *typed_cols[1:])
    else:
        typed = flagged.filter(F.col(valid_col)).select(*typed_cols)
    typed.write.mode("errorifexists").parquet(typed_path)
    raw_cols = [F.col(c) for c in raw] if isinstance(raw, list) else \
        [c.alias(n) for n, c in raw.items()]
    flagged.filter(~F.col(valid_col)).select(*raw_cols).write.mode("errorifexists").parquet(quarantine_path)
