"""Training folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(id_col: str = "doc_id") -> F.Column:
    """True for the fifth of the ids that models never learn from; a null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def bounded(rows: DataFrame, size: int, id_col: str = "doc_id") -> DataFrame:
    """About ``size`` rows chosen by a hash of their id, or all if there are fewer."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 40)) < int((1 << 40) * size / total))
