"""Bounded look-back windows over skewed keys, split into chunks with halos.

A window ``partitionBy(key).orderBy(order).rowsBetween(-h, 0)`` puts every
row of a key in one task; one hot key can hold a third of the data. Here
each key's rows are cut into chunks (for example by time bucket) and every
chunk also receives, as *halo* rows, the ``h`` rows of its key that come
right before the chunk's first row. Windows then run over
``partitionBy(key, chunk)``: every real row sees exactly the same ``h``
predecessors as in the unsplit window, and the halo rows are dropped after.

Finding each chunk's halo without comparing chunks pairwise: the last ``h``
rows of every chunk (its *tail*) contain all rows any later chunk may need.
Tails are ordered per key; a tail row serves the chunks whose first tail row
lies within the next ``h`` tail rows. Tails are ``h`` rows per chunk, so this
step is small next to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
HALO = "_halo"


def with_halo(df: DataFrame, key: str, order: list[str], chunk: F.Column, halo: int) -> DataFrame:
    """Rows of ``df`` tagged with ``_chunk``, plus halo copies (``_halo`` true)
    of the ``halo`` rows preceding each chunk within its key."""
    tagged = df.withColumn(CHUNK, chunk)
    desc = [F.col(c).desc() for c in order]
    in_chunk = Window.partitionBy(key, CHUNK).orderBy(*desc)
    tails = tagged.withColumn("_r", F.row_number().over(in_chunk)).filter(F.col("_r") <= halo).drop("_r")
    by_key = Window.partitionBy(key).orderBy(CHUNK, *order)
    starts = F.lag(CHUNK).over(by_key)
    tails = tails.withColumn("_start", starts.isNull() | (starts != F.col(CHUNK)))
    ahead = by_key.rowsBetween(1, halo)
    served = F.collect_set(F.when(F.col("_start"), F.col(CHUNK))).over(ahead)
    halo_rows = (tails.withColumn("_served", served)
                 .select(*[c for c in tagged.columns if c != CHUNK], F.explode("_served").alias(CHUNK))
                 .withColumn(HALO, F.lit(True)))
    return tagged.withColumn(HALO, F.lit(False)).unionByName(halo_rows)
