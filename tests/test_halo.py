from pyspark.sql import Window
from pyspark.sql import functions as F

from cellspark.functions.halo import CHUNK, HALO, with_halo


def test_chunked_windows_equal_unsplit_windows(spark):
    # made-up series: key 1 is hot (many rows, many tiny chunks), key 2 small
    rows = [(1, t, float((t * 37) % 11)) for t in range(60)] + [(2, t, float(t)) for t in range(0, 12, 3)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    h = 4
    whole = Window.partitionBy("k").orderBy("t").rowsBetween(-h, 0)
    want = df.select("k", "t", F.sum("v").over(whole).alias("s"), F.count("v").over(whole).alias("n"))
    split = with_halo(df, "k", ["t"], F.floor(F.col("t") / 5), h)
    part = Window.partitionBy("k", CHUNK).orderBy("t").rowsBetween(-h, 0)
    got = (split.select("k", "t", HALO, F.sum("v").over(part).alias("s"), F.count("v").over(part).alias("n"))
           .filter(~F.col(HALO)).drop(HALO))
    a = got.orderBy("k", "t").collect()
    b = want.orderBy("k", "t").collect()
    assert a == b
    halo_rows = split.filter(F.col(HALO)).count()
    assert halo_rows <= h * split.select("k", CHUNK).distinct().count()
