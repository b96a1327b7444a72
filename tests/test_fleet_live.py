import math

import numpy as np
import pandas as pd
import pytest
from cellspark.plans import fleet_jobs as fj


def test_random_split_shares_and_stability(spark, small_dir):
    a = fj.random_split(spark, small_dir).toPandas()
    n = len(a)
    for name, p in [("train", 0.64), ("validation", 0.16), ("test", 0.2)]:
        share = (a.split == name).mean()
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / n) + 1 / n
    b = fj.random_split(spark, small_dir).repartition(3).toPandas()
    merged = a.merge(b, on=["battery_id", "cycle"])
    assert len(merged) == n and (merged.split_x == merged.split_y).all()


def test_sample_rows_is_seeded_and_partition_free(spark, small_dir):
    a = fj.sample_rows(spark, small_dir, n=50, seed=7).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = fj.sample_rows(spark, small_dir, n=50, seed=7).toPandas()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(a) == 50 and a.seq.is_unique
    assert sorted(a.seq) == sorted(b.seq)
    c = fj.sample_rows(spark, small_dir, n=50, seed=8).toPandas()
    assert sorted(a.seq) != sorted(c.seq)


def _brute_rolling(df: pd.DataFrame) -> pd.DataFrame:
    """Straight per-reading loop over each buffer, written from the definition."""
    df = df.sort_values(["battery_id", "event_time", "reading_id"]).reset_index(drop=True)
    v, i, vc = df.terminal_voltage, df.terminal_current, df.charge_voltage
    df["power"] = v * i
    df["internal_resistance"] = np.where(i.isna() | vc.isna() | v.isna(), np.nan,
                                         np.where(i == 0, 0.0, (vc - v) / i.replace(0, np.nan)))
    rows = []
    for _, g in df.groupby("battery_id", sort=False):
        g = g.reset_index(drop=True)
        for k in range(len(g)):
            buf = g.iloc[max(0, k - 19): k + 1]
            out = {"reading_id": g.reading_id[k]}
            n = len(buf)
            for p in ["terminal_voltage", "terminal_current", "temperature", "power", "internal_resistance"]:
                vals = buf[p].astype(float).ffill().bfill().fillna(0.0).to_numpy()
                for w in (5, 10, 20):
                    tail = vals[-min(w, n):]
                    out[f"{p}_rolling_mean_{w}"] = tail.mean()
                    out[f"{p}_rolling_std_{w}"] = tail.std(ddof=1) if len(tail) > 1 else 0.0
                    kk = min(w, n - 1)
                    out[f"{p}_rate_{w}"] = 0.0 if kk == 0 else (vals[-1] - vals[-1 - kk]) / kk
            rows.append(out)
    return pd.DataFrame(rows)
