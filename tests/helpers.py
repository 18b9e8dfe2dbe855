"""Small shared helpers for building made-up inputs in tests."""

import datetime as dt

from pyspark.sql import SparkSession

MESSAGE_DDL = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def messages(spark: SparkSession, values, topic: str = "fx_ticks", start_ms: int = 1_709_251_200_000):
    """Topic rows for a list of payloads (str, bytes or None), one partition,
    offsets 0.., broker times one second apart."""
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        ts = dt.datetime.fromtimestamp((start_ms + 1000 * i) / 1000, tz=dt.timezone.utc)
        rows.append((None, b, topic, 0, i, ts))
    return spark.createDataFrame(rows, MESSAGE_DDL)


def write_table(df, root: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def keyed(df, key):
    """Collect a DataFrame into {key tuple: row dict}, failing on repeated keys."""
    out = {}
    for r in df.collect():
        d = r.asDict(recursive=True)
        k = tuple(d[c] for c in key)
        assert k not in out, f"key {k} twice"
        out[k] = d
    return out


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a != a and b != b:
        return True
    return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
