"""Log-tree backfill, re-import, export round trip and the date-partitioned store."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from geotrack.operators.export import export_parquet
from geotrack.plans import export_jobs
from geotrack.schema import LOCATION_COLUMNS

L = "2024-01-01T00:00:00Z\t*\t"
# One made-up log file, one line per backfill rule.
LINES = [
    L + '{"_type":"location","lat":48.1,"lon":11,"tst":100,"acc":10,"t":"p","p":101.3,"x":1}',
    L + '{"_type":"location","lat":1,"lon":1,"tst":100}',
    "",
    "\tx\t{}",
    '2024-01-01\t*\t{"_type":"lwt"}',
    L + "not json",
    L + '{"_type":"lwt","tst":1}',
    L + '{"a":1}',
    L + '{"_type":5}',
    L + "[1]",
    L + "null",
    L + '{"_type":"location","lat":"1","lon":2,"tst":101}',
    L + '{"_type":"location","lat":1,"lon":2,"tst":102.0}',
    L + '{"_type":"location","lat":1,"lon":2,"tst":103,"tid":7}',
    L + '{"_type":"location","lat":1,"lon":2,"tst":104,"bs":1.5}',
    L + '{"_type":"location","lat":1,"lon":2,"tst":105,"acc":null,"t":null}',
    L + '{"_type":"location","lat":1,"tst":106}',
    L + '{"_type":"lwt"} x',
    L + '{"_type":"lwt","_type":"location","lat":1,"lon":2,"tst":107}',
    L + '{"_type":"location","lat":1,"lon":2,"tst":9223372036854775808}',
    '2024-01-01T01:00:00+01:00\t*\t{"_type":"location","lat":1,"lon":2,"tst":108}\r',
    L + '{"_type":"lwt",\t"a":1}',
]


def _tree(base: str) -> str:
    root = os.path.join(base, "rec")
    os.makedirs(os.path.join(root, "ann", "phone"))
    with open(os.path.join(root, "ann", "phone", "2024-01.rec"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    with open(os.path.join(root, "ann", "phone", "notes.txt"), "w") as f:
        f.write(L + '{"_type":"location","lat":1,"lon":2,"tst":999}\n')
    with open(os.path.join(root, "ann", "phone", "OLD.REC"), "w") as f:
        f.write(L + '{"_type":"location","lat":1,"lon":2,"tst":998}\n')
    os.makedirs(os.path.join(root, "ann", "watch"))
    open(os.path.join(root, "ann", "watch", "empty.rec"), "w").close()
    return root


def test_export_round_trip(spark, sf001):
    locs = spark.read.parquet(f"{sf001}/locations.parquet").select(*LOCATION_COLUMNS)
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    n = export_parquet(locs, out)
    assert n == locs.count()
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    assert all(".zstd." in f for f in files)
    back = pd.concat([pd.read_parquet(os.path.join(out, f)) for f in files])
    keys = list(zip(back.user.map(lambda s: s.encode()), back.device.map(lambda s: s.encode()), back.tst))
    assert keys == sorted(keys)
    src = locs.toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(back.sort_values("id").reset_index(drop=True)[src.columns], src)


def test_store_by_date_round_trip(spark, sf001):
    per_date = export_jobs.store_by_date_partitions(spark, sf001)
    total = per_date.agg(F.sum("n")).first()[0]
    assert total == spark.read.parquet(f"{sf001}/locations.parquet").count()
