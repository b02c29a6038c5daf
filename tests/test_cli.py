"""The command-line jobs run end to end on a made-up log tree."""

import json
import os
import tempfile

from geotrack import cli
from tests.test_import_export import _tree


def test_import_then_export(spark, capsys):
    base = tempfile.mkdtemp(prefix="run-")
    root = _tree(base)
    store = os.path.join(base, "store")
    cli.main(["import-logs", "--store", store, "--tree", root])
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["locations_inserted"] == 4 and counts["files"] == 2
    out = os.path.join(base, "out")
    cli.main(["export", "--store", store, "--out", out, "--from", "101"])
    done = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert done["rows"] == 3
    assert spark.read.parquet(out).count() == 3
