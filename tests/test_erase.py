"""Erasing one person leaves everybody else's rows as they were."""

from geotrack.operators.erase import erase_user
from geotrack.session import work_dir
from geotrack.sources import tables as T

TABLES = ("locations", "messages", "rec_lines")


def test_other_rows_stay_unchanged_and_nothing_is_left_to_erase(spark, odd):
    tables = [T.read_table(spark, odd, name) for name in TABLES]
    out = work_dir(spark, "erased")
    first = {r.table_name: r for r in erase_user(*tables, "fleetops", "store/rec", out).collect()}
    left = [spark.read.parquet(f"{out}/{name}.parquet") for name in TABLES]
    for name, before, after in zip(TABLES, tables, left):
        theirs = "path like 'store/rec/fleetops/%'" if name == "rec_lines" else "user = 'fleetops'"
        assert after.columns == before.columns
        assert first[name].removed > 0
        assert after.where(theirs).count() == 0
        assert before.where(f"not ({theirs})").exceptAll(after).count() == 0
        assert after.count() == first[name].kept == before.count() - first[name].removed
    again = erase_user(*left, "fleetops", "store/rec", work_dir(spark, "erased")).collect()
    assert {r.table_name: (r.removed, r.kept) for r in again} == {name: (0, first[name].kept) for name in TABLES}
