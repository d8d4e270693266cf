"""Adding a weekend against building everything anew, over a small invented history."""

import os

import pytest
from pyspark.sql import functions as F

from fixture import golden, with_order
from pitwall.plans import refresh, warehouse
from pitwall.sources.tables import SPECS

BASE = (*refresh.WEEKEND_TABLES, "drivers", "constructors")


def store(base, root, held_back=None):
    """Write the base tables, without one race if that is held back, and build the season tables."""
    for name in BASE:
        rows = base[name]
        if held_back is not None and name in refresh.WEEKEND_TABLES:
            rows = rows.filter(F.col("race_id") != held_back)
        rows.write.parquet(warehouse.table_path(root, name))
    refresh.build_season_tables(base["races"].sparkSession, root)


def contents(spark, root):
    tables = {name: warehouse.stored(spark, root, SPECS[name]) for name in BASE}
    tables |= {name: refresh.season_table(spark, root, name) for name in warehouse.SEASON_PARTITIONED}
    return {name: sorted(df.select(sorted(df.columns)).collect(), key=str) for name, df in tables.items()}


def files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for folder, _, found in os.walk(root)
            for f in found if f.endswith(".parquet")}


@pytest.fixture
def histories(spark, scratch):
    base = golden(spark)
    whole, grown = f"{scratch}/whole", f"{scratch}/grown"
    store(base, whole)
    store(base, grown, held_back=11)
    arrived = {n: with_order(base[n].filter("race_id = 11").unionByName(base[n].filter("race_id = 11")).coalesce(1))
               for n in refresh.WEEKEND_TABLES}
    return contents(spark, whole), grown, arrived


def test_a_weekend_refreshes_its_season_only(spark, histories):
    expected, root, arrived = histories
    before = files(root)
    assert refresh.add_weekend(spark, root, arrived) == [2020]
    assert contents(spark, root) == expected
    after = files(root)
    assert {f: after.get(f) for f in before} == before  # nothing stored was changed or removed
    assert refresh.add_weekend(spark, root, arrived) == []
    assert files(root) == after
    summary = {r["season_year"]: r["rewritten"] for r in refresh.season_summary(spark, root, [2020]).collect()}
    assert summary == {2020: True}


def test_a_stopped_refresh_is_completed(spark, histories, monkeypatch):
    expected, root, arrived = histories
    with monkeypatch.context() as m:
        m.setattr(refresh, "_refresh", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh.add_weekend(spark, root, arrived)
    assert contents(spark, root)["fact_race_results"] != expected["fact_race_results"]
    assert refresh.add_weekend(spark, root, arrived) == [2020]
    assert contents(spark, root) == expected
