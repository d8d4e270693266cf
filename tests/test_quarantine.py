"""Row-level rejection over small invented files, some with deliberately bad rows."""

import csv
import os

from pyspark.sql import functions as F

from fixture import with_order
from pitwall.plans import quarantine, warehouse
from pitwall.sources.tables import SPECS

N = "\\N"


def write(folder, table, rows):
    spec = SPECS[table]
    with open(os.path.join(folder, spec.csv_file), "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f)
        out.writerow(spec.file_columns)
        out.writerows([*r, *[N] * (len(spec.file_columns) - len(r))] for r in rows)


def stored_ids(spark, root, table):
    return sorted(r[0] for r in warehouse.stored(spark, root, SPECS[table]).select(SPECS[table].key[0]).collect())


def test_bad_rows_are_set_aside_and_cascade(spark, scratch):
    folder, root = os.path.join(scratch, "csv"), os.path.join(scratch, "warehouse")
    os.mkdir(folder)
    write(folder, "seasons", [(2020, "u1"), (2021, ""), ("", "u3"), (2020, "later")])
    write(folder, "circuits", [(1, "a", "A", N, N, N, N, N, "c1"), (2, "a", "B", N, N, N, N, N, "c2")])
    write(folder, "drivers", [(1, "ada", N, "ADA", "Ada", "Stone", N, N, "d1"), (2, "ben", N, "BENN", "Ben", "Vale", N, N, "d2")])
    write(folder, "races", [
        (10, 2020, 1, 1, "Alpha", "2020-03-01", "13:00:00", "r10"),
        (11, 2021, 1, 1, "Beta", "2021-03-01", "13:00:00", "r11"),      # its season was rejected
        (12, 2020, 2, 2, "Gamma", "2020-04-01", "25:61:00", "r12"),     # no circuit, no such time
        (13, 2020, 1, 1, "Delta", "2020-05-01", N, "r13"),              # round 1 is taken
        (10, 2020, 9, 1, "Copy", "2020-03-01", N, "r10b"),              # key already counted
    ])
    write(folder, "lap_times", [
        (10, 1, 1, 1, "1:30.000", 90000), (10, 1, N, 1, "1:31.000", 91000), (10, 1, N, 1, "1:31.000", 91000),
        (11, 1, 1, 1, "1:32.000", 92000), (10, 2, 0, 1, "1:33.000", 93000),
    ])
    expected = {
        ("seasons", "2021", "missing", 1), ("seasons", "", "missing", 1),
        ("circuits", "2", "duplicate", 1), ("drivers", "2", "rule", 1),
        ("races", "11", "parent", 1), ("races", "12", "parent", 1), ("races", "12", "rule", 1), ("races", "13", "duplicate", 1),
        ("lap_times", "10/1/", "missing", 2), ("lap_times", "11/1/1", "parent", 1),
        ("lap_times", "10/2/0", "parent", 1), ("lap_times", "10/2/0", "rule", 1),
    }
    for _ in range(2):  # a second run changes nothing
        report = quarantine.load_with_quarantine(spark, folder, root)
        assert {tuple(r) for r in report.collect()} == expected
        assert [stored_ids(spark, root, t) for t in ("seasons", "circuits", "drivers", "races", "results")] == [[2020], [1], [1], [10], []]
        assert stored_ids(spark, root, "lap_times") == [10]
    row = quarantine.quarantined(spark, root).filter("row_key = '12'").first()
    assert '"time":"25:61:00"' in row["delivered"] and row["reasons"] == ["parent", "rule"]

    # The corrected season arrives: it and its race are stored now.
    write(folder, "seasons", [(2020, "u1"), (2021, "u2")])
    quarantine.load_with_quarantine(spark, folder, root)
    assert stored_ids(spark, root, "races") == [10, 11]


def test_only_rows_with_repeated_keys_are_moved(spark, scratch, capsys):
    """Made-up rows: a key that comes once needs no shuffle of its row, whatever the size of the file."""
    with_order(spark.range(1000).withColumn("lap", F.col("id") % 7)).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    quarantine.first_rows(rows, ["id"], f"{scratch}/once").explain()
    assert "Exchange" not in capsys.readouterr().out
    first = quarantine.first_rows(rows, ["lap"], f"{scratch}/often")
    assert sorted(r["id"] for r in first.collect()) == list(range(7))
    first.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
