"""A small hand-made race history with known answers (all names invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from pitwall.sources.raw import FILE_ORDER
from pitwall.sources.tables import SPECS

D = Decimal


def _rows(spec_name, rows):
    names = SPECS[spec_name].names
    return [dict(zip(names, r)) for r in rows]


def golden(spark: SparkSession) -> dict:
    """Base tables of the fixture, reduced to one row per key."""
    circuits = [(1, "north", "North Loop", None, "Aland", None, None, None, "u/c1"),
                (2, "harbour", "Harbour", None, "Bland", None, None, None, "u/c2")]
    constructors = [(1, "red", "Red", None, "u/t1"), (2, "blue", "Blue", None, "u/t2")]
    status = [(1, "Finished"), (2, "Engine")]
    drivers = [(1, "ada", None, None, "Ada", "Stone", None, None, "u/d1"),
               (2, "ben", None, None, "Ben", "Vale", None, None, "u/d2"),
               (3, "eli", None, None, "Éli", "Roy", None, None, "u/d3"),
               (4, "ada2", None, None, "Ada", "Stone", None, None, "u/d4")]
    races = [(10, 2020, 1, 1, "Alpha GP", dt.date(2020, 3, 1)),
             (11, 2020, 2, 1, "Beta GP", dt.date(2020, 3, 15)),
             (12, 2021, 1, 2, "Gamma GP", dt.date(2021, 3, 1))]
    race_rows = [r + (None, f"u/r{r[0]}") + (None,) * 10 for r in races]
    results = [  # result_id, race, driver, team, grid, position, position_order, points, status
        (1, 10, 1, 1, 3, 1, 1, D("25"), 1), (2, 10, 2, 1, 1, 2, 2, D("18"), 1),
        (3, 10, 3, 2, 0, None, 3, D("0"), 2), (4, 11, 2, 2, 2, 1, 1, D("12.5"), 1),
        (5, 11, 1, 1, 1, 2, 2, D("9"), 1), (6, 11, 4, 1, 4, 3, 3, D("7"), 1),
        (7, 11, 2, 2, 3, 4, 4, D("6"), 1),
    ]
    result_rows = [(rid, race, drv, team, None, grid, pos, str(pos) if pos else "R", order, pts,
                    50, None, None, None, None, None, None, st)
                   for rid, race, drv, team, grid, pos, order, pts, st in results]
    qualifying = [(1, 10, 1, 3), (2, 10, 2, 1), (3, 11, 2, 2), (4, 11, 1, 1), (5, 11, 4, 4),
                  (6, 11, 1, 5)]
    quali_rows = [(q, race, drv, 1, 7, pos, None, None, None) for q, race, drv, pos in qualifying]
    pits = [(10, 1, 1, 20000), (10, 1, 2, 22000), (10, 2, 1, 25000), (10, 2, 2, None),
            (11, 2, 1, None), (11, 1, 1, 25000)]
    pit_rows = [(race, drv, stop, 5 * stop, "13:00:00", None, ms) for race, drv, stop, ms in pits]
    seasons = [(2020, "u/s2020"), (2021, "u/s2021")]

    def frame(name, rows):
        return spark.createDataFrame(_rows(name, rows), SPECS[name].schema)

    out = {
        "seasons": frame("seasons", seasons), "circuits": frame("circuits", circuits),
        "drivers": frame("drivers", drivers), "constructors": frame("constructors", constructors),
        "status": frame("status", status), "races": frame("races", race_rows),
        "results": frame("results", result_rows), "qualifying": frame("qualifying", quali_rows),
        "pit_stops": frame("pit_stops", pit_rows),
    }
    return out


def with_order(df):
    """Stamp rows with their position as the file order."""
    from pyspark.sql import functions as F

    return df.withColumn(FILE_ORDER, F.struct(F.lit("f").alias("file"),
                                              F.monotonically_increasing_id().alias("row")))
