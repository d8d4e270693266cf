"""Specifications of the fourteen warehouse base tables.

Each spec fixes a table's stored schema, the column order of its raw CSV file, its
primary key and the rules a load batch must satisfy before anything is written:
required columns, secondary unique keys, parent references, positivity checks, text
length limits, decimal bounds and time-of-day columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


@dataclass(frozen=True)
class TableSpec:
    """Stored layout and load rules of one base table."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    csv_file: str
    required: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    parents: tuple[tuple[str, str, str], ...] = ()
    positive: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    time_columns: tuple[str, ...] = ()
    csv_columns: tuple[str, ...] | None = None
    drop_null_keys_first: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def file_columns(self) -> tuple[str, ...]:
        """Column names of the raw file, bound by position."""
        return self.csv_columns if self.csv_columns is not None else tuple(self.names)

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _text_limits(columns, limit=255, overrides=None):
    overrides = overrides or {}
    return tuple((c, overrides.get(c, limit)) for c, t in columns if isinstance(t, T.StringType))


_RESULT_COLUMNS = (
    ("race_id", LONG), ("driver_id", LONG), ("constructor_id", LONG), ("number", INT),
    ("grid", INT), ("position", INT), ("position_text", STR), ("position_order", INT),
    ("points", dec(5, 2)), ("laps", INT), ("time", STR), ("milliseconds", LONG),
    ("fastest_lap", INT), ("rank", INT), ("fastest_lap_time", STR),
    ("fastest_lap_speed", STR), ("status_id", LONG),
)
_RESULT_PARENTS = (
    ("race_id", "races", "race_id"), ("driver_id", "drivers", "driver_id"),
    ("constructor_id", "constructors", "constructor_id"), ("status_id", "status", "status_id"),
)
_RESULT_REQUIRED = ("race_id", "driver_id", "constructor_id", "grid", "position_text",
                    "position_order", "points", "laps", "status_id")

_RACE_COLUMNS = (
    ("race_id", LONG), ("year", INT), ("round", INT), ("circuit_id", LONG), ("name", STR),
    ("date", DATE), ("time", STR), ("url", STR),
    ("fp1_date", DATE), ("fp1_time", STR), ("fp2_date", DATE), ("fp2_time", STR),
    ("fp3_date", DATE), ("fp3_time", STR), ("quali_date", DATE), ("quali_time", STR),
    ("sprint_date", DATE), ("sprint_time", STR),
)
_RACE_TIMES = ("time", "fp1_time", "fp2_time", "fp3_time", "quali_time", "sprint_time")

SEASONS = TableSpec(
    "seasons", (("year", INT), ("url", STR)), ("year",), "seasons.csv",
    required=("year", "url"), unique=(("url",),),
    max_length=(("url", 255),),
)
CIRCUITS_COLUMNS = (
    ("circuit_id", LONG), ("circuit_ref", STR), ("name", STR), ("location", STR),
    ("country", STR), ("lat", dec(10, 6)), ("lng", dec(10, 6)), ("alt", INT), ("url", STR),
)
CIRCUITS = TableSpec(
    "circuits", CIRCUITS_COLUMNS, ("circuit_id",), "circuits.csv",
    required=("circuit_id", "circuit_ref", "name", "url"),
    unique=(("circuit_ref",), ("url",)),
    max_length=_text_limits(CIRCUITS_COLUMNS),
)
DRIVERS_COLUMNS = (
    ("driver_id", LONG), ("driver_ref", STR), ("number", INT), ("code", STR),
    ("forename", STR), ("surname", STR), ("dob", DATE), ("nationality", STR), ("url", STR),
)
DRIVERS = TableSpec(
    "drivers", DRIVERS_COLUMNS, ("driver_id",), "drivers.csv",
    required=("driver_id", "driver_ref", "forename", "surname", "url"),
    unique=(("driver_ref",), ("url",)),
    max_length=_text_limits(DRIVERS_COLUMNS, overrides={"code": 3}),
)
CONSTRUCTORS_COLUMNS = (
    ("constructor_id", LONG), ("constructor_ref", STR), ("name", STR),
    ("nationality", STR), ("url", STR),
)
CONSTRUCTORS = TableSpec(
    "constructors", CONSTRUCTORS_COLUMNS, ("constructor_id",), "constructors.csv",
    required=("constructor_id", "constructor_ref", "name", "url"),
    unique=(("constructor_ref",), ("name",), ("url",)),
    max_length=_text_limits(CONSTRUCTORS_COLUMNS),
)
STATUS = TableSpec(
    "status", (("status_id", LONG), ("status", STR)), ("status_id",), "status.csv",
    required=("status_id", "status"), max_length=(("status", 255),),
)
RACES = TableSpec(
    "races", _RACE_COLUMNS, ("race_id",), "races.csv",
    required=("race_id", "year", "round", "circuit_id", "name", "date", "url"),
    unique=(("url",), ("year", "round")),
    parents=(("year", "seasons", "year"), ("circuit_id", "circuits", "circuit_id")),
    positive=("round",),
    max_length=(("name", 255), ("url", 255)),
    time_columns=_RACE_TIMES,
)
RESULTS = TableSpec(
    "results", (("result_id", LONG),) + _RESULT_COLUMNS, ("result_id",), "results.csv",
    required=("result_id",) + _RESULT_REQUIRED,
    unique=(("race_id", "driver_id"),),
    parents=_RESULT_PARENTS,
    max_length=_text_limits(_RESULT_COLUMNS),
)
QUALIFYING_COLUMNS = (
    ("qualify_id", LONG), ("race_id", LONG), ("driver_id", LONG), ("constructor_id", LONG),
    ("number", INT), ("position", INT), ("q1", STR), ("q2", STR), ("q3", STR),
)
QUALIFYING = TableSpec(
    "qualifying", QUALIFYING_COLUMNS, ("qualify_id",), "qualifying.csv",
    required=("qualify_id", "race_id", "driver_id", "constructor_id", "number", "position"),
    unique=(("race_id", "driver_id"),),
    parents=_RESULT_PARENTS[:3],
    positive=("position",),
    max_length=_text_limits(QUALIFYING_COLUMNS),
)
# The sprint file has no fastest_lap_speed and ends with status_id, rank.
SPRINT_RESULTS = TableSpec(
    "sprint_results", (("sprint_result_id", LONG),) + _RESULT_COLUMNS, ("sprint_result_id",),
    "sprint_results.csv",
    required=("sprint_result_id",) + _RESULT_REQUIRED,
    unique=(("race_id", "driver_id"),),
    parents=_RESULT_PARENTS,
    max_length=_text_limits(_RESULT_COLUMNS),
    csv_columns=("sprint_result_id", "race_id", "driver_id", "constructor_id", "number",
                 "grid", "position", "position_text", "position_order", "points", "laps",
                 "time", "milliseconds", "fastest_lap", "fastest_lap_time", "status_id",
                 "rank"),
)
LAP_TIMES = TableSpec(
    "lap_times",
    (("race_id", LONG), ("driver_id", LONG), ("lap", INT), ("position", INT),
     ("time", STR), ("milliseconds", LONG)),
    ("race_id", "driver_id", "lap"), "lap_times.csv",
    required=("race_id", "driver_id", "lap"),
    parents=_RESULT_PARENTS[:2],
    positive=("lap",),
    max_length=(("time", 255),),
    drop_null_keys_first=True,
)
PIT_STOPS = TableSpec(
    "pit_stops",
    (("race_id", LONG), ("driver_id", LONG), ("stop", INT), ("lap", INT), ("time", STR),
     ("duration", STR), ("milliseconds", LONG)),
    ("race_id", "driver_id", "stop"), "pit_stops.csv",
    required=("race_id", "driver_id", "stop", "lap", "time"),
    parents=_RESULT_PARENTS[:2],
    positive=("stop",),
    max_length=(("duration", 255),),
    time_columns=("time",),
)
DRIVER_STANDINGS = TableSpec(
    "driver_standings",
    (("driver_standing_id", LONG), ("race_id", LONG), ("driver_id", LONG),
     ("points", dec(6, 2)), ("position", INT), ("position_text", STR), ("wins", INT)),
    ("driver_standing_id",), "driver_standings.csv",
    required=("driver_standing_id", "race_id", "driver_id", "points", "wins"),
    unique=(("race_id", "driver_id"),),
    parents=_RESULT_PARENTS[:2],
    max_length=(("position_text", 255),),
)
CONSTRUCTOR_STANDINGS = TableSpec(
    "constructor_standings",
    (("constructor_standing_id", LONG), ("race_id", LONG), ("constructor_id", LONG),
     ("points", dec(8, 2)), ("position", INT), ("position_text", STR), ("wins", INT)),
    ("constructor_standing_id",), "constructor_standings.csv",
    required=("constructor_standing_id", "race_id", "constructor_id", "points", "wins"),
    unique=(("race_id", "constructor_id"),),
    parents=(("race_id", "races", "race_id"),
             ("constructor_id", "constructors", "constructor_id")),
    max_length=(("position_text", 255),),
)
CONSTRUCTOR_RESULTS = TableSpec(
    "constructor_results",
    (("constructor_results_id", LONG), ("race_id", LONG), ("constructor_id", LONG),
     ("points", dec(5, 2)), ("status", STR)),
    ("constructor_results_id",), "constructor_results.csv",
    required=("constructor_results_id", "race_id", "constructor_id"),
    unique=(("race_id", "constructor_id"),),
    parents=(("race_id", "races", "race_id"),
             ("constructor_id", "constructors", "constructor_id")),
    max_length=(("status", 255),),
)

# Load order: lookups, then races, then the tables that reference races.
LOAD_ORDER = (
    SEASONS, CIRCUITS, DRIVERS, CONSTRUCTORS, STATUS, RACES, RESULTS, QUALIFYING,
    SPRINT_RESULTS, LAP_TIMES, PIT_STOPS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS,
    CONSTRUCTOR_RESULTS,
)
SPECS = {spec.name: spec for spec in LOAD_ORDER}
