"""Raw CSV loading: cleaning, coercion, batch validation and idempotent appends.

Every file here is made up for the test.
"""

import os
from decimal import Decimal

import pytest

from pitwall.operators.constraints import ConstraintViolation
from pitwall.plans import warehouse as W
from pitwall.sources.csv import RaggedFileError
from pitwall.sources.tables import SPECS

SEASONS = "year,url\n"
CIRCUITS = "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
DRIVERS = "driverId,driverRef,number,code,forename,surname,dob,nationality,url\n"
RACES_HEADER = ("raceId,year,round,circuitId,name,date,time,url,fp1_date,fp1_time,fp2_date,"
                "fp2_time,fp3_date,fp3_time,quali_date,quali_time,sprint_date,sprint_time\n")
LAPS = "raceId,driverId,lap,position,time,milliseconds\n"


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def rows(df):
    return [tuple(r) for r in df.orderBy(df.columns[0]).collect()]


@pytest.fixture
def dirs(tmp_path):
    return str(tmp_path / "csv"), str(tmp_path / "wh")


def test_nulls_quotes_and_verbatim_text(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "drivers.csv", DRIVERS +
          '1,ada,\\N,,"Ada ","Stone, ""Jr""",1990-02-30,\\N,u/1\n'
          '2,ben,7,BEN,Ben,VALE,1896-12-28,"",u/2\n')
    got = rows(W.load_and_read(spark, "drivers", csv_dir, wh))
    assert got[0][2:] == (None, None, "Ada ", 'Stone, "Jr"', None, None, "u/1")
    assert got[1][6].isoformat() == "1896-12-28" and got[1][7] is None


def test_integers_accept_whole_forms_and_reject_fractions(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "1.0,u/a\n1e3,u/b\nx,u/c\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_and_read(spark, "seasons", csv_dir, wh)
    assert err.value.violations == {"not_null:year": 1}
    write(csv_dir, "seasons.csv", SEASONS + "1.0,u/a\n1e3,u/b\n")
    assert rows(W.load_and_read(spark, "seasons", csv_dir, wh)) == [(1, "u/a"), (1000, "u/b")]


def test_fraction_is_a_violation(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "1.5,u/a\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_and_read(spark, "seasons", csv_dir, wh)
    assert err.value.violations["whole_number:year"] == 1


def test_first_row_wins_and_reload_changes_nothing(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/a\n2021,u/b\n2020,u/a\n")
    assert rows(W.load_and_read(spark, "seasons", csv_dir, wh)) == [(2020, "u/a"), (2021, "u/b")]
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/changed\n2022,u/c\n")
    result = W.load_table(spark, "seasons", csv_dir, wh)
    assert (result.rows_read, result.rows_inserted) == (2, 1)
    assert rows(W.stored(spark, wh, SPECS["seasons"])) == [(2020, "u/a"), (2021, "u/b"), (2022, "u/c")]
    again = W.load_table(spark, "seasons", csv_dir, wh)
    assert again.rows_inserted == 0


def test_stored_secondary_key_blocks_the_batch(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/a\n")
    W.load_and_read(spark, "seasons", csv_dir, wh)
    write(csv_dir, "seasons.csv", SEASONS + "2021,u/new\n2022,u/a\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_table(spark, "seasons", csv_dir, wh)
    assert err.value.violations == {"unique:url": 1}
    assert rows(W.stored(spark, wh, SPECS["seasons"])) == [(2020, "u/a")]


def test_unknown_parent_and_bad_time_fail(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/s\n")
    write(csv_dir, "circuits.csv", CIRCUITS + "1,c1,One,\\N,\\N,1.5,2.25,\\N,u/c1\n")
    W.create_tables(spark, wh)
    W.load_table(spark, "seasons", csv_dir, wh)
    W.load_table(spark, "circuits", csv_dir, wh)
    blank = ",".join(["\\N"] * 10)
    write(csv_dir, "races.csv", RACES_HEADER +
          f"1,2020,1,1,A,2020-03-01,13:10:00,u/r1,{blank}\n"
          f"2,2020,2,9,B,2020-03-08,25:61:00,u/r2,{blank}\n"
          f"3,2020,0,1,C,2020-03-15,\\N,u/r3,{blank}\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_table(spark, "races", csv_dir, wh)
    assert err.value.violations == {"references:circuit_id": 1, "time_of_day:time": 1,
                                    "positive:round": 1}
    assert W.stored(spark, wh, SPECS["races"]).count() == 0


def test_lap_rows_with_missing_keys_are_dropped_first(spark, dirs):
    csv_dir, wh = dirs
    W.create_tables(spark, wh)
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/s\n")
    write(csv_dir, "circuits.csv", CIRCUITS + "1,c1,One,\\N,\\N,\\N,\\N,\\N,u/c1\n")
    write(csv_dir, "drivers.csv", DRIVERS + "5,e,\\N,\\N,E,F,\\N,\\N,u/5\n")
    blank = ",".join(["\\N"] * 10)
    write(csv_dir, "races.csv", RACES_HEADER + f"1,2020,1,1,A,2020-03-01,\\N,u/r1,{blank}\n")
    for t in ("seasons", "circuits", "drivers", "races"):
        W.load_table(spark, t, csv_dir, wh)
    write(csv_dir, "lap_times.csv", LAPS + "1,5,1,1,1:30.000,90000\n1,5,\\N,1,1:31.000,91000\n")
    result = W.load_table(spark, "lap_times", csv_dir, wh)
    assert (result.rows_read, result.rows_inserted) == (2, 1)
    write(csv_dir, "lap_times.csv", LAPS + "1,5,x,1,1:30.000,90000\n1,5,0,1,1:30.000,90000\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_table(spark, "lap_times", csv_dir, wh)
    assert err.value.violations == {"not_null:lap": 1, "positive:lap": 1}


def test_points_overflow_and_missing_points(spark, dirs):
    csv_dir, wh = dirs
    W.create_tables(spark, wh)
    header = ("resultId,raceId,driverId,constructorId,number,grid,position,positionText,"
              "positionOrder,points,laps,time,milliseconds,fastestLap,rank,fastestLapTime,"
              "fastestLapSpeed,statusId\n")
    write(csv_dir, "results.csv", header +
          "1,1,1,1,\\N,1,1,1,1,1000,50,\\N,\\N,\\N,\\N,\\N,\\N,1\n"
          "2,1,2,1,\\N,2,2,2,2,\\N,50,\\N,\\N,\\N,\\N,\\N,\\N,1\n")
    with pytest.raises(ConstraintViolation) as err:
        W.load_table(spark, "results", csv_dir, wh)
    v = err.value.violations
    assert v["decimal_range:points"] == 1 and v["not_null:points"] == 2


def test_header_width_and_missing_file(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", "year,url,extra\n2020,u,x\n")
    with pytest.raises(RaggedFileError):
        W.load_table(spark, "seasons", csv_dir, wh)
    assert W.load_table(spark, "circuits", csv_dir, wh).outcome == "skipped"


def test_sprint_file_binds_by_position(spark, dirs):
    csv_dir, wh = dirs
    W.create_tables(spark, wh)
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/s\n")
    write(csv_dir, "circuits.csv", CIRCUITS + "1,c1,One,\\N,\\N,\\N,\\N,\\N,u/c1\n")
    write(csv_dir, "drivers.csv", DRIVERS + "5,e,\\N,\\N,E,F,\\N,\\N,u/5\n")
    write(csv_dir, "constructors.csv", "a,b,c,d,e\n1,t,T,\\N,u/t\n")
    write(csv_dir, "status.csv", "a,b\n1,Finished\n")
    blank = ",".join(["\\N"] * 10)
    write(csv_dir, "races.csv", RACES_HEADER + f"1,2020,1,1,A,2020-03-01,\\N,u/r1,{blank}\n")
    for t in ("seasons", "circuits", "drivers", "constructors", "status", "races"):
        W.load_table(spark, t, csv_dir, wh)
    write(csv_dir, "sprint_results.csv", ",".join(["h"] * 17) + "\n"
          "9,1,5,1,44,3,1,1,1,8,17,25:00.000,1500000,4,1:40.000,1,2\n")
    got = rows(W.load_and_read(spark, "sprint_results", csv_dir, wh))
    assert got[0][-3:] == ("1:40.000", None, 1) and got[0][14] == 2
    assert got[0][9] == Decimal("8.00")


def test_load_warehouse_stops_at_a_failing_table_and_reruns_cleanly(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/s\n")
    write(csv_dir, "circuits.csv", CIRCUITS + "1,c1,One,\\N,\\N,\\N,\\N,\\N,u/c1\n")
    write(csv_dir, "drivers.csv", DRIVERS + "5,e,\\N,ABCD,E,F,\\N,\\N,u/5\n")
    report = {r.table_name: (r.rows_read, r.rows_inserted, r.outcome)
              for r in W.load_warehouse(spark, csv_dir, wh).collect()}
    assert report["seasons"] == (1, 1, "loaded")
    assert report["drivers"] == (1, 0, "failed")
    assert report["constructors"] == (0, 0, "not_run")
    write(csv_dir, "drivers.csv", DRIVERS + "5,e,\\N,ABC,E,F,\\N,\\N,u/5\n")
    second = {r.table_name: r for r in W.load_warehouse(spark, csv_dir, wh).collect()}
    assert second["seasons"].rows_inserted == 0
    assert second["drivers"].outcome == "loaded" and second["drivers"].rows_inserted == 1
    assert second["constructors"].outcome == "skipped"
    third = W.load_warehouse(spark, csv_dir, wh).collect()
    assert all(r.rows_inserted == 0 for r in third)


def test_a_corrected_delivery_loads_after_a_refused_one(spark, dirs):
    csv_dir, wh = dirs
    write(f"{csv_dir}/1", "seasons.csv", SEASONS + "2020,u/a\n2021,\\N\n")
    write(f"{csv_dir}/2", "seasons.csv", SEASONS + "2020,u/a\n2021,u/b\n")
    write(f"{csv_dir}/3", "seasons.csv", SEASONS + "2021,u/other\n2022,u/c\n")
    results = W.load_deliveries(spark, "seasons", [f"{csv_dir}/{n}" for n in (1, 2, 3)], wh)
    assert [(r.rows_read, r.rows_inserted, r.outcome) for r in results] == [
        (2, 0, "failed"), (2, 2, "loaded"), (2, 1, "loaded")]
    assert rows(W.stored(spark, wh, SPECS["seasons"])) == [(2020, "u/a"), (2021, "u/b"), (2022, "u/c")]


def test_rerun_after_a_partial_write_completes_the_table(spark, dirs):
    csv_dir, wh = dirs
    W.create_tables(spark, wh)
    write(csv_dir, "seasons.csv", SEASONS + "2020,u/a\n2021,u/b\n2022,u/c\n2021,u/b\n")
    # An interrupted first run that stored one of the three keys.
    spark.createDataFrame([(2021, "u/b")], SPECS["seasons"].schema).write.mode("append").parquet(
        W.table_path(wh, "seasons"))
    result = W.load_table(spark, "seasons", csv_dir, wh)
    assert (result.rows_read, result.rows_inserted) == (4, 2)
    assert rows(W.stored(spark, wh, SPECS["seasons"])) == [(2020, "u/a"), (2021, "u/b"), (2022, "u/c")]


def test_other_null_markers_and_multiline_values(spark, dirs):
    csv_dir, wh = dirs
    write(csv_dir, "status.csv", 'statusId,status\n1,"Engine\nfailure"\n2,NA\n3,ok\n')
    fmt = W.CsvFormat(null_markers=("\\N", "", "NA"), multiline=True)
    W.create_tables(spark, wh)
    with pytest.raises(ConstraintViolation) as err:
        W.load_table(spark, "status", csv_dir, wh, fmt)
    assert err.value.violations == {"not_null:status": 1}
    write(csv_dir, "status.csv", 'statusId,status\n1,"Engine\nfailure"\n3,ok\n')
    W.load_table(spark, "status", csv_dir, wh, fmt)
    assert rows(W.stored(spark, wh, SPECS["status"])) == [(1, "Engine\nfailure"), (3, "ok")]
