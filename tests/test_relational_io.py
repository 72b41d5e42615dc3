"""Row numbering, period joins and CSV reading and writing on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indicata.operators import relational
from indicata.plans import countries
from indicata.sources import csv as csv_io
from tests.compare import assert_matches


def test_global_position_matches_row_number(spark):
    rows = [(i, float((i * 37) % 101) if i % 7 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(7)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["position"] for r in relational.with_global_position(df, order).collect()}
    want = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_filter_not_equal_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "r string")
    assert sorted(relational.filter_not_equal(df, "r", "a").collect(), key=str) == sorted(
        [("b",), (None,)], key=str)


def test_join_periods(spark):
    panel = spark.createDataFrame([("x", 2015, 70.0), ("x", 2000, 60.0), ("y", 2015, 50.0)],
                                  "country string, year int, le double")
    out = {r["country"]: r["le_base"] for r in
           relational.join_periods(panel, "country", "year", 2015, 2000, ["le"], "_base").collect()}
    assert out == {"x": 60.0, "y": None}


def test_export_round_trip(spark):
    # Names made up for the test: commas, quotes, accents, spaces and a line break.
    names = ["Côte, d'Ivoire", ' "Quoted" ', "Trailing ", "Line\nBreak", "Plain"]
    df = spark.createDataFrame([(n, float(i) / 3, None if i % 2 else 1e12) for i, n in enumerate(names)],
                               "country string, a double, b double")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    back = countries.export_csv(df, path, with_index=True)
    rows = {r["country"]: r for r in back.collect()}
    assert set(rows) == set(names)
    ordered = sorted(names)
    for i, n in enumerate(names):
        assert rows[n]["a"] == float(i) / 3
        assert rows[n]["b"] == (None if i % 2 else 1e12)
        assert rows[n]["row_index"] == ordered.index(n)
    again = countries.export_csv(df.limit(2), path, with_index=False)
    assert again.count() == 2


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_profile_csv_layout(spark):
    # Profile lines made up for the test, in the source CSV layout.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/profile.csv"
    header = ",".join(csv_io.PROFILE_SOURCE_HEADERS)
    _write(path, header + "\n"
           '0,"Ñoña, Rep.",R1,,12,3.5,,"4.6% (2011 est.).",NaN,n.a.,\n'
           '1,"Say ""hi""",R2,S2,0,,40.1,,"multi\nline",–1.8%.,9%\n')
    rows = {r["name"]: r for r in csv_io.read_profile_csv(spark, path).collect()}
    assert list(rows) == ["Ñoña, Rep.", 'Say "hi"']
    a = rows["Ñoña, Rep."]
    assert (a["region"], a["subregion"], a["population"], a["area"], a["gini"]) == ("R1", None, 12, 3.5, None)
    assert a["literacy_rate"] == "NaN" and a["unemployment"] is None
    b = rows['Say "hi"']
    assert b["literacy_rate"] == "multi\nline" and b["inflation"] == "–1.8%."


def test_health_csv_by_header_name(spark):
    # A health line made up for the test, columns in reverse order.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/health.csv"
    headers = [src for src, _, _ in csv_io.HEALTH_SOURCE_COLUMNS]
    shuffled = list(reversed(headers))
    values = {src: str(i) for i, src in enumerate(headers)}
    values["Country"], values["Status"], values["GDP"] = "Aland", "Developing", ""
    _write(path, ",".join(shuffled) + "\n" + ",".join(values[h] for h in shuffled) + "\n")
    row = csv_io.read_health_csv(spark, path).first()
    assert row["country"] == "Aland" and row["year"] == 1 and row["gdp"] is None
    assert row["life_expectancy"] == 3.0 and row["thinness_1_19_years"] == 18.0
    _write(path, "Country,Year\nAland,2000\n")
    with pytest.raises(ValueError):
        csv_io.read_health_csv(spark, path)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_country_job_from_csv_equals_the_one_from_tables(spark, tables):
    source = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {name: f"{folder}/{name}" for name in csv_io.COUNTRY_SOURCES}
    for name, columns in csv_io.COUNTRY_SOURCES.items():
        spark.read.parquet(f"{source}/{name}.parquet").select(
            *[F.col(ours).alias(header) for header, ours, _ in columns]).write.options(
            **csv_io.WRITE_OPTIONS).csv(paths[name])
    from_csv = countries.run_country_csv_etl(spark, paths, f"{folder}/from-csv")
    from_tables = countries.run_country_etl(spark, source, f"{folder}/from-tables")
    assert from_csv.dtypes == from_tables.dtypes
    assert_matches(from_csv, from_tables.toPandas())


def test_empty_and_missing_sources(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty = f"{folder}/empty.csv"
    open(empty, "wb").close()
    df = csv_io.read_profile_csv(spark, empty)
    assert df.count() == 0
    assert df.columns == ["name", "region", "subregion", "population", "area", "gini",
                          "real_growth_rating", "literacy_rate", "inflation", "unemployment"]
    with pytest.raises(Exception):
        csv_io.read_profile_csv(spark, f"{folder}/missing.csv").collect()
    assert os.path.exists(empty)


def test_cleaning_pipeline_invariants(spark, sf001):
    cleaned = countries.clean_country_indicators(spark, sf001)
    rows = cleaned.collect()
    assert all(r["region"] != countries.EXCLUDED_REGION for r in rows)
    assert len({r["country"] for r in rows}) == len(rows)
    for c in ("alcohol", "total_expenditure", "health_population", "profile_region", "health_gdp"):
        assert c not in cleaned.columns
    cohort = [r for r in rows if r["region"] == countries.COHORT_REGION]
    target = [r for r in rows if r["country"] == countries.COHORT_TARGET]
    base = countries.gdp_lookup_replace(spark, sf001)
    assert len(rows) == base.count()
    if target:
        t = target[0]
        after_gdp = {r["country"]: r for r in countries.cohort_mean_overwrite(spark, sf001).collect()}
        assert math.isclose(t["bmi"], after_gdp[t["country"]]["bmi"], rel_tol=1e-12)
    assert cohort
    fills = {r["country"]: r for r in countries.indicator_group_fills(spark, sf001).collect()}
    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None
                                             and math.isclose(a, b, rel_tol=1e-12))

    for r in rows:
        for col in ("unemployment", "literacy", "real_growth", "inflation", "gini"):
            assert same(r[col], fills[r["country"]][col]), col
    means = {r["country"]: r["happiness_2019"] for r in
             countries.happiness_2019_mean_fill(spark, sf001).collect()}
    hep = {r["country"]: r["hepatitis_b"] for r in
           countries.hepatitis_region_median_fill(spark, sf001).collect()}
    for r in rows:
        assert same(r["happiness_2019"], means[r["country"]])
        assert same(r["hepatitis_b"], hep[r["country"]])


def test_etl_writes_cleaned_table(spark, tiny):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/etl"
    written = countries.run_country_etl(spark, tiny, out, with_index=True)
    direct = countries.cleaned_feature_table(spark, tiny)
    assert written.count() == direct.count()
    assert written.columns[0] == "row_index"
    assert set(written.columns[1:]) == set(direct.columns)


def test_imputation_report_counts(spark, sf001):
    report = {r["column_name"]: r for r in countries.imputation_report(spark, sf001).collect()}
    cleaned = countries.clean_country_indicators(spark, sf001)
    for col, r in report.items():
        assert r["nulls_after"] == cleaned.filter(F.col(col).isNull()).count()
        assert r["filled"] == r["nulls_before"] - r["nulls_after"] >= 0
    assert report["happiness_2019"]["nulls_after"] == 0


def test_posts_in_period_and_sparse_drop(spark):
    from indicata.operators.profile import drop_sparse
    from indicata.operators.sentiment import posts_in_period

    # Posts and places made up for the test.
    utc = dt.timezone.utc
    posts = spark.createDataFrame([
        (1, dt.datetime(2021, 1, 1, tzinfo=utc), "p1", "en"),
        (2, dt.datetime(2021, 1, 2, tzinfo=utc), "p1", "en"),
        (3, dt.datetime(2021, 1, 1, 12, tzinfo=utc), "p2", "en"),
        (4, dt.datetime(2021, 1, 1, 12, tzinfo=utc), "p1", "de"),
    ], "post_id long, created_at timestamp, place_id string, lang string")
    places = spark.createDataFrame([("p1",)], "place_id string")
    got = posts_in_period(posts, places, "en", dt.datetime(2021, 1, 1, tzinfo=utc),
                          dt.datetime(2021, 1, 2, tzinfo=utc))
    assert [r["post_id"] for r in got.collect()] == [1]
    df = spark.createDataFrame([(1, None, 1.0), (2, None, None), (3, 5.0, None)],
                               "id int, a double, b double")
    assert drop_sparse(df, 0.5).columns == ["id"]
    assert drop_sparse(df, 0.5, keep=["a"]).columns == ["id", "a"]
    assert drop_sparse(df, 0.7).columns == ["id", "a", "b"]


def test_small_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, 2.0, "x"), ("b", 2, 3.0, "y")], "k string, i int, d double, s string")
    assert relational.select_range(df, "i", "d").columns == ["i", "d"]
    lookup = spark.createDataFrame([("a", "5.5"), ("c", "1")], "k string, v string")
    replaced = relational.replace_from_lookup(df, lookup, "k", "d", "v").collect()
    assert [(r["k"], r["d"]) for r in replaced] == [("a", 5.5)]
    firsts = spark.createDataFrame([("a", 3, "late"), ("a", 1, "early"), ("b", 2, "only")],
                                   "k string, o int, v string")
    got = {r["k"]: r["v"] for r in relational.lookup_first(firsts, "k", "v", "o").collect()}
    assert got == {"a": "early", "b": "only"}
    extra = spark.createDataFrame([("c", 9)], "k string, i int")
    both = relational.append_rows(df, extra).collect()
    assert len(both) == 3 and [r for r in both if r["k"] == "c"][0]["d"] is None


def test_command_line_lists_and_runs_a_job(spark, tiny):
    from indicata.__main__ import jobs, main

    registry = jobs()
    assert "daily_country_sentiment" in registry and "place_map" not in registry
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    assert main(["region_longevity_change", tiny, out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() > 0


def test_writers_replace_only_their_own_outputs(spark):
    from indicata.sources.csv import write_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([("a", 1.0)], "country string, v double")
    write_csv(df, f"{folder}/out")
    write_csv(df, f"{folder}/out")
    foreign = f"{folder}/foreign"
    os.makedirs(foreign)
    _write(f"{foreign}/keep.txt", "not written by the library")
    with pytest.raises(FileExistsError):
        write_csv(df, foreign)
    assert os.path.exists(f"{foreign}/keep.txt")


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_a_stopped_writer_leaves_a_whole_output(spark, tmp_path, monkeypatch, stop):
    """The writer stops while it writes, or before its first or second renaming."""
    from indicata.sources import csv, outputs

    path, new = f"{tmp_path}/out", spark.range(5)
    csv.write_csv(spark.range(3), path)
    if stop == 0:
        def write(folder):
            new.write.csv(folder)
            raise KeyboardInterrupt
        with pytest.raises(KeyboardInterrupt):
            outputs.replace_output(spark, path, write)
    else:
        calls, rename = [], outputs._rename

        def stopping(*args):
            calls.append(args)
            if len(calls) == stop:
                raise KeyboardInterrupt
            rename(*args)
        monkeypatch.setattr(outputs, "_rename", stopping)
        with pytest.raises(KeyboardInterrupt):
            csv.write_csv(new, path)
        monkeypatch.undo()
    assert csv.read_written_csv(spark, path, "id long").count() == (5 if stop == 2 else 3)
    csv.write_csv(spark.range(7), path)
    assert csv.read_written_csv(spark, path, "id long").count() == 7


def test_foreign_content_moves_aside_on_request_only(spark, tmp_path):
    from indicata.sources import csv, outputs

    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        csv.write_csv(spark.range(2), f"{tmp_path}/out")
    csv.write_csv(spark.range(2), f"{tmp_path}/out", foreign=True)
    assert csv.read_written_csv(spark, f"{tmp_path}/out", "id long").count() == 2
    assert [p.read_text() for p in tmp_path.glob("_out-*-old/notes.txt")] == ["not ours"]

    def fail(folder):
        spark.range(1).write.csv(folder)
        raise ValueError("no disk")
    with pytest.raises(ValueError):
        outputs.replace_output(spark, f"{tmp_path}/other", fail)
    assert not list(tmp_path.glob("*other*"))
