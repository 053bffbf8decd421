"""Streaming jobs give the batch results for any cutting into batches, and survive restarts."""

import os

import pytest
from pyspark.sql import functions as F

from rosterflow.jobs import employees as E
from rosterflow.jobs import streams as ST
from rosterflow.plans.enrich import enrich_companies, enrich_persons
from rosterflow.sources.landing import read_companies, read_persons
from rosterflow.streaming import jobs as SJ
from rosterflow.streaming.merge import PositionalMerge, merge_input, read_merged
from rosterflow.streaming.sources import landing_stream
from rosterflow import schemas


def _land_in_pieces(spark, source_dir, target, staging, table, pieces):
    """Split a landed table into ``pieces`` files in landing order, oldest file first."""
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    keys = sorted(r["src_pos"] for r in df.select("src_pos").collect())
    size = (len(keys) + pieces - 1) // pieces
    os.makedirs(target, exist_ok=True)
    for i in range(pieces):
        chunk = keys[i * size:(i + 1) * size]
        out = os.path.join(staging, f"{table}-{i}")
        df.where(F.col("src_pos").between(chunk[0], chunk[-1])).coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.startswith("part-")][0]
        dest = os.path.join(target, f"{table}-{i:04d}.parquet")
        os.replace(os.path.join(out, part), dest)
        os.utime(dest, (1000 + i, 1000 + i))


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    staging = str(tmp_path_factory.mktemp("staging"))
    _land_in_pieces(spark, sf0001, folder, staging, "persons", 4)
    _land_in_pieces(spark, sf0001, folder, staging, "companies", 3)
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_enrich_stream_equals_batch(spark, landing, sf0001):
    streamed = ST.stream_enrich_persons(spark, landing, max_files=1)
    batch = enrich_persons(read_persons(spark, sf0001))
    cols = ["src_pos", "fullname", "email_domain", "age_category", "salary_bracket"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def _landed_persons(spark, landing):
    return spark.read.option("pathGlobFilter", "persons*.parquet").parquet(landing)


def test_restart_after_stop_does_not_repeat(spark, landing, tmp_path):
    import time

    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = landing_stream(spark, landing, schemas.PERSONS, "persons*.parquet", 1)
    query = SJ.append_enriched(stream, "persons", output, checkpoint, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()
    stream = landing_stream(spark, landing, schemas.PERSONS, "persons*.parquet", 1)
    SJ.append_enriched(stream, "persons", output, checkpoint).awaitTermination()
    out = spark.read.parquet(output)
    assert out.count() == _landed_persons(spark, landing).count()
    assert out.select("src_pos").distinct().count() == out.count()


def test_running_counts_survive_restart(spark, landing, tmp_path):
    output, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = landing_stream(spark, landing, schemas.PERSONS, "persons*.parquet", 1)
        SJ.running_counts(SJ.salary_bracket_counts(stream), output, checkpoint).awaitTermination()
    got = {r["salary_bracket"]: r["person_count"] for r in spark.read.parquet(output).collect()}
    assert sum(got.values()) == _landed_persons(spark, landing).count()


def test_merge_stream_equals_batch_merge(spark, landing, sf0001):
    streamed = ST.stream_employees_merge(spark, landing, max_files=1)
    batch = E.merged_employees(spark, sf0001)
    cols = schemas.EMPLOYEE_COLUMNS
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_merge_reads_a_batch_once_for_keys_and_once_for_each_side(spark, sf0001, tmp_path):
    rows = merge_input(enrich_persons(read_persons(spark, sf0001)), enrich_companies(read_companies(spark, sf0001), 2025))
    read = spark.sparkContext.accumulator(0)

    def noted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(rows.rdd.map(noted), rows.schema)
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    PositionalMerge(f"{tmp_path}/state", f"{tmp_path}/output")(batch, 0)
    assert read.value == 3 * rows.count()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    cols = schemas.EMPLOYEE_COLUMNS
    assert _rows(read_merged(spark, f"{tmp_path}/output"), cols) == _rows(E.merged_employees(spark, sf0001), cols)


def test_windowed_counts_never_exceed_rows(spark, landing):
    out = ST.stream_windowed_counts_with_watermark(spark, landing, max_files=1)
    total = out.agg(F.sum("person_count")).first()[0] or 0
    assert 0 < total <= _landed_persons(spark, landing).count()
    assert out.where(F.col("window_end") <= F.col("window_start")).count() == 0


def test_only_rows_past_the_lateness_limit_are_dropped(spark, tmp_path):
    """One made-up file a batch; the limit is 6 hours."""
    day = "2025-10-05"
    landed = [
        [f"{day} 12:10:00", f"{day} 12:20:00"],  # the newest row puts the limit at 06:20
        [f"{day} 12:15:00"],  # a batch drops rows by the limit that the batch before it ran with
        [f"{day} 08:30:00", f"{day} 05:30:00"],  # late but within the limit; past the limit
        ["2025-10-20 00:00:00"],  # closes all windows before it
        ["2025-10-20 00:01:00"],
    ]
    os.makedirs(tmp_path / "landing")
    for i, times in enumerate(landed):
        rows = spark.createDataFrame([(10 * i + j, t) for j, t in enumerate(times)], "src_pos long, t string")
        rows = rows.select("src_pos", F.to_timestamp("t").alias("landed_at")).coalesce(1)
        rows.write.parquet(str(tmp_path / f"file-{i}"))
        part = [f for f in os.listdir(tmp_path / f"file-{i}") if f.startswith("part-")][0]
        target = tmp_path / "landing" / f"persons-{i}.parquet"
        os.replace(tmp_path / f"file-{i}" / part, target)
        os.utime(target, (1000 + i, 1000 + i))
    out = ST.stream_windowed_counts_with_watermark(spark, str(tmp_path / "landing"), max_files=1)
    got = {(r["hour"], r["person_count"]) for r in out.select(F.hour("window_start").alias("hour"), "person_count").collect()}
    assert got == {(12, 3), (8, 1)}


def test_daily_stream_equals_batch_daily_pairing(spark, landing, sf0001):
    streamed = ST.stream_daily_employee_load(spark, landing, max_files=1)
    batch = E.daily_employees(spark, sf0001)
    cols = ["batch_date", *schemas.EMPLOYEE_COLUMNS]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_pairing_streams_resume_over_folder_tables(spark, landing, sf0001, tmp_path):
    """Tables are folders of part files; half of them land after the first run has stopped."""
    folder, work = tmp_path / "tables", tmp_path / "work"
    spark.sql("DROP TABLE IF EXISTS workforce.resumed_days")
    files = sorted(os.listdir(landing))
    for half in (0, 1):
        for name in (f for f in files if f.endswith(".parquet") and (f.split("-")[1] >= "0002") == bool(half)):
            table = folder / f"{name.split('-')[0]}.parquet"
            os.makedirs(table, exist_ok=True)
            os.link(os.path.join(landing, name), table / name)
        merged = ST.stream_employees_merge(spark, str(folder), work_dir=f"{work}/merge")
        daily = ST.stream_daily_employee_load(spark, str(folder), table="workforce.resumed_days", work_dir=f"{work}/daily")
    cols = ["employee_id", "lastname", "company_name"]
    key = lambda df, c: sorted(map(repr, (tuple(r) for r in df.select(*c).collect())))
    assert key(merged, cols) == key(E.merged_employees(spark, sf0001), cols)
    assert key(daily, ["batch_date", *cols]) == key(E.daily_employees(spark, sf0001), ["batch_date", *cols])
