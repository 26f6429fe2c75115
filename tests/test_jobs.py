"""Silver and warehouse jobs: reports, retries, incremental runs, reruns."""

from __future__ import annotations

import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from hearthlake.plans import jobs
from hearthlake.plans import silver as SV
from hearthlake.plans import warehouse as W
from hearthlake.sources.lake import partition_values, write_partitions
from hearthlake.sources.tables import listing_snapshots


def _fresh():
    return tempfile.mkdtemp(prefix="silver-test-")


def _table_rows(spark, root, name):
    df = jobs.read_silver(spark, root, name).drop(jobs.BATCH_ID)
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_report_counts_match_silver_tables(spark, tiny_dir):
    raw = listing_snapshots(spark, tiny_dir)
    root = _fresh()
    report = {(r.ingested_at, r.table_name): r.rows_appended
              for r in jobs.build_silver_incremental(spark, raw, root).collect()}
    kept = SV.first_batch_rows(raw)
    for name, build in SV.BUILDERS.items():
        expected = {
            (r[0], name): r[1]
            for r in build(kept).groupBy(SV.BATCH_COLUMN[name]).count().collect()
        }
        got = {k: v for k, v in report.items() if k[1] == name}
        assert got == expected, name
    stored = jobs.read_silver(spark, root, "properties")
    assert not [c for c in stored.columns if c.startswith("prop_address_")]


def test_report_is_counted_while_tables_are_written(spark, monkeypatch):
    """Rows of a batch without load time have no line in it."""
    columns = dict(SV.REQUIRED_COLUMNS)
    batches = {f"t{i:03d}": i % 3 + 1 for i in range(100)} | {"": 1, None: 1}
    rows = [(f"{batch}-{i}", batch) for batch, count in batches.items() for i in range(count)]
    raw = spark.createDataFrame(rows, f"{SV.KEY} string, {SV.BATCH} string").select(
        SV.KEY, SV.BATCH, *[F.lit(None).cast(kind).alias(c) for c, kind in columns.items() if c not in (SV.KEY, SV.BATCH)]
    )

    def write_nowhere(df, path, *args, observe, **kwargs):
        df.observe(*observe).write.format("noop").mode("overwrite").save()

    monkeypatch.setattr(jobs, "write_partitions", write_nowhere)
    report = jobs.build_silver_incremental(spark, raw, _fresh()).where("table_name = 'properties'")
    assert {r.ingested_at: r.rows_appended for r in report.collect()} == {b: n for b, n in batches.items() if b}


def test_rows_are_counted_once_when_clustered(spark):
    """Range partitioning reads its input once more than the write does."""
    root = f"{_fresh()}/table"
    times = ["2024-01-01T00:00:00+00:00", "a/b=c%d", None]
    rows = spark.createDataFrame([(t, i) for t in times for i in range(5)], "batch string, id int").repartition(4)
    counted = Observation()
    write_partitions(rows, root, ["batch"], ["id"], cluster=True, observe=(counted, F.count("*").alias("rows")))
    assert counted.get == {"rows": 15}
    assert sorted(partition_values(spark, root, "batch")) == times[:2]
    assert partition_values(spark, f"{root}/absent", "batch") == []


def test_two_runs_equal_one_run(spark, tiny_dir):
    raw = listing_snapshots(spark, tiny_dir)
    batches = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())
    cut = batches[len(batches) // 2]
    one, two = _fresh(), _fresh()
    jobs.build_silver_incremental(spark, raw, one)
    jobs.build_silver_incremental(spark, raw.where(F.col("ingested_at") < cut), two)
    jobs.build_silver_incremental(spark, raw.where(F.col("ingested_at") >= cut), two)
    for name in SV.TABLE_ORDER:
        assert _table_rows(spark, one, name) == _table_rows(spark, two, name), name


def test_retry_after_partial_write_gives_same_tables(spark, tiny_dir, monkeypatch):
    raw = listing_snapshots(spark, tiny_dir)
    clean, crashed = _fresh(), _fresh()
    jobs.build_silver_incremental(spark, raw, clean)

    real_write = jobs.write_partitions
    written = []

    def failing_write(df, path, *args, **kwargs):
        if len(written) == 3:
            raise RuntimeError("simulated failure after three writes")
        written.append(path)
        return real_write(df, path, *args, **kwargs)

    monkeypatch.setattr(jobs, "write_partitions", failing_write)
    try:
        jobs.build_silver_incremental(spark, raw, crashed)
    except RuntimeError:
        pass
    monkeypatch.setattr(jobs, "write_partitions", real_write)
    assert jobs.read_silver(spark, crashed, "properties") is None
    jobs.build_silver_incremental(spark, raw, crashed)
    for name in SV.TABLE_ORDER:
        assert _table_rows(spark, clean, name) == _table_rows(spark, crashed, name), name


def test_rerun_of_loaded_batches_appends_nothing_new(spark, tiny_dir):
    raw = listing_snapshots(spark, tiny_dir)
    root = _fresh()
    first = sorted(tuple(r) for r in jobs.build_silver_incremental(spark, raw, root).collect())
    before = {name: _table_rows(spark, root, name) for name in SV.TABLE_ORDER}
    again = sorted(tuple(r) for r in jobs.build_silver_incremental(spark, raw, root).collect())
    assert first == again
    assert before == {name: _table_rows(spark, root, name) for name in SV.TABLE_ORDER}


def test_rows_without_id_survive_a_rerun_of_the_first_batch(spark, tiny_dir):
    raw = listing_snapshots(spark, tiny_dir)
    first, second = sorted(r[0] for r in raw.select("ingested_at").distinct().collect())[:2]
    # One row of each batch loses its id.
    least = raw.groupBy("ingested_at").agg(F.min(SV.KEY).alias("__least"))
    raw = raw.join(least, "ingested_at").withColumn(
        SV.KEY, F.when(F.col(SV.KEY) != F.col("__least"), F.col(SV.KEY))
    ).drop("__least")
    root = _fresh()
    for batch in (first, first, second, first, second):
        jobs.build_silver_incremental(spark, raw.where(F.col("ingested_at") == batch), root)
        nameless = jobs.read_silver(spark, root, "properties").where("id is null")
        assert {r[0] for r in nameless.select(jobs.BATCH_ID).collect()} == {first}


def test_warehouse_mart_equals_flagship_and_is_stable(spark, tiny_dir):
    raw = listing_snapshots(spark, tiny_dir)
    root = _fresh()
    jobs.build_silver_incremental(spark, raw, f"{root}/silver")
    mart, checks = jobs.build_warehouse(spark, raw, f"{root}/silver", f"{root}/marts", "test_mart")
    want = sorted(W.postcode_avg_price_table(spark, tiny_dir).collect(), key=str)
    assert sorted(mart.collect(), key=str) == want
    assert [r.missing_column for r in checks["check_base_columns"].collect()] == ["property_id"]
    for view in ["staged_listings", *(f"silver_{name}" for name in SV.TABLE_ORDER)]:
        assert spark.catalog.tableExists(view)
    alone = {
        "property_base": W.property_base_table, "price_history": W.price_history_table, "room_sizes": SV.room_sizes_table,
        "agent_dim": SV.agent_dim_table, "location_dim": SV.location_dim_table,
    }
    for model, build in alone.items():
        assert spark.table(model).count() == build(spark, tiny_dir).count(), model
    stats = spark.sql("DESCRIBE TABLE EXTENDED test_mart").where("col_name = 'Statistics'").collect()
    assert stats
    mart2, _ = jobs.build_warehouse(spark, raw, f"{root}/silver", f"{root}/marts", "test_mart")
    assert sorted(mart2.collect(), key=str) == want


def test_conform_property_details_shape(spark, tiny_dir):
    df = jobs.conform_property_details_table(spark, tiny_dir)
    assert [f.name for f in df.schema.fields] == [n for n, _ in jobs.PROPERTY_DETAILS_COLUMNS]
    ids = [r.id for r in df.collect()]
    assert ids == sorted(ids) and len(ids) == len(set(ids))


def test_warehouse_reads_raw_rows_once_for_prices_and_once_for_addresses(spark, tiny_dir):
    """The data tests take the versions that the mart was built from."""
    columns = dict(SV.REQUIRED_COLUMNS) | {name: "string" for name in W.TEXT_COLUMNS} | W.NUMBER_COLUMNS
    rows = [("a", "t1", "1", "sale"), ("a", "t1", "1", "sale"), ("a", "t2", "2", "sale"), ("a", "t2", None, None), (None, "t1", "3", "sale"), ("", "t1", "5", "")]
    given = spark.createDataFrame(rows, f"{SV.KEY} string, {SV.BATCH} string, prop_price string, prop_status string")
    raw = given.select(*[F.col(c) if c in given.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()])
    root = _fresh()
    jobs.build_silver_incremental(spark, listing_snapshots(spark, tiny_dir), f"{root}/silver")

    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(status):
        read.add(1)
        return status

    raw = raw.withColumn("prop_status", counted("prop_status"))
    mart, checks = jobs.build_warehouse(spark, raw, f"{root}/silver", f"{root}/marts", "mart_of_few_reads")
    assert read.value <= 2 * len(rows)
    assert [tuple(r) for r in mart.collect()] == [(None, 11 / 4)]
    assert [r.price for r in checks["check_history_id_present"].collect()] == [3]
    assert checks["check_history_key_unique"].count() == 0
