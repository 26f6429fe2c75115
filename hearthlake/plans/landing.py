"""Landing NDJSON lines into the raw listings table.

A landing day is every line of one ``load_date``. Blank lines are skipped;
every other line must be exactly one JSON object, or the whole day is
rejected and its bad lines are quarantined. Each accepted day is typed on
its own: keys that are null everywhere are dropped, keys with one kind keep
it, keys with several kinds become text. Days load in date order, and a day
whose key types clash with the types already stored is refused (long and
double merge as double).

Per-line parsing is one vectorised pass (see
:mod:`hearthlake.functions.json_values`); typing is an aggregation per
(day, key), so only a table of days x keys reaches the driver to decide the
day order rules, and all loaded days are written by one partitioned job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from hearthlake.functions import json_values as J
from hearthlake.session import materialize, new_run_folder, ship_package
from hearthlake.sources.lake import read_evolving, read_if_exists, write_partitions
from hearthlake.sources.tables import LANDING_LINES, read_table

DAY = "load_date"
# White space of any kind around a line's object.
OUTER_BLANKS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``__p`` = (status, keys, kinds) for every line."""
    ship_package(lines.sparkSession)
    return lines.withColumn("__p", J.classify_lines(F.col(line_col)))


def members(classified: DataFrame) -> DataFrame:
    """One row per (valid line, key) with the member's kind."""
    ok = classified.where(F.col("__p.status") == "ok")
    return ok.select(
        "line_id", DAY, F.inline(F.arrays_zip(F.col("__p.keys").alias("key"), F.col("__p.kinds").alias("kind")))
    )


def coarse_kind(kind: Column) -> Column:
    """Integers and fractions are one kind, 'number'."""
    return F.when(kind.isin(J.INTEGER, J.FRACTION), F.lit("number")).otherwise(kind)


def spark_type_of(kinds: Column) -> Column:
    """Column type from the set of member kinds seen for a key."""
    non_null = F.array_remove(kinds, J.NULL)
    coarse = F.array_distinct(F.transform(non_null, coarse_kind))
    return (
        F.when(F.size(non_null) == 0, F.lit("void"))
        .when(F.size(coarse) > 1, F.lit("string"))
        .when(F.array_contains(non_null, J.FRACTION), F.lit("double"))
        .when(F.array_contains(non_null, J.INTEGER), F.lit("bigint"))
        .when(F.array_contains(non_null, J.BOOLEAN), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object."""
    c = classify(lines)
    return c.where(F.col("__p.status") == "bad").select(
        "line_id", DAY, F.char_length("line").cast("bigint").alias("line_chars")
    )


def infer_raw_schema(lines: DataFrame) -> DataFrame:
    """One column type per key over all valid lines, with its first and last day."""
    m = members(classify(lines))
    agg = m.groupBy(F.col("key").alias("column_name")).agg(
        F.collect_set("kind").alias("__kinds"),
        F.count(F.lit(1)).alias("lines_with_key"),
        F.sum((F.col("kind") != J.NULL).cast("bigint")).alias("non_null"),
        F.min(DAY).alias("first_seen"),
        F.max(DAY).alias("last_seen"),
    )
    return agg.select(
        "column_name", spark_type_of(F.col("__kinds")).alias("spark_type"),
        "lines_with_key", "non_null", "first_seen", "last_seen",
    )


def _day_keys(lines: DataFrame) -> DataFrame:
    m = members(classify(lines))
    non_null = F.when(F.col("kind") != J.NULL, coarse_kind(F.col("kind")))
    return m.groupBy(DAY, F.col("key").alias("column_name")).agg(
        F.count(F.lit(1)).alias("lines_with_key"),
        F.sum((F.col("kind") != J.NULL).cast("bigint")).alias("__non_null"),
        F.collect_set("kind").alias("__kinds"),
        F.array_sort(F.collect_set(non_null)).alias("kinds"),
    )


def null_only_columns(lines: DataFrame) -> DataFrame:
    """Per day, keys present on some valid line but null on all of them."""
    d = _day_keys(lines)
    return d.where("__non_null = 0").select(DAY, "column_name", "lines_with_key")


def ambiguous_columns(lines: DataFrame) -> DataFrame:
    """Per day, keys whose non-null values have two or more JSON kinds."""
    d = _day_keys(lines)
    return d.where(F.size("kinds") >= 2).select(DAY, "column_name", "kinds")


# ------------------------------------------------------------ raw loading

SPARK_TYPES = {
    "bigint": Ty.LongType(),
    "double": Ty.DoubleType(),
    "boolean": Ty.BooleanType(),
    "string": Ty.StringType(),
}

REPORT_SCHEMA = (
    "load_date date, status string, lines bigint, rows_loaded bigint, "
    "dropped_columns array<string>, string_columns array<string>"
)


def _merge_type(stored: str | None, new: str) -> str | None:
    """The stored type after adding a day typed ``new``; None on a clash."""
    if stored is None or stored == new:
        return new
    if {stored, new} == {"bigint", "double"}:
        return "double"
    return None


def _stored_types(schema: Ty.StructType | None) -> dict[str, str]:
    if schema is None:
        return {}
    names = {Ty.LongType(): "bigint", Ty.DoubleType(): "double", Ty.BooleanType(): "boolean"}
    return {f.name: names.get(f.dataType, "string") for f in schema.fields if f.name != DAY}


def plan_days(day_stats: list, day_keys: list, stored: dict[str, str]):
    """Decide each day's outcome in date order.

    ``day_stats``: rows (load_date, lines, bad); ``day_keys``: rows
    (load_date, column_name, type, mixed). Returns the report rows, the
    loaded days and the final column types.
    """
    keys_by_day: dict = {}
    for r in day_keys:
        keys_by_day.setdefault(r[0], []).append((r[1], r[2], r[3]))
    types = dict(stored)
    report, loaded = [], []
    for day, lines, bad in sorted(day_stats, key=lambda r: r[0]):
        if bad:
            report.append((day, "rejected", lines, 0, [], []))
            continue
        if lines == 0:
            report.append((day, "empty", 0, 0, [], []))
            continue
        keys = keys_by_day.get(day, [])
        merged = dict(types)
        clash = False
        for name, typ, _ in keys:
            if typ == "void":
                continue
            m = _merge_type(merged.get(name), typ)
            if m is None:
                clash = True
                break
            merged[name] = m
        if clash:
            report.append((day, "conflict", lines, 0, [], []))
            continue
        types = merged
        loaded.append(day)
        dropped = sorted(n for n, t, _ in keys if t == "void")
        mixed = sorted(n for n, t, mix in keys if mix)
        report.append((day, "loaded", lines, lines, dropped, mixed))
    return report, loaded, types


def _column_names(keys: set[str], named: dict[str, str]) -> dict[str, str]:
    """Column of every key: its own name, with ``_`` appended while another
    column has that name but for case."""
    names = dict(named)
    taken = {DAY, *(column.lower() for column in names.values())}
    for key in sorted(keys - names.keys()):
        column = key
        while column.lower() in taken:
            column += "_"
        names[key] = column
        taken.add(column.lower())
    return names


def _typed_keys(types: DataFrame | None, days: set) -> tuple[dict[str, str], dict[str, str]]:
    """(type, column) of every key that days other than ``days`` have stored."""
    if types is None:
        return {}, {}
    others = types.where(~F.col(DAY).isin(*days)) if days else types
    merged = others.groupBy("key").agg(F.min("column").alias("column"), F.collect_set("type").alias("types"))
    rows = merged.collect()
    return {r.key: "double" if len(r.types) > 1 else r.types[0] for r in rows}, {r.key: r.column for r in rows}


def ingest_raw_batches(spark: SparkSession, lines: DataFrame, raw_path: str) -> DataFrame:
    """Load every landing day into the raw table at ``raw_path`` (partitioned
    by load date, growing its schema) and return one outcome row per day.

    Two tables are kept beside it: ``<raw_path>_types`` has the column and the
    type of each key that a loaded day holds, ``<raw_path>_bad_lines`` the text
    of the lines for which a day was last rejected. A day that is loaded again
    is checked against the types of the other days, not its own old ones. Keys
    that differ only by case get columns of their own, the later ones with
    ``_`` appended.
    """
    c = materialize(classify(lines).select("line_id", DAY, "line", "__p"))
    stats = c.groupBy(DAY).agg(
        F.sum((F.col("__p.status") != "blank").cast("bigint")).alias("lines"),
        F.sum((F.col("__p.status") == "bad").cast("bigint")).alias("bad"),
    ).collect()
    if any(r.bad for r in stats):
        write_partitions(c.where("__p.status = 'bad'").select("line_id", "line", DAY), f"{raw_path}_bad_lines", [DAY])
    kinds = members(c).groupBy(DAY, "key").agg(F.collect_set("kind").alias("k"))
    coarse = F.array_distinct(F.transform(F.array_remove(F.col("k"), J.NULL), coarse_kind))
    day_keys = kinds.select(DAY, "key", spark_type_of(F.col("k")).alias("t"), (F.size(coarse) > 1).alias("mixed")).collect()

    stored_types = read_if_exists(spark, f"{raw_path}_types", f"key string, column string, type string, {DAY} date")
    # Days that may be replaced; one that is not loaded keeps its old rows, so
    # its old types count as well.
    replaced = {r[DAY] for r in stats if r.lines and not r.bad}
    while True:
        before, named = _typed_keys(stored_types, replaced)
        report, loaded, types = plan_days([tuple(r) for r in stats], [tuple(r) for r in day_keys], before)
        if replaced <= set(loaded) or stored_types is None:
            break
        replaced &= set(loaded)
    if loaded:
        columns = _column_names(set(types), _typed_keys(stored_types, set())[1] | named)
        days = spark.createDataFrame([(d,) for d in loaded], f"{DAY} date")
        existing = read_evolving(spark, raw_path)
        held = _stored_types(existing.schema if existing is not None else None)
        final = {columns[key]: t for key, t in types.items()}
        if any(held.get(column, t) != t for column, t in final.items()):
            _widen_stored_days(spark, existing, days, held | final, raw_path)
        # Types go first, so that no stored row is without them after a stop.
        own = [(key, columns[key], t, day) for day, key, t, _ in day_keys if t != "void" and day in set(loaded)]
        if own:
            write_partitions(spark.createDataFrame(own, f"key string, column string, type string, {DAY} date"), f"{raw_path}_types", [DAY])
        schema = Ty.StructType([Ty.StructField(key, SPARK_TYPES[t], True) for key, t in sorted(types.items())])
        rows = c.where("__p.status = 'ok'").join(F.broadcast(days), DAY, "left_semi")
        parsed = rows.select(F.from_json(F.regexp_replace("line", OUTER_BLANKS, ""), schema).alias("__r"), F.col(DAY).alias("__day"))
        table = parsed.select("__r.*", "__day").toDF(*[columns[key] for key in schema.names], DAY)
        write_partitions(table, raw_path, [DAY])
    return spark.createDataFrame(report, REPORT_SCHEMA)


RECOVERY_SCHEMA = "load_date date, status string, bad_lines bigint, rows_loaded bigint"


def recover_rejected_days(spark: SparkSession, lines: DataFrame, raw_path: str) -> DataFrame:
    """Load all landing days, then the good lines of those that bad lines blocked.

    Returns one row per such day: ``loaded``, ``conflict`` (its types clash with
    those of the days loaded until then) or ``empty`` (no good line). The text of
    the bad lines is kept in ``<raw_path>_bad_lines``. A recovered day replaces
    its earlier rows when it is loaded again.
    """
    report = ingest_raw_batches(spark, lines, raw_path)
    blocked = [r.load_date for r in report.where("status = 'rejected'").collect()]
    if not blocked:
        return spark.createDataFrame([], RECOVERY_SCHEMA)
    in_blocked = F.col(DAY).isin(blocked)
    bad = spark.read.parquet(f"{raw_path}_bad_lines").where(in_blocked)
    counts = {r[DAY]: r["count"] for r in bad.groupBy(DAY).count().collect()}
    good = lines.where(in_blocked).join(bad.select("line_id", DAY), ["line_id", DAY], "left_anti")
    again = {r.load_date: r for r in ingest_raw_batches(spark, good, raw_path).collect()}
    rows = [(day, again[day].status, counts[day], again[day].rows_loaded) if day in again else (day, "empty", counts[day], 0) for day in blocked]
    return spark.createDataFrame(rows, RECOVERY_SCHEMA)


def _widen_stored_days(spark: SparkSession, existing: DataFrame, days: DataFrame, types: dict, raw_path: str):
    """Rewrite already stored days whose columns changed type (bigint to
    double, or any type where they hold nothing) so that every file of the raw table has one type per column.

    Happens only when a new day widens a column; the rows are first copied
    to the shared folder because a table cannot be overwritten while it is
    read.
    """
    keep = existing.join(F.broadcast(days), DAY, "left_anti")
    cast = keep.select(
        *[F.col(f"`{f.name}`").cast(SPARK_TYPES[types.get(f.name, "string")]).alias(f.name)
          for f in existing.schema.fields if f.name != DAY],
        DAY,
    )
    write_partitions(materialize(cast), raw_path, [DAY])


# ------------------------------------------------------- table entry points

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES)


def quarantine_bad_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_bad_lines(_lines(spark, data_dir))


def infer_raw_schema_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_raw_schema(_lines(spark, data_dir))


def null_only_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_only_columns(_lines(spark, data_dir))


def ambiguous_columns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_columns(_lines(spark, data_dir))


def ingest_raw_batches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing days into a fresh raw table and report each day."""
    raw = new_run_folder(spark, "raw") + "/listings"
    return ingest_raw_batches(spark, _lines(spark, data_dir), raw)


def recover_rejected_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing days into a fresh raw table, blocked ones without their
    bad lines, and report the blocked ones."""
    return recover_rejected_days(spark, _lines(spark, data_dir), new_run_folder(spark, "raw") + "/listings")
