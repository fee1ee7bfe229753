"""Whole-table cleaning jobs: cleaned table, reject audit, correction
statements and the curated (one row per procedure) table.

A cleaning run reads the raw table with its declared schema, normalizes the
catalogs and reject lists once, scores the distinct keys of every
list-routed column in one pass, and cleans every cell in one projection.
Row count and ids are kept; repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulcro.operators.profile import as_text
from pulcro.operators.rules import Prepared, prepare
from pulcro.plans.routing import AWARD, COMBINED, FORMATS, TENDER, Format
from pulcro.session import dealt_out, scratch_path, stored
from pulcro.sources.tables import (
    Lookups, batch_number, batch_paths, glob_paths, read_procurement)


def prepared(spark: SparkSession, base: str, fmt: Format, lookups: Lookups | None = None,
             raw: DataFrame | None = None, columns: list[str] | None = None,
             repairs: Collection[str] = ()) -> Prepared:
    """The raw table with everything its routing needs attached. With
    ``columns``, only those cleaned columns are routed, so list hits and
    lookups for the others are never computed. ``repairs`` switches on some of
    ``pulcro.operators.rules.REPAIRS``."""
    raw = raw if raw is not None else read_procurement(spark, base, fmt.table)
    routing = fmt.routing(raw, repairs)
    if columns is not None:
        routing = [r for r in routing if r[0] in set(columns)]
    return prepare(dealt_out(raw), routing, lookups or Lookups(spark, base))


def cleaned(p: Prepared, fmt: Format) -> DataFrame:
    return p.df.select(*[F.col(k) for k in fmt.keys], *p.results())


def clean_table(spark: SparkSession, base: str, fmt: Format, raw: DataFrame | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """The cleaned rows of one format: key columns, then every routed column
    (or only ``columns``) under its input name, in routing order."""
    return cleaned(prepared(spark, base, fmt, raw=raw, columns=columns), fmt)


def clean_award_table(spark, base, out=None):
    """Clean the awards and write all that ``run_cleaning`` writes; returns
    the cleaned table."""
    return _run(spark, base, "F2", out)


def clean_tender_table(spark, base, out=None):
    return _run(spark, base, "F1", out)


def clean_combined_table(spark, base, out=None):
    return _run(spark, base, "FG", out)


def _run(spark: SparkSession, base: str, code: str, out: str | None) -> DataFrame:
    paths = run_cleaning(spark, base, code, out or scratch_path(spark, f"clean-{code}"))
    return spark.read.parquet(paths["cleaned"])


# ------------------------------------------------------------------ audit

AUDIT_COLUMNS = ["column_name", "raw_value", "reason", "lista", "entry", "score"]
REJECTED = "__rejected"


def _rejected(p: Prepared) -> Column:
    """The rejected cells of a row, as an array of structs."""
    items = []
    for out, src, a in p.audits():
        s = F.struct(F.lit(out).alias("column_name"), F.col(src).cast("string").alias("raw_value"),
                     a.getField("reason").alias("reason"), a.getField("lista").alias("lista"),
                     a.getField("entry").alias("entry"), a.getField("score").alias("score"))
        items.append(F.when(a.isNotNull(), s))
    return F.array_compact(F.array(*items)).alias(REJECTED)


def rejected_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per rejected cell: ``keys``, column, raw value, reason, list,
    matching entry and score."""
    return (rows.select(*keys, F.explode(REJECTED).alias("a"))
            .select(*keys, *[F.col(f"a.{c}").alias(c) for c in AUDIT_COLUMNS]))


def audit_rows(p: Prepared, fmt: Format) -> DataFrame:
    return rejected_cells(p.df.select(*fmt.keys, _rejected(p)), fmt.keys)


def evaluated(p: Prepared, fmt: Format) -> DataFrame:
    """The cleaned rows with their rejected cells, computed once and stored."""
    return stored(p.df.select(*fmt.keys, *p.results(), _rejected(p)), f"evaluated-{fmt.code}")


def award_reject_audit(spark, base):
    """Every award cell that cleaning rejected, and why."""
    return audit_rows(prepared(spark, base, AWARD), AWARD)


def tender_reject_audit(spark, base):
    """Every tender cell that cleaning rejected, and why."""
    return audit_rows(prepared(spark, base, TENDER), TENDER)


def combined_reject_audit(spark, base):
    """Every cell of the combined report that cleaning rejected, by row id."""
    return audit_rows(prepared(spark, base, COMBINED), COMBINED).drop("id_procedimiento")


def reject_hits_by_entry(spark, base):
    """How many award cells each reject-list entry removed, per column."""
    audit = award_reject_audit(spark, base).where(F.col("reason") == "reject_list")
    return audit.groupBy("lista", "entry", "column_name").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("raw_value").alias("distinct_values"))


# ------------------------------------------------------------ statements

def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A cleaned value as a SQL literal that reads back as the same value:
    NULL bare, numbers bare without an exponent, text and dates quoted with
    inner quotes doubled."""
    lit = as_text(c, dtype)
    if isinstance(dtype, (T.StringType, T.DateType)):
        lit = F.concat(F.lit("'"), F.replace(lit, F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(lit, F.lit("NULL"))


def on_one_line(statement: Column) -> Column:
    """A statement without line breaks, which can only stand in text literals:
    each becomes a concatenation with ``chr``, the same value to the database."""
    for code in (10, 13):
        statement = F.replace(statement, F.lit(chr(code)), F.lit(f"' || chr({code}) || '"))
    return statement


def correction_statements(clean: DataFrame, table: str, key: str = "id_procedimiento") -> DataFrame:
    """``(key, statement)``: one keyed UPDATE per cleaned row."""
    types = {f.name: f.dataType for f in clean.schema.fields}
    parts = []
    for c in clean.columns:
        if c == key:
            continue
        parts += [F.lit(f"{c} = "), sql_literal(F.col(c), types[c])]
        parts.append(F.lit(", "))
    body = F.concat(F.lit(f"UPDATE {table} SET "), *parts[:-1],
                    F.lit(f" WHERE {key} = "), F.col(key).cast("string"), F.lit(";"))
    return clean.select(key, body.alias("statement"))


def award_correction_statements(spark, base):
    return correction_statements(clean_award_table(spark, base), AWARD.table)


# ------------------------------------------------------ curated table

def latest_versions(rows: DataFrame, key: str = "id_procedimiento",
                    updated: str = "fecha_actualizacion",
                    amount: str = "monto_contrato_con_impuestos",
                    tiebreak: str | None = None) -> DataFrame:
    """One row per ``key``: the later ``updated`` wins (NULL oldest), then
    the larger ``amount`` (NULL smallest); remaining ties go to the larger
    ``tiebreak`` (by default a hash of the whole row) so the choice does not
    depend on input order. Exact repeats collapse."""
    cols = [c for c in rows.columns if c not in (key, tiebreak)]
    h = F.col(tiebreak) if tiebreak else F.xxhash64(*[F.col(c) for c in cols])
    rank = F.struct(F.col(updated), F.col(amount), h.alias("h"))
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), rank).alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


RAW_HASH = "__raw_hash"


def curated_awards(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The curated award table (latest version per procedure), optionally
    restricted to some cleaned ``columns``. Ties are broken by a hash of the
    raw row, so restricting the columns never changes which version wins,
    and rules for columns not asked for are never evaluated."""
    ranking = ["fecha_actualizacion", "monto_contrato_con_impuestos"]
    p = prepared(spark, base, AWARD,
                 columns=None if columns is None else list(columns) + ranking)
    raw_cols = [c for c in read_procurement(spark, base, AWARD.table).columns]
    outs = [o for o, _, _ in p.routing]
    wanted = outs if columns is None else [c for c in outs if c in set(columns)]
    needed = list(dict.fromkeys(wanted + ranking))
    exprs = dict(zip(outs, p.results()))
    rows = p.df.select("id_procedimiento", *[exprs[c] for c in needed],
                       F.xxhash64(*[F.col(c) for c in raw_cols]).alias(RAW_HASH))
    cur = latest_versions(rows, tiebreak=RAW_HASH)
    return cur.select("id_procedimiento", *wanted)


def apply_award_corrections(spark, base, out=None):
    """Merge the cleaned awards into the curated table under ``out`` and
    return it: the latest version of every procedure."""
    out = out or scratch_path(spark, "curated-awards")
    merge_into_curated(clean_table(spark, base, AWARD), out)
    return read_curated(spark, out)


def curated_award_history(spark, base, out=None):
    """Merge the cleaned awards as ``apply_award_corrections`` does and
    return the versions that the curated table doesn't show."""
    out = out or scratch_path(spark, "curated-awards")
    merge_into_curated(clean_table(spark, base, AWARD), out)
    return read_history(spark, out)


#: Ids in one part of the curated table. A merge rewrites only the parts that
#: its batch touches; new procedures have the highest ids.
PART_IDS = 1_000_000


def merge_into_curated(batch: DataFrame, out: str, key: str = "id_procedimiento",
                       updated: str = "fecha_actualizacion", amount: str = "monto_contrato_con_impuestos",
                       part_ids: int = PART_IDS) -> None:
    """Upsert a batch of cleaned rows into the curated table at ``out``.

    The table holds every version of every ``key`` once; ``replaced_at`` is
    null for the one shown: the later ``updated`` (NULL oldest), then the
    larger ``amount`` (NULL smallest), then a digest of the row. All versions
    of a range of ids lie in one folder, and a merge writes the ranges it
    touches anew in one write of its own. So whenever it stops, the table shows
    either none or all of the batch, merging the batch again changes nothing
    more, and other batches may come in between."""
    spark = batch.sparkSession
    done = batch_paths(spark, out)
    part = F.coalesce(F.floor(F.col(key) / part_ids), F.lit(0)).alias("part")
    version = F.sha2(F.to_json(F.struct(*batch.columns)), 256).alias("version")
    # Exact repeats collapse within their tasks, before the rows are shuffled by id.
    new = stored(batch.select("*", version).dropDuplicates([key, "version"])
                 .withColumn("replaced_at", F.lit(None).cast("timestamp")), "merge-batch")
    touched = {r["part"] for r in new.select(part).distinct().collect()}
    old = [path for number, path in _part_folders(spark, out).items() if number in touched]
    rows = new.unionByName(spark.read.parquet(*old)) if old else new
    place = [part, F.pmod(F.xxhash64(key), F.lit(8)).alias("slot")]
    rows = rows.select("*", *place).repartition("part", "slot")
    ids = ["part", "slot", key]
    copy = F.row_number().over(Window.partitionBy(*ids, "version").orderBy(F.asc_nulls_last("replaced_at")))
    rank = F.struct(F.col(updated), F.col(amount), F.col("version"))
    rows = rows.withColumn("copy", copy).where("copy = 1").withColumn("latest", F.max(rank).over(Window.partitionBy(*ids)))
    replaced = F.when(F.col("latest.version") != F.col("version"), F.coalesce("replaced_at", F.current_timestamp()))
    state = rows.withColumn("replaced_at", replaced).drop("slot", "copy", "latest")
    folder = f"{out.rstrip('/')}/batch={batch_number(done[-1]) + 1 if done else 0:012d}"
    state.write.mode("overwrite").partitionBy("part").parquet(folder)


def _part_folders(spark: SparkSession, out: str) -> dict[int, str]:
    """The newest complete folder of each range of ids."""
    done = {batch_number(path) for path in batch_paths(spark, out)}
    found = sorted(path for path in glob_paths(spark, f"{out.rstrip('/')}/batch=*/part=*") if batch_number(path) in done)
    return {int(path.rsplit("part=", 1)[1]): path for path in found}


def _versions(spark: SparkSession, out: str) -> DataFrame:
    folders = _part_folders(spark, out)
    if not folders:
        raise FileNotFoundError(f"no curated table at {out}")
    return spark.read.parquet(*folders.values()).drop("version")


def read_curated(spark: SparkSession, out: str) -> DataFrame:
    """The version shown of every id in the curated table at ``out``."""
    return _versions(spark, out).where("replaced_at is null").drop("replaced_at")


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """All other versions, with the time a merge found them replaced."""
    return _versions(spark, out).where("replaced_at is not null")


# ------------------------------------------------------------------ runs

def run_cleaning(spark: SparkSession, base: str | None, code: str, out: str, raw: DataFrame | None = None,
                 lookups: Lookups | None = None, repairs: Collection[str] = ()) -> dict[str, str]:
    """Clean one format and write the cleaned table, the reject audit and
    the correction statements (text, one per line) under ``out``.

    The rows come from the format's table under ``base`` or from ``raw``, the
    lists and catalogs from ``base`` or ``lookups``."""
    fmt = FORMATS[code]
    rows = evaluated(prepared(spark, base, fmt, lookups, raw, repairs=repairs), fmt)
    paths = {k: f"{out}/{k}" for k in ("cleaned", "audit", "statements")}
    clean = rows.drop(REJECTED)
    clean.write.mode("errorifexists").parquet(paths["cleaned"])
    rejected_cells(rows, fmt.keys).write.mode("errorifexists").parquet(paths["audit"])
    key = "id" if "id" in fmt.keys else "id_procedimiento"
    stmts = correction_statements(clean.drop(*[k for k in fmt.keys if k != key]), fmt.table, key)
    (stmts.select(on_one_line(F.col("statement")).alias("statement"))
     .write.mode("errorifexists").text(paths["statements"]))
    return paths
