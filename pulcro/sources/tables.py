"""Readers for the raw procurement tables and their lookups, and the
snapshot writer.

Procurement tables are read with their declared schema: row and procedure
ids as BIGINT, office ids and the fiscal year as INT, every other cell as raw
text exactly as the reporting office typed it. Lookups (catalogs, reject
lists, currency aliases) are loaded once per run, normalized and
de-duplicated, ready to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.functions.text import norm
from pulcro.session import scratch_path

BIGINT_COLUMNS = {"id", "id_procedimiento"}
INT_COLUMNS = {"ejercicio", "id_entidad"}

AWARDS = "procedimientos_adj"
TENDERS = "procedimientos_lic_inv"
COMBINED = "procedimientos_lic_adj_inv"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def declared(df: DataFrame) -> DataFrame:
    """Cast a procurement table to its declared schema (ids BIGINT, year and
    office INT, all else STRING) without touching the values."""
    cols = []
    for f in df.schema.fields:
        t = "bigint" if f.name in BIGINT_COLUMNS else "int" if f.name in INT_COLUMNS else "string"
        c = F.col(f.name)
        cols.append((c if f.dataType.simpleString() == t else c.cast(t)).alias(f.name))
    return df.select(cols)


def read_procurement(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A raw procurement table from ``base`` with its declared schema."""
    return declared(spark.read.parquet(table_path(base, name)))


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """A whole table from the operational database, read in
    ``num_partitions`` parallel range slices of ``partition_column``."""
    return declared(spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound,
        upperBound=upper_bound, numPartitions=num_partitions,
        properties=properties or {}))


# ------------------------------------------------------------- lookups

CATALOGS = {
    # catalog table: (code column or None, name column)
    "tipo_procedimiento": (None, "tipo"),
    "paises": (None, "nombre"),
    "municipio_qro": ("clave", "nombre"),
    "entidad_federativa": ("clave", "nombre"),
}


def catalog_entries(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Distinct ``(clave, entry)`` of one catalog, ``entry`` the normalized
    name; NULL and empty-after-normalization names are dropped."""
    code, col = CATALOGS[name]
    df = spark.read.parquet(table_path(base, name))
    clave = F.col(code).cast("int") if code else F.lit(None).cast("int")
    return (df.where(F.col(col).isNotNull())
            .select(clave.alias("clave"), norm(col).alias("entry"))
            .where(F.col("entry") != "")
            .distinct())


def load_catalogs(spark: SparkSession, base: str) -> DataFrame:
    """All four catalogs as ``(catalog, clave, entry)``."""
    out = None
    for name in CATALOGS:
        df = catalog_entries(spark, base, name).select(
            F.lit(name).alias("catalog"), "clave", "entry")
        out = df if out is None else out.unionByName(df)
    return out


def load_reject_lists(spark: SparkSession, base: str) -> DataFrame:
    """Reject lists as ``(lista, entry)``: normalized, de-duplicated, and at
    least three characters long (shorter entries never take part)."""
    df = spark.read.parquet(table_path(base, "listas_rechazo"))
    return (df.select("lista", norm("entrada").alias("entry"))
            .where(F.length("entry") >= 3)
            .distinct())


def load_list_file(spark: SparkSession, path: str, lista: str) -> DataFrame:
    """A reject list kept as a UTF-8 text file, one entry per line, in the
    same ``(lista, entry)`` shape as ``load_reject_lists``."""
    return (spark.read.text(path).select(F.lit(lista).alias("lista"), norm("value").alias("entry"))
            .where(F.length("entry") >= 3).distinct())


def load_currency_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Normalized alias to currency code, from the alias table."""
    return currency_aliases(spark.read.parquet(table_path(base, "alias_moneda")))


def load_alias_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The same from UTF-8 text files, one alias per line, given per currency
    code."""
    rows = [spark.read.text(path).select(F.col("value").alias("alias"), F.lit(code).alias("codigo"))
            for code, path in paths.items()]
    return currency_aliases(reduce(DataFrame.unionByName, rows))


def currency_aliases(rows: DataFrame) -> DataFrame:
    """``(n, code)`` from ``(alias, codigo)``. An alias listed under both codes
    maps to MXN, which is tried first."""
    prio = F.when(F.col("codigo") == "MXN", 0).when(F.col("codigo") == "USD", 1)
    return (rows.select(norm("alias").alias("n"), prio.alias("prio"), "codigo")
            .where((F.col("n") != "") & F.col("prio").isNotNull())
            .groupBy("n").agg(F.min_by("codigo", "prio").alias("code")))


class Lookups:
    """Every lookup a cleaning run needs, normalized.

    Lookups are read from the tables under ``base`` unless given: reject lists
    as ``(lista, entry)``, aliases as ``(n, code)``, and catalogs by name as
    ``(clave, entry)``, in the shapes that the loaders above return."""

    def __init__(self, spark: SparkSession, base: str | None = None, reject_lists: DataFrame | None = None,
                 aliases: DataFrame | None = None, catalogs: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        given = {"lists": reject_lists, "aliases": aliases, **(catalogs or {})}
        self._cache = {name: df for name, df in given.items() if df is not None}

    def _get(self, key, build):
        if key not in self._cache:
            if self.base is None:
                raise ValueError(f"this rule needs {key}: pass it to Lookups, or the folder that holds the tables")
            self._cache[key] = build()
        return self._cache[key]

    @property
    def reject_lists(self) -> DataFrame:
        return self._get("lists", lambda: load_reject_lists(self.spark, self.base))

    @property
    def aliases(self) -> DataFrame:
        return self._get("aliases", lambda: load_currency_aliases(self.spark, self.base))

    def catalog(self, name: str) -> DataFrame:
        return self._get(name, lambda: catalog_entries(self.spark, self.base, name))


# ------------------------------------------------- numbered batches

def write_batch(df: DataFrame, out: str, number: int) -> str:
    """Write ``df`` as batch ``number`` under ``out``. Writing a batch again,
    after a stop or a replay, replaces it. Returns its folder."""
    folder = f"{out.rstrip('/')}/batch={number:012d}"
    df.write.mode("overwrite").parquet(folder)
    return folder


def batch_paths(spark: SparkSession, out: str, marker: str = "_SUCCESS") -> list[str]:
    """Folders of the batches under ``out`` that Spark finished writing, oldest
    first."""
    found = glob_paths(spark, f"{out.rstrip('/')}/batch=*/{marker}")
    return sorted(path[:-len(marker) - 1] for path in found)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a pattern, on any file system Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def batch_number(path: str) -> int:
    return int(path.rsplit("batch=", 1)[1].split("/")[0])


def write_snapshot(df: DataFrame, target: str, expected_rows: int | None = None) -> str:
    """Copy ``df`` to a new version of the snapshot at ``target``. The version
    counts once its number of rows is checked and written beside it, so a stop
    or a wrong count leaves the version before it in place. Returns the
    version's folder."""
    spark = df.sparkSession
    done = batch_paths(spark, target, "rows/_SUCCESS")
    folder = f"{target.rstrip('/')}/batch={batch_number(done[-1]) + 1 if done else 0:012d}"
    df.write.mode("overwrite").parquet(f"{folder}/data")
    written = spark.read.parquet(f"{folder}/data").count()
    if expected_rows is not None and written != expected_rows:
        raise RuntimeError(f"snapshot has {written} rows, source {expected_rows}")
    spark.createDataFrame([(written,)], "rows long").write.mode("overwrite").parquet(f"{folder}/rows")
    return folder


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of a snapshot."""
    done = batch_paths(spark, target, "rows/_SUCCESS")
    if not done:
        raise FileNotFoundError(f"no complete snapshot at {target}")
    return spark.read.parquet(f"{done[-1]}/data")


def load_catalogs_query(spark: SparkSession, base: str) -> DataFrame:
    """The four catalogs as ``(catalog, clave, entry)``, ready to broadcast."""
    return load_catalogs(spark, base)


def load_reject_lists_query(spark: SparkSession, base: str) -> DataFrame:
    """The reject lists as ``(lista, entry)``."""
    return load_reject_lists(spark, base)


def snapshot_award_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the raw award table into a parquet snapshot with its declared
    schema, check the written row count against the source and return the
    snapshot. The source here is the exported table under ``base``; with a
    live database use ``read_jdbc_table`` as the source instead."""
    src = read_procurement(spark, base, AWARDS)
    expected = src.count()
    target = target or scratch_path(spark, "snapshot-procedimientos_adj")
    write_snapshot(src, target, expected)
    return read_snapshot(spark, target)
