"""Writing results: versioned folders with commit markers, catalog tables and views.

A result is written into a new version folder under its root and becomes visible only
when a commit marker naming that version is created afterwards, so a reader never
sees a half-written result and a set of tables written together switches at once.
Nothing is deleted: an earlier version stays until the operator prunes it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewscope.operators.quality import REPORT_SCHEMA, watched

COMMITS = "_commits"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_version(tag: str = "") -> str:
    """A version name that sorts by creation time and never repeats."""
    name = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return f"{name}~{tag}" if tag else name


class VersionedRoot:
    """A folder of result versions; the newest committed version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_names(self) -> list[str]:
        fs, p = _hadoop(self.spark, f"{self.root}/{COMMITS}")
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith("."))

    def current(self) -> str | None:
        names = self._commit_names()
        return names[-1] if names else None

    def tag_of(self, version: str | None) -> str:
        if not version or "~" not in version:
            return ""
        return version.split("~", 1)[1]

    def path(self, version: str, name: str = "") -> str:
        base = f"{self.root}/{version.split('~', 1)[0]}"
        return f"{base}/{name}" if name else base

    def commit(self, version: str) -> None:
        fs, marker = _hadoop(self.spark, f"{self.root}/{COMMITS}/{version}")
        jvm = self.spark.sparkContext._jvm
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{COMMITS}/.{version}.tmp")
        fs.mkdirs(marker.getParent())
        fs.create(tmp, False).close()
        if not fs.rename(tmp, marker):
            raise RuntimeError(f"could not commit {version} under {self.root}")

    def write(
        self,
        frames: dict[str, DataFrame],
        tag: str = "",
        fmt: str = "parquet",
        partition_by: dict[str, list[str]] | None = None,
        options: dict[str, str] | None = None,
    ) -> str:
        """Write every frame into one new version, then commit it."""
        version = new_version(tag)
        for name, df in frames.items():
            w = df.write.mode("errorifexists").format(fmt)
            for k, v in (options or {}).items():
                w = w.option(k, v)
            parts = (partition_by or {}).get(name)
            if parts:
                w = w.partitionBy(*parts)
            w.save(self.path(version, name))
        self.commit(version)
        return version

    def committed(self) -> list[str]:
        return self._commit_names()

    def read(self, name: str, schema=None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        r = self.spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return r.load(self.path(version, name))


def by_month(purchases: DataFrame) -> DataFrame:
    """`purchases` with `purchase_month` to lay them out by. The rows of a month are brought
    together so that it gets few files; a large month is split over several tasks."""
    return purchases.withColumn("purchase_month", F.date_format("purchase_date", "yyyy-MM")).hint(
        "rebalance", "purchase_month"
    )


def store_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    location: str,
    database: str = "brewscope",
) -> DataFrame:
    """Write the typed tables into a new version under `location` and point the
    catalog tables `<database>.<name>` at it. purchases is laid out in one folder
    per purchase month. Returns (table_name, row_count) per written table.

    Rows that break a rule of their table are written like others. They are counted on
    the way, and `<database>.write_checks` lists the counts (table_name, rule_name,
    violation_rows).
    """
    frames = dict(tables)
    if "purchases" in frames:
        frames["purchases"] = by_month(frames["purchases"])
    # Counted in the tasks that write, which report once even if others are repeated.
    seen = {}
    for name in frames:
        frames[name], seen[name] = watched(frames[name], name)
    root = VersionedRoot(spark, location)
    version = root.write(frames, partition_by={"purchases": ["purchase_month"]})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = {name: dict(found.get) for name, found in seen.items()}
    written = [(name, found.pop("row_count")) for name, found in counts.items()]
    broken = [(name, rule, n) for name, found in counts.items() for rule, n in found.items()]
    spark.createDataFrame(broken, REPORT_SCHEMA).coalesce(1).write.parquet(root.path(version, "write_checks"))
    for name in [*tables, "write_checks"]:
        full = f"{database}.{name}"
        # Tables are external: dropping the entry leaves every version's files alone.
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, path=root.path(version, name), source="parquet")
        if name == "purchases":
            spark.sql(f"MSCK REPAIR TABLE {full}")
    return spark.createDataFrame(written, "table_name string, row_count long")


def store_by_shopper(
    purchases: DataFrame, location: str, database: str = "brewscope", table: str = "purchases_by_shopper", buckets: int = 64
) -> DataFrame:
    """Write `purchases` as the catalog table `<database>.<table>`, in `buckets` parts by
    shopper, sorted by shopper and date; returns the stored table.

    Joins and sums by shopper then work part by part and leave the purchases where they
    are, and a filter on one shopper reads one part. The table is written under a name of
    its own and then takes the place of an earlier one.
    """
    spark, version = purchases.sparkSession, new_version()
    full, staged = f"{database}.{table}", f"{database}.{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # Rows of a part are brought together so that it gets few files; a part with a very
    # active shopper is written by several tasks.
    (
        purchases.withColumn("_part", F.pmod(F.hash("shopper_id"), F.lit(buckets)))
        .hint("rebalance", "_part")
        .drop("_part")
        .write.bucketBy(buckets, "shopper_id")
        .sortBy("shopper_id", "purchase_date")
        .option("path", f"{location.rstrip('/')}/{version}")
        .saveAsTable(staged)
    )
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {full}")
    return spark.table(full)


def read_stored(spark: SparkSession, database: str, name: str) -> DataFrame:
    df = spark.table(f"{database}.{name}")
    return df.drop("purchase_month") if name == "purchases" else df


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Publish each frame as a temporary view; returns (view_name, row_count)."""
    parts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        parts.append(spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Keep names exactly as stored: the CSV writer trims white space unless told not to.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df`, in its order, as the headed file `<folder>/<name>.csv` and return the
    rows read back from it. An earlier export is replaced in one step, so readers see
    either the old file or the new one."""
    spark, jvm = df.sparkSession, df.sparkSession.sparkContext._jvm
    target, staging = f"{folder.rstrip('/')}/{name}.csv", f"{folder.rstrip('/')}/_{name}-{uuid.uuid4().hex}"
    # coalesce(1) concatenates the sorted partitions in order: one file, same order.
    df.coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
    fs, written = _hadoop(spark, staging)
    part = next(s.getPath() for s in fs.listStatus(written) if s.getPath().getName().startswith("part-"))
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(part, jvm.org.apache.hadoop.fs.Path(target), how)
    fs.delete(written, True)
    return spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(target)
