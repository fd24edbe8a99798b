"""A versioned store that publishes the three ledger tables all or nothing.

Layout under ``root``::

    data/<dir>/<table>/key_range=<n>/   Parquet files of one key range of a table
    published/<NNNNNNNNNN>              marker of version N: JSON naming each
                                        table's folders and schema
    runs/<run_id>/...                   plans, verifications and reports of a run
    audit/<run_id>-<outcome>            names the audit rows of a run that published nothing
    quarantine/<run_id>/                rows set aside on load
    set_aside/<dir>.json                partial writes a restart set aside

Tables are stored in ranges of their key (``key div range_width``), and finalized
lines in folders of their own (``key_range=<n>-closed``), because finalizing changes
open lines only and a mature ledger holds far more closed ones. A run
rewrites only the ranges that hold planned rows, into a fresh data folder no
reader follows, and the next version's marker names those new range folders
plus the base version's folders for every untouched range. So a run's write
cost follows the size of its plan, not of the ledger.

The audit trail is append-only and exact: a version's marker also names the folder
of its run's audit rows, so both appear in one step or not at all. Runs that publish
nothing name theirs under ``audit``.

Publishing creates the marker of ``base + 1`` with create-if-absent; if it
exists, another run published first and this one is refused. Readers follow
the highest marker, so they never mix tables of two versions. The store needs
a file system whose create-if-absent is atomic. Earlier versions stay
readable; restoring one publishes a new marker naming its folders, copying
nothing. A version may also name a table outside the store (a key-checked
source registered in place), which is read-only and is rewritten into ranges
by the first run that changes it.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockrecon.functions.predicates import is_finalized
from stockrecon.model import KEYS, LEDGER_TABLES, LINES, Ledger
from stockrecon.sinks.fs import FileSystemView
from stockrecon.sources.files import conform

RANGE_COLUMN = "key_range"
AUDIT_SCHEMA = (
    "run_id string, run_ts timestamp, mode string, policy string, step int, table_name string, action string, "
    "row_key bigint, line_id bigint, outcome string, reason string")
_CLOSED = "-closed"
_RANGE_DIR = re.compile(rf"/{RANGE_COLUMN}=(-?\d+)(?:{_CLOSED})?$")


class StalePublishError(RuntimeError):
    """The base version is no longer the latest: another run published first."""


def range_of(path: str) -> int | None:
    """Key range of a range folder, or None for a whole-table path."""
    m = _RANGE_DIR.search(path.rstrip("/"))
    return int(m.group(1)) if m else None


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, range_width: int = 1 << 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.range_width = int(range_width)
        self.fs = FileSystemView(spark, self.root)

    # -- paths ---------------------------------------------------------------
    def data_dir(self, name: str) -> str:
        return f"{self.root}/data/{name}"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def quarantine_dir(self, run_id: str) -> str:
        return f"{self.root}/quarantine/{run_id}"

    def _marker(self, version: int) -> str:
        return f"{self.root}/published/{version:010d}"

    def key_range(self, table: str, key: str | None = None) -> F.Column:
        return F.floor(F.col(key or KEYS[table]) / F.lit(self.range_width)).cast("bigint")

    # -- versions --------------------------------------------------------------
    def versions(self) -> list[int]:
        return [int(n) for n in self.fs.list_names(f"{self.root}/published") if n.isdigit()]

    def latest_version(self) -> int | None:
        v = self.versions()
        return max(v) if v else None

    def marker(self, version: int) -> dict:
        return json.loads(self.fs.read_text(self._marker(version)))

    def table_paths(self, version: int) -> dict[str, list[str]]:
        return {t: spec["paths"] for t, spec in self.marker(version)["tables"].items()}

    def published_paths(self) -> set[str]:
        return {p for v in self.versions() for ps in self.table_paths(v).values() for p in ps}

    def unpublished_dirs(self) -> list[str]:
        """Data folders no marker names: writes of runs that stopped or were refused."""
        prefix = f"{self.root}/data/"
        referenced = {
            p[len(prefix):].split("/", 1)[0] for p in self.published_paths() if p.startswith(prefix)
        }
        return [d for d in self.fs.list_names(f"{self.root}/data") if d not in referenced]

    def read(self, version: int | None = None) -> Ledger:
        """The three tables of ``version`` (default: the latest)."""
        v = self.latest_version() if version is None else version
        if v is None:
            raise LookupError(f"no published version in {self.root}")
        return self.read_spec(self.marker(v)["tables"])

    def read_table(self, spec: dict, table: str, paths: list[str] | None = None) -> DataFrame:
        paths = spec["paths"] if paths is None else paths
        if not paths:
            schema = T.StructType.fromJson(json.loads(spec["schema"]))
            return conform(self.spark.createDataFrame([], schema), table)
        return conform(self.spark.read.schema(T.StructType.fromJson(json.loads(spec["schema"])))
                       .parquet(*paths), table)

    def read_spec(self, specs: dict) -> Ledger:
        return Ledger(*(self.read_table(specs[t], t) for t in LEDGER_TABLES))

    def differing(self, one: int, other: int) -> tuple[Ledger, Ledger]:
        """Two versions without the folders that both name, whose rows are the same."""
        specs = self.marker(one)["tables"], self.marker(other)["tables"]
        shared = {t: set(specs[0][t]["paths"]) & set(specs[1][t]["paths"]) for t in LEDGER_TABLES}
        return tuple(
            Ledger(*(self.read_table(spec[t], t, [p for p in spec[t]["paths"] if p not in shared[t]]) for t in LEDGER_TABLES))
            for spec in specs)

    # -- writes ----------------------------------------------------------------
    def new_dir_name(self, run_id: str) -> str:
        return f"{run_id}-{uuid.uuid4().hex[:8]}"

    def write_ranges(self, df: DataFrame, table: str, name: str) -> dict:
        """Write ``df`` into data folder ``name`` in key ranges; return its spec.

        Rows are clustered by range with a rebalance, so each range folder
        gets few files of the advisory size: adaptive execution splits a
        large range over several tasks and merges small ones.
        """
        base = f"{self.data_dir(name)}/{table}"
        cols = df.columns
        part = self.key_range(table).cast("string")
        if table == LINES:
            part = F.concat(part, F.when(is_finalized(), _CLOSED).otherwise(""))
        ranged = df.withColumn(RANGE_COLUMN, part)
        ranged.hint("rebalance", RANGE_COLUMN).write.mode("errorifexists").partitionBy(RANGE_COLUMN).parquet(base)
        folders = [n for n in self.fs.list_names(base) if n.startswith(f"{RANGE_COLUMN}=")]
        return {"paths": [f"{base}/{n}" for n in folders], "schema": df.select(*cols).schema.json()}

    def write_tables(self, ledger: Ledger, name: str, tables: tuple[str, ...] = LEDGER_TABLES) -> dict:
        """Write ``tables`` of ``ledger`` whole into data folder ``name`` (not yet visible).

        The tables are written by concurrent Spark jobs that share the
        cluster, so the slowest table, not the sum, sets the time.
        """
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            specs = list(pool.map(lambda t: self.write_ranges(ledger.table(t), t, name), tables))
        return dict(zip(tables, specs))

    def publish_specs(self, specs: dict, base: int | None, run_id: str, note: str = "", audit: str | None = None) -> int:
        """Make the tables described by ``specs`` the next version after ``base``, or refuse.

        ``audit`` is the folder of the run's audit rows.
        """
        version = 1 if base is None else base + 1
        body = json.dumps({"version": version, "tables": specs, "base": base, "run_id": run_id, "note": note, "audit": audit})
        if not self.fs.create_exclusive(self._marker(version), body.encode("utf-8")):
            raise StalePublishError(
                f"version {version} already exists; base {base} is no longer the latest"
            )
        return version

    def register(self, paths: dict[str, str], schemas: dict[str, T.StructType], base: int | None,
                 run_id: str, note: str = "") -> int:
        """Publish read-only Parquet source tables in place (no copy).

        ``schemas`` are the sources' own schemas as read; types are conformed
        on every read, as for any other version.
        """
        specs = {t: {"paths": [paths[t]], "schema": schemas[t].json()} for t in LEDGER_TABLES}
        return self.publish_specs(specs, base, run_id, note)

    def stage(self, df: DataFrame, run_id: str, name: str) -> DataFrame:
        """Write an intermediate result of a run once and read it back.

        This fixes a plan against the snapshot it was made from and cuts its
        lineage, so applying, verifying and auditing all see the same rows.
        """
        path = f"{self.run_dir(run_id)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # -- audit trail ---------------------------------------------------------------
    def add_audit(self, run_id: str, outcome: str, folder: str) -> None:
        """Add audit rows of a run that published nothing; once per run and outcome."""
        self.fs.create_exclusive(f"{self.root}/audit/{run_id}-{outcome}", json.dumps({"audit": folder}).encode("utf-8"))

    def read_audit(self) -> DataFrame:
        """All audit rows, of published versions and of runs that published nothing."""
        named = [self.marker(v).get("audit") for v in self.versions()]
        named += [json.loads(self.fs.read_text(f"{self.root}/audit/{name}"))["audit"]
                  for name in self.fs.list_names(f"{self.root}/audit") if not name.startswith(".")]
        folders = [folder for folder in named if folder]
        if not folders:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(*folders)

    # -- range-wise rewrites -------------------------------------------------------
    def touched_ranges(self, keys: DataFrame, table: str, key: str) -> set[int]:
        """Distinct key ranges of ``keys`` (one small aggregate; at most one row per range)."""
        rows = keys.where(F.col(key).isNotNull()).select(self.key_range(table, key).alias("r")).distinct().collect()
        return {int(r["r"]) for r in rows}

    def split(self, version: int, touched: dict[str, set[int]], open_lines: bool = False) -> tuple[dict, Ledger]:
        """The untouched part of ``version`` and the touched part as a Ledger.

        A table stored whole (not in ranges) counts as touched everywhere. With
        ``open_lines`` the run changes no finalized line, so those are untouched.
        Returns ``(kept, touched_ledger)`` where ``kept[t]`` lists the range
        folders carried over unchanged.
        """
        specs = self.marker(version)["tables"]
        kept, parts = {}, {}
        for t in LEDGER_TABLES:
            spec = specs[t]
            ranged = all(range_of(p) is not None for p in spec["paths"])
            if not ranged:
                kept[t] = []
                parts[t] = self.read_table(spec, t)
                continue
            hit = touched.get(t, set())
            rewritten = [p for p in spec["paths"] if range_of(p) in hit and not (open_lines and p.endswith(_CLOSED))]
            kept[t] = [p for p in spec["paths"] if p not in set(rewritten)]
            parts[t] = self.read_table(spec, t, rewritten)
        return kept, Ledger(*(parts[t] for t in LEDGER_TABLES))

    def write_changed(self, new_parts: Ledger, kept: dict, run_id: str) -> tuple[str, dict, Ledger]:
        """Write the rewritten ranges; return the folder, the full specs and the written part."""
        name = self.new_dir_name(run_id)
        written = self.write_tables(new_parts, name)
        specs = {t: {"paths": kept[t] + written[t]["paths"], "schema": written[t]["schema"]} for t in LEDGER_TABLES}
        part = Ledger(*(self.read_table(written[t], t) for t in LEDGER_TABLES))
        return name, specs, part
