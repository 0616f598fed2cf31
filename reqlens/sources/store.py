"""The log store: Parquet tables that change together, one commit at a time.

Parquet alone has no multi-table transaction, so the store keeps a commit log. Each
table's contents are the data folders listed by the latest commit record
(``_commits/<version>.json``); every data folder is written once by Spark and never
changed. A job writes its new folders first and then publishes one commit record with a
single rename, so readers see all of a job's changes to all tables, or none of them. A
job that stops before its commit leaves folders no commit lists, which readers never
see; rerunning it writes fresh folders.

``system_logs`` and ``system_logs_archive`` are laid out by request date, so retention
reads and rewrites only the dates at its cutoff, and time filters prune whole folders.
The store also keeps the next free id of each keyed table: the first job that inserts
rows finds it from the table once, and later jobs assign ids without scanning.

One writer at a time is assumed; a second writer racing for the same version fails with
``CommitConflict`` instead of overwriting.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.sources import fs
from reqlens.sources.tables import ALERT_OUTBOX, FILE_PROGRESS, REFUSED_ROWS, RUN_FILES, STORE_SCHEMAS, conform, read_table, table_path

# Tables the store keeps beside the six log tables, with fixed schemas.
SIDE_SCHEMAS = {"run_files": RUN_FILES, "alert_outbox": ALERT_OUTBOX, "file_progress": FILE_PROGRESS,
                "refused_rows": REFUSED_ROWS}

# Tables laid out in one folder per request date.
DATED = {"system_logs", "system_logs_archive"}
DATE_COLUMN = "log_date"

# Keyed tables whose next free id the store tracks, with their key column.
KEYS = {"system_logs": "id", "rejected_logs": "id", "alerts": "alert_id"}


def scratch_root(spark: SparkSession) -> str:
    """A shared folder for working data: the session's checkpoint folder.

    On a local-mode session without one, a fresh temporary folder is set as the
    checkpoint folder; on a cluster the setting must exist, since a machine-local folder
    is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reqlens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for working data")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new shared folder and read from there.

    For rows that several outputs are derived from: they are made once, take no executor
    memory, and outlive lost executors.
    """
    path = os.path.join(scratch_root(df.sparkSession), f"reqlens-rows-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Transaction:
    """Changes to the store, invisible until ``commit``."""

    def __init__(self, store: LogStore, base: dict):
        self.store = store
        self.base_version = base["version"]
        self.state = copy.deepcopy(base)
        self.state.pop("operation", None)
        self.state.pop("info", None)

    # Reading inside the transaction sees its own writes.
    def table(self, name: str, since: dt.date | None = None) -> DataFrame:
        return self.store._read(self.state, name, since)

    def entries(self, name: str) -> list[dict]:
        return list(self.state["tables"].get(name, []))

    def set_entries(self, name: str, entries: list[dict]) -> None:
        self.state["tables"][name] = entries

    def write(self, name: str, df: DataFrame) -> list[dict]:
        """Write ``df`` as new data folders of table ``name``; returns their entries."""
        token = f"{self.base_version + 1:08d}-{uuid.uuid4().hex[:12]}"
        rel = f"tables/{name}/{token}"
        path = self.store.path(rel)
        schema = self.store.schema(self.state, name, df)
        data = conform(df, schema)
        if name in DATED:
            # rebalancing on the date lets adaptive execution split a hot date into several
            # advisory-sized tasks and merge small dates, so files come out evenly sized
            # however skewed the days are; rows sorted by time give tight per-file timestamp
            # statistics for filter pushdown
            (data.withColumn(DATE_COLUMN, F.to_date("timestamp"))
             .hint("rebalance", DATE_COLUMN)
             .sortWithinPartitions(DATE_COLUMN, "timestamp")
             .write.partitionBy(DATE_COLUMN).parquet(path))
            prefix = f"{DATE_COLUMN}="
            return [
                {"path": f"{rel}/{leaf}", "date": leaf[len(prefix):]}
                for leaf in fs.list_names(self.store.spark, path) if leaf.startswith(prefix)
            ]
        data.write.parquet(path)
        return [{"path": rel, "date": None}]

    def append(self, name: str, df: DataFrame) -> None:
        if name not in STORE_SCHEMAS and name not in SIDE_SCHEMAS and name not in self.state.get("schemas", {}):
            self.state.setdefault("schemas", {})[name] = df.schema.json()
        self.state["tables"].setdefault(name, []).extend(self.write(name, df))

    # Progress of streams that write through the store.
    def stream_batch(self, stream: str) -> int:
        """The last micro-batch of ``stream`` committed to the store, or -1."""
        return int(self.state.get("streams", {}).get(stream, -1))

    def set_stream_batch(self, stream: str, batch_id: int) -> None:
        self.state.setdefault("streams", {})[stream] = int(batch_id)

    def replace(self, name: str, df: DataFrame) -> None:
        if name not in STORE_SCHEMAS and name not in SIDE_SCHEMAS:
            self.state.setdefault("schemas", {})[name] = df.schema.json()
        self.state["tables"][name] = self.write(name, df)

    def replace_many(self, frames: dict[str, DataFrame], workers: int = 4) -> dict[str, int]:
        """Replace several tables at once; returns each one's row count.

        The tables are independent, so their writes run as concurrent Spark jobs from a
        few threads; the transaction's own state is only changed on this thread.
        """
        from concurrent.futures import ThreadPoolExecutor

        def write_and_count(item):
            name, df = item
            entries = self.write(name, df)
            paths = [self.store.entry_path(e) for e in entries]
            return name, df.schema.json(), entries, self.store.spark.read.parquet(*paths).count()

        with ThreadPoolExecutor(max_workers=max(1, min(workers, len(frames)))) as pool:
            results = list(pool.map(write_and_count, frames.items()))
        counts = {}
        for name, schema, entries, n in results:
            if name not in STORE_SCHEMAS and name not in SIDE_SCHEMAS:
                self.state.setdefault("schemas", {})[name] = schema
            self.state["tables"][name] = entries
            counts[name] = n
        return counts

    def next_id(self, name: str) -> int:
        """The next free id of keyed table ``name``, found from the tables the first time."""
        if self.state["next_ids"].get(name) is None:
            key = KEYS[name]
            ids = self.table(name).select(key)
            if name == "system_logs":
                ids = ids.unionByName(self.table("system_logs_archive").select(key))
            top = ids.agg(F.max(key)).first()[0]
            self.state["next_ids"][name] = (top + 1) if top is not None else 1
        return int(self.state["next_ids"][name])

    def set_next_id(self, name: str, value: int) -> None:
        self.state["next_ids"][name] = int(value)

    def commit(self, operation: str, info: dict | None = None) -> int:
        version = self.base_version + 1
        self.state.update(version=version, operation=operation, info=info or {})
        fs.publish_text(
            self.store.spark, self.store.path(f"_commits/{version:020d}.json"),
            json.dumps(self.state, sort_keys=True), f".{version:020d}.{uuid.uuid4().hex}.tmp",
        )
        self.store._latest = self.state
        return version


class LogStore:
    """A folder of committed tables; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict | None = None

    def path(self, rel: str) -> str:
        return f"{self.root}/{rel}"

    # State.
    def latest(self) -> dict:
        names = [n for n in fs.list_names(self.spark, self.path("_commits")) if n.endswith(".json")]
        if not names:
            raise FileNotFoundError(f"no log store at {self.root}")
        top = max(names)
        if self._latest is None or f"{self._latest['version']:020d}.json" != top:
            self._latest = json.loads(fs.read_text(self.spark, self.path(f"_commits/{top}")))
        return self._latest

    def version(self) -> int:
        return int(self.latest()["version"])

    def begin(self) -> Transaction:
        return Transaction(self, self.latest())

    # Reading.
    def schema(self, state: dict, name: str, df: DataFrame | None = None) -> T.StructType:
        if name in STORE_SCHEMAS:
            return STORE_SCHEMAS[name]
        if name in SIDE_SCHEMAS:
            return SIDE_SCHEMAS[name]
        stored = state.get("schemas", {}).get(name)
        if stored is not None:
            return T.StructType.fromJson(json.loads(stored))
        if df is not None:
            return df.schema
        raise KeyError(name)

    def entry_path(self, entry: dict) -> str:
        return entry["path"] if entry.get("external") else self.path(entry["path"])

    def read_entries(self, state: dict, name: str, entries: list[dict]) -> DataFrame:
        """Rows of the given data folders of ``name``.

        Folders written by the store share its schema and are read in one scan; attached
        snapshot datasets are read on their own and conformed to it.
        """
        schema = self.schema(state, name)
        own = [self.entry_path(e) for e in entries if not e.get("external")]
        parts = [self.spark.read.schema(schema).parquet(*own)] if own else []
        parts += [conform(self.spark.read.parquet(e["path"]), schema) for e in entries if e.get("external")]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def has_table(self, state: dict, name: str) -> bool:
        return name in state["tables"] or name in SIDE_SCHEMAS

    def _read(self, state: dict, name: str, since: dt.date | None = None) -> DataFrame:
        """Rows of ``name`` in ``state``; for dated tables ``since`` skips folders of
        earlier dates without opening them."""
        entries = state["tables"].get(name, [])
        if since is not None:
            day = since.isoformat()
            entries = [e for e in entries if e["date"] is None or e["date"] >= day]
        return self.read_entries(state, name, entries)

    def table(self, name: str, since: dt.date | None = None) -> DataFrame:
        """The committed contents of table ``name``, as of the latest commit."""
        return self._read(self.latest(), name, since)

    def snapshot(self) -> dict:
        """The latest commit record; pass it to ``read_at`` for repeatable reads."""
        return copy.deepcopy(self.latest())

    def read_at(self, state: dict, name: str) -> DataFrame:
        return self._read(state, name)

    # Creation.
    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> LogStore:
        """A new store at ``root`` holding ``tables`` (missing tables start empty)."""
        store = cls(spark, root)
        if fs.list_names(spark, store.path("_commits")):
            raise FileExistsError(f"a log store already exists at {root}")
        fs.mkdirs(spark, store.path("_commits"))
        tables = tables or {}
        base = {"version": 0, "tables": {name: [] for name in STORE_SCHEMAS}, "schemas": {},
                "next_ids": {name: None for name in KEYS}}
        tx = Transaction(store, base)
        for name in STORE_SCHEMAS:
            if name in tables:
                tx.append(name, tables[name])
        tx.commit("create", {"created_at": dt.datetime.now().isoformat()})
        return store


def attach(spark: SparkSession, root: str, tables_dir: str) -> LogStore:
    """A new store at ``root`` whose tables start as the snapshot in ``tables_dir``.

    The snapshot datasets are referenced in place, not copied, and are never modified:
    later writes go to the store's own folders, and deleting rows of an attached dataset
    rewrites what is kept into the store. The snapshot must not change while attached.
    """
    store = LogStore(spark, root)
    if fs.list_names(spark, store.path("_commits")):
        raise FileExistsError(f"a log store already exists at {root}")
    fs.mkdirs(spark, store.path("_commits"))
    base = {
        "version": 0,
        "tables": {name: [{"path": table_path(tables_dir, name), "date": None, "external": True}]
                   for name in STORE_SCHEMAS},
        "schemas": {},
        # found from the attached tables by the first job that inserts rows
        "next_ids": {name: None for name in KEYS},
    }
    Transaction(store, base).commit("attach", {"tables_dir": tables_dir})
    return store


def stage_store(spark: SparkSession, tables_dir: str | None = None) -> LogStore:
    """A fresh working store under the session's checkpoint folder.

    With ``tables_dir``, it starts from that folder's snapshot of the six store tables,
    attached in place.
    """
    root = os.path.join(scratch_root(spark), f"reqlens-store-{uuid.uuid4().hex}")
    if tables_dir is None:
        return LogStore.create(spark, root)
    return attach(spark, root, tables_dir)
