"""Where jobs write: run-stamped report datasets and published table sets.

Output goes under one root folder.  It is ``spark.partstock.outputDir`` when
the session sets it, else a ``partstock`` folder in the session's warehouse
directory, both shared locations on a cluster.

Published tables use snapshots: a refresh writes every table into a new
``runs/<run id>/`` folder and only then adds a new, higher-numbered pointer
file to ``_pointers/``.  The file is written under another name and renamed,
which fails if another run took the number; this run then publishes on
top of that one.  Readers take the highest readable pointer, so they see all tables
of one run or all of the previous one, never a mix, and a failed or interrupted
run leaves only unreferenced files behind.

Besides the tables' folders, a pointer keeps their definitions and the stored
views, which therefore outlast any refill.
"""

from __future__ import annotations

import datetime as dt
import json
import string
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_CONF = "spark.partstock.outputDir"

#: Jobs of one session publish in turn; local file systems can't refuse to rename onto a new file.
_PUBLISHING = threading.RLock()


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/partstock"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming and staged jobs need a shared folder")
    return d.rstrip("/")


def run_stamp(now: dt.datetime | None = None) -> str:
    """Run time as ``yyyy-MM-dd_HH-mm``."""
    return (now or dt.datetime.now()).strftime("%Y-%m-%d_%H-%M")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file, whole or not at all; False if there is one already."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(p).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_others = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(p), keep_others)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
            raise
        fs.delete(draft, False)
        return False
    return True


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def stamped_path(spark: SparkSession, root: str, name: str, now: dt.datetime | None = None) -> str:
    """``root/name_yyyy-MM-dd_HH-mm``, with ``_2``, ``_3``, ... if that minute is taken."""
    base = f"{root}/{name}_{run_stamp(now)}"
    path, n = base, 1
    while exists(spark, path):
        n += 1
        path = f"{base}_{n}"
    return path


def write_stamped(
    df: DataFrame,
    name: str,
    root: str | None = None,
    fmt: str = "parquet",
    now: dt.datetime | None = None,
) -> str:
    """Write ``df`` as a run-stamped dataset and return its path."""
    spark = df.sparkSession
    path = stamped_path(spark, root or output_root(spark) + "/reports", name, now)
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        # Text is written as it is, blanks around it included; only NULL is blank.
        as_is = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": ""}
        writer.options(header=True, **as_is).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


class Conflict(RuntimeError):
    """Another run published tables that this one was built on."""


def fits(given: T.DataType, defined: T.DataType) -> bool:
    """Whether every value of one type is one of the other, too."""
    whole = {"byte": 3, "short": 5, "integer": 10, "long": 19}
    if isinstance(defined, T.DecimalType):
        digits, scale = (given.precision, given.scale) if isinstance(given, T.DecimalType) else (whole.get(given.typeName(), 99), 0)
        return scale <= defined.scale and digits - scale <= defined.precision - defined.scale
    order = list(whole)
    wider = given.typeName() in order and defined.typeName() in order and order.index(given.typeName()) <= order.index(defined.typeName())
    return given == defined or wider or isinstance(given, T.NullType)


def conformed(df: DataFrame, definition: T.StructType) -> DataFrame:
    """``df`` with the columns and types of a definition, matched by name.

    Columns that ``df`` lacks are NULL and those that the definition lacks are
    left out.  A type whose values may not fit is refused.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f.name for f in definition.fields if not fits(types.get(f.name, T.NullType()), f.dataType)]
    if wrong:
        raise TypeError(f"columns {wrong} don't fit the table's definition {definition.simpleString()}")
    return df.select(*[(F.col(f"`{f.name}`") if f.name in types else F.lit(None)).cast(f.dataType).alias(f.name) for f in definition.fields])


class Snapshot:
    """The tables of one moment; later runs don't change what it reads."""

    def __init__(self, spark: SparkSession, root: str, version: int, state: dict):
        self.spark, self.root, self.version, self.state = spark, root, version, state

    def folders(self, name: str) -> list[str]:
        if name not in self.state["tables"]:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        folders = self.state["tables"][name]
        return folders if isinstance(folders, list) else [folders]

    def definition(self, name: str) -> T.StructType | None:
        told = self.state["definitions"].get(name)
        return told and T.StructType.fromJson(told)

    def read(self, name: str, definition: T.StructType | None = None) -> DataFrame:
        """A table under its own definition or a newer one."""
        stored = self.spark.read.parquet(*self.folders(name))
        definition = definition or self.definition(name)
        return conformed(stored, definition) if definition else stored

    def view(self, name: str) -> DataFrame:
        """The rows of a stored view; its SQL names tables as ``{orders}``."""
        if name not in self.state["views"]:
            raise KeyError(f"view {name!r} is not stored under {self.root}")
        sql = self.state["views"][name]
        named = {field for _, field, _, _ in string.Formatter().parse(sql) if field}
        return self.spark.sql(sql, **{table: self.read(table) for table in named})


class TableSet:
    """A set of tables published together through a pointer file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointers(self) -> str:
        return f"{self.root}/_pointers"

    def _versions(self) -> list[int]:
        return sorted(int(n) for n in list_names(self.spark, self.pointers) if n.isdigit())

    def snapshot(self, version: int | None = None) -> Snapshot:
        """What is published now, or was by an earlier version."""
        nothing = {"tables": {}, "definitions": {}, "views": {}}
        for v in reversed(self._versions()):
            if version is None or v <= version:
                try:
                    return Snapshot(self.spark, self.root, v, nothing | json.loads(read_text(self.spark, f"{self.pointers}/{v:012d}")))
                except json.JSONDecodeError:  # left by a run that was stopped while it wrote the file in place
                    continue
        return Snapshot(self.spark, self.root, 0, nothing)

    def current(self) -> dict[str, str | list[str]]:
        """Table name to folder, or folders, of the published snapshot (empty if none)."""
        return self.snapshot().state["tables"]

    def new_run(self) -> str:
        return f"{self.root}/runs/{dt.datetime.now().strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"

    def publish(
        self,
        tables: dict[str, str | list[str] | None],
        definitions: dict[str, T.StructType] | None = None,
        views: dict[str, str] | None = None,
        built_on: Snapshot | None = None,
    ) -> int:
        """Point readers at ``tables``, keeping every table not named there, and
        return the new version.  None takes a table out.

        A run that read the tables it replaces names that snapshot in ``built_on``;
        it is refused if one of them has been replaced since.
        """
        told = {name: d.jsonValue() for name, d in (definitions or {}).items()}
        with _PUBLISHING:
            while True:
                state = self.snapshot().state
                if built_on and any(state["tables"].get(t) != built_on.state["tables"].get(t) for t in tables):
                    raise Conflict(f"tables under {self.root} were published since version {built_on.version}; run again")
                merged = {
                    "tables": {t: p for t, p in {**state["tables"], **tables}.items() if p is not None},
                    "definitions": {**state["definitions"], **told},
                    "views": {**state["views"], **(views or {})},
                }
                version = max([0, *self._versions()]) + 1
                if create_text(self.spark, f"{self.pointers}/{version:012d}", json.dumps(merged, sort_keys=True)):
                    return version

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)
