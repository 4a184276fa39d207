"""Reading corpus tables and keeping intermediates in the shared folder."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

import payrecon
from payrecon.sources.sinks import fresh_folder

_ARCHIVE = "payrecon_code.zip"


def send_code(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    A cluster that installs the package on every node does not need it; it is
    sent once per Spark application.
    """
    context = spark.sparkContext
    if _ARCHIVE in context._python_includes:
        return
    root = Path(payrecon.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="payrecon-")) / _ARCHIVE
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for path in sorted(root.rglob("*.py")):
            out.write(path, path.relative_to(root.parent))
    context.addPyFile(str(archive))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    send_code(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The result survives lost executors, is computed once however often it
    is read, and has a size that Spark knows when it plans a join.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def per_text(values: Callable[[pa.Array], pa.Array], returns: T.DataType | str) -> Callable[[Column], Column]:
    """A column function that ``values`` works out from batches of texts in Python.

    Only the text is sent to Python; the other columns wait in the JVM.  Marked as
    nondeterministic so that a filter on the result does not work it out again.
    """
    return F.arrow_udf(values, returns).asNondeterministic()


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until it clashes with none of ``taken``, whatever the case."""
    known = {t.lower() for t in taken}
    while name.lower() in known:
        name += "_"
    return name
