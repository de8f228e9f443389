"""Erasing readers from the stored events and purchase paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storylens.operators import identities
from storylens.sources import tables
from storylens.sources.checkpoints import stored

#: Tables with rows of single readers, and the column that holds the browser's id.
PERSONAL = {"web_events": "user_pseudo_id", "path_loads": "user_id", "enriched_loads": "user_id"}


def erase_readers(spark: SparkSession, folder: str, target: str, readers: DataFrame | None = None) -> DataFrame:
    """Writes the personal tables of ``folder`` anew to ``target``, without the given readers.

    ``readers`` has one column of browser ids; by default, readers who stayed away too
    long go (:func:`storylens.operators.identities.absent_readers`).  The source isn't
    touched, so a stopped run can be started again and ends in the same tables; the
    caller then serves ``target`` and drops the old folder.  Returns one row a table
    with what was erased.
    """
    if tables.table_path(folder, "").rsplit("/", 1)[0] == tables.table_path(target, "").rsplit("/", 1)[0]:
        raise ValueError("the tables must be written to a folder of their own")
    if readers is None:
        readers = identities.absent_readers(tables.web_events(spark, folder))
    ids = readers.toDF("reader").where("reader is not null").distinct()
    ids = stored(ids, "erased-readers")
    counts = []
    for name, column in PERSONAL.items():
        table = tables.read_table(spark, folder, name)
        identities.without_readers(table, column, ids).write.mode("overwrite").parquet(tables.table_path(target, name))
        counts.append(identities.erasure_counts(table, column, ids).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.union, counts)
