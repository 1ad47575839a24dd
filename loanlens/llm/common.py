"""Helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import checkpoint_root, unique_name, write_table


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later readers find it there even if the executors that computed it are gone.
    """
    return write_table(df, f"{checkpoint_root(df.sparkSession)}/{unique_name(label)}", mode="errorifexists")


def free_name(columns: Iterable[str], base: str) -> str:
    """``base``, with underscores added until no column has that name in any letter case."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base += "_"
    return base


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True where crc32 of the id, written as text, leaves ``fold`` when divided by ``folds``.

    A null id counts as empty text, so the answer is never null.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def usable_vector(vector: str) -> Column:
    """True where the array is not null and has neither null nor non-finite components."""
    inf = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != inf)), F.lit(False)
    )
