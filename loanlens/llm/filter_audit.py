"""How quality filters interact: what each removes, alone and after others, in every order.

Documents stream in by files. A filter that drops exact copies depends on documents that may arrive
later: of equal texts, the one with the smallest id stays. So the stream remembers for every text the
smallest id seen and what that document counted for. When a smaller id arrives, that count is taken
back and booked again as a copy. What is left are counters by part and by the set of failed filters,
and these few numbers answer for all orders at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanlens.llm.common import saved
from loanlens.session import checkpoint_root, exists, ship_package, unique_name

FILTERS = "ABCDE"
COPY, GOOD, TOXIC = 1 << 4, 1 << 5, 1 << 6
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = re.compile(rb"[#$%&*|]")
#: The rank of a null id, after all others.
LAST = np.iinfo(np.int64).max
#: Texts that one state holds on average.
STATE_TEXTS = 10_000
COUNTS = "part string, flags int, n long"


def failed_filters(text: str) -> int:
    """A bit for each of the filters A to D that the text fails.

    A: under 100 words. B: under 80% of the words differ. C: over 10% of the characters are capitals A-Z.
    D: any of ``#$%&*|``. Words end at ASCII white space.
    """
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * len(text)) << 2 | (SIGNS.search(raw) is not None) << 3


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their MD5, as two numbers, and the filters that they fail."""
    for batch in batches:
        texts = [t or "" for t in batch["text"].to_pylist()]
        digests = np.frombuffer(b"".join(hashlib.md5(t.encode()).digest() for t in texts), dtype="<i8").reshape(-1, 2)
        flags = pa.array([failed_filters(t) for t in texts], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], *map(pa.array, digests.T.copy()), flags], ["doc_id", "part", "text_a", "text_b", "flags"])


def _fold(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return rows.groupby(keys, as_index=False, sort=False)["n"].sum()


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Mark as copies all rows whose text also comes with a smaller id."""
    first = rows.groupby(["text_a", "text_b"], sort=False)["id"].transform("min")
    return rows.assign(flags=np.where(rows["id"] > first, rows["flags"] | COPY, rows["flags"]))


ROW = ["text_a", "text_b", "id", "part", "flags"]


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up rows of a task that count alike, so that a text with very many copies leaves few rows."""
    for rows in batches:
        rows = _meet(rows.assign(n=1))
        rows.loc[rows["flags"] & COPY > 0, "id"] = LAST
        yield _fold(rows, ROW)


def _settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters due to new rows. The state holds each text's rows with the smallest id."""
    new = pd.concat(batches, ignore_index=True)[[*ROW, "n"]]
    copies, new = new[new["flags"] & COPY > 0], new[new["flags"] & COPY == 0]
    old = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
    met = _meet(pd.concat([old, new], ignore_index=True))
    standing = _fold(met[met["flags"] & COPY == 0], ROW)
    # What the state had counted is taken back, and everything is booked as it stands now.
    changes = _fold(pd.concat([old.assign(n=-old["n"]), met, copies], ignore_index=True), ["part", "flags"])
    table = pa.Table.from_pandas(standing, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield changes[changes["n"] != 0]


def count_failures(spark: SparkSession, documents: str, labels: DataFrame, *, batches: int = 8) -> DataFrame:
    """``(part, flags, n)``: documents by language and by the filters failed, as bits A to E, good label, toxic label.

    ``documents`` is a parquet table, a file or a folder, whose files are read in about ``batches``
    micro-batches. Null text is empty, null language is the part ``''``, and a null id comes after all
    others. Rows with the same id and text are no copies of each other. Several labels of one id count
    as the union; a null label is none. Each micro-batch writes its changes into a folder of its own, so
    one that is repeated after a failure replaces what it wrote.
    """
    ship_package(spark)
    table = spark.read.parquet(documents)
    files, rows = len(table.inputFiles()), table.count()
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("bad"))
    marks = saved(marks.filter("good + bad > 0").select(F.col("doc_id").alias("of"), F.lit(0).alias("of_spread"), (F.col("good") + F.col("bad")).alias("marks")), "label-marks")

    # A pattern for the last letter makes a stream take a file as well as a folder.
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-files // batches))).parquet(f"{documents[:-1]}[{documents[-1]}]")
    read = stream.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    read = read.mapInArrow(_read_texts, "doc_id long, part string, text_a long, text_b long, flags int")
    # Null ids have no label; spreading them keeps them from meeting in one task.
    spread = F.when(F.col("doc_id").isNull(), F.col("text_a")).otherwise(0)
    marked = read.withColumn("spread", spread).join(marks, (F.col("doc_id") == F.col("of")) & (F.col("spread") == F.col("of_spread")), "left")
    marked = marked.select("text_a", "text_b", F.coalesce("doc_id", F.lit(int(LAST))).alias("id"), "part", F.col("flags").bitwiseOR(F.coalesce("marks", F.lit(0))).alias("flags"))
    gathered = marked.mapInPandas(_gather, "text_a long, text_b long, id long, part string, flags int, n long")
    gathered = gathered.withColumn("state", F.pmod("text_b", F.lit(max(64, rows // STATE_TEXTS))))
    changes = gathered.groupBy("state").applyInPandasWithState(
        _settle, COUNTS, "rows binary", "update", GroupStateTimeout.NoTimeout
    )
    root = f"{checkpoint_root(spark)}/{unique_name('filter-audit')}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("part", "flags").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{root}/changes/batch_id={batch_id}")

    changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start().awaitTermination()
    if not exists(spark, f"{root}/changes"):
        write(spark.createDataFrame([], COUNTS), -1)
    return spark.read.parquet(f"{root}/changes").groupBy("part", "flags").agg(F.sum("n").alias("n")).filter("n > 0")


def _orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters, each step of it, the step's filter as a bit, and the filters before it."""
    bits = {f: 1 << i for i, f in enumerate(FILTERS)}
    return [("".join(o), step, bits[o[step - 1]], sum(bits[f] for f in o[: step - 1])) for o in permutations(FILTERS) for step in range(1, len(FILTERS) + 1)]


def audit_filters(counts: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per part, from the counters of :func:`count_failures`.

    ``kept`` is left after the step, ``removed`` goes in it, ``redundant`` fails its filter but was gone before,
    ``unique_fails`` fails no other filter, ``good_lost`` and ``toxic_lost`` are labelled documents among the
    removed, and ``shapley`` adds up what the filter removes over all orders.
    """
    steps = F.inline(F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(s).alias("step"), F.lit(b).alias("own"), F.lit(e).alias("earlier")) for o, s, b, e in _orders()]))
    failed = F.col("flags").bitwiseAND((1 << len(FILTERS)) - 1)
    rows = counts.select("part", "flags", "n", failed.alias("failed"), steps)
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    # Of the filters that a document fails, each comes first in the same share of all orders.
    first = F.col("n") * len(_orders()) / len(FILTERS) / F.bit_count("failed")
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone & (F.col("flags").bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(fails & ~gone & (F.col("flags").bitwiseAND(TOXIC) > 0)).alias("toxic_lost"), F.sum(F.when(fails, F.round(first).cast("long")).otherwise(0)).alias("shapley"),
    )
