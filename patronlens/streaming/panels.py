"""Panels kept current while rows arrive, with restart and exactly-once output.

Each stream reads new files from a landing folder; late rows of any age update
the right key. Where amounts only add up, a micro-batch writes its own sums per
key. Other streams keep the running values per key in Structured Streaming state
and write the changed keys with their full current values. A batch is written to a folder
of its own in the panel's table, named by its number, and nothing else is
touched: late rows cost what they change, and a batch replayed after a crash
replaces its own half-written folder. ``read_panel`` takes the newest row, or the
sums, of each key from the complete folders. ``compact`` now and then writes the current
rows as a new version, which counts once it is complete.

With no watermark such state keeps every key; on a cluster, use the RocksDB
state store provider so state lives on local disk rather than the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from patronlens.functions import porter2
from patronlens.functions.text import word_tokens
from patronlens.plans.churn import FIXED_HORIZON_WEEKS, weekly_panel
from patronlens.plans.demand import PANEL_KEYS
from patronlens.plans.reviews import TRACKED_STEM
from patronlens.session import ship_package
from patronlens.sources import purchases as purchase_src
from patronlens.sources import reviews as review_src
from patronlens.sources import sales as sales_src

STREAM_WEEK_ORIGIN = "2016-01-01"


@dataclass(frozen=True)
class Panel:
    """What a stream's table holds: its key columns and all columns with their types.

    A stream that withdraws rows writes them again with NULL in the column ``withdrawn``.
    With ``added``, each batch writes only its own amounts, and all columns but the
    keys are sums over the batches: such a stream keeps no state.
    """

    keys: tuple[str, ...]
    schema: str
    withdrawn: str | None = None
    added: bool = False


WEEKLY_PURCHASES = Panel(("custKey", "week"), "custKey bigint, week int, gross double, num_sku bigint", added=True)
MONTHLY_SALES = Panel(tuple(PANEL_KEYS), "customer_id string, month date, customer_type string, customer_state string, "
                                         "brand string, num_trans bigint, doses double, gross double", added=True)
RETURNING_CUSTOMERS = Panel(("custKey", "week"), "custKey bigint, week int, away int, gross double", "away")
DAILY_TERM_SHARE = Panel(("date",), "date date, hits bigint, total bigint, pct double")


def _complete(spark: SparkSession, table_path: str) -> list[tuple[str, int]]:
    """The table's finished folders: kind (``batch`` or ``version``) and batch number."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root) if fs.exists(root) else []:
        kind, _, number = status.getPath().getName().partition("=")
        if kind in ("batch", "version") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append((kind, int(number)))
    return found


def write_changes(table_path: str, panel: Panel, rows_of: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                  ) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that writes a batch's rows of the panel, ``rows_of`` it, to the batch's own folder."""
    columns = T.StructType.fromDDL(panel.schema).names

    def handle(changed: DataFrame, batch_id: int) -> None:
        rows_of(changed).select(*columns).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return handle


def read_panel(spark: SparkSession, table_path: str, panel: Panel) -> DataFrame:
    """The current state of a stream's table: the newest row of each key (NULL is a key of its own), or its sums."""
    found = _complete(spark, table_path)
    version = max((n for kind, n in found if kind == "version"), default=-1)
    rows = spark.createDataFrame([], panel.schema).withColumn("_batch", F.lit(-1))
    if version >= 0:
        rows = spark.read.schema(panel.schema).parquet(f"{table_path}/version={version}").withColumn("_batch", F.lit(-1))
    newer = [f"{table_path}/batch={n}" for kind, n in found if kind == "batch" and n > version]
    if newer:
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/[^/]*$", 1).cast("int")
        rows = rows.unionByName(spark.read.schema(panel.schema).parquet(*newer).withColumn("_batch", number))
    names = T.StructType.fromDDL(panel.schema).names
    if panel.added:
        return rows.groupBy(*panel.keys).agg(*[F.sum(c).alias(c) for c in names if c not in panel.keys]).select(*names)
    newest = rows.groupBy(*panel.keys).agg(F.max_by(F.struct(*names), "_batch").alias("_row"))
    current = newest.select("_row.*")
    return current.where(F.col(panel.withdrawn).isNotNull()) if panel.withdrawn else current


def compact(spark: SparkSession, table_path: str, panel: Panel) -> None:
    """Write the current rows as a version of their own, from which readers then start.

    Folders that the version replaces stay until someone deletes them. Run it between batches.
    """
    last = max((n for kind, n in _complete(spark, table_path) if kind == "batch"), default=None)
    if last is not None:
        read_panel(spark, table_path, panel).write.mode("overwrite").parquet(f"{table_path}/version={last}")


def _run(df: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(handler)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def purchases_weekly_stream(spark: SparkSession, landing_dir: str, table_path: str,
                            checkpoint_path: str, origin: str = STREAM_WEEK_ORIGIN,
                            available_now: bool = True) -> StreamingQuery:
    """Customer-week panel (gross, num_sku) from purchase files as they land.

    The week origin is fixed, since a stream cannot wait for its earliest day.
    """
    rows = spark.readStream.schema(purchase_src.RAW_SCHEMA).parquet(landing_dir)
    weekly = lambda batch: weekly_panel(purchase_src.dated_purchases(batch, origin))
    return _run(rows, write_changes(table_path, WEEKLY_PURCHASES, weekly), checkpoint_path, available_now)


#: A customer's spend in one week, as the stream of returning customers keeps it.
SPEND = np.dtype([("custKey", "i8"), ("week", "i4"), ("gross", "f8")])


def _spend(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """Spend per customer and week, in this order; NaN where no amount is known. Rows without a week are left out."""
    spend = pd.concat(frames).groupby(["custKey", "week"], as_index=False)["gross"].sum(min_count=1)
    return spend.astype({"week": "int32"})


def _partial_weeks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spend per customer and week within each batch of rows, so that a busy customer sends few rows on."""
    for frame in frames:
        yield _spend([frame])


def returns(spend: pd.DataFrame, weeks_away: int) -> pd.DataFrame:
    """Rows of ``spend`` (see ``_spend``) in which a customer came back after more than ``weeks_away`` weeks, with ``away``."""
    away = spend["week"].diff().where(spend["custKey"].diff() == 0)
    return spend.assign(away=away)[away > weeks_away]


def returning_customers_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_path: str,
                               weeks_away: int = FIXED_HORIZON_WEEKS, origin: str = STREAM_WEEK_ORIGIN,
                               available_now: bool = True, parts: int = 512) -> StreamingQuery:
    """Customers who bought again after more than ``weeks_away`` weeks, from purchase files as they land.

    The state is the spend of each customer in each active week. Customers are dealt
    into ``parts``, each one state, so that a batch updates thousands of customers at
    once; the number stays fixed for a checkpoint. A late purchase may fill a gap: the
    rows that this changes are written again, and those that no longer hold are withdrawn.
    """
    ship_package(spark)

    def update(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = np.frombuffer(state.get[0] if state.exists else b"", SPEND)
        known = pd.DataFrame({name: held[name] for name in SPEND.names})
        spend = _spend([known, *[frame[list(SPEND.names)] for frame in frames]])
        state.update((spend.to_records(index=False).astype(SPEND).tobytes(),))
        both = returns(spend, weeks_away).merge(returns(known, weeks_away), "outer", ["custKey", "week"], suffixes=("", "_before"))
        same = lambda name: (both[name] == both[f"{name}_before"]) | both[name].isna() & both[f"{name}_before"].isna()
        changed = both[~(same("away") & same("gross"))]
        yield changed[["custKey", "week", "away", "gross"]].astype({"custKey": "int64", "week": "int32", "away": "Int32", "gross": "float64"})

    rows = spark.readStream.schema(purchase_src.RAW_SCHEMA).parquet(landing_dir)
    weekly = (purchase_src.dated_purchases(rows, origin).where(F.col("custKey").isNotNull()).select("custKey", "week", "gross")
              .mapInPandas(_partial_weeks, "custKey bigint, week int, gross double")
              .withColumn("part", F.pmod(F.xxhash64("custKey"), F.lit(parts))))
    found = weekly.groupBy("part").applyInPandasWithState(
        update, RETURNING_CUSTOMERS.schema, "spend binary", "update", GroupStateTimeout.NoTimeout)
    return _run(found, write_changes(table_path, RETURNING_CUSTOMERS), checkpoint_path, available_now)


def monthly_sales_stream(spark: SparkSession, landing_dir: str, table_path: str,
                         checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Monthly customer-brand panel from sales files as they land."""
    rows = spark.readStream.schema(sales_src.RAW_SCHEMA).parquet(landing_dir)
    monthly = lambda batch: (sales_src.normalise(batch).groupBy(*PANEL_KEYS)
                             .agg(F.count(F.lit(1)).alias("num_trans"), F.sum("doses").alias("doses"),
                                  F.sum("gross").alias("gross")))
    return _run(rows, write_changes(table_path, MONTHLY_SALES, monthly), checkpoint_path, available_now)


def _stem_hits(stem: str):
    """Number of terms in a list whose stem is ``stem``; each distinct term is stemmed once a batch."""
    @F.pandas_udf(T.LongType())
    def hits(terms: pd.Series) -> pd.Series:
        known: dict[str, bool] = {}

        def hit(term: str) -> bool:
            if term not in known:
                known[term] = porter2.stem(term) == stem
            return known[term]
        return terms.map(lambda row: sum(map(hit, row)))

    return hits


def review_term_stream(spark: SparkSession, landing_dir: str, stop_terms: DataFrame, table_path: str,
                       checkpoint_path: str, stem: str = TRACKED_STEM,
                       available_now: bool = True) -> StreamingQuery:
    """Daily share of one stem among all word tokens, from review files as they land.

    Review ids seen before are dropped (streaming de-duplication state). A
    review adds its number of word tokens to the day's total, and those that are
    no stop words and have the tracked stem to its hits. The stop-word list is
    read once at the start.
    """
    ship_package(spark)
    rows = spark.readStream.schema(review_src.JSON_SCHEMA).parquet(landing_dir)
    stops = F.lit([r.term for r in stop_terms.select("term").distinct().collect()])
    terms = F.transform(word_tokens(F.col("text")), F.lower)
    reviews = review_src.review_table(rows).select("date", terms.alias("terms"))
    counted = reviews.select("date", F.size("terms").cast("long").alias("tokens"), _stem_hits(stem)(
        F.filter("terms", lambda t: ~F.array_contains(stops, t))).alias("found"))
    daily = (counted.groupBy("date").agg(F.sum("found").alias("hits"), F.sum("tokens").alias("total"))
             .withColumn("pct", F.try_divide(F.col("hits").cast("double"), F.col("total").cast("double"))))
    return _run(daily, write_changes(table_path, DAILY_TERM_SHARE), checkpoint_path, available_now)
