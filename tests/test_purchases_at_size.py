"""Purchases in large tables: read once, counted exactly, streamed with little state. All rows are made up for the tests."""

import os
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from patronlens.sources import purchases
from patronlens.streaming import panels


def table(spark, customers):
    return spark.range(customers).select(F.col("id").alias("custKey"), F.lit("20160105").alias("dtKey"), F.lit(1.5).alias("gross"))


def test_extract_is_parsed_once(spark, tmp_path, monkeypatch):
    purchases.write_csv_extract(table(spark, 5), f"{tmp_path}/extract", "\t")
    split, read = purchases._split_dated, []
    monkeypatch.setattr(purchases, "_split_dated", lambda dated: read.extend(dated.inputFiles()) or split(dated))
    assert purchases.load_purchases(spark, f"{tmp_path}/extract", f"{tmp_path}/typed").count() == 5
    assert read and all(name.endswith(".parquet") for name in read)


def test_years_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    own, by, files = spark.conf.get(key), DataFrameWriter.partitionBy, []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *args: files.append(int(spark.conf.get(key))) or by(*args))
    # More years than files a task may have open, in mixed order; rows that come twice, without a price, or without a day.
    years = [1980 + 7 * i % 30 for i in range(60)]
    rows = [(i % 4, f"{y}0105", None if i % 5 == 0 else float(y)) for i, y in enumerate(years)]
    raw = spark.createDataFrame([*rows, *rows, (1, "junk", 2.0)], purchases.RAW_SCHEMA).coalesce(1)
    purchases.write_csv_extract(raw, f"{tmp_path}/extract", "\t")
    typed = purchases.load_purchases(spark, f"{tmp_path}/extract", f"{tmp_path}/typed")
    got = typed.select("custKey", F.date_format("purchase_day", "yyyyMMdd"), "gross", "year").collect()
    assert Counter(map(tuple, got)) == Counter((*r, int(r[1][:4])) for r in [*rows, *rows])
    assert spark.read.parquet(f"{tmp_path}/typed/quarantine").count() == 1
    assert files == [purchases.OPEN_YEARS] and len(set(years)) > purchases.OPEN_YEARS
    assert spark.conf.get(key) == own


def test_weekly_stream_keeps_no_state(spark, tmp_path):
    table(spark, 5).write.parquet(f"{tmp_path}/landing/a")
    panels.purchases_weekly_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert panels.read_panel(spark, f"{tmp_path}/table", panels.WEEKLY_PURCHASES).count() == 5
    assert not os.path.exists(f"{tmp_path}/progress/state")


def test_returning_customers_share_states(spark, tmp_path):
    table(spark, 50).write.parquet(f"{tmp_path}/landing/a")
    query = panels.returning_customers_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/progress", parts=3)
    query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 3
