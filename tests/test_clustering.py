"""How many files a filter reads after clustering, and that no row is lost."""

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tradelake import jobs
from tradelake.plans.clustering import file_ranges, write_clustered

COLUMNS = ["account_id", "symbol_id", "date_id"]


def share_read(files, values, column):
    """The share of files whose range holds a value, averaged over all values."""
    ranges = [(r[f"min_{column}"], r[f"max_{column}"]) for r in files]
    held = [sum(low is not None and low <= v <= high for low, high in ranges) for v in values]
    return sum(held) / len(held) / len(files)


def test_filters_on_any_column_skip_files(spark, small_dir, tmp_path):
    fact = jobs.fact_transactions(spark, small_dir)
    stored = write_clustered(fact, COLUMNS, "id_transaction", f"{tmp_path}/fact")
    files = file_ranges(stored, COLUMNS).collect()
    assert len(files) >= 64 and max(r.n_rows for r in files) <= fact.count() / 16
    assert sum(r.n_rows for r in files) == fact.count()
    for column in COLUMNS:
        values = [r[0] for r in fact.select(column).where(F.col(column).isNotNull()).distinct().collect()]
        assert share_read(files, values, column) < 0.45, column
    assert rows_of_spark(stored) == rows_of_spark(fact)


def test_equal_and_missing_values(spark, tmp_path):
    rows = spark.range(20_000).select(F.col("id").alias("key"), F.lit(7).alias("a"), F.lit(None).cast("long").alias("b"))
    stored = write_clustered(rows, ["a", "b"], "key", f"{tmp_path}/equal")
    files = file_ranges(stored, ["a", "b"]).collect()
    assert max(r.n_rows for r in files) < 20_000 / 16 and {r.max_b for r in files} == {None}
    assert write_clustered(rows.limit(0), ["a", "b"], "key", f"{tmp_path}/none").count() == 0
