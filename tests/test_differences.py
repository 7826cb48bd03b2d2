"""Differences of a synchronised warehouse compared with those of two warehouses read whole."""

from collections import Counter

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.test_sync import started, without_keys
from tests.updated import write_updated
from tradelake.plans import warehouse as whs
from tradelake.plans.differences import changed_rows, write_differences
from tradelake.sources.collections import read_feed


def test_differences_equal_those_of_whole_warehouses(spark, tiny_dir, tmp_path):
    changes = read_feed(spark, tiny_dir, "doc_changes")
    store = started(spark, tiny_dir, str(tmp_path))
    # Two merges: what the first one adds and the second one removes is no difference.
    store.merge(changes.where("received_at < '2024-07-01'"), "doc_changes")
    store.merge(changes, "doc_changes")
    write_updated(spark, tiny_dir, [r.asDict() for r in changes.collect()], f"{tmp_path}/documents")
    after = without_keys(whs.refresh_warehouse(spark, f"{tmp_path}/documents", f"{tmp_path}/second"))
    before = without_keys({name: spark.read.parquet(f"{tmp_path}/first/{name}") for name in whs.TABLES})

    report = {r.table_name: r for r in write_differences(store, f"{tmp_path}/differences", 0, 2).collect()}
    assert set(report) == set(whs.TABLES)
    for name, row in report.items():
        # Trades are compared by the number of their account, not by its other columns.
        columns = [c for c in before[name].columns if name != "fact_transactions" or c not in ("limit_budget", "of")]
        old, new = (Counter(rows_of_spark(t[name].select(*columns))) for t in (before, after))
        want = (old.total(), new.total(), (old - new).total(), (new - old).total())
        assert (row.n_before, row.n_after, row.n_removed, row.n_added) == want, name
    assert report["fact_transactions"].n_removed and report["fact_transactions"].n_added
    written, row = spark.read.parquet(f"{tmp_path}/differences/dim_customers"), report["dim_customers"]
    assert written.agg(F.sum("copies")).first()[0] == row.n_added - row.n_removed
    assert changed_rows(store, "dim_customers", 2, 2).count() == 0
