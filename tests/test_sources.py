from functools import reduce

from pyspark.sql import DataFrame

from docsync import jobs
from docsync.sources.catalog import key_range_predicates, read_table, split_by_key_ranges
from tests.conftest import data_dir


def test_key_ranges_cover_every_value_once(spark):
    # Keys of every shape, including ones outside the UUID alphabet.
    keys = ["", "0", "00ab", "7f", "8", "a", "f", "fff", "g", "Z", "~", "é", "ж", None, "9-x", "b" * 40]
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    for splits in (1, 16, 200):
        parts = split_by_key_ranges(df, "id", splits)
        assert len(parts) == splits + 1
        seen = [r.id for r in reduce(DataFrame.unionAll, parts).collect()]
        assert sorted(seen, key=repr) == sorted(keys, key=repr)
    assert key_range_predicates("id", 2)[0] == "id < '80000000-0000-0000-0000-000000000000'"


def test_relational_scan_counts_whole_tables(spark):
    folder = data_dir("sf0.001")
    got = {r.table_name: r.row_count for r in jobs.relational_scan(spark, folder).collect()}
    for name, n in got.items():
        assert n == read_table(spark, folder, name).count()
    assert len(got) == 5
