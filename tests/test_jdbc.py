"""The JDBC connector's read splitting and write batching, with a stand-in reader and writer.

No database is involved: the stand-ins record the calls Spark would receive.
"""

from types import SimpleNamespace

from retailstar.sources import jdbc


class RecordingReader:
    def __init__(self, bounds_row):
        self.calls = []
        self.bounds_row = bounds_row

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return SimpleNamespace(first=lambda: self.bounds_row)


def test_partitioned_read_uses_the_key_bounds():
    reader = RecordingReader({"lo": 10, "hi": 99})
    spark = SimpleNamespace(read=reader)
    jdbc.read_table(spark, "jdbc:x://db", "fact_sales", partition_column="sales_key", num_partitions=4)
    bounds_query, read = reader.calls
    assert "MIN(sales_key)" in bounds_query[1] and "MAX(sales_key)" in bounds_query[1]
    kwargs = read[2]
    assert (kwargs["column"], kwargs["lowerBound"], kwargs["upperBound"], kwargs["numPartitions"]) == (
        "sales_key", 10, 100, 4)
    assert kwargs["properties"]["fetchsize"] == "10000"


def test_empty_table_reads_in_one_query():
    reader = RecordingReader({"lo": None, "hi": None})
    jdbc.read_table(SimpleNamespace(read=reader), "jdbc:x://db", "t", partition_column="id")
    assert "column" not in reader.calls[-1][2]


def test_write_batches_and_caps_connections():
    calls = {}

    class Writer:
        def jdbc(self, url, table, mode, properties):
            calls.update(url=url, table=table, mode=mode, properties=properties)

    def coalesce(n):
        calls["partitions"] = n
        return SimpleNamespace(write=Writer())

    jdbc.write_table(SimpleNamespace(coalesce=coalesce), "jdbc:x://db", "dim_dates", mode="append",
                     batch_size=500, num_partitions=2)
    assert calls["partitions"] == 2 and calls["mode"] == "append"
    assert calls["properties"]["batchsize"] == "500"
