from pyspark.sql import functions as F

from shoplane.session import kept


def test_kept_rows_have_the_partitions_that_their_size_asks_for(spark):
    grouped = lambda n: spark.range(n).groupBy((F.col("id") % 100).alias("k")).count()
    rows = kept(grouped(1000))
    assert rows.count() == 100 and rows.rdd.getNumPartitions() == 1
    rows.unpersist()
    plain = grouped(2000).persist()  # the setting holds for kept rows only
    assert plain.count() == 100 and plain.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain.unpersist()
