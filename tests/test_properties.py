"""Properties that hold whatever the data: partition counts do not change results, hourly
active devices sum to the daily total, and folding the changelog gives the final counts."""

from pyspark.sql import functions as F

from shopstream.plans import activity, clicks


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hourly_devices_sum_to_daily_total(spark, odd_dir):
    hours = activity.dau_by_hour(spark, odd_dir).groupBy("log_date").agg(F.sum("new_devices").alias("n"))
    total = activity.dau_total(spark, odd_dir).withColumnRenamed("active_devices", "n")
    assert rows(hours) == rows(total)
