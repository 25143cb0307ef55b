"""How many rows a task gets."""

import pytest
from pyspark.sql import functions as F

from meterwise.operators.readings import by_meter
from meterwise.session import prepare


@pytest.fixture
def new_session(spark):
    """A session of its own, where even little data may go to a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def tasks(session, rows):
    """Tasks that hold ``rows`` of 16 random bytes each, gathered by meter."""
    data = session.range(rows).select(F.col("id").alias("mpxn"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    return len(by_meter(data).groupBy(F.spark_partition_id()).agg(F.sum("a"), F.sum("b")).collect())


def test_more_rows_make_more_tasks(new_session):
    assert tasks(prepare(new_session), 2_000_000) >= 3


def test_few_partitions_of_the_session_do_not_make_large_tasks(new_session):
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert tasks(prepare(new_session), 2_000_000) >= 3
