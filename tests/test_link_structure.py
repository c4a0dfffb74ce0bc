"""Sources and lists, ways, topics, singular values and typical values, on small made-up inputs."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from tessera.streaming.typical_values import (
    WINDOW_TYPICAL_VALUES_SQL,
    start_value_table,
    typical_values,
    values_by_second,
    window_typical_values,
)
from tessera.streaming.keyed_table import read_keyed_table
from tests.support import compare, duck

EDGE = "src bigint, dst bigint"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql", [(window_typical_values, WINDOW_TYPICAL_VALUES_SQL)]
)
def test_jobs_equal_their_sql(spark, data_root, job, sql, tables):
    data_dir = os.path.join(data_root, tables)
    assert compare(job(spark, data_dir).toPandas(), duck(data_dir).execute(sql).df()) is None


def cells_of(spark, matrix):
    return spark.createDataFrame([(i, j, float(v)) for (i, j), v in np.ndenumerate(matrix)], "i bigint, j bigint, value double")


def test_typical_values_count_late_rows(spark, scratch):
    start = datetime(2024, 1, 1, 0, 0, 20)
    rows = [(start, 5), (start, 5), (start, 9), (start + timedelta(seconds=1), 9), (start, None)]
    late = [(start, 1), (start, -(2**63)), (start, -(2**63))]
    landing = os.path.join(scratch, "landing")
    for batch in (rows, late):
        spark.createDataFrame(batch, "ts timestamp, value bigint").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema("ts timestamp, value bigint").parquet(landing)
        start_value_table(stream, scratch).awaitTermination()
    stored = read_keyed_table(spark, f"{scratch}/seconds")
    found = {r["window_start"]: tuple(r)[2:] for r in typical_values(stored).collect()}
    assert len(found) == 11
    assert found[start] == (5, -(2**63), 2)  # of -2^63 twice, 1, 5 twice and 9 twice
    assert found[start - timedelta(seconds=9)] == (1, -(2**63), 2)  # the same with a single 9
    assert found[start + timedelta(seconds=1)] == (9, 9, 1)
    assert typical_values(values_by_second(spark.createDataFrame([], "ts timestamp, value bigint"))).count() == 0
