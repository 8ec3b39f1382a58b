"""Properties of the queue and reports that must hold on any data."""

import pytest
from pyspark.sql import functions as F

from moraflow.operators import worklist as wl
from moraflow.plans import jobs
from moraflow.policy import RunClock
from moraflow.sources.tables import Tables
from tests.compare import norm
from tests.conftest import data_dir


def as_set(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exclusive_rule_pairs(spark, scale):
    t, clock = Tables(spark, data_dir(scale)), RunClock.from_spark(spark)
    queue = wl.work_queue(t, clock)
    folios = {p: {r["folio"] for r in queue.filter(F.col("prioridad") == p).select("folio").collect()}
              for p in range(1, 7)}
    assert not folios[1] & folios[4]
    assert not folios[5] & folios[6]


@pytest.mark.parametrize("name", ["work_queue", "account_dossier", "post_import", "apply_action_log",
                                  "promise_history", "import_reports"])
def test_results_do_not_depend_on_partitioning(spark, name):
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(as_set(getattr(jobs, name)(spark, data_dir("sf0.01"))))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert results[0] == results[1]
