"""Building sketches for many sources must not trigger sort-based aggregation of the pairs."""

from unittest.mock import Mock

from basketmill.operators import sketches


def test_sources_per_task_stay_below_sort_fallback_threshold(spark, monkeypatch):
    monkeypatch.setattr(
        sketches,
        "explode_itemsets",
        explode_spy := Mock(wraps=sketches.explode_itemsets),
    )
    df = spark.range(240_000, numPartitions=3).selectExpr(
        "IF(id % 2 = 0, NULL, id % 1200) AS source",
        "array('a', string(id DIV 1200 % 20)) AS items",
    )
    estimates = {
        scope: sizes
        for scope, *sizes in sketches.estimate_itemset_cardinality(
            df, "source"
        ).collect()
    }
    assert estimates.pop("all") == [240_000, 240_000, 21, 20]
    assert estimates == {
        str(source): [200, 200, 21, 20] for source in range(1, 1200, 2)
    }

    task_sources = (
        explode_spy.call_args.args[0]
        .selectExpr("spark_partition_id() AS task", "source")
        .distinct()
    )
    assert max(n for _, n in task_sources.groupBy("task").count().collect()) < 128
    assert task_sources.where("source IS NULL").count() > 1
