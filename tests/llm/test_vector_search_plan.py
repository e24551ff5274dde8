"""The plan of the exact vector search."""

from fillwatch.llm.vector_search import top_by_inner_product


def test_query_copies_are_shuffled_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(20)], "vec_id long, vector array<long>")  # made up for the test
    found = top_by_inner_product(rows.where("vec_id < 5"), rows)
    found.collect()  # the join is settled while the query runs
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
