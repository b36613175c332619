import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tallyworks.operators.calendar import fill_calendar, stack_with_shifted
from tallyworks.operators.components import connected_components
from tallyworks.operators.keyed import first_per_key, join_summary, last_per_key, upsert
from tallyworks.operators.ordered import (
    split_into_ordered_batches,
    number_rows,
    previous_values,
    running_sums,
)
from tests.support import make_df, sort_rows, rows, settings_of

SEQUENCE_SCHEMA = "place int, key string, value int"


@pytest.fixture(scope="module")
def sequence():
    """Return rows ordered by ``place``. A hot key and the null key each span several partitions."""
    rng = random.Random(7)
    keys = ["hot"] * 6 + [None] * 4 + ["", "a", "z"]
    return [(pos, rng.choice(keys), rng.randint(-9, 9)) for pos in range(500)]


@pytest.fixture
def many_slices(spark):
    with settings_of(spark, {"spark.sql.shuffle.partitions": "13"}):
        yield


def test_running_sums_carry_across_partitions(spark, sequence, many_slices):
    totals, expected = Counter(), []
    for pos, key, value in sequence:
        totals[key] += value
        expected.append((pos, key, value, totals[key]))

    input_df = make_df(spark, SEQUENCE_SCHEMA, sequence[::-1])
    result_df = running_sums(
        input_df, ["key"], ["place"], {"sum": col("value")}, {"total": "sum"}
    )
    assert rows(result_df) == [(*row, totals[row[1]]) for row in expected]


def test_running_sums_split_hot_key_across_partitions(spark, sequence, many_slices):
    result_df = running_sums(
        make_df(spark, SEQUENCE_SCHEMA, sequence), ["key"], ["place"], {"n": lit(1)}
    )
    partitions_df = result_df.select("key", spark_partition_id().alias("task")).filter(
        "key = 'hot'"
    )
    assert partitions_df.distinct().count() >= 3


def test_previous_values_carry_across_all_null_partitions(spark, sequence, many_slices):
    latest, expected = {}, []
    for pos, key, value in sequence:
        expected.append((pos, key, value, latest.get(key)))
        if pos % 101 == 3:
            latest[key] = pos

    sparse_col = when(col("place") % 101 == 3, col("place"))
    result_df = previous_values(
        make_df(spark, SEQUENCE_SCHEMA, sequence),
        ["key"],
        ["place"],
        {"seen": sparse_col},
    )
    assert rows(result_df) == expected


def test_number_rows_assigns_consecutive_ids_to_matching_rows_only(
    spark, sequence, many_slices
):
    input_df = make_df(spark, SEQUENCE_SCHEMA, sequence[::-1])
    numbered = number_rows(
        input_df, ["place"], "id", after=100, where=col("key") == "a"
    )

    ids = iter(range(101, 1000))
    expected = [(pos, next(ids) if key == "a" else None) for pos, key, _ in sequence]
    assert rows(numbered.rows, "place", "id") == expected
    assert numbered.last == next(ids) - 1


def test_results_are_stable_after_executor_loss(spark, sequence, many_slices):
    # The UUIDs are nondeterministic, so recomputing from the input would change the results.
    input_df = make_df(spark, SEQUENCE_SCHEMA, sequence).repartition(3)
    random_df = input_df.withColumn(
        "draw", expr("reflect('java.util.UUID', 'randomUUID')")
    )
    numbered_df = number_rows(random_df, ["draw"], "id").rows
    sums_df = running_sums(numbered_df, ["key"], ["id"], {"sum": col("value")})
    before = rows(sums_df)

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows(sums_df) == before
    assert [row[0] for row in before] == list(range(1, len(sequence) + 1))


def test_number_rows_assigns_no_ids_for_empty_input(spark):
    numbered = number_rows(
        make_df(spark, SEQUENCE_SCHEMA, []), ["place"], "id", after=5
    )
    assert (rows(numbered.rows), numbered.last) == ([], 5)


def test_batches_contain_every_row_once_in_order(spark):
    ids = [-(2**63), *range(30), 2**62, 2**62 + 1, 2**63 - 1]
    batches = split_into_ordered_batches(
        make_df(spark, "id bigint", [(id,) for id in ids]), "id", 3
    )
    assert len(batches) == 3
    assert [id for batch in batches for (id,) in rows(batch)] == ids


def test_first_and_last_per_key_preserve_nulls(spark):
    input_df = make_df(
        spark,
        SEQUENCE_SCHEMA,
        [(1, "a", None), (2, "a", 5), (3, None, 6), (4, None, None)],
    )
    assert rows(first_per_key(input_df, ["key"], "place")) == [
        (1, "a", None),
        (3, None, 6),
    ]
    assert rows(last_per_key(input_df, ["key"], "place")) == [
        (2, "a", 5),
        (4, None, None),
    ]


def test_upsert_distinguishes_null_key_from_empty_string(spark):
    target_df = make_df(
        spark, SEQUENCE_SCHEMA, [(1, None, 0), (2, "", 0), (3, "kept", 0)]
    )
    updates_df = make_df(spark, SEQUENCE_SCHEMA, [(4, None, 1), (5, "new", 1)])
    assert rows(upsert(target_df, updates_df, ["key"]), "place") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_join_summary_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        join_summary(
            make_df(spark, "id int", []), make_df(spark, "id bigint", []), ["id"]
        )


def test_fill_calendar_fills_gaps_from_start_of_each_series(spark):
    calendar_df = make_df(spark, "year int", [(2019,), (2021,), (2022,), (2030,)])
    sparse_rows = [("a", 2019, 1), ("a", 2022, 2), ("b", 2030, 3)]
    series_df = make_df(spark, "key string, year int, n int", sparse_rows)
    assert rows(fill_calendar(series_df, ["key"], calendar_df)) == [
        ("a", 2019, 1),
        ("a", 2021, 0),
        ("a", 2022, 2),
        ("a", 2030, 0),
        ("b", 2030, 3),
    ]


def test_stack_with_shifted_adds_lagged_values_to_later_periods(spark):
    series_df = make_df(
        spark, "year int, n int", [(2020, 1), (2**31 - 1, 2), (None, 3)]
    )
    result_df = stack_with_shifted(series_df, "n", {"year": 1})
    assert rows(result_df) == [(2020, 1, None), (2021, None, 1), (2**31 - 1, 2, None)]


def find_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for start in neighbours:
        if start not in component_by_node:
            component = frontier = {start}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - component
            ):
                component = component | frontier
            component_by_node.update(
                dict.fromkeys(component, (min(component), len(component)))
            )
    return sort_rows(
        (node, *id_and_size) for node, id_and_size in component_by_node.items()
    )


def test_connected_components_on_chain_star_random_graph_and_self_loop(spark):
    rng = random.Random(3)
    chain = rng.sample(range(600), 600)
    edges = list(zip(chain, chain[1:]))
    edges += [(1000, leaf) for leaf in range(1001, 1400)] * 2
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(-(2**63), -(2**63))]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert rows(result_df) == find_connected_components(edges)


def test_connected_components_on_string_nodes_with_multiple_batches_per_task(spark):
    nodes = ["", "é", "😀", "￿", *(f"n{index}" for index in range(150))]
    edges = [*zip(nodes, nodes[2:]), ("x", "y")]
    with settings_of(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        result_df = connected_components(
            make_df(spark, "a string, b string", edges), links_at_a_time=20
        )
        assert rows(result_df) == find_connected_components(edges)
