"""Tests that resharding meets capacities, minimises bytes moved and reuses unaffected files."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from stationcast.llm.__main__ import reshard_evenly
from stationcast.llm.flow import (
    SINK,
    SOURCE,
    MinCostFlowNetwork,
    Transfer,
    even_capacities,
    plan_transfers,
)
from stationcast.llm.sharding import (
    adopt_layout,
    open_layout,
    read_layout,
    reshard,
    write_layout,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.compare import assert_same_rows

# Generates (size, capacity, zone) tuples.
SHARD_STRATEGY = st.tuples(
    st.integers(0, 50), st.integers(0, 50), st.sampled_from("abc")
)


@given(st.lists(SHARD_STRATEGY, max_size=9))
@settings(deadline=None, database=None)
def test_transfers_move_only_surplus_and_minimise_cross_zone_traffic(shards):
    capacity_deficit = sum(size - capacity for size, capacity, _ in shards)
    columns = zip(*shards, (0, max(capacity_deficit, 0), "a"), strict=True)
    sizes, capacities, zones = (dict(enumerate(column)) for column in columns)
    final_sizes = Counter(sizes)
    surplus_by_zone = Counter()
    cross_zone_bytes = 0
    transfers = plan_transfers(sizes, capacities, zones)
    for source, target, n_bytes in transfers:
        final_sizes.update({source: -n_bytes, target: n_bytes})
        cross_zone_bytes += n_bytes * (zones[source] != zones[target])
    for shard in sizes:
        assert 0 <= final_sizes[shard] <= capacities[shard]
        surplus_by_zone[zones[shard]] += sizes[shard] - capacities[shard]
    assert (
        sum(t.n_bytes for t in transfers)
        == (Counter(sizes) - Counter(capacities)).total()
    )
    assert cross_zone_bytes == (+surplus_by_zone).total()


def test_min_cost_flow_reroutes_suboptimal_greedy_assignment():
    network = MinCostFlowNetwork()
    for node in "ab":
        network.connect(SOURCE, node, 1)
        network.connect(node.upper(), SINK, 1)
    costs = {"aA": 1, "aB": 2, "bA": 2, "bB": 9}
    arcs = {
        endpoints: network.connect(*endpoints, 1, cost)
        for endpoints, cost in costs.items()
    }
    network.fill()
    assert {endpoints for endpoints, arc in arcs.items() if not arc.room} == {
        "aB",
        "bA",
    }


def test_drains_shard_without_capacity_and_rejects_insufficient_capacity():
    assert plan_transfers({0: 5, 1: 3}, {1: 8}) == [Transfer(0, 1, 5)]
    with pytest.raises(ValueError, match="can't hold"):
        plan_transfers({0: 5, 1: 3}, {1: 7})


def test_adding_shards_rewrites_only_files_with_moved_rows(spark, tmp_path):
    rows = [(doc_id, generate_text(20, doc_id // 2)) for doc_id in range(1200)]
    rows += [(doc_id, generate_text(20, "copy")) for doc_id in range(2000, 2600)]
    docs_df = make_documents_df(spark, rows, n_partitions=5)
    old_layout = write_layout(
        docs_df, pmod(F.hash("text"), lit(3)), str(tmp_path / "old 100%")
    )
    capacities = even_capacities(old_layout.sizes().total(), 4)
    reshard(spark, old_layout, capacities, str(tmp_path / "new"), max_block_share=0.02)
    new_layout = open_layout(spark, str(tmp_path / "new"))
    assert new_layout.sizes() == pytest.approx(capacities, rel=0.01)
    assert len(set(old_layout.files) & set(new_layout.files)) >= 9

    old_rows, new_rows = (
        collect_sorted_tuples(read_layout(spark, layout), "doc_id", "shard", "size")
        for layout in (old_layout, new_layout)
    )
    moved_bytes = sum(
        old_row[2]
        for old_row, new_row in zip(old_rows, new_rows, strict=True)
        if old_row != new_row
    )
    assert moved_bytes == pytest.approx(
        (old_layout.sizes() - Counter(capacities)).total(), rel=0.01
    )


def test_removing_shards_preserves_edge_case_data_and_keeps_slots_contiguous(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "shard", lit("own")
    )
    old_layout = write_layout(
        docs_df, pmod(F.hash("doc_id"), lit(5)), str(tmp_path / "old")
    )
    new_layout = reshard(
        spark,
        old_layout,
        even_capacities(old_layout.sizes().total(), 2),
        str(tmp_path / "new"),
    )
    assert_same_rows(
        spark.read.parquet(*(file.uri for file in new_layout.files)), docs_df
    )
    slots_by_shard = defaultdict(list)
    for text, size, shard, slot in collect_sorted_tuples(
        read_layout(spark, new_layout), "text", "size", "shard", "slot"
    ):
        assert size == len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) == {0, 1}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_plain_partitioned_table_can_be_resharded_repeatedly(spark, tmp_path):
    rows = [(doc_id, generate_text(20, doc_id)) for doc_id in range(600)]
    docs_df = make_documents_df(spark, rows).withColumn("shard", col("doc_id") % 2)
    docs_df.write.parquet(f"{tmp_path}/2", partitionBy="shard")
    for n_shards in (3, 4):
        reshard_evenly(
            spark, f"{tmp_path}/{n_shards - 1}", f"{tmp_path}/{n_shards}", n_shards
        )
    layout = open_layout(spark, f"{tmp_path}/4")
    assert layout.sizes() == pytest.approx(
        even_capacities(layout.sizes().total(), 4), rel=0.02
    )
    assert_same_rows(
        read_layout(spark, layout).drop("size", "shard", "slot"), docs_df.drop("shard")
    )


def test_adopt_layout_rejects_files_with_multiple_shards(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")], n_partitions=1)
    docs_df.withColumn("shard", col("doc_id").cast("int")).write.parquet(
        f"{tmp_path}/mixed"
    )
    with pytest.raises(ValueError, match="exactly one shard"):
        adopt_layout(spark, f"{tmp_path}/mixed")


def test_resharding_empty_layout_returns_no_files_or_rows(spark, tmp_path):
    old_layout = write_layout(
        make_documents_df(spark, []), lit(0), str(tmp_path / "old")
    )
    new_layout = reshard(
        spark, old_layout, even_capacities(0, 16), str(tmp_path / "new")
    )
    assert new_layout.files == [] and read_layout(spark, new_layout).count() == 0
