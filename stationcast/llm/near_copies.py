"""Group near-duplicate documents and keep one document per group.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add no
further cost. `candidates` generates node pairs, which are verified against the full sets to become
edges. The groups are the connected components. A pair whose nodes are already connected can't
change the groups, so a few candidates per node are verified first and most others are skipped.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    xxhash64,
)

from stationcast.llm import candidates
from stationcast.llm.components import connected_components
from stationcast.llm.documents import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    text_or_empty,
    drop_rejected_rows,
)
from stationcast.llm.groups import add_group_aggregates
from stationcast.llm.minhash import (
    PROFILE_FIELDS,
    LSHForestSettings,
    add_profiles,
    add_shingles,
)
from stationcast.llm.storage import (
    store,
    materialize_with_count,
    materialize_with_cleanup,
)
from stationcast.operators.joins import broadcast_if_small


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its profile and `first` row key."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *ROW_KEY)
    non_empty = profiles.where(col("n_shingles") > 0)
    by_set = non_empty.groupBy("digest", "n_shingles", "parity", "signature")
    sets = by_set.agg(F.min(sort_key).alias("first"))
    return store(sets.withColumn("node", monotonically_increasing_id()), "sets")


def _with_shingles(
    docs: DataFrame, sets: DataFrame, nodes: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return each node with its first row's `shingles` and whether it is in any `crowded` bucket."""
    unique_nodes = nodes.groupBy("node").agg(bool_or("crowded").alias("crowded"))
    keys, n_keys = materialize_with_count(
        unique_nodes.join(sets.select("node", "first.*"), "node"), "wanted"
    )
    texts = join_by_row_key(docs, broadcast_if_small(keys, n_keys), "inner")
    unique_texts = texts.select("node", "crowded", "document.text").distinct()
    schema = "node long, crowded boolean, shingles array<long>"
    return unique_texts.mapInArrow(partial(add_shingles, forest=forest), schema)


def _select_initial_pairs(pairs: DataFrame) -> DataFrame:
    """Select the closest pair and two pseudorandom pairs for each node.

    The closest pair is the most likely match, but on its own it would leave the dense clusters of a
    large group disconnected. Sampling a few random edges per node leaves few edges between
    components (Holm et al., 2019).
    """
    random_ranks = [xxhash64("node", "a", "b", lit(seed)) for seed in range(2)]
    ranks = [col("distance").cast("long"), *random_ranks]
    top_pairs = array(*[F.min(struct(rank.alias("rank"), "a", "b")) for rank in ranks])
    endpoints = pairs.withColumn("node", explode(array("a", "b")))
    return (
        endpoints.groupBy("node").agg(top_pairs.alias("picks")).select(inline("picks"))
    )


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    shingles_a = col("one")
    shingles_b = col("other")
    joined = (
        pairs.select("a", "b")
        .distinct()
        .join(node_shingles.select("node", "shingles").toDF("a", "one"), "a")
        .join(node_shingles.select("node", "shingles").toDF("b", "other"), "b")
    )
    n_shared = size(array_intersect(shingles_a, shingles_b)).cast("long")
    n_total = size(shingles_a).cast("long") + size(shingles_b)
    is_similar = (100 + forest.min_percent) * n_shared >= forest.min_percent * n_total
    return joined.where(is_similar).select("a", "b")


def _add_component_labels(
    df: DataFrame, labels: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Add the component of `node_col` as `component_col`. An isolated node is its own component."""
    joined = df.join(labels.toDF(node_col, component_col), node_col, "left")
    return joined.withColumn(component_col, coalesce(component_col, node_col))


def _find_components(
    docs: DataFrame, sets: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return the connected `component` of every `node` with at least one verified edge."""
    lsh_buckets = store(candidates.build_lsh_forest(sets, forest), "forest")
    neighbours = store(
        candidates.find_neighbour_pairs(lsh_buckets, sets, forest), "neighbours"
    )
    paired_nodes = neighbours.select(explode(array("a", "b")), lit(False))
    candidate_nodes = (
        lsh_buckets.where("crowded").select("node", "crowded").union(paired_nodes)
    )
    node_shingles, n_nodes = materialize_with_count(
        _with_shingles(docs, sets, candidate_nodes, forest), "shingles"
    )
    index = store(
        candidates.index_dense_sets(node_shingles, sets, forest), "rare-shingles"
    )

    initial_pairs = _select_initial_pairs(
        neighbours.union(candidates.find_hub_pairs(index, forest))
    )
    labels = connected_components(_verify_pairs(initial_pairs, node_shingles, forest))
    n_prev_pending = math.inf
    while True:
        labelled = _add_component_labels(
            _add_component_labels(neighbours, labels, "a", "of_a"), labels, "b", "of_b"
        )
        neighbour_pairs = labelled.where(col("of_a") != col("of_b")).select(
            neighbours.columns
        )
        index_pairs = candidates.find_cross_component_pairs(
            _add_component_labels(index, labels, "node", "component"), forest
        )
        pending = neighbour_pairs.union(index_pairs)
        if not (n_pending := pending.count()):
            return labels
        # Sampling only pays off while pending pairs outnumber nodes and each round halves them.
        verify_all = not n_nodes < n_pending <= n_prev_pending / 2
        edges = _verify_pairs(
            pending if verify_all else _select_initial_pairs(pending),
            node_shingles,
            forest,
        )
        labels = connected_components(labels.union(edges))
        n_prev_pending = n_pending
        if verify_all:
            return labels


def _group_near_duplicates(docs: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Return each row's `ROW_KEY`, `n_shingles` and group representative (`leader`), if any."""
    texts = docs.select(*row_key(), text_or_empty().cast("binary").alias("text"))
    schema = f"doc_id long, row_hash long, {PROFILE_FIELDS}"
    profiles = store(
        texts.mapInArrow(partial(add_profiles, forest=forest), schema), "profiles"
    )
    sets = _deduplicate_sets(profiles)
    labelled = _add_component_labels(
        sets.select("node", "digest", "first"),
        _find_components(docs, sets, forest),
        "node",
        "component",
    )
    with_leader = add_group_aggregates(
        labelled, ["component"], spread_by="node", leader=F.min("first")
    )
    grouped = profiles.join(with_leader.select("digest", "leader"), "digest", "left")
    return grouped.select(*ROW_KEY, "n_shingles", "leader")


def _materialize_groups(docs: DataFrame, forest: LSHForestSettings) -> DataFrame:
    return materialize_with_cleanup(
        docs.sparkSession, "near-copies", lambda: _group_near_duplicates(docs, forest)
    )


def group_near_copies(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than a shingle produces a single shingle of all its words. `component_id` is the smallest id in
    the row's connected component, and `kept` is true if that is the row's own id. Shingles are
    compared as 64-bit hashes.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows get the same
    result, and rows that only share an id are grouped by their own texts. A null id represents a
    group only if the group has no other id. Other columns are ignored, and empty input produces
    empty output.
    """
    component_id = coalesce("leader.doc_id", "doc_id")
    return _materialize_groups(docs, forest).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, forest: LSHForestSettings = LSHForestSettings()
) -> DataFrame:
    """Return one unchanged row per `group_near_copies` group, plus all rows without words.

    If several rows share a group's smallest id, only one of them is kept.
    """
    non_empty = _materialize_groups(docs, forest).where(col("n_shingles") > 0)
    same_id = col("doc_id").eqNullSafe(col("leader.doc_id"))
    is_leader = same_id & (col("row_hash") == col("leader.row_hash"))
    keys = non_empty.groupBy(*ROW_KEY).agg(count_if(is_leader).alias("n_leading"))
    retained_docs = drop_rejected_rows(docs, keys.where(col("n_leading") != 1))
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        keys.where(col("n_leading") > 1), "repeated-rows"
    )
    if not n_duplicate_keys:
        return retained_docs
    duplicates = join_by_row_key(
        docs, broadcast_if_small(duplicate_keys, n_duplicate_keys), "inner"
    )
    deduplicated = duplicates.groupBy(*ROW_KEY).agg(
        min_by("document", to_json("document")).alias("row")
    )
    return retained_docs.union(deduplicated.select("row.*"))
