"""Generate near-duplicate candidate pairs using an LSH forest and a rare-shingle inverted index.

Each tree sorts the shingle sets by a different slice of their MinHash signature, so sets with a
long common prefix are adjacent (Bawa, Condie and Ganesan, 2005). A set is paired with neighbours in
its region (LSH bucket). Dense regions are split by longer prefixes to limit the pairs per set.

Splitting a dense region may separate two near-duplicates. Sets in these regions are therefore also
indexed by their rarest shingles, where near-duplicates are guaranteed to collide (see `rarity`).

Each set has a `node` id, `n_shingles` and a `parity` bitmap. Each pair has nodes `a` < `b` and a
lower bound on the `distance` between their sets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from stationcast.llm.groups import add_group_aggregates
from stationcast.llm.minhash import LABEL_BYTES, PARITY_WORDS, LSHForestSettings
from stationcast.llm.rarity import index_rare_shingles
from stationcast.llm.storage import store

# Approximate number of sets per tile when comparing sets that share a shingle.
TILE_SETS = 512


def _path_prefix(depth: int | Column) -> Column:
    return substring("path", 1, lit(depth) * LABEL_BYTES)


def _add_prefix_counts(entries: DataFrame, depth: int, at_least: int = 1) -> DataFrame:
    """Add `size_<depth>`, the count per tree and prefix, and drop groups below `at_least`."""
    size_col = f"size_{depth}"
    return add_group_aggregates(
        entries.withColumn("prefix", xxhash64("tree", _path_prefix(depth))),
        ["prefix"],
        spread_by="node",
        having=col(size_col) >= at_least,
        **{size_col: count("*")},
    ).drop("prefix")


def build_lsh_forest(sets_df: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Return each set's `path` and `crowded` flag per `tree`, excluding singleton regions."""
    width = forest.depths[-1] * LABEL_BYTES
    paths = [
        substring("signature", 1 + tree * width, width)
        for tree in range(forest.n_trees)
    ]
    entries = sets_df.select("node", posexplode(array(*paths)).alias("tree", "path"))
    is_dense = col(f"size_{forest.depths[0]}") > forest.region_size
    collisions_df = _add_prefix_counts(entries, forest.depths[0], at_least=2)
    return collisions_df.select("node", "tree", "path", is_dense.alias("crowded"))


def _assign_regions(entries: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Set each entry's `region` to its shortest prefix with at most `region_size` members.

    Regions that are still too large at maximum depth are split using the salt column `share`.
    """
    dense_df = entries.where("crowded")
    for depth in forest.depths[1:] or forest.depths:
        dense_df = _add_prefix_counts(dense_df, depth)
    valid_depths = [
        when(col(f"size_{d}") <= forest.region_size, d) for d in forest.depths[1:]
    ]
    n_salts = ceil(col(f"size_{forest.depths[-1]}") / forest.region_size)
    dense_columns = {
        "region": _path_prefix(coalesce(*valid_depths, lit(forest.depths[-1]))),
        "share": pmod(xxhash64("tree", "node"), n_salts),
    }
    sparse_columns = {"region": _path_prefix(forest.depths[0]), "share": lit(0)}
    sparse_df = entries.where(~col("crowded")).withColumns(sparse_columns)
    return sparse_df.union(
        dense_df.withColumns(dense_columns).select(sparse_df.columns)
    )


def _prune_candidate_pairs(pairs_df: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Drop (`one`, `other`) pairs whose set sizes or parity bitmaps rule out a match."""
    left, right = col("one"), col("other")
    hamming_distance = sum(
        bit_count(left["parity"][word].bitwiseXOR(right["parity"][word]))
        for word in range(PARITY_WORDS)
    )
    distance = greatest(
        hamming_distance, F.abs(left["n_shingles"] - right["n_shingles"])
    )
    max_scaled_distance = (100 - forest.min_percent) * (
        left["n_shingles"] + right["n_shingles"]
    )
    return pairs_df.where(
        (100 + forest.min_percent) * distance <= max_scaled_distance
    ).select(
        least(left["node"], right["node"]).alias("a"),
        greatest(left["node"], right["node"]).alias("b"),
        distance.alias("distance"),
    )


def _set_summary(*extra_columns: str) -> Column:
    return struct("node", "n_shingles", "parity", *extra_columns)


def find_neighbour_pairs(
    entries: DataFrame, sets_df: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return candidate pairs of sets that are neighbours within a region of any tree.

    Dense regions are also covered by the inverted index, so each set there is paired only with the
    next one, which has the longest common prefix.
    """
    window = Window.partitionBy("tree", "region", "share").orderBy("path", "node")
    next_nodes = collect_list("node").over(
        window.rowsBetween(1, forest.region_size - 1)
    )
    neighbours = when(col("crowded"), F.slice(next_nodes, 1, 1)).otherwise(next_nodes)
    adjacency_df = _assign_regions(entries, forest).select(
        col("node").alias("a"), neighbours.alias("nodes")
    )
    pairs_df = adjacency_df.select("a", explode("nodes").alias("b"))
    enriched_df = (
        pairs_df.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
        .join(sets_df.select(col("node").alias("a"), _set_summary().alias("one")), "a")
        .join(
            sets_df.select(col("node").alias("b"), _set_summary().alias("other")), "b"
        )
    )
    return _prune_candidate_pairs(enriched_df, forest)


def _can_meet_threshold(
    n_left: Column, size: Column, other_size: Column, forest: LSHForestSettings
) -> Column:
    """Return whether sets of these sizes can meet the threshold with overlap at most `n_left`."""
    return (100 + forest.min_percent) * n_left >= forest.min_percent * (
        size + other_size
    )


def index_dense_sets(
    shingles_df: DataFrame, sets_df: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Build the rare-shingle inverted index for sets in a dense region of any tree."""
    entries = index_rare_shingles(shingles_df.where("crowded"), forest.min_percent)
    return entries.join(sets_df.select("node", "n_shingles", "parity"), "node")


def _hub_rank() -> Column:
    """Rank sets that share a shingle. A set with few rare shingles is likely the original."""
    return struct(col("n_left") / col("n_shingles"), "n_shingles", "node")


def find_hub_pairs(index_df: DataFrame, forest: LSHForestSettings) -> DataFrame:
    """Return candidate pairs of each indexed set and its shingle's hub (top-ranked set)."""
    hub = max_by(_set_summary(), _hub_rank())
    with_hub_df = add_group_aggregates(
        index_df, ["shingle"], spread_by="node", other=hub
    )
    non_hub_df = with_hub_df.where(col("node") != col("other.node"))
    return _prune_candidate_pairs(non_hub_df.withColumn("one", _set_summary()), forest)


def find_cross_component_pairs(
    index_df: DataFrame, forest: LSHForestSettings
) -> DataFrame:
    """Return all candidate pairs whose `component` differs. The result may contain duplicates.

    For each shingle, only sets outside the hub's component probe the index. This avoids
    self-joining a large cluster of near-duplicates that is already connected.
    """
    multi_component_df = add_group_aggregates(
        index_df,
        ["shingle"],
        spread_by="node",
        having=col("is_disputed"),
        is_disputed=F.min("component") < F.max("component"),
        main=max_by("component", _hub_rank()),
        least_size=F.min("n_shingles"),
        n_tiles=ceil(count("*") / TILE_SETS),
    )
    is_eligible = _can_meet_threshold(
        col("n_left"), col("n_shingles"), col("least_size"), forest
    )
    eligible_df = store(multi_component_df.where(is_eligible), "disputed")
    entry = _set_summary("component", "n_left")
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    probe_df = eligible_df.where(col("component") != col("main"))
    tile_id = pmod(xxhash64("node"), "n_tiles")
    pairs_df = probe_df.select(
        "shingle", all_tiles.alias("tile"), entry.alias("one")
    ).join(
        eligible_df.select("shingle", tile_id.alias("tile"), entry.alias("other")),
        ["shingle", "tile"],
    )
    max_overlap = least("one.n_left", "other.n_left")
    can_match = _can_meet_threshold(
        max_overlap, col("one.n_shingles"), col("other.n_shingles"), forest
    )
    is_cross_component = col("one.component") != col("other.component")
    return _prune_candidate_pairs(
        pairs_df.where(is_cross_component & can_match), forest
    )
