"""An exact Jaccard self-join on word shingles that treats small and large sets differently.

With shingles ordered from rare to common, similar sets share two shingles within short prefixes.
That overlap join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical
Guarantees" (2018): *light* sets enumerate the 2-subsets of their prefix and join on equal subsets,
*heavy* sets scan the posting lists of single shingles and count matches, and a cost model chooses
the size boundary between the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sensorloom.functions.columns import once
from sensorloom.llm.shingles import (
    SIGNATURE_WORDS,
    JaccardSimilarity,
    deduplicate_shingle_sets,
)
from sensorloom.operators.graphs import connected_components
from sensorloom.operators.joins import join_summary
from sensorloom.session import get_shuffle_partitions
from sensorloom.sources.scratch import Spool, spool, working_tables

_SUBSET_SIZE = 2
# Shuffling and sorting one posting list entry costs about as much as scanning this many in a join.
_ENTRY_COST = 50
# A posting list with more sets than this left to compare is contracted again, then split into blocks.
_BLOCK_ENTRIES = 512
_MAX_CONTRACTIONS = 6


class SizeClassCost(NamedTuple):
    """Estimated light and heavy costs for a class of similarly sized sets, up to size `largest`."""

    largest: int
    shingles: int
    light_entries: float
    light_scans: float
    heavy_entries: int
    heavy_scans: float


def find_similar_pairs(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns pairs (`left_id`, `right_id`, `jaccard`) of set ids, and members (`doc_id`, `n_shingles`,
    `set_id`). Edge cases are handled as in `group_similar_documents`. Prefer that function if there
    may be large groups of near-duplicates, which produce a quadratic number of pairs.
    """
    with working_tables(documents.sparkSession) as materialize:
        members, sets = deduplicate_shingle_sets(documents, similarity, materialize)
        entries = materialize(
            _with_list_centres(_build_inverted_index(sets, similarity, materialize))
        )
        entries = entries.withColumn("strays", col("length"))
        candidates = _filter_by_match_count(
            _meetings(*_assign_join_cells(entries, entries), similarity)
        )
        return spool(_verify(candidates, sets, similarity)), members


def group_similar_documents(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Group documents that are directly or transitively similar.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer words than a
    shingle is one shingle. Returns a row per document: `doc_id`, `n_shingles`, `component_id` (the
    minimum `doc_id` in its group) and `set_id` (the minimum `doc_id` with identical shingles).

    The sets in each posting list are first compared with the list's centre, which resolves a large
    group of near-duplicates in linear time. If many sets remain, this is repeated with other centres.
    After that, only cross-group pairs are generated, with long lists split into blocks across tasks.

    A text that is null or has no words has no shingles and forms its own group; long texts are not
    truncated. The threshold is inclusive. Rows with a null `doc_id` are dropped, and rows that share
    a `doc_id` count as one document with the maximum of their texts. Other columns are ignored,
    regardless of their names. Empty input gives an empty result.
    """
    with working_tables(documents.sparkSession) as materialize:
        members, sets = deduplicate_shingle_sets(documents, similarity, materialize)
        entries = materialize(
            _with_list_centres(_build_inverted_index(sets, similarity, materialize))
        )
        centre_edges = _verify(_spokes(entries, similarity), sets, similarity)
        initial_groups = materialize(
            connected_components(centre_edges.select("left_id", "right_id"))
        )

        grouped = _with_component_id(entries, col("set.id"), initial_groups, "group")
        grouped = _with_component_id(
            grouped, col("centre.id"), initial_groups, "central_group"
        )
        grouped, initial_groups = _contract_groups(
            materialize(grouped.drop("centre")),
            initial_groups,
            sets,
            similarity,
            materialize,
        )
        cross_group_edges = _verify(
            _find_cross_group_candidates(grouped, similarity), sets, similarity
        )
        final_groups = materialize(
            connected_components(cross_group_edges.select("left_group", "right_group"))
        )

        labelled = _with_component_id(members, col("set_id"), initial_groups, "group")
        labelled = _with_component_id(
            labelled, col("group"), final_groups, "component_id"
        )
        return spool(labelled.select("doc_id", "n_shingles", "component_id", "set_id"))


def choose_boundary(classes: Iterable[SizeClassCost]) -> int:
    """Return the maximum size of a light set, chosen to minimize the estimated cost.

    A light set emits one entry per subset and a heavy set one per prefix shingle, and each entry
    scans its posting list. Subsets never outnumber the light sets' shingles, so the number of
    entries stays linear in the input regardless of list length.
    """
    boundary = 0
    best_saving = 0.0
    saving = 0.0
    entry_budget = 0.0
    for size_class in sorted(classes):
        saving += size_class.heavy_scans - size_class.light_scans
        saving += _ENTRY_COST * (size_class.heavy_entries - size_class.light_entries)
        entry_budget += size_class.shingles - size_class.light_entries
        if saving > best_saving and entry_budget >= 0:
            boundary, best_saving = size_class.largest, saving
    return boundary


def _compute_prefixes(
    sets: DataFrame, similarity: JaccardSimilarity, materialize: Spool
) -> DataFrame:
    """Return each set's rarest shingles, excluding the `unshared` ones that occur in no other set."""
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(count("*").alias("n_sets"))
    rarest_first = (
        postings.join(materialize(counts.filter(col("n_sets") > 1)), "shingle")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("n_sets", "shingle"))).alias("shared"))
    )
    size = col("size")
    unshared = size - F.size("shared")
    length = size - ceil(size * similarity.percent / 100) + _SUBSET_SIZE - unshared
    return (
        sets.join(rarest_first, "set_id")
        .filter(length >= _SUBSET_SIZE)
        .select(
            struct(col("set_id").alias("id"), "size", "signature").alias("set"),
            unshared.alias("unshared"),
            F.slice("shared", 1, length).alias("prefix"),
        )
    )


def _estimate_size_class_costs(prefixes: DataFrame) -> list[SizeClassCost]:
    """Estimate the costs per size class, with four classes per doubling of size (at most 128).

    The length of a subset's posting list is estimated assuming its two shingles occur independently.
    """
    length = F.size("prefix")
    total = aggregate("prefix.n_sets", lit(0.0), lambda acc, n_sets: acc + n_sets)
    sum_of_squares = aggregate(
        "prefix.n_sets", lit(0.0), lambda acc, n_sets: acc + n_sets**2
    )
    classes = prefixes.groupBy(floor(4 * log2("set.size"))).agg(
        F.max("set.size"),
        F.sum("set.size"),
        F.sum(length / 2 * (length - 1)),
        F.sum(total**2 - sum_of_squares) / 2 / max(prefixes.count(), 1),
        F.sum(length),
        F.sum(total),
    )
    return [SizeClassCost(*row[1:]) for row in classes.collect()]


def _build_inverted_index(
    sets: DataFrame, similarity: JaccardSimilarity, materialize: Spool
) -> DataFrame:
    """Build posting lists (`list`), keyed by subset for light sets and by shingle for heavy sets.

    `rarer` counts the set's shingles before the entry's last one. Light sets large enough to match
    a heavy set are also indexed by shingle so they can be found, but do not probe those lists.
    """
    prefixes = materialize(_compute_prefixes(sets, similarity, materialize))
    boundary = choose_boundary(_estimate_size_class_costs(prefixes))
    size = col("set.size")
    is_light = col("set.size") <= boundary
    shingles = prefixes.select(
        "*", posexplode("prefix.shingle").alias("place", "shingle")
    )
    shingles = shingles.withColumn("rarer", col("unshared") + col("place"))
    subset_entries = (
        shingles.filter(is_light)
        .withColumn("first", explode(F.slice("prefix.shingle", 1, col("place"))))
        .select(
            xxhash64("first", "shingle"), "set", "rarer", lit(_SUBSET_SIZE), lit(True)
        )
    )
    shingle_entries = shingles.filter(
        100 * size >= similarity.percent * (boundary + 1)
    ).select("shingle", "set", "rarer", lit(1), ~is_light)
    return subset_entries.union(shingle_entries).toDF(
        "list", "set", "rarer", "votes", "searches"
    )


def _with_list_centres(entries: DataFrame) -> DataFrame:
    """Add each posting list's `length` and `centre` (lowest `rarer`), dropping single-entry lists."""
    centres = entries.groupBy("list").agg(
        F.min(struct("rarer", "set")).getField("set").alias("centre"),
        count("*").alias("length"),
    )
    return join_summary(entries, centres.filter(col("length") > 1), ["list"])


def _contract_groups(
    entries: DataFrame,
    groups: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
    materialize: Spool,
) -> tuple[DataFrame, DataFrame]:
    """Merge more groups in posting lists with many *outliers*, the sets outside a list's central group.

    Such a list may have an unrepresentative centre or hold several clusters. Its outliers are compared with
    a randomly chosen outlier, and its largest group becomes the central one, repeating while this finds edges.
    Returns the entries, with an outlier count (`strays`) for lists that still have many, and the merged groups.
    """
    is_outlier = col("group") != col("central_group")
    for attempt in range(_MAX_CONTRACTIONS + 1):
        counts = (
            entries.filter(is_outlier).groupBy("list").agg(count("*").alias("strays"))
        )
        skewed_lists = materialize(counts.filter(col("strays") > _BLOCK_ENTRIES))
        if attempt == _MAX_CONTRACTIONS or skewed_lists.isEmpty():
            break
        outliers = entries.filter(is_outlier).join(skewed_lists, "list", "semi")
        random_centre = F.min(struct(xxhash64(lit(attempt), "set.id"), "set")).getField(
            "set"
        )
        with_centres = join_summary(
            outliers,
            outliers.groupBy("list").agg(random_centre.alias("centre")),
            ["list"],
        )
        pairs = _spokes(with_centres, similarity)
        for side in ("left", "right"):
            pairs = _with_component_id(
                pairs, col(f"{side}_id"), groups, f"{side}_group"
            )
        edges = materialize(
            _verify(
                pairs.filter(col("left_group") != col("right_group")), sets, similarity
            )
        )
        if edges.isEmpty() and attempt:
            break
        groups = materialize(
            connected_components(
                groups.union(edges.select("left_group", "right_group"))
            )
        )
        entries = materialize(_reassign_groups(entries, groups, skewed_lists))
    return entries.join(skewed_lists, "list", "left"), groups


def _reassign_groups(
    entries: DataFrame, groups: DataFrame, skewed_lists: DataFrame
) -> DataFrame:
    """Relabel entries with their merged groups, making the largest group central in `skewed_lists`."""
    for name in ("group", "central_group"):
        entries = _with_component_id(
            entries.withColumnRenamed(name, "old"), col("old"), groups, name
        ).drop("old")
    sizes = entries.join(skewed_lists, "list", "semi").groupBy("list", "group").count()
    largest = sizes.groupBy("list").agg(
        F.max(struct("count", "group")).getField("group").alias("largest")
    )
    with_largest = join_summary(entries, largest, ["list"], "left")
    return with_largest.withColumn(
        "central_group", coalesce("largest", "central_group")
    ).drop("largest")


def _assign_join_cells(
    outliers: DataFrame, others: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of each posting list with a `cell`, so that any two entries share exactly one.

    If a list has many outliers (`strays`), each side is split into blocks, and a cell pairs one block of each.
    Cells never greatly outnumber tasks, because each block is replicated for every block of the other side.
    """
    grid_side = math.ceil(2 * math.sqrt(get_shuffle_partitions(outliers.sparkSession)))
    max_blocks = when(col("strays") > _BLOCK_ENTRIES, grid_side).otherwise(1)
    rows, columns = (
        least(ceil(col(size) / _BLOCK_ENTRIES), max_blocks)
        for size in ("strays", "length")
    )
    row, column = (pmod(xxhash64("set.id"), blocks) for blocks in (rows, columns))
    row_cells = sequence(row * columns, row * columns + columns - 1)
    column_cells = sequence(column, rows * columns - 1, columns)
    return outliers.withColumn("cell", explode(row_cells)), others.withColumn(
        "cell", explode(column_cells)
    )


def _passes_size_and_signature_filters(
    first: Column, second: Column, similarity: JaccardSimilarity
) -> Column:
    """Check whether two sets can reach the threshold, given their sizes and signatures."""
    hamming_distance = sum(
        bit_count(first["signature"][word].bitwiseXOR(second["signature"][word]))
        for word in range(SIGNATURE_WORDS)
    )
    min_difference = greatest(hamming_distance, F.abs(first["size"] - second["size"]))
    total_size = first["size"] + second["size"]
    return min_difference * (100 + similarity.percent) <= total_size * (
        100 - similarity.percent
    )


def _passes_positional_filter(
    entry: Column, other_size: Column, similarity: JaccardSimilarity
) -> Column:
    """Check whether two sets can still reach the threshold if this is their second shared shingle."""
    size = entry["set"]["size"]
    max_overlap = size - entry["rarer"] + _SUBSET_SIZE - 1
    return (
        max_overlap * (100 + similarity.percent)
        >= (size + other_size) * similarity.percent
    )


def _meetings(
    smaller: DataFrame, larger: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Join entries on list and cell into candidate (`left`, `right`) pairs, with the smaller set on the left."""
    left, right = col("left"), col("right")
    left_size = col("left.set.size")
    right_size = col("right.set.size")
    join_keys = ["list", "cell"]
    entry_columns = [
        name for name in ("set", "rarer", "votes", "group") if name in larger.columns
    ]
    indexed = smaller.select(*join_keys, struct(*entry_columns).alias("left"))
    probes = larger.filter("searches").select(
        *join_keys, struct(*entry_columns).alias("right")
    )
    tie_break = (left_size == right_size) & (col("left.set.id") < col("right.set.id"))
    return (
        indexed.filter(_passes_positional_filter(left, left_size, similarity))
        .join(probes, join_keys)
        .filter((left_size < right_size) | tie_break)
        .filter(_passes_positional_filter(left, right_size, similarity))
        .filter(_passes_positional_filter(right, left_size, similarity))
        .filter(
            _passes_size_and_signature_filters(left["set"], right["set"], similarity)
        )
    )


def _filter_by_match_count(matches: DataFrame, *extra_columns: Column) -> DataFrame:
    """Keep the pairs of sets that matched on a subset, or on at least `_SUBSET_SIZE` single shingles."""
    ids = col("left.set.id").alias("left_id"), col("right.set.id").alias("right_id")
    match_counts = matches.groupBy(*ids, *extra_columns).agg(
        F.sum("left.votes").alias("votes")
    )
    return match_counts.filter(col("votes") >= _SUBSET_SIZE).drop("votes")


def _spokes(entries: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return distinct candidate pairs between each set and the centres of its posting lists."""
    member, centre = col("set"), col("centre")
    candidates = entries.filter(
        (member["id"] != centre["id"])
        & _passes_size_and_signature_filters(member, centre, similarity)
    )
    ordered_ids = least(member["id"], centre["id"]), greatest(
        member["id"], centre["id"]
    )
    return candidates.select(*ordered_ids).toDF("left_id", "right_id").distinct()


def _find_cross_group_candidates(
    entries: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find all candidate pairs across groups, without self-joining a list's central group."""
    is_central = col("group") == col("central_group")
    central_entries = entries.filter(is_central)
    outliers = entries.filter(~is_central)
    join_inputs = (
        _assign_join_cells(outliers, entries),
        _assign_join_cells(outliers, central_entries)[::-1],
    )
    matches = DataFrame.union(
        *(_meetings(smaller, larger, similarity) for smaller, larger in join_inputs)
    )
    left = col("left.group")
    right = col("right.group")
    return _filter_by_match_count(
        matches.filter(left != right),
        left.alias("left_group"),
        right.alias("right_group"),
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the candidates whose full shingle sets meet the threshold, and add their `jaccard`."""
    pairs = candidates
    for side in ("left", "right"):
        side_shingles = sets.select(
            col("set_id").alias(f"{side}_id"), col("shingles").alias(side)
        )
        pairs = pairs.join(side_shingles, f"{side}_id")
    intersection_size = col("shared")
    union_size = F.size("left") - intersection_size + F.size("right")
    return (
        pairs.withColumn(
            "shared", once(F.size(array_intersect("left", "right")).cast("long"))
        )
        .filter(100 * intersection_size >= similarity.percent * union_size)
        .select(*candidates.columns, (intersection_size / union_size).alias("jaccard"))
    )


def _with_component_id(
    rows: DataFrame, node: Column, components: DataFrame, name: str
) -> DataFrame:
    """Add the component id of `node` as column `name`, defaulting to the node itself if it has no edges."""
    labelled = rows.join(components, node == col("node"), "left")
    return labelled.select(*rows.columns, coalesce("component", node).alias(name))
