"""Blockwise exact Jaccard comparison of shingle sets, for the few groups that star comparisons leave unresolved.

A group's largest connected component is its core; all other members are non-core (``stray`` in column names).
Both are split into slices of bounded size. Each task compares a non-core slice with one other slice using a
matrix product; core slices are never compared with each other. A task returns one edge per component that it
merges into another, never the matching document pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit

from modsift.llm.joins import salted_join

SHINGLES_PER_SLICE = 500_000
DOCUMENTS_PER_SLICE = 1000
COLUMNS_PER_PRODUCT = 2048


def assign_slices(members: DataFrame) -> DataFrame:
    """Assign each member a ``slice`` within its ``group_id``, non-core first. Single-component groups are dropped."""
    weight = greatest("n_shingles", lit(SHINGLES_PER_SLICE // DOCUMENTS_PER_SLICE))
    component_weights = members.groupBy("group_id", "component_id").agg(
        F.sum(weight).alias("weight")
    )
    groups = component_weights.groupBy("group_id").agg(
        expr("max_by(component_id, struct(weight, component_id)) AS core"),
        expr(f"int(ceil(max(weight) / {SHINGLES_PER_SLICE})) AS core_slices"),
        expr(
            f"int(ceil((sum(weight) - max(weight)) / {SHINGLES_PER_SLICE})) AS stray_slices"
        ),
    )
    core_slice_sql = "stray_slices + pmod(hash(doc_id), core_slices)"
    non_core_slice_sql = "pmod(hash(doc_id), stray_slices)"
    with_slice_counts = salted_join(
        members, groups.filter("stray_slices > 0"), "group_id"
    )
    return with_slice_counts.withColumn(
        "slice",
        expr(f"if(component_id = core, {core_slice_sql}, {non_core_slice_sql})"),
    )


def _compute_intersection_sizes(
    shingle_sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets at indices ``left`` and those at ``right``."""
    shingles = pc.list_flatten(shingle_sets).to_numpy()
    order = np.argsort(shingles)
    doc_frequencies = np.unique(shingles, return_counts=True)[1]
    # A shingle that occurs in only one set contributes to no intersection, so it needs no matrix column.
    rows = pc.list_parent_indices(shingle_sets).to_numpy()[order][
        np.repeat(doc_frequencies > 1, doc_frequencies)
    ]
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_frequencies > 1)),
        doc_frequencies[doc_frequencies > 1],
    )
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, np.count_nonzero(doc_frequencies > 1), COLUMNS_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_PRODUCT]))
        incidence = np.zeros(
            (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _find_component_roots(
    num_nodes: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[one] != roots[other]).any():
        one = roots[one[is_unmerged]]
        other = roots[other[is_unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _link_block(block: pa.Table, threshold_pct: int) -> pa.Table:
    left, right = (
        np.flatnonzero(pc.equal(block["slice"], block[side]).to_numpy())
        for side in ("low", "high")
    )
    sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
    overlaps = _compute_intersection_sizes(block["shingles"], left, right)
    rows, columns = np.nonzero(
        (100 + threshold_pct) * overlaps
        >= threshold_pct * (sizes[left, None] + sizes[right])
    )
    component_ids, component_index = np.unique(
        block["component_id"].to_numpy().astype(np.int64), return_inverse=True
    )
    roots = component_ids[
        _find_component_roots(
            len(component_ids),
            component_index[left[rows]],
            component_index[right[columns]],
        )
    ]
    return pa.table({"one": component_ids, "other": roots}).filter(
        component_ids != roots
    )


def link_slices(
    sliced_members: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    max_slices: int,
) -> DataFrame:
    """Return edges between components whose documents meet the Jaccard similarity threshold.

    All non-core members are compared with the first ``max_slices`` non-core slices and the first ``max_slices``
    core slices. The comparison is exhaustive for groups with at most that many slices of each kind.
    """
    first_non_core = f"sequence(0, least(stray_slices, {max_slices}) - 1)"
    all_non_core = "sequence(0, stray_slices - 1)"
    first_core = (
        f"sequence(stray_slices, stray_slices + least(core_slices, {max_slices}) - 1)"
    )
    partner_slices_sql = f"""CASE
        WHEN slice < stray_slices THEN concat(if(slice < {max_slices}, {all_non_core}, {first_non_core}), {first_core})
        WHEN slice < stray_slices + {max_slices} THEN {all_non_core} END"""
    return (
        sliced_members.join(shingle_sets.select("doc_id", "shingles"), "doc_id")
        .selectExpr(
            "group_id",
            "slice",
            "component_id",
            "shingles",
            f"explode({partner_slices_sql}) AS partner",
        )
        .withColumns(
            {"low": least("slice", "partner"), "high": greatest("slice", "partner")}
        )
        .groupBy("group_id", "low", "high")
        .applyInArrow(
            lambda block: _link_block(block, threshold_pct), "one bigint, other bigint"
        )
    )
