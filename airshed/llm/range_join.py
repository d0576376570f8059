"""Find near-duplicate embeddings with an exact range join (no false negatives or positives).

On the unit sphere, a cosine threshold is equivalent to a Euclidean distance ``eps``. Sampled pivots
partition each label into Voronoi cells, and a vector's home cell is that of its nearest pivot. If
two linked vectors have different home cells, their distances to the boundary between those cells
sum to at most ``eps``, so one of them is within ``eps / 2`` of it. Each vector is therefore
replicated only to cells whose boundary is that close, and each cell is joined independently.

By the triangle inequality, the distance to a boundary is at least half the difference between the
two pivot distances. This bound prunes most cells; the exact distance is computed for the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.batches import to_list_array, get_list_lengths, lengths_to_offsets
from airshed.llm.components import connected_components, compute_spanning_forest
from airshed.llm.grouping import LookupTable, with_group_totals
from airshed.operators.joins import salted_join
from airshed.storage.tables import Workspace, materialise

MIN_COSINE = 0.98
CELL_VECTORS = 512
BLOCK_VECTORS = 2048
MAX_PIVOTS = 8192

# Added to every geometric bound so that rounding errors can only cause extra replication.
_DISTANCE_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256
_TILE_RESULT_SCHEMA = "node long, root long, n_links long"


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert to float64, scaling rows by powers of two so squares don't overflow or underflow."""
    values = vectors.combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(vectors: pa.Table, pivots: pa.Table, eps: float) -> pa.Table:
    """Add each vector's ``home`` cell and the other cells to replicate it to (``visits``)."""
    centres = _to_unit_vectors(pivots.sort_by("pivot_rank")["pivot"])
    points = _to_unit_vectors(vectors["vector"])
    home_cells = []
    replica_rows = []
    replica_cells = []
    for start in range(0, len(points), _ROW_BATCH_SIZE):
        cosines = points[start : start + _ROW_BATCH_SIZE] @ centres.T
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        home = cosines.argmax(axis=1)
        row, cell = np.nonzero(
            distances - distances.min(axis=1, keepdims=True)
            <= eps + _DISTANCE_TOLERANCE
        )
        pivot_separation = np.sqrt(
            np.maximum(2 - 2 * (centres[home] @ centres.T)[row, cell], 0)
        )
        cosine_gap = cosines[row, home[row]] - cosines[row, cell]
        is_near_boundary = (cell != home[row]) & (
            cosine_gap <= pivot_separation * eps / 2 + _DISTANCE_TOLERANCE
        )
        home_cells.append(home)
        replica_rows.append(start + row[is_near_boundary])
        replica_cells.append(cell[is_near_boundary])
    n_replicas = np.bincount(np.concatenate(replica_rows), minlength=len(points))
    replica_cell_lists = to_list_array(
        np.concatenate(replica_cells).astype(np.int32), lengths_to_offsets(n_replicas)
    )
    home = pa.array(np.concatenate(home_cells), pa.int32())
    return (
        vectors.drop_columns("chunk")
        .append_column("home", home)
        .append_column("visits", replica_cell_lists)
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a block of a cell's home vectors with a block of its home vectors or replicas.

    Returns each vector's partial ``n_links`` count, and a spanning forest instead of all pairs.
    """
    cell, lower, upper = (tile[name][0].as_py() for name in ("cell", "lower", "upper"))
    nodes, weights, home_cells, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "home", "block")
    )
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    lower_rows = np.flatnonzero(blocks == lower)
    upper_rows = np.flatnonzero(blocks == upper)

    # Vectors replicated to each other's home cells are compared twice; count only the lower cell.
    replica_cell_lists = tile["visits"].combine_chunks()
    replica_rows = np.repeat(np.arange(len(tile)), get_list_lengths(replica_cell_lists))
    replica_cells = replica_cell_lists.flatten().to_numpy()
    lower_cells, cell_indices = np.unique(
        np.minimum(home_cells[upper_rows], cell), return_inverse=True
    )
    is_relevant = np.isin(replica_cells, lower_cells) & (replica_cells < cell)
    already_compared = np.zeros((len(tile), len(lower_cells)), bool)
    already_compared[
        replica_rows[is_relevant],
        np.searchsorted(lower_cells, replica_cells[is_relevant]),
    ] = True

    link_counts = np.zeros(len(tile), np.int64)
    members = roots = np.empty(0, np.int64)
    for start in range(0, len(lower_rows), _ROW_BATCH_SIZE):
        batch_rows = lower_rows[start : start + _ROW_BATCH_SIZE]
        is_linked = (
            matrix[batch_rows]
            @ matrix[upper_rows].T
            / np.outer(norms[batch_rows], norms[upper_rows])
            >= min_cosine
        )
        is_linked &= (
            batch_rows[:, None] < upper_rows
            if lower == upper
            else ~already_compared[batch_rows][:, cell_indices]
        )
        left, right = np.nonzero(is_linked)
        left, right = batch_rows[left], upper_rows[right]
        np.add.at(link_counts, left, weights[right])
        np.add.at(link_counts, right, weights[left])
        members, roots = compute_spanning_forest(
            np.append(members, left), np.append(roots, right)
        )
    root_indices = np.arange(len(tile))
    root_indices[members] = roots
    result = pa.table(
        {"node": nodes, "root": nodes[root_indices], "n_links": link_counts}
    )
    return result.filter(link_counts > 0)


def _partition_into_cells(
    points: DataFrame,
    workspace: Workspace,
    eps: float,
    cell_vectors: int,
    block_vectors: int,
) -> DataFrame:
    """Assign cells by cogrouping each space's vector chunks with its pivots, with no broadcast."""
    node_hash = F.xxhash64("node")
    space_stats = points.groupBy("space").agg(
        F.count("*").alias("n"), F.min(node_hash).alias("first_lot")
    )
    with_stats = LookupTable.store(space_stats, "space", workspace.place()).onto(
        points, "node"
    )
    sample_interval = F.greatest(F.lit(cell_vectors), F.ceil(F.col("n") / MAX_PIVOTS))
    n_chunks = F.ceil(
        F.col("n") / F.greatest(F.lit(block_vectors), F.col("n") / sample_interval)
    )
    pivots = with_stats.filter(
        (F.pmod(node_hash, sample_interval) == 0) | (node_hash == F.col("first_lot"))
    ).select(
        F.col("space").alias("pivot_space"),
        F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("pivot_chunk"),
        F.col("node").alias("pivot_rank"),
        F.col("vector").alias("pivot"),
    )
    chunks = with_stats.select(
        *points.columns, F.pmod(F.hash("node"), n_chunks).alias("chunk")
    )
    schema = f"{points.schema.toNullable().toDDL()}, home int, visits array<int>"
    cogrouped = chunks.groupBy("space", "chunk").cogroup(
        pivots.groupBy("pivot_space", "pivot_chunk")
    )
    return cogrouped.applyInArrow(
        lambda chunk, centres: _assign_cells(chunk, centres, eps), schema
    )


def _partition_into_tiles(
    assigned: DataFrame, workspace: Workspace, block_vectors: int
) -> DataFrame:
    """Split each cell's home vectors and replicas into blocks, and copy them to each block pair.

    A typical cell has one block of home vectors. A dense cluster of near-duplicates, which pivots
    cannot split, is distributed across one task per block pair.
    """
    cells = F.explode(F.array_append("visits", F.col("home"))).alias("cell")
    is_home_cell = F.col("cell") == F.col("home")
    replicated = assigned.select("*", cells).withColumn(
        "visits", F.when(is_home_cell, F.col("visits"))
    )
    keyed = replicated.withColumn("cell_key", F.concat_ws("/", "space", "cell"))
    block_counts = keyed.groupBy("cell_key").agg(
        F.ceil(F.count_if(is_home_cell) / block_vectors).alias("n_resident"),
        F.ceil(F.count_if(~is_home_cell) / block_vectors).alias("n_visiting"),
    )
    with_block_counts = LookupTable.store(
        block_counts, "cell_key", workspace.place()
    ).onto(keyed, "node")
    n_home_blocks = F.col("n_resident")
    n_replica_blocks = F.col("n_visiting")
    row_hash = F.hash("cell", "node")
    block = F.when(is_home_cell, F.pmod(row_hash, n_home_blocks)).otherwise(
        n_home_blocks + F.pmod(row_hash, n_replica_blocks)
    )
    n_paired_blocks = n_home_blocks + F.when(is_home_cell, n_replica_blocks).otherwise(
        0
    )
    return (
        with_block_counts.filter(n_home_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            *replicated.columns,
            "block",
            F.least("block", "partner").alias("lower"),
            F.greatest("block", "partner").alias("upper"),
        )
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _index_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return each row's number and id, plus ``space``, ``vector`` and ``digest`` if it is valid."""
    is_valid = F.col("label").isNotNull() & _is_valid_vector(F.col("embedding"))
    space = F.to_json(F.struct("label", F.size("embedding")))
    return embeddings.select(
        F.monotonically_increasing_id().alias("row_no"),
        "vec_id",
        F.when(is_valid, space).alias("space"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    ).withColumn("digest", F.unhex(F.sha2(F.concat("space", F.to_json("vector")), 256)))


def _deduplicate_points(indexed: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per digest, with the original row count as ``weight``."""
    by_digest = indexed.filter(F.col("digest").isNotNull()).groupBy("digest", "space")
    return by_digest.agg(
        F.any_value("vector").alias("vector"),
        F.min("row_no").alias("node"),
        F.count("*").alias("weight"),
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_vectors: int = CELL_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` by cosine similarity.

    Two rows are linked if they have the same non-null label, the same vector dimension, and a
    double-precision cosine similarity of at least ``min_cosine``. ``n_links`` is the number of
    other rows linked to a row, ``component_id`` is the smallest id in its connected component, and
    ``kept`` is true if that is the row's own id. Cell and block sizes only affect partitioning.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Identical vectors, including duplicate rows, link to each other and are searched once. A row
    with a null id links normally, but ``component_id`` is null only if its group has no other id.
    """
    eps = math.sqrt(max(0.0, 2 - 2 * min_cosine))
    with Workspace(embeddings.sparkSession, "range-join") as workspace:
        indexed = workspace.keep(_index_embeddings(embeddings))
        points = workspace.keep(_deduplicate_points(indexed))
        assigned = workspace.keep(
            _partition_into_cells(
                points.drop("digest"), workspace, eps, cell_vectors, block_vectors
            )
        )
        tiles = _partition_into_tiles(assigned, workspace, block_vectors).groupBy(
            "space", "cell", "lower", "upper"
        )
        tile_results = workspace.keep(
            tiles.applyInArrow(
                lambda tile: _join_tile(tile, min_cosine), _TILE_RESULT_SCHEMA
            )
        )
        linked = (
            points.select("digest", "node", "weight")
            .join(
                tile_results.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .withColumn("n_links", F.zeroifnull("n_links") + F.col("weight") - 1)
            .filter(F.col("n_links") > 0)
            .join(
                connected_components(tile_results.select("node", "root")),
                "node",
                "left",
            )
        )
        clustered = salted_join(indexed, linked, ["digest"], "row_no", "left").select(
            "row_no",
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("root", "node", "row_no").alias("root"),
        )
        clustered = materialise(clustered, "vector-classes")
    with_component_id = with_group_totals(
        clustered, ["root"], "row_no", component_id=F.min("vec_id")
    )
    is_representative = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return with_component_id.select(
        "vec_id", "n_links", "component_id", is_representative
    )
