"""Viterbi segmentation expressed as relational operations: explode, equi-join, group and fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.pieces import NO_PIECE_NUMBER, PieceTable
from airshed.operators.frames import create_local_df

_PIECES = "piece string, id int, score double, right int, number int, low int, high int"


def segment_words(words: DataFrame, piece_table: PieceTable) -> DataFrame:
    """Add the Viterbi path as an ``ids`` column. Rows must be distinct with a non-empty ``word``.

    The piece table is broadcast, as its size is bounded by the model's vocabulary. If ``words`` is
    partitioned by any of its columns, the edges (roughly 30 per word) are never shuffled. The fold
    copies its accumulator at each character, so words should be at most a few hundred characters.
    """
    edges = _build_edges(words, piece_table)
    group_keys = ["word", *words.drop("word").columns]
    lattices = edges.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    null_id = F.lit(None).cast("int")
    initial = F.array(
        _make_node(F.lit(0.0), F.lit(NO_PIECE_NUMBER), F.lit(0), F.lit(0), null_id)
    )
    ids = F.aggregate(
        "edges", initial, _relax_edge, lambda nodes: _trace_back(nodes, piece_table)
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _build_edges(words: DataFrame, piece_table: PieceTable) -> DataFrame:
    """Return one lattice edge per in-vocabulary substring and per out-of-vocabulary character."""
    records = [
        {"piece": text, **piece._asdict()} for text, piece in piece_table.pieces.items()
    ]
    pieces = create_local_df(words.sparkSession, _PIECES, records)
    start, end = F.col("start"), F.col("end")
    min_start = F.greatest(end - piece_table.longest, F.lit(0))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(F.sequence(min_start, end - 1)))
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    joined = substrings.join(F.broadcast(pieces), "piece", "left")

    def field_or_default(name: str) -> Column:
        return F.coalesce(name, F.lit(getattr(piece_table.unknown, name))).alias(name)

    split_pos = (end - field_or_default("right")).alias("joint")
    edge = F.struct(
        end,
        start,
        split_pos,
        "id",
        *map(field_or_default, ("score", "number", "low", "high")),
    )
    is_edge = F.col("right").isNotNull() | (end - start == 1)
    return joined.filter(is_edge).select(*words.columns, edge.alias("edge"))


def _make_node(
    total_score: Column, number: Column, start: Column, end: Column, piece_id: Column
) -> Column:
    """Build a lattice node: the total score and last piece of the best path to a position."""
    fields = {
        "total": total_score,
        "number": number,
        "start": start,
        "end": end,
        "id": piece_id,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _relax_edge(nodes: Column, edge: Column) -> Column:
    """Update the best path to the edge's end position. Longer edges sort first, so they win ties."""
    total_score = nodes[edge.start].total + edge.score
    is_better = (F.size(nodes) == edge.end) | (total_score > nodes[edge.end].total)
    is_allowed = nodes[edge.joint].number.between(edge.low, edge.high)
    new_node = _make_node(total_score, edge.number, edge.start, edge.end, edge.id)
    updated_nodes = F.concat(F.slice(nodes, 1, edge.end), F.array(new_node))
    return F.when(is_better & is_allowed, updated_nodes).otherwise(nodes)


def _trace_back(nodes: Column, piece_table: PieceTable) -> Column:
    def extend_path(path: Column, node: Column) -> Column:
        fallback_ids = _stand_in(F.substring("word", node.end, 1), piece_table)
        ids = F.when(node.id.isNull(), fallback_ids).otherwise(F.array(node.id))
        extended_path = F.struct(
            node.start.alias("at"), F.concat(ids, path.ids).alias("ids")
        )
        return F.when((node.end == path.at) & (node.end > 0), extended_path).otherwise(
            path
        )

    initial_path = F.struct(
        F.length("word").alias("at"), F.array().cast("array<int>").alias("ids")
    )
    return F.aggregate(F.reverse(nodes), initial_path, extend_path).ids


def _stand_in(character: Column, piece_table: PieceTable) -> Column:
    """Encode an out-of-vocabulary character with byte fallback if available, else the unknown id."""
    if piece_table.first_byte_id is None:
        return F.array(F.lit(piece_table.unknown_id))
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_bytes,
        lambda byte: F.conv(byte, 16, 10).cast("int") + piece_table.first_byte_id,
    )
