"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

A source sampled for 1.4 epochs contributes each document once, plus a second copy with probability
0.4. Independent Bernoulli draws would miss the target by the square root of the source's size.
The pivotal method (Deville and Tillé, 1998) pairs two undecided documents and randomly transfers
mass between them until one is decided, preserving both the inclusion probabilities and the total.
Groups of documents run in parallel, each passing its one undecided document up a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.grouping import LookupTable
from airshed.operators.ranking import with_exclusive_prefix_sum
from airshed.storage.lake import HadoopPath
from airshed.storage.tables import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for the source mix.

    ``weights`` are assigned round-robin to sources sorted by name (code point order, nulls last).
    ``budget`` times the corpus word count is allocated in proportion to weight. Each source is
    capped at ``max_epochs`` times its own word count, and the excess is redistributed among the
    others by weight. ``fan_in`` is the number of documents per node of the reduction tree.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42
    fan_in: int = 512

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.fan_in < 2:
            raise ValueError(
                "weights must be positive, and at least two documents must meet"
            )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, computed from ``source_size`` and ``weight``."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_n_capped = n_capped


def pivotal_sample(
    sizes: Sequence[float], masses: Sequence[float], draws: Sequence[float]
) -> tuple[list[float], int]:
    """Round all masses but one to 0 or the item's size; return them and the undecided index.

    The total mass is preserved. With ``draws`` uniform in [0, 1), so is each item's expected mass.
    """
    masses, pivot = list(masses), 0
    for i in range(1, len(sizes)):
        pair_mass = masses[pivot] + masses[i]
        min_mass = max(0.0, pair_mass - sizes[i])
        max_mass = min(sizes[pivot], pair_mass)
        pivot_gains = draws[i] * (max_mass - min_mass) < masses[pivot] - min_mass
        recipient, donor = (pivot, i) if pivot_gains else (i, pivot)
        masses[recipient] = min(sizes[recipient], pair_mass)
        masses[donor] = pair_mass - masses[recipient]
        pivot = donor if pair_mass >= sizes[recipient] else recipient
    return masses, pivot


def _reduce_node(node: pa.Table) -> pa.Table:
    node = node.sort_by([("turn", "ascending"), ("draw", "ascending")])
    masses, pivot = pivotal_sample(
        *(node[name].to_pylist() for name in ("words", "mass", "draw"))
    )
    return (
        node.drop_columns(["mass", "node", "turn", "draw"])
        .append_column("mass", pa.array(masses, pa.float64()))
        .append_column("is_open", pa.array([i == pivot for i in range(len(masses))]))
    )


def _apply_dependent_rounding(
    units: DataFrame, max_units: int, config: MixConfig
) -> DataFrame:
    """Round each sampling unit's ``mass`` to 0 or ``words``, except for one unit per source."""
    decided_dfs, capacity = [], 1
    while not decided_dfs or capacity < max_units:
        capacity *= config.fan_in
        unit_hash = F.xxhash64(F.lit(config.seed), F.lit(len(decided_dfs)), "unit")
        assigned = units.withColumns(
            {
                "node": F.pmod(unit_hash, F.ceil(F.col("n_units") / capacity)),
                "turn": unit_hash,
                "draw": F.shiftrightunsigned(F.xxhash64(unit_hash), 11) / 2.0**53,
            }
        )
        schema = (
            units.drop("mass")
            .withColumns({"mass": F.lit(0.0), "is_open": F.lit(True)})
            .schema
        )
        rounded = assigned.groupBy("source_key", "node").applyInArrow(
            _reduce_node, schema.toNullable()
        )
        rounded = materialise(rounded, "rounding")
        decided_dfs.append(rounded.filter(~F.col("is_open")).drop("is_open"))
        units = rounded.filter("is_open").drop("is_open")
    return reduce(DataFrame.unionByName, [*decided_dfs, units])


def _sampling_unit_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("content")).alias(
        "unit"
    )


def _compute_unit_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct document with its input row count (``n_rows``) and ``copies`` per row."""
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    units = documents.groupBy(_sampling_unit_key(), word_count).agg(
        F.count("*").alias("n_rows")
    )
    units = materialise(units, "document-sizes").withColumns(
        {
            "source_key": F.to_json(F.array("unit.source")),
            "words": F.col("size") * F.col("n_rows"),
        }
    )
    sources = units.groupBy("source_key", "unit.source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("n_units")
    )
    ranked = with_exclusive_prefix_sum(
        sources, [F.asc_nulls_last("source")], F.lit(1), "rank"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in config.weights])
    weighted = ranked.withColumn(
        "weight", weights[(F.col("rank") % len(config.weights)).cast("int")]
    )
    targets = compute_source_targets(weighted, config.budget, config.max_epochs).drop(
        "source", "rank", "weight"
    )
    targets = LookupTable.store(
        targets, "source_key", HadoopPath.scratch(units.sparkSession, "targets")
    )

    epochs = F.zeroifnull(F.try_divide("target", "source_size"))
    undecided = targets.onto(units, "unit").withColumn(
        "mass", epochs % 1 * F.col("words")
    )
    max_units = targets.rows.agg(F.max("n_units")).first()[0] or 0
    has_extra_copy = 2 * F.col("mass") > F.col("words")
    copies = F.floor(epochs) + has_extra_copy.cast("long")
    return _apply_dependent_rounding(undecided, max_units, config).withColumn(
        "copies", copies
    )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many times to sample each row of ``doc_id``, ``text`` and ``source``.

    Returns ``doc_id``, its word count (``size``), its source's ``source_size`` and ``target``, the
    sampled word count (``taken``), ``copies`` and ``source``. The undecided document at the root of
    a source's reduction tree is rounded to the nearest whole copy, so a source misses its target by
    at most half of that document.

    Null and blank texts have size 0, and a null source is treated as a regular source. Rows that
    match on all three columns are sampled as one unit. The result is deterministic for a given
    seed, regardless of row order or partitioning.
    """
    exploded = _compute_unit_copies(documents, config).withColumn(
        "row_no", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded.select(
        "unit.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "unit.source",
    )


def apply_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed corpus, replicating each full row by its ``copies`` from ``plan_mix``."""
    copies = (
        _compute_unit_copies(documents, config)
        .filter(F.col("copies") > 0)
        .select("unit", "copies")
    )
    sampled = documents.select(_sampling_unit_key(), F.struct("*").alias("row")).join(
        copies, "unit"
    )
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
