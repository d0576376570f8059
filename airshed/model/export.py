"""Export boosted trees as an MLlib model for JVM scoring and standard model persistence."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from airshed.model.histograms import Tree, variance
from airshed.operators.frames import create_local_df
from airshed.storage.lake import new_run_id
from airshed.storage.tables import Workspace

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# MLlib's placeholder for the child IDs, gain and feature index of a leaf node.
_LEAF_SENTINEL = -1


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    bin_edges: Sequence[np.ndarray],
    model_params: Mapping[str, object],
) -> GBTRegressionModel:
    """Write the trees and parameters in MLlib's persistence format and load them as a model."""

    def build_metadata(
        class_name: str, params: Mapping[str, object], **extra_metadata: int
    ) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name}_{new_run_id()}",
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_metadata)

    model_metadata = build_metadata(
        "GBTRegressionModel",
        model_params,
        numFeatures=len(bin_edges),
        numTrees=len(trees),
    )
    tree_records, node_records = [], []
    for tree_id, tree in enumerate(trees):
        tree_metadata = build_metadata("DecisionTreeRegressionModel", {})
        tree_records.append(
            {"treeID": tree_id, "metadata": tree_metadata, "weights": tree.weight}
        )
        node_records += [
            {"treeID": tree_id, "nodeData": node}
            for node in _build_node_records(tree, bin_edges)
        ]

    with Workspace(spark, "model") as workspace:
        folder = workspace.place()
        metadata_df = create_local_df(
            spark, "value string", [{"value": model_metadata}]
        )
        metadata_df.write.text((folder / "metadata").path)
        for name, schema, records in (
            ("treesMetadata", _TREE_METADATA_SCHEMA, tree_records),
            ("data", _NODE_SCHEMA, node_records),
        ):
            create_local_df(spark, schema, records).write.parquet((folder / name).path)
        return GBTRegressionModel.read().session(spark).load(folder.path)


def _build_node_records(tree: Tree, bin_edges: Sequence[np.ndarray]) -> list[dict]:
    node_ids = {node: node_id for node_id, node in enumerate(sorted(tree.moments))}
    records = []
    for node, node_id in node_ids.items():
        feature_index, split_bin = tree.splits.get(node, (_LEAF_SENTINEL, None))
        threshold = (
            [] if split_bin is None else [float(bin_edges[feature_index][split_bin])]
        )
        records.append(
            {
                "id": node_id,
                "prediction": tree.mean(node),
                "impurity": float(variance(tree.moments[node])),
                "impurityStats": tree.moments[node].tolist(),
                "rawCount": int(tree.moments[node][0]),
                "gain": tree.gains.get(node, _LEAF_SENTINEL),
                "leftChild": node_ids.get(2 * node, _LEAF_SENTINEL),
                "rightChild": node_ids.get(2 * node + 1, _LEAF_SENTINEL),
                "split": {
                    "featureIndex": feature_index,
                    "leftCategoriesOrThreshold": threshold,
                    "numCategories": _LEAF_SENTINEL,
                },
            }
        )
    return records
