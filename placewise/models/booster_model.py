"""Convert boosted trees to an MLlib model for JVM inference and standard model persistence."""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession
from pyspark.sql.functions import array, col, greatest, lit, struct, when

from placewise.models.trees import LEAF, left_child_indices
from placewise.runtime import create_scratch_folder, run_concurrently
from placewise.sources.literals import create_small_df


class BoostingRound(NamedTuple):
    """One round's tree, bin edges, per-leaf sums of squared targets, weight and resulting errors."""

    nodes: np.ndarray
    edges: Sequence[np.ndarray]
    squares: np.ndarray
    weight: float
    fitted_error: float
    held_out_error: float | None


def build_gbt_model(
    spark: SparkSession, booster: GBTRegressor, rounds: Sequence[BoostingRound]
) -> GBTRegressionModel:
    """Build a ``GBTRegressionModel`` from the given boosting rounds.

    MLlib can only load trees from files, so they are written to a scratch folder first.
    """
    params = {param.name: value for param, value in booster.extractParamMap().items()}

    def build_metadata_json(
        class_name: str, uid: str, param_map: dict, **extra_metadata: int
    ) -> str:
        class_metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
        }
        instance_metadata = {
            "uid": uid,
            "paramMap": param_map,
            "defaultParamMap": {},
            "timestamp": 0,
        }
        return json.dumps(class_metadata | instance_metadata | extra_metadata)

    dimensions = {"numFeatures": len(rounds[0].edges), "numTrees": len(rounds)}
    model_metadata = [
        (build_metadata_json("GBTRegressionModel", booster.uid, params, **dimensions),)
    ]
    tree_params = {
        name: params[name] for name in ("featuresCol", "maxDepth", "maxBins")
    }
    tree_metadata = [
        (
            tree_id,
            build_metadata_json(
                "DecisionTreeRegressionModel", f"{booster.uid}_{tree_id}", tree_params
            ),
            boosting_round.weight,
        )
        for tree_id, boosting_round in enumerate(rounds)
    ]
    nodes_df = spark.createDataFrame(
        pa.concat_tables(map(_build_node_table, range(len(rounds)), rounds))
    )
    row_count = greatest("count", lit(1.0))
    mean = col("total") / row_count
    is_split = col("featureIndex") != LEAF
    threshold = when(is_split, array("threshold")).otherwise(array())
    node_data = struct(
        "id",
        mean.alias("prediction"),
        greatest(col("squares") / row_count - mean * mean, lit(0.0)).alias("impurity"),
        array("count", "total", "squares").alias("impurityStats"),
        col("count").cast("long").alias("rawCount"),
        "gain",
        "leftChild",
        when(is_split, col("leftChild") + 1).otherwise(LEAF).alias("rightChild"),
        struct(
            "featureIndex",
            threshold.alias("leftCategoriesOrThreshold"),
            lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    model_metadata_df = create_small_df(spark, model_metadata, "value string").coalesce(
        1
    )
    tree_metadata_df = create_small_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).coalesce(1)
    model_path = create_scratch_folder(spark)
    run_concurrently(
        spark,
        lambda: model_metadata_df.write.text(f"{model_path}/metadata"),
        lambda: tree_metadata_df.write.parquet(f"{model_path}/treesMetadata"),
        lambda: nodes_df.select("treeID", node_data.alias("nodeData")).write.parquet(
            f"{model_path}/data"
        ),
    )
    return GBTRegressionModel.load(model_path)


def _build_node_table(number: int, grown: BoostingRound) -> pa.Table:
    nodes = grown.nodes
    sum_squares = grown.squares.copy()
    left_children = left_child_indices(grown.nodes)
    is_split = nodes["feature"] != LEAF
    for _ in range(int(nodes["number"][-1]).bit_length()):
        sum_squares[is_split] = (
            sum_squares[left_children[is_split]]
            + sum_squares[left_children[is_split] + 1]
        )
    edge_offsets = np.cumsum([0, *map(len, grown.edges)])
    bin_edges = np.concatenate([*grown.edges, [np.nan]])
    return pa.table(
        {
            "treeID": np.full(len(nodes), number, np.int32),
            "id": np.arange(len(nodes), dtype=np.int32),
            "count": nodes["count"].copy(),
            "total": nodes["total"].copy(),
            "squares": sum_squares,
            "gain": np.where(is_split, nodes["gain"], -1.0),
            "leftChild": np.where(is_split, left_children, LEAF).astype(np.int32),
            "featureIndex": nodes["feature"].copy(),
            "threshold": bin_edges[
                np.where(is_split, edge_offsets[nodes["feature"]] + nodes["bin"], -1)
            ],
        }
    )
