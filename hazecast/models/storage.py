"""Save and load tree models as Parquet tables with one row per tree."""

import json
import logging
from dataclasses import astuple, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models.trees import Ensemble, Tree
from hazecast.operators.encoding import Dictionary
from hazecast.schema import TABLE_SCHEMAS
from hazecast.sources.files import Folder
from hazecast.sources.results import publishing
from hazecast.sources.small import create_small_dataframe

_METADATA_FILE = "model.json"
_TREE_TABLE_DEPTH = 3
_SAVED_TREES_SCHEMA = (
    "tree_id bigint, split_features array<string>, thresholds array<double>, "
    "leaf_values array<double>, gains array<double>, leaf_rows array<bigint>"
)


def save_model(
    spark: SparkSession,
    model: Ensemble,
    path: str,
    dictionary: Dictionary | None = None,
) -> None:
    """Save the model's trees, base score and feature order, and the optional dictionary."""
    with publishing(spark, path) as staging_path:
        write_model(spark, model, staging_path, dictionary)


def write_model(
    spark: SparkSession, model: Ensemble, folder: str, dictionary: Dictionary | None
) -> None:
    """Write the model to a new folder, in the layout used by ``save_model``."""
    if dictionary is not None:
        dictionary.codes.write.parquet(f"{folder}/dictionary")
    rows = [(tree_id, *astuple(tree)) for tree_id, tree in enumerate(model.trees, 1)]
    create_small_dataframe(spark, rows, _SAVED_TREES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/trees"
    )
    metadata = {
        "base": model.base,
        "features": model.features,
        "category": model.category,
    }
    metadata["encoded"] = dictionary and dictionary.column
    Folder(spark, folder).create_text(_METADATA_FILE, json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> Ensemble:
    """Load a model written by ``save_model``."""
    trees = tuple(
        Tree(*(tuple(row[field.name]) for field in fields(Tree)))
        for row in _collect_tree_rows(
            spark.read.schema(_SAVED_TREES_SCHEMA).parquet(f"{path}/trees")
        )
    )
    metadata = json.loads(Folder(spark, path).read_text(_METADATA_FILE))
    return Ensemble(
        trees, metadata["base"], tuple(metadata["features"]), metadata["category"]
    )


def load_dictionary(spark: SparkSession, path: str) -> Dictionary | None:
    """Load the dictionary saved with a model, or return None if there is none."""
    column = json.loads(Folder(spark, path).read_text(_METADATA_FILE))["encoded"]
    return column and Dictionary.from_codes(
        spark.read.parquet(f"{path}/dictionary"), column
    )


def encode_with_saved_dictionary(
    df: DataFrame, model: Ensemble, path: str
) -> DataFrame:
    """Encode ``df`` with the dictionary saved at ``path`` if the model uses its codes."""
    if set(model.features) <= set(df.columns):
        return df
    dictionary = load_dictionary(df.sparkSession, path)
    return df if dictionary is None else dictionary.encode(df)


def load_models_from_table(tree_table: DataFrame) -> dict[str, Ensemble]:
    """Load all models from a table with the ``model_trees`` schema, keyed by name.

    The trees have depth 3, and their leaf values already include the base score and learning rate.
    """
    trees_by_model: dict[str, list[Tree]] = {}
    for row in _collect_tree_rows(tree_table):
        arrays = row["split_features"], row["thresholds"], row["leaf_values"]
        trees_by_model.setdefault(row["model_name"], []).append(
            Tree.padded(_TREE_TABLE_DEPTH, *arrays)
        )
    return {name: Ensemble(tuple(trees)) for name, trees in trees_by_model.items()}


def load_model_from_table(tree_table: DataFrame, name: str) -> Ensemble | None:
    """Load the named model with ``load_models_from_table``, or return None if it is missing."""
    model = load_models_from_table(tree_table.where(F.col("model_name") == name)).get(
        name
    )
    if model is None:
        logging.getLogger(__name__).warning(
            "the tree table has no model named %r", name
        )
    return model


def resolve_model(
    spark: SparkSession, path: str, name: str | None = None
) -> Ensemble | None:
    """Load the model saved at ``path``, or look up ``name``, if given, in the tree table there."""
    if name is None:
        return load_model(spark, path)
    return load_model_from_table(
        spark.read.schema(TABLE_SCHEMAS["model_trees"]).parquet(str(path)), name
    )


def _collect_tree_rows(trees_df: DataFrame) -> list[dict]:
    return sorted(trees_df.toArrow().to_pylist(), key=lambda row: row["tree_id"])
