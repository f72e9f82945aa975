"""Random forests stored as two plain tables, model_inputs and forest_nodes.

Spark ML cannot load this format, and evaluating the trees as CASE expressions is several times
slower than an Arrow UDF. Feature encoding stays in the JVM, and only tree traversal runs in NumPy.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
)

from clearway.functions.values import decode, text_array
from clearway.models import tree_arrays
from clearway.operators.sizing import collect_at_most
from clearway.sources.schemas import TABLE_SCHEMAS
from clearway.sources.tables import read_table, table_from_rows, table_path

# Models are sent to every task, so these size limits are enforced at load time.
MAX_INPUTS = 1_000
MAX_NODES = 200_000

# Pickle the tree traversal code with the model, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(tree_arrays)


@dataclass(frozen=True)
class InputEncoding:
    """A saved model's feature encoding, defined by model_inputs rows in feature vector order."""

    inputs: list[Row]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputEncoding":
        rows = collect_at_most(
            read_table(spark, folder, "model_inputs"), MAX_INPUTS, "A model"
        )
        return cls(sorted(rows, key=lambda row: row.feature_no))

    @cached_property
    def known_values(self) -> dict[str, list[str]]:
        """The vocabulary of each categorical feature, in index order."""
        return {
            row.feature_name: row.known_values for row in self.inputs if row.is_category
        }

    def encodable(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null or NaN in any numeric feature."""
        return df.dropna(
            subset=[row.feature_name for row in self.inputs if not row.is_category]
        )

    @cached_property
    def vector(self) -> Column:
        """The feature vector of raw numeric values and category indexes.

        Null and unknown categories share one extra out-of-vocabulary index.
        """
        return array(
            *(
                (self._index if row.is_category else col)(row.feature_name).cast(
                    "double"
                )
                for row in self.inputs
            )
        )

    def is_known(self, name: Column, value: Column) -> Column:
        """Return whether ``value`` is in the vocabulary of feature ``name``; false for null."""
        in_vocabulary = {
            feature_name: array_contains(text_array(vocabulary), value)
            for feature_name, vocabulary in self.known_values.items()
        }
        return decode(name, in_vocabulary).eqNullSafe(True)

    def count_unknown(self, vector: Column) -> Column:
        """Count the out-of-vocabulary categorical features in an encoded vector."""
        unknown_flags = [
            (vector[index] == len(row.known_values)).cast("int")
            for index, row in enumerate(self.inputs)
            if row.is_category
        ]
        return sum(unknown_flags, lit(0))

    def _index(self, name: str) -> Column:
        vocabulary = self.known_values[name]
        # array_position is 1-based. Its 0 for "not found" wraps to the out-of-vocabulary index.
        position = coalesce(array_position(text_array(vocabulary), col(name)), lit(0))
        return pmod(position - 1, len(vocabulary) + 1)


@dataclass(frozen=True)
class TableForest:
    """A random forest represented by its feature encoding and its forest_nodes rows."""

    encoding: InputEncoding
    nodes: list[Row]

    @property
    def known_values(self) -> dict[str, list[str]]:
        return self.encoding.known_values

    def save(self, spark: SparkSession, path: str) -> None:
        for name, df in build_model_tables(spark, [self]).items():
            df.write.parquet(table_path(path, name))

    def as_tables(self, spark: SparkSession, name: str) -> "TableForest":
        return self

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of prediction and probability, dropping rows with missing numeric features."""
        return self.encoding.encodable(rows).withColumn(output_col, self._score)

    def explain(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of prediction, base_share, per-feature contributions and final_share.

        As in ``score``, rows with missing numeric features are dropped.
        """
        explanation = self._apply(
            self._trees.explain,
            "prediction int, base_share double, contributions array<double>, final_share double",
        )
        return self.encoding.encodable(rows).withColumn(output_col, explanation)

    @cached_property
    def _score(self) -> Column:
        return self._apply(
            self._trees.predict, "prediction int, probability array<double>"
        )

    @cached_property
    def _trees(self) -> tree_arrays.TreeArrays:
        return tree_arrays.TreeArrays(
            self.nodes, [row.is_category for row in self.encoding.inputs]
        )

    def _apply(self, traverse: Callable[[pa.Array], pa.Array], schema: str) -> Column:
        @arrow_udf(schema)
        def walk_forest(vectors: pa.Array) -> pa.Array:
            return traverse(vectors)

        return walk_forest(self.encoding.vector)


def build_model_tables(
    spark: SparkSession, forests: Sequence[TableForest]
) -> dict[str, DataFrame]:
    """Build the model_inputs and forest_nodes tables for forests that were trained together."""
    encoding = forests[0].encoding
    if any(forest.encoding != encoding for forest in forests):
        raise ValueError(
            "Forests can share tables only if they have the same category indexes"
        )
    rows_by_table = {
        "model_inputs": encoding.inputs,
        "forest_nodes": [node for forest in forests for node in forest.nodes],
    }
    return {
        name: table_from_rows(
            spark, [row.asDict() for row in rows], TABLE_SCHEMAS[name]
        ).coalesce(1)
        for name, rows in rows_by_table.items()
    }


def collect_nodes(nodes: DataFrame) -> list[Row]:
    """Collect forest_nodes rows to the driver, sorted by tree and node number."""
    rows = collect_at_most(nodes, MAX_NODES, "A forest")
    return sorted(rows, key=lambda node: (node.tree_no, node.node_no))


def load_table_forests(spark: SparkSession, folder: str) -> dict[str, TableForest]:
    """Load forests from a folder's model_inputs and forest_nodes tables, keyed by model name."""
    encoding = InputEncoding.load(spark, folder)
    nodes_by_model: dict[str, list[Row]] = {}
    for node in collect_nodes(read_table(spark, folder, "forest_nodes")):
        nodes_by_model.setdefault(node.model_name, []).append(node)
    return {
        name: TableForest(encoding, nodes) for name, nodes in nodes_by_model.items()
    }
