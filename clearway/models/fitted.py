"""Train and apply random forests with Spark ML."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, lit, struct, xxhash64

from clearway.models.parallel import for_each, jobs_at_once
from clearway.models.tabular import InputEncoding, TableForest, collect_nodes
from clearway.operators.features import CATEGORY_INPUTS, INPUTS, MEASUREMENTS
from clearway.operators.metrics import LABEL_COLUMNS, N_CLASSES
from clearway.operators.splits import SEED
from clearway.operators.vocabulary import value_counts
from clearway.sources.folders import create_scratch_folder
from clearway.sources.tables import cached

N_TREES = 20
MAX_DEPTH = 5
MAX_BINS = 216
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000

# Maps forest_nodes columns to the corresponding fields of a saved Spark ML forest.
_SAVED_NODE_FIELDS = {
    "tree_no": "treeID",
    "node_no": "nodeData.id",
    "left_no": "nodeData.leftChild",
    "right_no": "nodeData.rightChild",
    "feature_no": "nodeData.split.featureIndex",
    "split_values": "nodeData.split.leftCategoriesOrThreshold",
    "class_counts": "nodeData.impurityStats",
}


@dataclass(frozen=True)
class FittedForest:
    """A Spark ML pipeline of string indexers, an assembler for ``INPUTS`` and a random forest."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedForest":
        """Load a saved pipeline and map its input columns to ``INPUTS`` by position.

        This also supports pipelines trained elsewhere on the original source column names, as long
        as the feature order matches.
        """
        pipeline = PipelineModel.read().session(spark).load(path)
        *indexers, assembler, _ = pipeline.stages
        column_map = dict(zip(assembler.getInputCols(), INPUTS, strict=True))
        for indexer in indexers:
            if indexer.isSet("inputCol"):
                indexer.setInputCol(column_map.pop(indexer.getOutputCol()))
            else:
                indexer.setInputCols(
                    [column_map.pop(name) for name in indexer.getOutputCols()]
                )
        assembler.setInputCols(
            [column_map.get(name, name) for name in assembler.getInputCols()]
        )
        return cls(pipeline)

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().session(spark).save(path)

    def score(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of prediction and probability, dropping rows with missing numeric features.

        Spark cannot push filters down past a StringIndexer, so filter before scoring.
        """
        return score_with_shared_encoding(rows, {output_col: self})

    def encodes_like(self, other: "FittedForest") -> bool:
        """Return whether both forests encode features identically, as when trained together."""
        return self._encoding == other._encoding

    @cached_property
    def _encoding(self) -> tuple:
        *encoders, forest = self.pipeline.stages
        # Exclude default params, which contain generated column names unique to each instance.
        encoder_params = [
            {
                param.name: stage.getOrDefault(param)
                for param in stage.params
                if stage.isSet(param)
            }
            for stage in encoders
        ]
        return encoder_params, self.known_values, forest.getFeaturesCol()

    def importances(self) -> dict[str, float]:
        """Return feature importances: the normalised impurity decrease, averaged over the trees."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return dict(zip(INPUTS, importances, strict=True))

    @cached_property
    def known_values(self) -> dict[str, list[str]]:
        """The vocabulary of each categorical feature, in index order."""
        vocabularies = {}
        for indexer in self.pipeline.stages[:-2]:
            names = (
                [indexer.getInputCol()]
                if indexer.isSet("inputCol")
                else indexer.getInputCols()
            )
            vocabularies.update(zip(names, map(list, indexer.labelsArray), strict=True))
        return vocabularies

    def as_tables(self, spark: SparkSession, name: str) -> TableForest:
        """Convert to a ``TableForest``, which scores faster and can explain its predictions."""
        # Spark ML exposes the tree structure only through its saved model files.
        path = f"{create_scratch_folder(spark)}/forest"
        self.pipeline.stages[-1].write().session(spark).save(path)
        nodes = spark.read.parquet(f"{path}/data").select(
            lit(name).alias("model_name"),
            *(col(field).alias(column) for column, field in _SAVED_NODE_FIELDS.items()),
        )
        # On tiny datasets a tree's bootstrap sample can be empty. Exclude such trees from voting.
        non_empty_nodes = nodes.filter(array_max("class_counts") > 0)
        inputs = [
            Row(
                feature_name=feature_name,
                feature_no=index,
                is_category=feature_name in self.known_values,
                known_values=self.known_values.get(feature_name, []),
            )
            for index, feature_name in enumerate(INPUTS)
        ]
        return TableForest(InputEncoding(inputs), collect_nodes(non_empty_nodes))


def score_with_shared_encoding(
    rows: DataFrame, forests: Mapping[str, FittedForest]
) -> DataFrame:
    """Encode features once and add a score column for each forest, named by its key.

    All forests must share the same encoding. Running a pipeline per forest would repeat it, and
    whole-stage codegen would fuse them all into a method too large for the JVM to compile.
    """
    score = struct(
        col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").alias("probability"),
    )
    first, *_ = forests.values()
    scored = PipelineModel(first.pipeline.stages[:-1]).transform(rows)
    for output_col, forest in forests.items():
        predictions = forest.pipeline.stages[-1].transform(scored)
        scored = predictions.select(*scored.columns, score.alias(output_col))
    return scored.select(*rows.columns, *forests)


@dataclass(frozen=True)
class FitSettings:
    """Training settings. ``max_bins`` must exceed the cardinality of every categorical feature.

    The training data is split into ``n_partitions``, by default eight plus one per million rows.
    """

    max_bins: int = MAX_BINS
    n_partitions: int | None = None


class Trainer:
    """Trains forests on one cleaned dataset, indexing categorical features once for all of them.

    The input is scanned several times, so it should come from a materialised table. Bootstrap
    sampling depends on partitioning and row order, so rows are repartitioned and sorted by content
    hash. The same data and settings then give the same forests on any file layout or cluster.
    """

    def __init__(self, rows: DataFrame, settings: FitSettings = FitSettings()):
        self._max_bins = settings.max_bins
        n_rows, max_cardinality = _count_rows_and_max_cardinality(
            rows, settings.max_bins
        )
        indexer = StringIndexer(
            inputCols=list(CATEGORY_INPUTS),
            outputCols=[f"{name}_index" for name in CATEGORY_INPUTS],
            handleInvalid="keep",
        ).fit(rows)
        index_cols = dict(
            zip(indexer.getInputCols(), indexer.getOutputCols(), strict=True)
        )
        assembler = VectorAssembler(
            inputCols=[index_cols.get(name, name) for name in INPUTS],
            outputCol="features",
            handleInvalid="skip",
        )
        self._encoders = [indexer, assembler]
        # Spark ML rejects infinite values in training. Trees only need their order, so clip them.
        clipped = rows.replace(
            {math.inf: 1e300, -math.inf: -1e300}, subset=list(MEASUREMENTS)
        )
        weighted = clipped.select(
            *INPUTS, *LABEL_COLUMNS.values(), lit(1.0).alias("weight")
        )
        row_hash = xxhash64(*weighted.columns)
        if n_rows <= max_cardinality:
            # Spark ML caps bins at the row count. Add a zero-weight row so unseen values get a bin.
            padding_row = (
                weighted.sort(row_hash).limit(1).withColumn("weight", lit(0.0))
            )
            weighted = weighted.union(padding_row)
        n_partitions = (
            settings.n_partitions or MIN_PARTITIONS + n_rows // ROWS_PER_PARTITION
        )
        partitioned = weighted.repartition(n_partitions, row_hash).sortWithinPartitions(
            row_hash
        )
        encoded = assembler.transform(indexer.transform(partitioned))
        self._encoded = encoded.select("features", *LABEL_COLUMNS.values(), "weight")
        self.fits_at_once = jobs_at_once(rows.sparkSession, n_partitions)

    @contextmanager
    def prepared(self) -> Iterator[None]:
        """Cache the repartitioned, sorted and encoded data for all fits in the ``with`` block.

        Without caching, Spark ML recomputes it three times per fit. The vectors are persisted to
        disk because training needs the memory for its own binned copy.
        """
        if self._encoded.is_cached:
            yield
            return
        with cached(self._encoded, StorageLevel.DISK_ONLY) as encoded:
            encoded.count()
            yield

    def fit(
        self, name: str, max_depth: int = MAX_DEPTH, n_trees: int = N_TREES
    ) -> FittedForest:
        """Fit the 'severity' or the 'duration' model."""
        # Declaring the class count saves a pass and keeps all five even if the highest is absent.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}
        label = (
            col(LABEL_COLUMNS[name])
            .cast("double")
            .alias("label", metadata=label_metadata)
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            maxBins=self._max_bins,
            impurity="gini",
            weightCol="weight",
            seed=SEED,
        )
        with self.prepared():
            forest = classifier.fit(self._encoded.select("features", label, "weight"))
        return FittedForest(PipelineModel([*self._encoders, forest]))

    def fit_both(self) -> dict[str, FittedForest]:
        with self.prepared():
            return for_each(
                self._encoded.sparkSession, LABEL_COLUMNS, self.fit, self.fits_at_once
            )


def _count_rows_and_max_cardinality(rows: DataFrame, max_bins: int) -> tuple[int, int]:
    """Return the row count and highest categorical cardinality, which must be below ``max_bins``.

    This limit also makes it safe for the indexer to collect every distinct value to the driver.
    """
    counts_by_column = value_counts(rows, list(CATEGORY_INPUTS)).groupBy("column_name")
    column_stats = counts_by_column.agg(count("*"), F.sum("n_rows")).collect()
    if not column_stats:
        raise ValueError("There are no complete accidents to learn from")
    name, n_values, n_rows = max(column_stats, key=lambda stats: stats[1])
    if n_values >= max_bins:
        raise ValueError(
            f"{name} has {n_values} values, which with the slot for unseen ones do not fit "
            f"{max_bins} bins; raise max_bins to {n_values + 1} or more"
        )
    return n_rows, n_values
