"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, even those whose names collide with an
operator's output columns. All columns are nullable, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from clearway.llm.jaccard_join import JaccardJoin
from clearway.llm.line_dedup import remove_repeated_lines
from clearway.llm.packing import assemble_sequences, pack
from clearway.llm.quality import apply_quality_rules
from clearway.llm.queries import (
    BALANCED_MIXTURE,
    token_pieces_with_checksums,
    with_mixing_columns,
)
from clearway.llm.texts import WORD_PATTERN, text_digest
from clearway.llm.workspace import Workspace, keep
from clearway.operators.keys import first_per_key
from clearway.session import build_session
from clearway.sources.folders import Folder
from clearway.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return _restore_input_columns(
        apply_quality_rules(_alias_extra_columns(docs)).filter("kept"), docs
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line runs, keeping the first, and drop documents this leaves with no words."""
    deduplicated = remove_repeated_lines(_alias_extra_columns(docs))
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    remaining = deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return _restore_input_columns(remaining.withColumn("n_chars", n_chars), docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per near-duplicate cluster, choosing the lowest ID."""
    representatives = (
        JaccardJoin().classes(_alias_extra_columns(docs)).filter("is_first")
    )
    # Rows can only tie for first when IDs are duplicated, so most tables skip this extra shuffle.
    if not docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        keyed = representatives.withColumn("document", struct("doc_id", text_digest()))
        representatives = first_per_key(keyed, "document", col("source"), col("lang"))
    return _restore_input_columns(representatives, docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance the mixture across source, language and topic."""
    return _restore_input_columns(
        BALANCED_MIXTURE.sample(with_mixing_columns(_alias_extra_columns(docs))), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and assign each a position in a training sequence."""
    return pack(token_pieces_with_checksums(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("mixing", draw_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as ws:
        for _, stage in upstream_stages:
            docs = ws.store("documents", stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))


def write_sequences(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Run the stages, and write the padded sequences that a trainer reads to a new folder."""
    if Folder(spark, output_dir).exists():
        raise FileExistsError(f"{output_dir} exists already")
    assemble_sequences(run(spark, data_dir)).write.parquet(
        output_dir, compression="zstd"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    args = parser.parse_args()
    write_sequences(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias extra columns to avoid name collisions with operator output columns."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in DOCUMENT_COLUMNS else f"extra_{i}"
            for i, name in indexed_columns
        )
    )


def _restore_input_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*_alias_extra_columns(docs).columns).toDF(*docs.columns)


if __name__ == "__main__":
    main()
