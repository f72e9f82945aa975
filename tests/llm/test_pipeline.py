import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.support import documents, apply_random_edits, random_text

STAGES = dict(corpus_pipeline.STAGES)
# Extra input columns whose names conflict with the operators' output columns.
EXTRA_COLUMNS = dict.fromkeys(
    ("kept", "quality", "component_id", "topic", "n_tokens", "length"), "mine"
)
FOOTER = "This footer is the same on all of the pages of the site."


def article(seed):
    rng = random.Random(seed)
    return " of the ".join(random_text(rng, 6) for _ in range(30))


def table(spark, rows):
    docs = documents(spark, rows, lang="en", source=None, **EXTRA_COLUMNS)
    return docs.withColumn("n_chars", length("text").cast("long"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [(i, f"{article(i)}\n{FOOTER}") for i in range(100)]
    rows += [(100, None), (101, ""), (102, "spam " * 99), (None, article(-1000))]
    rows += [
        (103, rows[1][1]),
        (104, apply_random_edits(random.Random(0), article(2), 2)),
        rows[3],
    ]
    docs, ids = table(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "unused").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )
        if name != "packing":
            assert docs.columns == columns
            assert [
                row.asDict() for row in docs.select(*EXTRA_COLUMNS).distinct().collect()
            ] == [EXTRA_COLUMNS]
            assert docs.filter("n_chars != length(text)").isEmpty()
        if name == "line_dedup":
            assert docs.filter(col("text").contains(FOOTER)).select(
                "doc_id"
            ).collect() == [(0,)]

    assert ids["quality_rules"] == sorted([*range(-1, 100), 3, 103, 104])
    assert ids["line_dedup"] == sorted([*range(-1, 100), 3, 104])
    assert ids["jaccard_join"] == list(range(-1, 100))
    assert 40 < len(ids["mixing"]) < 80 and set(ids["mixing"]) < set(
        ids["jaccard_join"]
    )
    assert ids["packing"] == ids["mixing"]


@pytest.mark.parametrize("name", ["line_dedup", "jaccard_join", "packing"])
def test_downstream_stages_keep_null_and_empty_texts(spark, name):
    assert (
        STAGES[name](spark, table(spark, [None, "", (None, None)]), "unused").count()
        == 3
    )


def test_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_run_packs_subset_of_sample_data(spark, small_sample_dir):
    n_packed = (
        corpus_pipeline.run(spark, small_sample_dir).select("doc_id").distinct().count()
    )
    n_docs = spark.read.parquet(f"{small_sample_dir}/documents.parquet").count()
    assert 0.3 < n_packed / n_docs < 0.7


def test_writes_sequences_and_rejects_existing_output_path(spark, tmp_path):
    table(spark, map(article, range(40))).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert 15 < sum(len(sequence.pieces) for sequence in sequences) < 35
    for sequence in sequences:
        assert sequence.n_tokens == sum(piece.length for piece in sequence.pieces)
        assert 4 * sequence.n_tokens <= len(sequence.input_ids) <= 4 * 2048
