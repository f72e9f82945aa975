"""Queries that run the operators on stored tables with standard settings and report per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    transform,
)

from clearway.llm.columns import count_where, total
from clearway.llm.identifiers import PII_PATTERNS
from clearway.llm.jaccard_join import JaccardJoin
from clearway.llm.line_dedup import remove_repeated_lines
from clearway.llm.mixing import PowerSmoothing, Mixture, keyword_topic
from clearway.llm.packing import SEQUENCE_LENGTH, pack
from clearway.llm.pii import PiiSanitiser
from clearway.llm.quality import (
    MAX_REPETITION_RULE,
    MIN_WORDS_RULE,
    apply_quality_rules,
)
from clearway.llm.substring_dedup import SubstringDedup
from clearway.llm.texts import WORD_PATTERN, text_or_empty
from clearway.llm.tokens import default_tokenizer_path, tokenize_into_pieces
from clearway.llm.top_k import TopKSearch, quantize
from clearway.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from clearway.llm.workspace import keep
from clearway.sources.tables import read_table

END_OF_DOCUMENT = 1
N_TOPICS = 8
# Downweight large sources, languages and topics without making the distribution uniform.
BALANCED_MIXTURE = Mixture(
    {name: PowerSmoothing(0.7) for name in ("topic", "lang", "source")}
)
SITE_FILTER = UrlFilter(
    rules=(
        UrlRule(ALLOW, "org", "/"),
        UrlRule(BLOCK, "example.org", "/es/"),
        UrlRule(BLOCK, "example.org", "/en/1"),
        UrlRule(ALLOW, "com", "/fr/"),
        UrlRule(BLOCK, "com", "/de/"),
    ),
    blocked_words=("adult", "casino", "pills", "porn", "warez"),
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 75% on 5-word shingles."""
    components = JaccardJoin().classes(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return TopKSearch(k=20).search(vectors, is_query=col("vec_id") % 20 == 0)


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` columns a mixture requires, counting words as tokens."""
    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    return docs.withColumns({"topic": keyword_topic(N_TOPICS), "n_tokens": n_words})


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and outcome for a balanced mixture."""
    docs = with_mixing_columns(read_table(spark, data_dir, "documents"))
    doc_metadata = keep(docs.select("doc_id", "source", "lang", "topic", "n_tokens"))
    return BALANCED_MIXTURE.calibrate(doc_metadata)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all repeated 400-byte substrings.

    ``n_repeated`` counts the removed bytes plus those kept in repeated passages of over 50 words.
    """
    docs = SubstringDedup(phrase_words=51).remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        total(col("repeated_spans"), lambda s: s["end"] - s["start"]).alias(
            "n_repeated"
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of personal identifiers and disclosing terms in each document."""
    docs = PiiSanitiser().sanitise(read_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return count_where(col("pii_spans"), lambda span: span["kind"] == kind).cast(
            "long"
        )

    def format_spans(kind: str) -> Column:
        spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    identifier_spans = [format_spans(kind) for kind in PII_PATTERNS]
    return docs.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        sha2(concat_ws(",", *identifier_spans), 256).alias("base_sha256"),
        concat_ws(",", *identifier_spans, format_spans("term")).alias("spans"),
        count_spans("term").alias("n_terms"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions and checksums."""
    pieces = token_pieces_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return pack(pieces.drop("ids"))


def token_pieces_with_checksums(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence and add an ``ids_crc32`` checksum."""
    path = tokenizer_path or default_tokenizer_path()
    pieces = tokenize_into_pieces(docs, path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with runs of lines seen earlier in the corpus removed."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    n_runs = size("removed_runs").cast("long").alias("n_removed_runs")
    return docs.select("doc_id", "text", "n_removed_lines", n_runs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality check result and failed rules."""
    docs = apply_quality_rules(read_table(spark, data_dir, "documents"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = lit([MIN_WORDS_RULE.measure, MAX_REPETITION_RULE.measure])
    return docs.select(
        "doc_id",
        *(f"quality.{name}" for name in count_fields),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def url_verdicts(pages: DataFrame) -> DataFrame:
    """Allow or block each page by the site rules, falling back to its host's link graph scores."""
    classified = SITE_FILTER.judge_pages(pages)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )
