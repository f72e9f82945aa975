"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Exact duplicates are collapsed, so each distinct text is joined once via its first document.
2. PartEnum signatures are computed for each text and pruned to the rarest subset that still finds
   every match. Most texts share none of these with another text and are filtered out here.
3. The remaining candidates are grouped into *families* by their most frequent signature. Related
   families are pooled and split into size-bounded blocks. Each pair of blocks that share a
   signature is verified as one *tile*.

Shingles are compared by 64-bit hashes. Nothing else is approximate, and no bucket is capped.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    struct,
    when,
)

from clearway.llm.components import connected_components
from clearway.llm.jaccard_tiles import (
    link_to_pool_centres,
    find_similar_pairs,
    assign_pools,
)
from clearway.llm.partenum import EMPTY_CROWDING, PartEnum
from clearway.llm.shards import SHARD_BYTES, CorpusCounts, Shards
from clearway.llm.shingles import shingle_sets
from clearway.llm.skew import salted_lookup
from clearway.llm.texts import (
    NULL_ID_SENTINEL,
    distinct_texts,
    sortable_id,
    text_digest,
)
from clearway.llm.workspace import Workspace, keep

TEXT_SIGNATURES_SCHEMA = (
    "node struct<doc_id long, digest binary>, n_shingles long, family long, crowding double, "
    "signatures array<long>, shingles array<long>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``shingle_words``-word shingle sets are similar under ``scheme``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer than
    ``shingle_words`` words yields one shingle. A null or blank text yields none and matches
    nothing, not even an identical text. Texts are never truncated. Every row gets a result,
    including duplicate rows and duplicate ids; null ids sort last. Empty input gives empty output.
    """

    shingle_words: int = 5
    scheme: PartEnum = field(default_factory=PartEnum)
    shard_bytes: int = SHARD_BYTES
    block_shingles: int = 2**18

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles``, ``component_id`` and ``is_first`` to the documents.

        ``component_id`` is the minimum doc_id in the document's connected component. ``is_first``
        flags the document with that id and any rows with the same id and text. Texts similar to
        their pool's centre are connected through it and never compared with each other, so in a
        large cluster of near-duplicates only the outliers are compared with all other members.
        """
        with Workspace() as work:
            texts = self._signed_texts(docs, work)
            pooled = assign_pools(_filter_candidates(texts), work)
            members = work.store("members", link_to_pool_centres(pooled, self.scheme))
            tile_edges = find_similar_pairs(
                members, self.scheme, self.block_shingles, work, forest=True
            )
            centre_edges = members.filter("is_linked").select("node", "centre")
            components = connected_components(
                centre_edges.union(tile_edges.select("a", "b")), work
            )
            clusters = texts.select("node", "n_shingles").join(
                components, "node", "left"
            )
            representative = coalesce("component", "node").alias("first")
            clusters = keep(
                clusters.select("node.digest", "n_shingles", representative)
            )
        return salted_lookup(
            docs, text_digest(), clusters, "doc_id", _component_columns
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts: ``left_id``, ``right_id``, ``similarity``.

        Each text is identified by its minimum doc_id, which ``with_representative_id`` provides
        for each document. The smaller id is on the left.
        """
        with Workspace() as work:
            pooled = assign_pools(
                _filter_candidates(self._signed_texts(docs, work)), work
            )
            members = pooled.withColumn("is_linked", lit(False))
            edges = find_similar_pairs(
                members, self.scheme, self.block_shingles, work, forest=False
            )
            left = _doc_id(least("a", "b"))
            right = _doc_id(greatest("a", "b"))
            return keep(
                edges.select(
                    left.alias("left_id"), right.alias("right_id"), "similarity"
                )
            )

    def _signed_texts(self, docs: DataFrame, work: Workspace) -> DataFrame:
        node = struct("doc_id", "digest").alias("node")
        texts = distinct_texts(docs).select(
            node, "text", octet_length("text").alias("n_bytes")
        )
        shards = Shards(work.store("texts", texts), ["node"], self.shard_bytes)
        signatures = shards.apply_with_counts(
            self._all_signatures, self._sign_shard, TEXT_SIGNATURES_SCHEMA
        )
        return work.store("texts", signatures)

    def _all_signatures(self, shard: pa.Table) -> np.ndarray:
        signatures = [
            signature_set.values[~signature_set.is_empty]
            for shingles in shingle_sets(shard["text"], self.shingle_words)
            for signature_set in self.scheme.signatures(shingles)
        ]
        return np.concatenate([np.empty(0, np.uint64), *signatures])

    def _sign_shard(self, shard: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
        shingles_per_text = shingle_sets(shard["text"], self.shingle_words)
        int64_list = pa.list_(pa.int64())
        schema = pa.schema(
            dict(
                n_shingles="i8",
                family="i8",
                crowding="f8",
                signatures=int64_list,
                shingles=int64_list,
            )
        )
        rows = [
            self._sign_text(shingles, corpus_counts) for shingles in shingles_per_text
        ]
        return pa.Table.from_pylist(rows, schema).add_column(0, "node", shard["node"])

    def _sign_text(self, shingles: np.ndarray, corpus_counts: CorpusCounts) -> dict:
        """Return a text's shingle count and, for a candidate, the fields needed to find matches."""
        value_arrays, log_count_arrays = [], []
        for signature_set in self.scheme.signatures(shingles):
            # Bucket counts by powers of two, so that near-duplicates rank signatures by value.
            log_counts = np.log2(corpus_counts(signature_set.values)).astype(np.int8)
            log_counts[signature_set.is_empty] = EMPTY_CROWDING
            selected_idx = self.scheme.rarest_sufficient(signature_set, log_counts)
            shared_idx = selected_idx[log_counts[selected_idx] > 0]
            value_arrays.append(signature_set.values[shared_idx])
            log_count_arrays.append(log_counts[shared_idx])
        if not sum(map(len, value_arrays)):
            return {"n_shingles": len(shingles)}
        signatures = np.concatenate(value_arrays)
        log_counts = np.concatenate(log_count_arrays)
        return {
            "n_shingles": len(shingles),
            "family": signatures[log_counts == log_counts.max()].min().view(np.int64),
            "crowding": log_counts.sum() / len(shingles),
            "signatures": signatures.view(np.int64),
            "shingles": shingles.view(np.int64),
        }


def with_representative_id(docs: DataFrame) -> DataFrame:
    """Add ``representative_id``, the minimum doc_id per text. Null text is treated as empty."""
    representatives = docs.groupBy(text_digest().alias("digest"))
    representatives = representatives.agg(F.min("doc_id").alias("representative_id"))
    return salted_lookup(docs, text_digest(), representatives, "doc_id")


def _filter_candidates(texts: DataFrame) -> DataFrame:
    return texts.filter(col("family").isNotNull())


def _doc_id(node: Column) -> Column:
    return nullif(node["doc_id"], lit(NULL_ID_SENTINEL))


def _component_columns(text: Column) -> dict[str, Column]:
    is_empty = text["n_shingles"] == 0
    first_node = text["first"]
    is_first = (first_node["doc_id"] == sortable_id()) & (
        first_node["digest"] == text_digest()
    )
    return {
        "n_shingles": text["n_shingles"],
        "component_id": when(is_empty, col("doc_id")).otherwise(_doc_id(first_node)),
        "is_first": is_empty | is_first,
    }
