"""Exact top-k lexical search with integer BM25 scores, using signatures to prune documents before reading their text.

1. Compute an upper bound on every document's score for every query from weighted sums of signature slices.
2. Score the documents with the highest bounds exactly. Each query's k-th best score becomes its pruning threshold.
3. Score every document whose bound reaches the threshold and keep the top k. No pruned document can be in the top k.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    desc,
    inline,
)
from pyspark.sql.types import StructType

from hushmark.llm.batches import share, sanitize_text, with_computed_columns
from hushmark.llm.search_index import SearchIndex, build_index
from hushmark.llm.signatures import SignatureBlock, hash_terms
from hushmark.llm.texts import WORD_NORMALIZATION_TABLE
from hushmark.operators.frames import column
from hushmark.operators.id_filters import filter_by_ids
from hushmark.operators.ordering import top_k_per_group
from hushmark.runtime import materialize

# Approximate number of (query term, document) pairs processed at once when computing upper bounds.
_CELLS_AT_ONCE = 2**21


@dataclass(frozen=True)
class BM25Settings:
    """BM25 parameters, with k1 in tenths and b in percent. Scores are in millionths of a term's weight.

    The last two settings do not affect results. ``first_looks`` times ``top_k`` documents are scored to set each
    query's pruning threshold. Queries run in blocks of about ``block_terms`` terms to bound driver and task memory.
    """

    top_k: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    first_looks: int = 4
    block_terms: int = 2**17

    def __post_init__(self) -> None:
        if (
            min(self.top_k, self.k1_tenths, self.first_looks) < 1
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top_k, k1_tenths and first_looks must be positive, and b_percent from 0 to 100."
            )


def search(
    docs: DataFrame,
    queries: DataFrame,
    settings: BM25Settings = BM25Settings(),
    index: SearchIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top-k documents for each query as ``item_id``, ``rank``, the document id and ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. A score is the sum of weight times saturated term frequency
    over the query's terms, including repeats. Only positive scores are returned, so queries and documents that are null
    or have no terms produce no rows. Ties are broken by ascending id, nulls last. Duplicate documents are counted and
    ranked individually. Duplicate queries are deduplicated, and different texts with the same ``item_id`` are ranked
    separately. Texts are never truncated, and other columns are ignored. ``index`` must be the index of ``docs``; it is
    built if not provided.
    """
    texts = docs.select(column(id_col), sanitize_text(text_col)).toDF("id", "text")
    index = index or build_index(texts, "id")
    size = index.size()
    lookup_schema = StructType(
        [*StructType.fromDDL("query INT"), queries.schema["item_id"]]
    )
    results = []
    for block in _iter_query_blocks(queries, settings.block_terms):
        top_hits = _search_block(
            texts,
            index,
            _Scorer.of([terms for _, terms in block], index, size, settings),
        )
        item_ids = docs.sparkSession.createDataFrame(
            [(i, item[0]) for i, item in enumerate(block)], lookup_schema
        )
        results.append(
            top_hits.join(broadcast(item_ids), "query").select(
                "item_id", "place", "id", "score"
            )
        )
    return reduce(DataFrame.union, results).toDF("item_id", "rank", id_col, "score")


def _count_terms(text: bytes) -> Counter[bytes]:
    return Counter(text.translate(WORD_NORMALIZATION_TABLE).split())


def _iter_query_blocks(
    queries: DataFrame, block_terms: int
) -> Iterator[list[tuple[object, Counter[bytes]]]]:
    """Yield blocks of (item id, term counts) pairs. Always yields at least one block, which may be empty."""
    block, n_terms = [], 0
    for item_id, text in (
        queries.select("item_id", sanitize_text("text")).distinct().toLocalIterator()
    ):
        if n_terms >= block_terms:
            yield block
            block, n_terms = [], 0
        if terms := _count_terms(text.encode()):
            block.append((item_id, terms))
            n_terms += len(terms)
    yield block


def _search_block(texts: DataFrame, index: SearchIndex, block: _Scorer) -> DataFrame:
    scorer = share(texts.sparkSession, block)
    n_queries = len(block.queries)
    settings = block.ranking
    schema = StructType(
        [texts.schema["id"], *StructType.fromDDL("query INT, score BIGINT")]
    )
    n_seeds = settings.first_looks * settings.top_k
    thresholds = np.ones(n_queries, np.int64)

    def select_top_bounds(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_bounds = np.zeros((n_queries, n_seeds), np.int64)
        for ids, bounds in scorer.value.bounds(batches):
            combined = np.hstack([bounds, top_bounds])
            top_indices = np.argpartition(combined, -n_seeds)[:, -n_seeds:]
            prev_min = top_bounds.min(axis=1, keepdims=True)
            top_bounds = np.take_along_axis(combined, top_indices, axis=1)
            is_new = (top_indices < len(ids)) & (top_bounds > prev_min)
            columns = [
                ids.take(top_indices[is_new]),
                is_new.nonzero()[0].astype(np.int32),
                top_bounds[is_new],
            ]
            yield pa.record_batch(columns, ["id", "query", "score"])

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, bounds in scorer.value.bounds(batches):
            query_indices, doc_indices = np.nonzero(bounds >= thresholds[:, None])
            yield pa.record_batch(
                [ids.take(doc_indices), query_indices.astype(np.int32)], ["id", "query"]
            )

    seed_bounds = index.blocks.mapInArrow(select_top_bounds, schema)
    seed_scores = _top_k_per_query(
        _exact_scores(texts, _top_k_per_query(seed_bounds, n_seeds), scorer),
        settings.top_k,
    )
    for query, score in (
        seed_scores.filter(col("place") == settings.top_k)
        .select("query", "score")
        .collect()
    ):
        thresholds[query] = score
    candidates = index.blocks.mapInArrow(select_candidates, schema[:2])
    return _top_k_per_query(_exact_scores(texts, candidates, scorer), settings.top_k)


def _top_k_per_query(scores: DataFrame, count: int) -> DataFrame:
    return top_k_per_group(
        scores.filter("score > 0"),
        ["query"],
        [desc("score"), asc_nulls_last("id")],
        count,
    )


def _exact_scores(texts: DataFrame, pairs: DataFrame, scorer: Broadcast) -> DataFrame:
    """Compute the exact ``score`` of each (``id``, ``query``) pair, fetching each text once for all its queries."""
    queries_by_doc = materialize(
        pairs.groupBy(col("id").alias("wanted")).agg(
            collect_set("query").alias("query")
        )
    )
    candidate_texts = filter_by_ids(texts, "id", queries_by_doc.select("wanted"))
    joined = candidate_texts.join(
        queries_by_doc.hint("merge"), col("id").eqNullSafe(col("wanted"))
    )

    def score_batch(texts: pa.Array, queries: pa.Array) -> list[list]:
        return [
            list(
                map(
                    scorer.value.exact,
                    texts.cast(pa.large_binary()).to_pylist(),
                    queries.to_pylist(),
                )
            )
        ]

    scored = with_computed_columns(
        joined, "score ARRAY<BIGINT>", score_batch, col("text"), col("query")
    )
    return scored.select("id", inline(arrays_zip("query", "score")))


@dataclass(frozen=True)
class _Scorer:
    """BM25 scorer for a block of queries. Each query maps its terms to weights (count in the query times IDF)."""

    queries: list[dict[bytes, int]]
    n_documents: int
    n_terms: int
    ranking: BM25Settings

    @classmethod
    def of(
        cls,
        queries: list[Counter[bytes]],
        index: SearchIndex,
        size: tuple[int, int],
        settings: BM25Settings,
    ) -> _Scorer:
        frequencies = index.document_frequencies(
            pa.array(sorted(set().union(*queries)), pa.binary())
        )
        idf = {
            term: math.floor(1000 * math.log((2 * size[0] + 2) / (2 * df + 1)))
            for term, df in frequencies.items()
        }
        weighted = [
            {term: n * idf[term] for term, n in terms.items() if idf.get(term)}
            for terms in queries
        ]
        return cls(weighted, *size, settings)

    def exact(self, text: bytes, query_indices: list[int]) -> list[int]:
        """Return the text's exact score for each query in ``query_indices``."""
        counts = _count_terms(text)
        length_norm = self._damping(counts.total())
        return [
            sum(
                weights[term] * _saturate_tf(counts[term], length_norm)
                for term in weights.keys() & counts.keys()
            )
            for weights in map(self.queries.__getitem__, query_indices)
        ]

    def bounds(
        self, blocks: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield chunks of document ids, each with a query-by-document matrix of score upper bounds."""
        n_bytes = max(
            _CELLS_AT_ONCE // (8 * sum(len(query) + 1 for query in self.queries) + 8), 1
        )
        for ids, lengths, serialized in (
            row for batch in blocks for row in zip(*batch.columns)
        ):
            slices = SignatureBlock.read(serialized.as_buffer(), len(ids)).slices
            for offset in range(0, slices.shape[1], n_bytes):
                chunk = slices[:, offset : offset + n_bytes]
                doc_range = slice(8 * offset, 8 * (offset + n_bytes))
                yield ids.values[doc_range], self._bounds(
                    SignatureBlock(chunk), lengths.values[doc_range].to_pylist()
                )

    def _bounds(self, block: SignatureBlock, lengths: list[int]) -> np.ndarray:
        """Compute score upper bounds by summing each matching frequency level's maximum gain over the level below."""
        hashes, entry_terms, entry_queries, entry_weights = self._entries
        bounds = np.zeros((len(self.queries), len(lengths)), np.int64)
        length_norms = np.array([self._damping(length) for length in lengths])
        prev_max_score = 0
        for level, (terms, bitmaps) in enumerate(
            block.holders(hashes, max(lengths).bit_length())
        ):
            bitmap_rows = np.full(len(hashes), -1)
            bitmap_rows[terms] = np.arange(len(terms))
            active = np.flatnonzero(bitmap_rows[entry_terms] >= 0)
            matches = np.unpackbits(
                bitmaps[bitmap_rows[entry_terms[active]]].T, axis=0, count=len(lengths)
            )
            query_indices, offsets = np.unique(entry_queries[active], return_index=True)
            max_score = _saturate_tf(2 ** (level + 1) - 1, length_norms)
            bounds[query_indices] += np.add.reduceat(
                matches * entry_weights[active], offsets, axis=1
            ).T * (max_score - prev_max_score)
            prev_max_score = max_score
        return bounds

    @cached_property
    def _entries(self) -> tuple[np.ndarray, ...]:
        """The distinct term hashes, followed by the term index, query index and weight of each (query, term) pair."""
        terms = pa.array(
            [term for query in self.queries for term in query], pa.binary()
        ).dictionary_encode()
        query_indices = np.array(
            [i for i, query in enumerate(self.queries) for _ in query], np.int64
        )
        weights = np.array(
            [weight for query in self.queries for weight in query.values()], np.int64
        )
        return (
            hash_terms(terms.dictionary),
            terms.indices.to_numpy(),
            query_indices,
            weights,
        )

    def _damping(self, length: int) -> int:
        """Return k1 times the length normalization for a document of ``length`` terms, in thousandths."""
        b = self.ranking.b_percent
        return self.ranking.k1_tenths * (
            100 - b + b * length * self.n_documents // self.n_terms
        )


def _saturate_tf(tf: int, length_norm: int | np.ndarray) -> int | np.ndarray:
    return 10**9 * tf // (1000 * tf + length_norm)
