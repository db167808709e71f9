"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its own partition into shards of bounded size, so postings are never shuffled. Document
frequencies and the average document length are computed globally, which makes scores comparable across shards.
A search task runs a block of queries against a group of shards, carrying each query's score threshold from one
shard to the next. The top hits from all groups are then merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.llm import storage
from loadlens.llm.frames import named
from loadlens.llm.postings import Searcher, Shard, TopHits, term_counts
from loadlens.llm.texts import sanitize_text, slice_batches, with_text_columns
from loadlens.operators.batches import Batches, map_partitions, map_tasks
from loadlens.operators.joins import salted_join
from loadlens.runtime import materialize_table, parallelism
from loadlens.sources.files import get_qualified_uri

SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 50_000
SHARDS_PER_TASK = 64
QUERY_TERMS_PER_TASK = 1_000_000

_SCORE_UNITS = 2.0**28
_NO_ID = np.iinfo(np.int64).min


def _write_shards(
    folder: str, most_postings: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def write_shard(entries: Sequence[tuple]) -> pa.RecordBatch:
        shard = Shard.invert(entries)
        name = storage.unique_name(".npz")
        with storage.create_file(folder, name) as file:
            file.write(shard.to_bytes())
        return pa.record_batch(
            {
                "name": [name],
                "documents": [len(entries)],
                "words": [int(shard.lengths.sum())],
            }
        )

    entries, num_postings = [], 0
    for batch in slice_batches(batches):
        for doc_id, (terms, counts) in zip(
            batch["doc_id"].to_pylist(), term_counts(batch["text"]), strict=True
        ):
            if len(terms):
                entries.append((doc_id, terms, counts.astype(np.int32)))
                num_postings += len(terms)
            if num_postings >= most_postings or len(entries) >= SHARD_DOCUMENTS:
                yield write_shard(entries)
                entries, num_postings = [], 0
    if entries:
        yield write_shard(entries)


def _read_shard(folder: str, name: str) -> Shard:
    with storage.open_file(folder, name) as file:
        return Shard.from_bytes(file.read())


def _read_document_frequencies(
    folder: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        shard = _read_shard(folder, name)
        yield pa.record_batch(
            {"term": shard.terms, "documents": shard.list_lengths.astype(np.int64)}
        )


def _distinct_terms(texts: pa.Array) -> list:
    return [[terms for terms, _ in term_counts(texts)]]


def _search_shards(
    folder: str, k: int, bm25: tuple[float, float, float], task: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Run a task's queries against its shards. Each row of ``task`` holds either a query or a shard name."""
    queries = task.filter(task["name"].is_null()).combine_chunks()
    if not queries.num_rows:
        return
    weights = [row.values.to_numpy() for row in queries["weights"]]
    terms, term_ids = np.unique(
        queries["terms"].chunk(0).flatten().to_numpy(), return_inverse=True
    )
    term_ids = np.split(
        term_ids,
        np.cumsum([len(query_weights) for query_weights in weights[:-1]], dtype=int),
    )
    top_hits = [TopHits(k) for _ in weights]
    query_states = list(zip(term_ids, weights, top_hits, strict=True))
    for name in task["name"].drop_null().to_pylist():
        Searcher(_read_shard(folder, name), *bm25).search_all(terms, query_states)
    query_indices = np.repeat(
        np.arange(len(top_hits)), [len(hits.scores) for hits in top_hits]
    )
    yield pa.record_batch(
        {
            "query": queries["query"].chunk(0).take(query_indices),
            "doc_id": np.concatenate([hits.doc_ids for hits in top_hits]),
            "score": np.concatenate([hits.scores for hits in top_hits]) / _SCORE_UNITS,
        }
    )


def _assign_search_tasks(
    queries: DataFrame, blocks: int, shards: DataFrame, groups: int
) -> DataFrame:
    """Replicate and union the query and shard rows, with one ``task_no`` per (query block, shard group) pair."""
    left = queries.selectExpr(
        "*",
        f"explode(sequence(0, {groups - 1})) AS part",
        f"pmod(hash(query), {blocks}) block",
    )
    right = shards.selectExpr(
        "name",
        f"pmod(hash(name), {groups}) AS part",
        f"explode(sequence(0, {blocks - 1})) block",
    )
    return left.unionByName(right, allowMissingColumns=True).withColumn(
        "task_no", F.expr(f"block * {groups} + part")
    )


@dataclass(frozen=True)
class SearchIndex:
    """An index stored in a folder containing each shard's ``postings`` and the ``shards`` and ``terms`` tables."""

    spark: SparkSession
    folder: str

    @property
    def _postings(self) -> str:
        return get_qualified_uri(self.spark, f"{self.folder}/postings")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def write(
        self, docs: DataFrame, text_col: str = "text", id_col: str = "doc_id"
    ) -> "SearchIndex":
        """Index the full text of every row, ignoring other columns. The folder must not already contain an index.

        Texts with no terms, including nulls, never match and are excluded from the statistics. Duplicate rows and
        rows with a null id are indexed as separate documents. Empty input produces an index that returns no hits.
        """
        doc_id = F.coalesce(named(id_col).cast("long"), F.lit(_NO_ID))
        texts = docs.select(
            doc_id.alias("doc_id"), sanitize_text(text_col).alias("text")
        )
        write = partial(_write_shards, self._postings, SHARD_POSTINGS)
        read_freqs = partial(_read_document_frequencies, self._postings)
        map_partitions(
            texts, write, "name string, documents long, words long"
        ).write.parquet(f"{self.folder}/shards")
        doc_freqs = map_partitions(
            self._table("shards"), read_freqs, "term long, documents long"
        )
        doc_freqs.groupBy("term").agg(
            F.sum("documents").alias("documents")
        ).write.parquet(f"{self.folder}/terms")
        return self

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        text_col: str = "text",
        id_col: str = "query_id",
        k1: float = 1.2,
        b: float = 0.75,
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        Each distinct term in the full query counts once. Ties are broken by ascending id, nulls first. A document
        must share a term with the query, so a query may have fewer than ``k`` hits, and null or blank queries have
        none. Identical queries are deduplicated; different texts with the same id are searched separately.
        """
        if k < 1:
            raise ValueError("At least one hit must be asked for.")
        shards = self._table("shards")
        totals = shards.selectExpr(
            "count(*)", "nvl(sum(documents), 1)", "nvl(sum(words), 1)"
        )
        num_shards, num_docs, num_words = totals.first()
        weighted = materialize_table(self._weigh(queries, text_col, id_col, num_docs))
        num_query_terms = weighted.agg(F.sum(F.size("terms"))).first()[0] or 0

        groups = max(math.ceil(num_shards / SHARDS_PER_TASK), 1)
        blocks = max(
            math.ceil(num_query_terms / QUERY_TERMS_PER_TASK),
            math.ceil(parallelism(queries) / groups),
        )
        search = partial(
            _search_shards, self._postings, k, (num_words / num_docs, k1, b)
        )
        schema = f"query {weighted.schema['query'].dataType.simpleString()}, doc_id long, score double"
        hits = map_tasks(
            _assign_search_tasks(weighted, blocks, shards, groups),
            blocks * groups,
            search,
            schema,
        )

        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        )
        top_hits = hits.withColumn("rank", rank).filter(F.col("rank") <= k)
        doc_id = F.nullif("doc_id", F.lit(_NO_ID))
        return top_hits.select(
            F.col("query.id").alias("query_id"), "rank", doc_id.alias("doc_id"), "score"
        )

    def _weigh(
        self, queries: DataFrame, text_col: str, id_col: str, documents: int
    ) -> DataFrame:
        """Return each ``query`` with its indexed ``terms`` and their IDF ``weights``, sorted by ascending weight."""
        query_key = F.struct(
            named(id_col).alias("id"), F.xxhash64(named(text_col)).alias("text_hash")
        )
        texts = queries.select(query_key.alias("query"), named(text_col).alias("text"))
        parsed = materialize_table(
            with_text_columns(texts, "text", _distinct_terms, "terms array<long>").drop(
                "text"
            )
        )
        terms = parsed.select("query", F.explode("terms").alias("term"))
        matched_terms = salted_join(
            terms, self._table("terms"), ["term"], size="documents", spread_by="query"
        )
        weight = (
            F.log1p((documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
            * _SCORE_UNITS
        )
        pairs = F.sort_array(F.collect_set(F.struct(weight.alias("weight"), "term")))
        grouped = matched_terms.groupBy("query").agg(pairs.alias("pairs"))
        return grouped.selectExpr(
            "query", "pairs.term AS terms", "pairs.weight AS weights"
        )
