"""Exact BM25 retrieval over a full corpus for a set of query items.

Documents are read once and materialised, within their partitions, as tiles of postings for the
query terms. Blocks of items are then broadcast and scored against each tile with a dense matrix
product. Postings are never shuffled, so frequent terms cause no skew. Only each tile's top hits
are shuffled.
"""

import io
from collections.abc import Iterator
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    floor,
    inline,
    octet_length,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from forecourt.llm.impact_tiles import (
    Bm25,
    DocumentTile,
    ItemBlock,
    top_k_cells,
    document_tile,
    compute_impacts,
    build_item_block,
    score_tile,
)
from forecourt.llm.stages import store
from forecourt.llm.terms import split_terms
from forecourt.operators.joins import lookup
from forecourt.operators.ordering import running_totals

DOCUMENTS_PER_TILE = 1024
# Smaller blocks have smaller vocabularies, which keeps their item-term matrices denser.
ITEMS_PER_BLOCK = 64
# At this much item text (about 20,000 questions), matrix products cost far more than a corpus scan.
BYTES_PER_SCAN = 4 << 20
_TASKS_PER_MERGE = 256


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    tile_size: int = DOCUMENTS_PER_TILE,
    bytes_per_scan: int = BYTES_PER_SCAN,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score sums term weight (in thousandths) times term impact (in millionths) over the item's
    distinct terms. Only positive scores are hits. Ranks start at 1, with ties broken by ascending
    ``doc_id``. The corpus is scanned once per ``bytes_per_scan`` of item text, which bounds the
    broadcast size.

    Rows with a null id or a null or empty text are ignored. Texts are not truncated and need about
    100 bytes of task memory per term. Duplicate documents are counted and ranked separately, while
    rows that share an ``item_id`` are merged into one item. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    texts = store(items.select("item_id", "text").dropna().distinct())
    sizes = texts.groupBy("item_id").agg(F.sum(octet_length("text") + 1).alias("size"))
    # Use each item's cumulative byte offset as a surrogate key, which also determines its batch.
    offsets = running_totals(sizes, [], ["item_id"], "size")
    item_keys = store(offsets.select("item_id", col("preceding").alias("item")))
    keyed_texts = lookup(texts, item_keys, ["item_id"]).select("item", "text")

    def search_batch(start: int) -> DataFrame:
        item_batch = keyed_texts.filter(
            col("item").between(start, start + bytes_per_scan - 1)
        )
        return _search_item_batch(docs, item_batch.toArrow(), k, bm25, tile_size)

    max_offset = item_keys.agg(F.max("item")).head()[0] or 0
    hits = reduce(
        DataFrame.union, map(search_batch, range(0, max_offset + 1, bytes_per_scan))
    )
    return hits.join(item_keys, "item").select("item_id", "rank", "doc_id", "score")


def _search_item_batch(
    docs: DataFrame, items: pa.Table, k: int, bm25: Bm25, tile_size: int
) -> DataFrame:
    """Compute and materialise the top ``k`` hits for a batch of items keyed by ``item``."""
    sc = docs.sparkSession.sparkContext
    vocabulary = {}
    terms_by_item = {}
    for item, words in zip(items["item"].to_pylist(), split_terms(items["text"])):
        term_ids = (vocabulary.setdefault(word, len(vocabulary)) for word in words)
        terms_by_item.setdefault(item, set()).update(term_ids)
    vocabulary_bc = sc.broadcast(vocabulary)
    tiles = store(_build_tiles(docs, vocabulary_bc, tile_size))
    vocabulary_bc.destroy()

    n_docs, n_terms = tiles.agg(
        *(zeroifnull(F.sum(n)) for n in ("n_docs", "n_terms"))
    ).head()
    term_stats = (
        tiles.select(inline(arrays_zip("terms", "df")))
        .groupBy("terms")
        .sum("df")
        .toArrow()
    )
    doc_freq = np.bincount(
        term_stats[0].to_numpy(), term_stats[1].to_numpy(), len(vocabulary)
    )
    idf = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freq + 1))).astype(
        np.int64
    )
    # Broadcast plain tuples so that executors without this package can unpickle them.
    groups = batched(terms_by_item.items(), ITEMS_PER_BLOCK)
    blocks_bc = sc.broadcast(
        [tuple(build_item_block(dict(group), idf)) for group in groups]
    )
    hits = store(
        _top_k_hits(_score_tiles(tiles, blocks_bc, (n_docs, n_terms, bm25), k), k)
    )
    blocks_bc.destroy()
    return hits


def _build_tiles(
    docs: DataFrame, vocabulary_bc: Broadcast, tile_size: int
) -> DataFrame:
    """Build one row per tile with its ``postings`` and partial counts for the corpus statistics."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, words in zip(
                batch["doc_id"].to_pylist(), split_terms(batch["text"])
            ):
                if words and doc_id is not None:
                    terms = np.fromiter(
                        map(vocabulary_bc.value.get, words, repeat(-1)), np.int32
                    )
                    yield doc_id, len(words), *np.unique(
                        terms[terms >= 0], return_counts=True
                    )

    def to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in map(document_tile, batched(count_terms(batches), tile_size)):
            buffer = io.BytesIO()
            np.savez(buffer, **tile._asdict())
            row = (
                len(tile.ids),
                tile.lengths.sum(),
                tile.terms,
                tile.df,
                buffer.getvalue(),
            )
            yield pa.record_batch([pa.array([value]) for value in row], column_names)

    column_names = ["n_docs", "n_terms", "terms", "df", "postings"]
    schema = "n_docs bigint, n_terms bigint, terms array<int>, df array<bigint>, postings binary"
    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        to_tiles, schema
    )


def _score_tiles(
    tiles: DataFrame, blocks_bc: Broadcast, impact_args: tuple, k: int
) -> DataFrame:
    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in batches for payload in batch["postings"]):
            tile = DocumentTile(**np.load(io.BytesIO(payload.as_py())))
            impacts = compute_impacts(tile, *impact_args)
            for block in map(ItemBlock._make, blocks_bc.value):
                scores = score_tile(block, tile, impacts)
                rows, columns = top_k_cells(scores, k)
                hits = [block.items[rows], tile.ids[columns], scores[rows, columns]]
                yield pa.record_batch(hits, ["item", "doc_id", "score"])

    schema = "item bigint, doc_id bigint, score bigint"
    return tiles.select("postings").mapInArrow(search_tiles, schema)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Keep each item's top ``k`` hits, ranking within partition groups first to limit skew."""
    hits = hits.withColumn("branch", floor(spark_partition_id() / _TASKS_PER_MERGE))
    for partition_cols in (["item", "branch"], ["item"]):
        window = Window.partitionBy(*partition_cols).orderBy(desc("score"), "doc_id")
        hits = hits.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
    return hits
