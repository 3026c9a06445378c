"""Detect benchmark contamination in training documents using winnowing in pure Spark SQL.

Winnowing keeps the minimum hash in each window of consecutive k-grams (Schleimer, Wilkerson and
Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003). A window covers exactly
``span`` words, so two texts sharing such a window select the same fingerprint at the same offset
in it, and joining on fingerprints has no false negatives. Each candidate match is extended in both
directions to the bounds of the benchmark windows and verified by comparing the words.

Documents are scanned twice and never shuffled in full. Only verified matches are shuffled or, if
the benchmark is too large to broadcast, the context of each fingerprint that passes a Bloom filter.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from forecourt.llm.expressions import let
from forecourt.llm.stages import store
from forecourt.llm.terms import count_terms, term_keys
from forecourt.operators.joins import lookup, sparse_lookup

# A packed hash stores the k-gram's position in these low bits and its hash in the high bits.
_PLACE_BITS = (1 << 28) - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing scheme that hashes ``gram`` words at a time to detect any ``span``-word overlap."""

    span: int = 10
    gram: int = 5

    @property
    def tiers(self) -> list["Winnowing"]:
        """This scheme, followed by schemes with successively halved spans for shorter items."""
        spans = (self.span >> shift for shift in range(self.span.bit_length()))
        return [Winnowing(span, min(self.gram, span)) for span in spans]

    def minima(self, words: Column) -> Column:
        """Return the minimum packed k-gram hash per ``span``-word window (leftmost on ties)."""

        def combine_hashes(left: Column, right: Column, window_size: int) -> Column:
            return left.bitwiseXOR(shiftleft(right, window_size))

        gram_hashes = _sliding_reduce(
            transform(words, lambda word: xxhash64(word)), self.gram, combine_hashes
        )
        packed_hashes = transform(
            gram_hashes, lambda h, i: h.bitwiseAND(~_PLACE_BITS).bitwiseOR(i)
        )
        return _sliding_reduce(
            packed_hashes, self.span - self.gram + 1, lambda a, b, _: least(a, b)
        )

    def fingerprints(self, words: Column) -> Column:
        """Return the distinct :meth:`minima`, about ``2 / (span - gram + 2)`` of all k-grams."""
        return array_distinct(self.minima(words))


def find_contamination(
    docs: DataFrame, items: DataFrame, scheme: Winnowing = Winnowing()
) -> DataFrame:
    """Compute the overlap between each row of ``docs`` and the ``text`` of benchmark ``items``.

    A window is ``scheme.span`` consecutive terms of an item, or the entire item if it is shorter.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching window),
    ``spans`` (merged word ranges, as ``start`` and exclusive ``end``) and the sorted ``item_ids``.

    Null and empty texts have no words or matches. Each text is processed in a single task, using
    about 200 bytes per word. Every input row produces an output row, including duplicates and rows
    with a null id. Items with a null id can match but are omitted from ``item_ids``, and duplicate
    items are listed once. Other columns are ignored. If ``items`` is empty, no document is
    contaminated; if ``docs`` is empty, so is the result.
    """
    contaminated = _find_contaminated_rows(docs, items, scheme)
    word_counts = docs.select(_row_key(), count_terms(col("text")).alias("n_words"))

    def coalesce_to_empty(name: str) -> Column:
        return coalesce(name, F.array().cast(contaminated.schema[name].dataType)).alias(
            name
        )

    return lookup(word_counts, contaminated, ["row"], "left").select(
        "row.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce_to_empty("spans"),
        coalesce_to_empty("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, scheme: Winnowing = Winnowing()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    keyed_docs = docs.select(_row_key(), struct("*").alias("document"))
    contaminated_keys = _find_contaminated_rows(docs, items, scheme).select("row")
    return lookup(keyed_docs, contaminated_keys, ["row"], "left_anti").select(
        "document.*"
    )


def _row_key() -> Column:
    """Build a join key from ``doc_id`` and the text hash. Using a struct makes it null-safe."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")


def _find_contaminated_rows(
    docs: DataFrame, items: DataFrame, scheme: Winnowing
) -> DataFrame:
    """Materialize ``n_hit``, ``spans`` and ``item_ids`` for each contaminated ``row``."""
    windows = store(_build_benchmark_windows(items, scheme))
    used_spans = {row["tier"] for row in windows.select("tier").distinct().collect()}
    tiers = [tier for tier in scheme.tiers if tier.span in used_spans]
    # A fingerprint has few distinct window alignments, regardless of how many items share it.
    alignments = collect_set(struct("lead", "length")).alias("reaches")
    seeds = store(windows.groupBy("fingerprint").agg(alignments))
    # Each list is bounded by the output size of a document that contains the passage.
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    passages = store(windows.groupBy("passage", "length").agg(item_ids))

    hits = sparse_lookup(
        _fingerprint_documents(docs, scheme, tiers), seeds, ["fingerprint"]
    )
    aligned = hits.filter(col("reaches").isNotNull()).select("*", inline("reaches"))
    start = greatest(col("place") - col("lead"), "first")
    passage = array_join(F.slice("around", start - col("first") + 1, "length"), " ")
    candidates = aligned.select(
        "row", start.alias("start"), "length", passage.alias("passage")
    )
    match_span = struct("start", (col("start") + col("length")).alias("end"))
    matches_by_row = lookup(candidates, passages, ["passage", "length"]).groupBy("row")
    aggregated = matches_by_row.agg(
        collect_set(match_span).alias("runs"), collect_set("item_ids").alias("item_ids")
    )
    positions = transform("runs", lambda span: sequence(span["start"], span["end"] - 1))
    merged = aggregated.withColumns(
        {"hit": _sorted_union(positions), "item_ids": _sorted_union("item_ids")}
    )
    n_hit = size("hit").cast("bigint").alias("n_hit")
    return store(
        merged.select(
            "row", n_hit, _consecutive_spans(col("hit")).alias("spans"), "item_ids"
        )
    )


def _build_benchmark_windows(items: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return each window's ``passage``, ``fingerprint`` and fingerprint word offset (``lead``)."""
    words, n_words = col("words"), size("words")

    def select_by_tier(value_fn: Callable) -> Column:
        return coalesce(
            *(when(n_words >= tier.span, value_fn(tier)) for tier in scheme.tiers)
        )

    winnowed = items.select("item_id", term_keys(col("text")).alias("words")).select(
        "*",
        least(n_words, lit(scheme.span)).alias("length"),
        select_by_tier(lambda tier: tier.span).alias("tier"),
        select_by_tier(lambda tier: tier.minima(words)).alias("minima"),
    )
    windows = winnowed.select("*", posexplode_outer("minima").alias("start", "mark"))
    return windows.filter(col("start") + col("length") <= n_words).select(
        "item_id",
        "tier",
        "length",
        array_join(F.slice(words, col("start") + 1, "length"), " ").alias("passage"),
        _unpack_hash(col("mark")).alias("fingerprint"),
        (_unpack_position(col("mark")) - col("start")).alias("lead"),
    )


def _fingerprint_documents(
    docs: DataFrame, scheme: Winnowing, tiers: list[Winnowing]
) -> DataFrame:
    """Return one row per fingerprint with its position, context words and context start offset."""
    tokenized = docs.select(_row_key(), term_keys(col("text")).alias("words"))
    packed_hashes = [
        tier.fingerprints(col("words")) for tier in tiers or scheme.tiers[:1]
    ]
    winnowed = tokenized.withColumn("marks", concat(*packed_hashes))
    # With a plain explode, Spark would infer a non-empty filter and compute the fingerprints twice.
    exploded = winnowed.withColumn("mark", explode_outer("marks"))
    position = _unpack_position(col("mark"))
    context_start = greatest(position - max(scheme.span - scheme.gram, 0), lit(0))
    return exploded.select(
        "row",
        _unpack_hash(col("mark")).alias("fingerprint"),
        position.alias("place"),
        context_start.alias("first"),
        F.slice(
            "words", context_start + 1, position - context_start + scheme.span
        ).alias("around"),
    )


def _sliding_reduce(
    values: Column, length: int, combine: Callable, window_size: int = 1
) -> Column:
    """Reduce each window of ``length``, merging pairs of possibly overlapping windows per pass."""
    step = min(window_size, length - window_size)

    def merge_windows(array: Column) -> Column:
        n_pairs = greatest(size(array) - step, lit(0))
        left = F.slice(array, 1, n_pairs)
        right = F.slice(array, step + 1, n_pairs)
        return zip_with(left, right, lambda a, b: combine(a, b, window_size + step))

    return (
        _sliding_reduce(let(values, merge_windows), length, combine, window_size + step)
        if step
        else values
    )


def _unpack_hash(packed_hash: Column) -> Column:
    return shiftright(packed_hash, _PLACE_BITS.bit_length())


def _unpack_position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(_PLACE_BITS).cast("int")


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _consecutive_spans(positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into ``[start, end)`` spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda x, i: ~get(positions, i + step).eqNullSafe(x + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), make_span)
