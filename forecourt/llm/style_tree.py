"""Extract the main text of web pages using site style trees.

The pages of a host are merged into one tree, stored as a table with one row per node (Yi, Liu and
Li, *Eliminating Noisy Information in Web Pages for Data Mining*, 2003). A node with the same layout
and text on many pages is boilerplate. A node's importance is the entropy of its styles and text
blocks across the pages that contain it. Text blocks are leaves and are scored separately.
Low-importance branches and leaves are then pruned from each page, including within the article.

Counting uses plain aggregations, so even a host with a third of all pages causes no task skew.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    lower,
    lpad,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from forecourt.llm.html_blocks import Element, TextBlock, read_page
from forecourt.llm.stages import store
from forecourt.llm.texts import chunk_slices, map_texts, sanitize_text
from forecourt.operators.joins import lookup

# Weight of content in a branch's importance. Presentation gets the remainder.
_CONTENT_WEIGHT = 0.9
# Lower bound on text importance, so that markup decides when all pages have the same text.
_LEAST_IMPORTANCE = 0.05
# Multiplier for text outside the article, on pages whose layout identifies the article.
_OUTSIDE_ARTICLE = 0.25
# Multiplier for text outside any landmark, in elements whose names only suggest boilerplate.
_SUSPECT = 0.5
# A block shared by fewer pages than this may be a quotation rather than boilerplate.
_LEAST_TEMPLATE_PAGES = 5
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_TRAIT = pa.struct({"path": pa.int64(), "trait": pa.int64(), "chars": pa.int32()})


class _NodeImportance(NamedTuple):
    presentation: float
    content: float


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add or replace ``text`` with each page's article blocks, separated by blank lines.

    ``pages`` must have ``url`` and ``html`` columns. A branch is pruned if its importance is below
    ``threshold`` times that of the page's most informative element. A paragraph is pruned if it
    repeats on nearly all pages that contain its element. Entropy cannot detect noise that differs
    on every page, such as reader comments, so links and explicitly marked boilerplate get zero
    weight, and text outside the branch containing the headline and article is down-weighted.

    Null HTML yields empty text. Each page is parsed in full, with no depth limit, and can use up to
    100 times its size in task memory. A page without a host is treated as its own site. Identical
    pages on a host count once in its tree. All rows and columns are preserved, and empty input
    yields empty output.
    """
    html = sanitize_text(col("html"))
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST, 1))
    site_key = xxhash64(host, when(host == "", html))
    page_key = struct(site_key.alias("site"), xxhash64(html).alias("content")).alias(
        "page"
    )
    features = map_texts(
        _extract_page_features,
        "array<struct<path: bigint, trait: bigint, chars: int>>",
        html,
    )
    outlines = store(
        pages.select(page_key, features.alias("traits")).dropDuplicates(["page"])
    )
    page_scores = _rate_pages(outlines, store(build_site_trees(outlines)))

    @arrow_udf("string")
    def prune_pages(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sources, scores in batches:
            for chunk in chunk_slices(sources):
                pairs = zip(sources[chunk].to_pylist(), scores[chunk].to_pylist())
                yield pa.array(
                    [_prune_page(*pair, threshold) for pair in pairs], pa.string()
                )

    scored_pages = lookup(
        pages.select(page_key, struct("*").alias("row")), page_scores, ["page"]
    )
    text = prune_pages(sanitize_text(col("row.html")), "ratings")
    return scored_pages.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def build_site_trees(outlines: DataFrame) -> DataFrame:
    """Compute the ``presentation`` and ``content`` importance of each ``node``, from 0 to 1.

    Both are entropies with the node's page count as the log base, except that a leaf's presentation
    is the fraction of those pages that lack it. Nodes found on only one page and leaves found on
    only a few are omitted and treated as fully important.
    """
    feature_counts = store(
        _node_features(outlines).groupBy("node", "trait", "chars").count()
    )
    is_style = col("chars") == 0
    style_weight = when(is_style, col("count"))
    text_weight = when(~is_style, col("count") * col("chars"))

    def entropy(weight: Column) -> Column:
        avg_log_count = F.sum(weight * log("count")) / F.sum(weight)
        return F.round(1 - try_divide(avg_log_count, log(F.sum(style_weight))), 4).cast(
            "float"
        )

    nodes = feature_counts.groupBy("node").agg(
        F.sum(style_weight).alias("pages"),
        entropy(style_weight).alias("presentation"),
        entropy(text_weight).alias("content"),
    )
    shared_nodes = store(nodes.filter(col("pages") > 1))
    repeated_blocks = feature_counts.filter(
        ~is_style & (col("count") >= _LEAST_TEMPLATE_PAGES)
    )
    leaves = lookup(
        repeated_blocks, shared_nodes.select("node", "pages"), ["node"]
    ).select(
        _leaf_key(), 1 - col("count") / col("pages"), 1 - log("count") / log("pages")
    )
    return shared_nodes.drop("pages").union(leaves)


def _leaf_key() -> Column:
    return xxhash64("node", "trait")


def _node_features(outlines: DataFrame) -> DataFrame:
    features = outlines.select("page", posexplode("traits").alias("place", "found"))
    node_key = xxhash64("page.site", "found.path").alias("node")
    return features.select("page", "place", node_key, "found.trait", "found.chars")


def _rate_pages(outlines: DataFrame, trees: DataFrame) -> DataFrame:
    """Pack each page's feature scores into ``ratings``, in order, using two bytes per feature.

    The result is not materialized because it would compress to almost nothing. This way, its size
    estimate matches that of ``outlines`` when :func:`lookup` decides whether to broadcast it.
    """
    key = when(col("chars") == 0, col("node")).otherwise(_leaf_key()).alias("node")
    scored = lookup(
        _node_features(outlines).select("page", "place", key), trees, ["node"], "left"
    )
    presentation, content = (
        F.round(coalesce(name, lit(1.0)) * 255).cast("int")
        for name in _NodeImportance._fields
    )
    score = struct(
        "place", lpad(F.hex(presentation * 256 + content), 4, "0").alias("digits")
    )
    packed_scores = unhex(array_join(sort_array(collect_list(score))["digits"], ""))
    return scored.groupBy("page").agg(packed_scores.alias("ratings"))


def _extract_page_features(sources: pa.Array) -> pa.Array:
    """Extract each page's element styles (``chars`` = 0), followed by its distinct text blocks."""

    def hash_text(text: str, seed: int = 0) -> int:
        return xxh3_64_intdigest(text.encode(), seed) >> 1

    def extract_features(html: str) -> list[tuple[int, int, int]]:
        elements, blocks = read_page(html)
        paths, sibling_counts = [0], Counter()
        for element in elements[1:]:
            key = element.parent, element.label
            sibling_counts[key] += 1
            paths.append(
                hash_text(
                    f"{element.label} {sibling_counts[key]}", paths[element.parent]
                )
            )
        styles = [
            (path, hash_text(" ".join(e.style)), 0) for path, e in zip(paths, elements)
        ]
        texts = [
            (paths[idx], hash_text(text), len(text))
            for idx, text in _distinct_leaves(blocks)
        ]
        return [*styles, *texts]

    return pa.array(
        [extract_features(html) for html in sources.to_pylist()], pa.list_(_TRAIT)
    )


def _distinct_leaves(blocks: list[TextBlock]) -> list[tuple[int, str]]:
    return list(dict.fromkeys(block[:2] for block in blocks))


def _prune_page(html: str, packed: bytes, threshold: float) -> str:
    scores = [
        _NodeImportance(first / 255, second / 255)
        for first, second in batched(packed, 2)
    ]
    elements, blocks = read_page(html)
    chars, link_chars, block_counts = ([0] * len(elements) for _ in range(3))
    for block in blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += min(block.linked, len(block.text))
        block_counts[block.element] += 1
    text_scores, top_idx = _text_importances(
        elements, scores, chars, link_chars, block_counts
    )
    keep_mask = _important_elements(
        elements, scores, chars, text_scores, top_idx, threshold
    )

    leaf_scores = dict(
        zip(_distinct_leaves(blocks), scores[len(elements) :], strict=True)
    )
    repeated = [
        not block.is_entry and max(leaf_scores[block[:2]]) < threshold
        for block in blocks
    ]
    n_repeated = Counter(
        b.element for b, is_repeated in zip(blocks, repeated) if is_repeated
    )
    # If most of an element's blocks repeat across pages, keep them: they are a duplicated article.
    return "\n\n".join(
        text
        for (idx, text, *_), is_repeated in zip(blocks, repeated)
        if keep_mask[idx]
        and not (is_repeated and 2 * n_repeated[idx] <= block_counts[idx])
    )


def _text_importances(
    elements: list[Element],
    scores: list[_NodeImportance],
    chars: list,
    linked: list,
    counts: list,
) -> tuple[list[float], int]:
    """Return each element's direct-text importance and the top-weighted article element's index."""
    weights = []
    for element, prior, score, n, n_linked in zip(
        elements, _priors(elements, chars), scores, chars, linked
    ):
        is_prose = element.in_landmark and (element.is_landmark or element.tag == "p")
        n_scored = (
            n
            if is_prose or (element.in_landmark and element.heading == 1)
            else n - n_linked
        )
        weights.append(prior * max(score.content, _LEAST_IMPORTANCE) * n_scored)
    in_article = _in_article(elements, weights, _in_records(elements, counts))
    importances = [
        weight / max(n, 1) * (1 if inside else _OUTSIDE_ARTICLE)
        for weight, n, inside in zip(weights, chars, in_article)
    ]
    return importances, max(
        range(len(elements)), key=lambda i: (in_article[i] * weights[i], weights[i])
    )


def _priors(elements: list[Element], chars: list[int]) -> list[float]:
    """Compute a markup-based prior for each element's text, from 0 to 1.

    The article's ancestors and its own header are not treated as boilerplate, whatever their names.
    """

    def propagate_priors(exempt: set[int]) -> list[float]:
        priors = [1.0]
        for idx, element in enumerate(elements[1:], 1):
            is_penalized = element.is_suspect and not element.in_landmark
            element_prior = (
                0.0 if element.is_furniture else _SUSPECT if is_penalized else 1.0
            )
            parent_prior = priors[element.parent]
            parent_prior = (
                float(parent_prior > 0) if element.is_landmark else parent_prior
            )
            priors.append(min(parent_prior, 1.0 if idx in exempt else element_prior))
        return priors

    headers = {
        idx
        for idx, element in enumerate(elements)
        if element.tag == "header" and element.heading == 1 and element.parent
    }
    priors = propagate_priors(headers)
    subtree_chars = _subtree_sums(elements, chars)
    heading_counts = _subtree_sums(
        elements, [element.heading <= 2 for element in elements]
    )
    candidates = [
        idx
        for idx, element in enumerate(elements)
        if (element.is_landmark and heading_counts[idx])
        or (element.heading <= 2 and idx)
    ]
    if not candidates or any(
        priors[idx] and elements[idx].is_landmark for idx in candidates
    ):
        return priors
    best_idx = max(
        candidates, key=lambda idx: (elements[idx].is_landmark, subtree_chars[idx])
    )
    path = _path_to_root(elements, best_idx)
    is_aside = any(elements[idx].tag in ("aside", "footer", "nav") for idx in path)
    use_landmark = elements[best_idx].is_landmark and not any(
        priors[idx] for idx in candidates
    )
    has_most_text = subtree_chars[best_idx] > sum(
        n for n, prior in zip(chars, priors) if prior
    )
    has_retained_h1 = any(
        priors[idx] and elements[idx].heading == 1 for idx in (0, *candidates)
    )
    is_article = (use_landmark or has_most_text) and not (is_aside or has_retained_h1)
    return propagate_priors(headers | path) if is_article else priors


def _in_records(elements: list[Element], counts: list[int]) -> list[bool]:
    """Flag elements in repeated records: same-label siblings with several blocks and no heading."""
    block_counts = _subtree_sums(elements, counts)
    heading_counts = _subtree_sums(
        elements, [element.heading <= 3 for element in elements]
    )
    record_keys = [
        (element.parent, element.label) if n_blocks > 1 and not n_headings else None
        for element, n_blocks, n_headings in zip(elements, block_counts, heading_counts)
    ]
    sibling_counts = Counter(filter(None, record_keys))
    in_record = [False]
    for element, key in zip(elements[1:], record_keys[1:]):
        in_record.append(in_record[element.parent] or sibling_counts[key] > 1)
    return in_record


def _in_article(
    elements: list[Element], weights: list[float], in_records: list[bool]
) -> list[bool]:
    """Flag elements that may belong to the article, given the ``weights`` of their direct text.

    If an ``article`` has a headline, other landmarks are assumed to hold comments or teasers. On a
    page without landmarks, the article is the element with the headline, paragraphs and most of the
    weight, plus its same-label siblings. If there is no such element, all elements qualify.
    Repeated records, such as comments, are excluded from the total weight regardless of length.
    """
    landmarks = [0]
    for idx, element in enumerate(elements[1:], 1):
        landmarks.append(idx if element.is_landmark else landmarks[element.parent])
    with_h1 = [
        i
        for i, element in enumerate(elements)
        if i and element.heading == 1 and weights[i]
    ]
    if non_empty := {
        landmark for landmark, w in zip(landmarks, weights) if landmark and w
    }:
        articles = {
            landmarks[i] for i in with_h1 if elements[landmarks[i]].tag == "article"
        }
        return [landmark in (articles or non_empty) for landmark in landmarks]

    top = max(
        (i for i in with_h1 if "p" in elements[i].style),
        key=weights.__getitem__,
        default=0,
    )
    total_weight = sum(w for w, in_record in zip(weights, in_records) if not in_record)
    article = elements[top]
    in_article = [not top or 2 * weights[top] <= total_weight]
    for element in elements[1:]:
        matches_article = (
            element.parent == article.parent and element.label == article.label
        )
        is_continuation = matches_article and (
            element.label != element.tag or "p" in element.style
        )
        in_article.append(in_article[element.parent] or is_continuation)
    return in_article


def _important_elements(
    elements: list[Element],
    scores: list[_NodeImportance],
    chars: list,
    text_scores: list,
    top_idx: int,
    share: float,
) -> list[bool]:
    """Flag elements whose direct text and enclosing branches all pass the importance cutoff."""
    weights = [n * importance for n, importance in zip(chars, text_scores)]
    cutoff = share * text_scores[top_idx]
    top_path = _path_to_root(elements, top_idx)
    lengths = _subtree_sums(elements, chars)
    weights = _subtree_sums(elements, weights)
    retained = []
    for idx, element in enumerate(elements):
        composite = _CONTENT_WEIGHT * weights[idx] / max(lengths[idx], 1)
        composite += (1 - _CONTENT_WEIGHT) * scores[idx].presentation
        retained.append(
            idx in top_path or (retained[element.parent] and composite >= cutoff)
        )
    return [
        is_retained and score > cutoff
        for is_retained, score in zip(retained, text_scores)
    ]


def _path_to_root(elements: list[Element], idx: int) -> set[int]:
    """Return the indices of an element and all its ancestors."""
    path = set()
    while idx >= 0:
        path.add(idx)
        idx = elements[idx].parent
    return path


def _subtree_sums(elements: list[Element], values: list) -> list:
    """Sum each element's value with those of all its descendants."""
    sums = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums
