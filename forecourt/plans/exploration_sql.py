"""DuckDB reference queries that the tests compare with the exploration jobs' output."""

from forecourt.plans.exploration import COMPARED_CATEGORIES, STORED_MEASURES
from forecourt.plans.preparation_sql import (
    ALL_LISTINGS,
    CLEAN_LISTINGS,
    FINITE_PRICE,
    PARSED_LISTINGS,
    build_unpivot_sql,
)
from forecourt.sources.tables import LISTING_COLUMNS, TABLE_SCHEMAS

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT {sample} AS sample, '{name}' AS column_name, '{dtype}' AS data_type, count(*) AS n_rows,
           count(value) AS n_filled, count(*) - count(value) AS n_null,
           count(DISTINCT value) AS n_distinct
    FROM (SELECT {f"if(isnan({name}), NULL, {name})" if dtype == "double" else name} AS value
          FROM {table})
    """
    for sample, table in ((1, "train_listings"), (0, "test_listings"))
    for name, dtype in TABLE_SCHEMAS[table].items()
)

TABLE_PROFILE = f"""
SELECT *, CASE WHEN n_distinct > 50 THEN 'other' WHEN n_distinct > 20 THEN 'large_categorical'
               WHEN n_distinct > 2 THEN 'categorical' WHEN n_distinct > 0 THEN 'binary'
          END AS cardinality_class
FROM ({_COLUMN_COUNTS})
"""

NULL_COUNTS = (
    f"SELECT sample, column_name, n_null FROM ({_COLUMN_COUNTS}) WHERE n_null > 0"
)

COMPARE_PROFILES = f"""
SELECT column_name, bool_or(sample = 1) AS in_train, bool_or(sample = 0) AS in_test,
       max(n_distinct) FILTER (sample = 1) AS train_distinct,
       max(n_distinct) FILTER (sample = 0) AS test_distinct,
       test_distinct > train_distinct AS test_has_more
FROM ({_COLUMN_COUNTS}) GROUP BY column_name
"""

_TEXT_COLUMNS = [
    name
    for name, dtype in LISTING_COLUMNS.items()
    if dtype == "string" and name != "description"
]

TEXT_CELLS = build_unpivot_sql(
    f"({ALL_LISTINGS})",
    _TEXT_COLUMNS,
    "column_name",
    "{} AS category",
    "sample, sell_id,",
)

UNSEEN_CATEGORIES = f"""
WITH seen AS (SELECT sample, column_name, category, count(*) AS n FROM ({TEXT_CELLS}) GROUP BY ALL),
sides AS (
    SELECT column_name,
           if(count(*) FILTER (sample = 1) >= count(*) FILTER (sample = 0), 'train', 'test') AS side
    FROM seen GROUP BY ALL)
SELECT column_name, category, n AS n_test_rows,
       count(*) OVER (PARTITION BY column_name) AS n_unseen, side AS richer_side
FROM seen JOIN sides USING (column_name)
WHERE sample = 0 AND NOT EXISTS (
    FROM seen AS known WHERE known.sample = 1 AND known.column_name = seen.column_name
                         AND known.category IS NOT DISTINCT FROM seen.category)
"""

_MEASURES = (*STORED_MEASURES, "power", "litres", "months")


def _values(query: str) -> str:
    unpivot = build_unpivot_sql(
        "listings", _MEASURES, "measure", "{}::DOUBLE AS value", "sample,"
    )
    return f"WITH listings AS ({query}) SELECT * FROM ({unpivot}) WHERE isfinite(value)"


NUMERIC_VALUES = f"{_values(PARSED_LISTINGS)} AND (measure <> 'months' OR value > 0)"

_QUARTILES = """
quantile_cont({0}, 0.25) AS q1, quantile_cont({0}, 0.5) AS median, quantile_cont({0}, 0.75) AS q3
"""
_FENCES = "q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence"

NUMERIC_PROFILE = f"""
SELECT sample, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, {_QUARTILES.format("value")}, max(value) AS max_value, {_FENCES},
       min_value < low_fence AS low_outliers, max_value > high_fence AS high_outliers
FROM ({NUMERIC_VALUES}) GROUP BY sample, measure
"""

EXTREME_LISTINGS = " UNION ALL ".join(f"""
    (SELECT sample, '{agg_func}_{name}' AS extreme, sell_id, mileage, modeldate, productiondate,
            model_info, description
     FROM ({ALL_LISTINGS}) QUALIFY {name} = {agg_func}({name}) OVER (PARTITION BY sample))
    """ for agg_func, name in (("max", "mileage"), ("min", "modeldate")))

# Scale values by 1e6 and cast to integers to keep the decimal arithmetic exact.
STEP_HISTOGRAMS = f"""
WITH cells AS (
    SELECT sample, measure, round(value * 1e6)::BIGINT AS v,
           min(v) OVER own AS low, max(v) OVER own AS high
    FROM ({_values(CLEAN_LISTINGS)})
    WHERE measure <> 'price' AND (measure <> 'months' OR value > 0)
    WINDOW own AS (PARTITION BY sample, measure)),
placed AS (
    SELECT *,
           CASE measure WHEN 'mileage' THEN greatest((high - low) // 100000000, 1) * 1000000
                        WHEN 'numberofdoors' THEN 500000 WHEN 'litres' THEN 100000
                        WHEN 'power' THEN 10000000 ELSE 1000000 END AS step,
           (high + 999999 - low) // step AS last_edge,
           last_edge = 0 OR v > low + last_edge * step AS is_overflow,
           if(is_overflow, last_edge, least((v - low) // step, last_edge - 1)) AS bin
    FROM cells)
SELECT sample, measure, bin, (low + bin * step) / 1e6 AS left_edge, is_overflow, count(*) AS n
FROM placed GROUP BY ALL
"""

LOG_HISTOGRAMS = f"""
WITH cells AS (
    SELECT *, CASE WHEN value > 0 THEN ln(value) ELSE '-inf'::DOUBLE END AS v,
           CASE measure WHEN 'modeldate' THEN 0 WHEN 'litres' THEN if(sample = 0, 1.3, 1.4)
                        ELSE 1 END::DOUBLE AS shift,
           CASE measure WHEN 'mileage' THEN 0.1 WHEN 'modeldate' THEN 0.0005
                        ELSE 0.05 END::DOUBLE AS step
    FROM ({_values(CLEAN_LISTINGS)})
    WHERE measure IN ('mileage', 'modeldate', 'power', 'litres') AND shift + value > 0),
bounds AS (
    SELECT sample, measure, step, ln(min(shift + value)) AS low, ln(max(shift + value)) AS high
    FROM cells GROUP BY ALL),
edges AS (
    SELECT sample, measure, i, low + i * step AS edge,
           max(i) OVER (PARTITION BY sample, measure) AS last_edge
    FROM (SELECT *, unnest(range(((high - low) / step)::BIGINT + 2)) AS i FROM bounds)
    WHERE i = 0 OR low + i * step < high),
bins AS (
    SELECT cells.sample, cells.measure, count(*) AS n,
           CASE WHEN i IS NULL THEN -1 WHEN i = last_edge AND i > 0 AND v = edge THEN i - 1
                ELSE i END AS bin
    FROM cells ASOF LEFT JOIN edges
        ON cells.sample = edges.sample AND cells.measure = edges.measure AND v >= edge
    GROUP BY ALL)
SELECT bins.sample, bins.measure, bin,
       CASE WHEN bin < 0 THEN 'under' WHEN bin = last_edge THEN 'over' ELSE 'bin' END AS kind,
       edge AS left_edge, n
FROM bins LEFT JOIN edges ON bins.sample = edges.sample AND bins.measure = edges.measure AND bin = i
"""

PAIRED_HISTOGRAMS = f"""
WITH cells AS (
    SELECT * FROM ({_values(CLEAN_LISTINGS)})
    WHERE sample = 1 AND measure NOT IN ('price', 'numberofdoors')),
forms AS (
    SELECT measure, 'raw' AS form, value AS v FROM cells
    UNION ALL SELECT measure, 'log', ln(1 + value) FROM cells WHERE value > -1),
bounds AS (
    SELECT measure, form, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
           max(v) + if(min(v) = max(v), 0.5, 0) AS high
    FROM forms GROUP BY ALL),
placed AS (
    SELECT measure, form, least(floor(25 * (v - low) / (high - low)), 24)::INT AS bin, v
    FROM forms JOIN bounds USING (measure, form))
SELECT measure, form, bin, low + bin * (high - low) / 25 AS left_edge, count(v) AS n
FROM (SELECT *, unnest(range(25))::INT AS bin FROM bounds)
LEFT JOIN placed USING (measure, form, bin) GROUP BY ALL
"""

# Add a null row so empty input still yields every matrix cell. It does not affect the aggregates.
CORRELATION_MATRIX = f"""
WITH clean AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line FROM ({CLEAN_LISTINGS}) WHERE sample = 1
    UNION ALL BY NAME SELECT 0 AS line),
cells AS ({build_unpivot_sql("clean", _MEASURES, "measure", "{}::DOUBLE AS v", "line,")}),
forms AS (
    SELECT line, measure, 'raw' AS form, v FROM cells
    UNION ALL SELECT line, measure, 'log', CASE WHEN v > -1 THEN ln(1 + v) END FROM cells)
SELECT form, a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS n,
       CASE WHEN isfinite(corr(a.v, b.v)) THEN corr(a.v, b.v) END AS r
FROM forms AS a JOIN forms AS b USING (line, form) GROUP BY ALL
"""

_ALL_CATEGORIES = (
    *COMPARED_CATEGORIES,
    "enginedisplacement",
    "enginepower",
    "vehicleconfiguration",
    "short_name",
)

_RANKED = f"""
owned AS (
    SELECT * REPLACE (
        {FINITE_PRICE} AS price,
        if(enginedisplacement = 'undefined LTR', '0.0 LTR', enginedisplacement)
            AS enginedisplacement)
    FROM ({PARSED_LISTINGS}) WHERE sample = 1 AND vladelzy IS NOT NULL),
cells AS ({build_unpivot_sql("owned", _ALL_CATEGORIES, "column_name", "{} AS category", "price,")}),
ranked AS (
    SELECT column_name, category, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS rank,
           count(price) AS size, avg(price) AS mean, var_pop(price) * count(price) AS squares,
           {_QUARTILES.format("price")}, {_FENCES}
    FROM cells WHERE category IS NOT NULL GROUP BY column_name, category)
"""

CATEGORY_COUNTS = f"WITH {_RANKED} SELECT column_name, category, n, rank FROM ranked"

TOP_CATEGORIES = (
    f"SELECT * REPLACE (rank::INT AS rank) FROM ({CATEGORY_COUNTS}) WHERE rank <= 10"
)

TOP_CATEGORY_LISTINGS = f"""
WITH {_RANKED}
SELECT sell_id, model_info, rank::INT AS model_rank, n AS model_rows, productiondate, price
FROM train_listings JOIN ranked ON column_name = 'model_info' AND category = model_info
WHERE rank <= 10 AND vladelzy IS NOT NULL
"""

PRICE_BOX_STATS = f"""
WITH {_RANKED}
SELECT column_name, category, count(*) AS n, q1, median, q3,
       min(price) FILTER (price BETWEEN low_fence AND high_fence) AS low_whisker,
       max(price) FILTER (price BETWEEN low_fence AND high_fence) AS high_whisker,
       count(*) FILTER (price NOT BETWEEN low_fence AND high_fence) AS n_outliers
FROM cells JOIN ranked USING (column_name, category)
WHERE price IS NOT NULL AND column_name <> 'enginepower'
  AND rank <= if(column_name IN ('enginedisplacement', 'privod', 'rul', 'short_name'), 15, 10)
GROUP BY ALL
"""

PRICE_BOX_OUTLIERS = f"""
WITH {_RANKED}
SELECT sell_id, model_info, price, low_fence, high_fence,
       if(price < low_fence, 'low', 'high') AS side
FROM owned JOIN ranked ON column_name = 'model_info' AND category = model_info
WHERE price NOT BETWEEN low_fence AND high_fence
"""

# Substituting x = sqrt(df) tan(angle) turns the Student's t density into a power of the cosine.
# Integrate the tail with Simpson's rule over 1,000 intervals, truncating where it is negligible.
_TESTS = f"""
{_RANKED},
pairs AS (
    SELECT a.column_name, a.category AS category_a, b.category AS category_b, b.rank AS rank_b,
           a.size AS n_a, b.size AS n_b, n_a + n_b - 2 AS df,
           CASE WHEN a.squares + b.squares > 0 THEN (a.mean - b.mean)
                / sqrt((a.squares + b.squares) / df * (1 / n_a + 1 / n_b)) END AS t
    FROM ranked AS a JOIN ranked AS b ON a.column_name = b.column_name AND a.rank < b.rank),
angles AS (
    SELECT *, atan(abs(t) / sqrt(greatest(df, 1))) AS start,
           least(pi() / 2 - start, 8 / sqrt(greatest(df, 1))) / 1000 AS h
    FROM pairs),
tests AS NOT MATERIALIZED (
    SELECT *, CASE WHEN t IS NOT NULL THEN
        2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi()) * h / 3 * list_sum([
            if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * abs(cos(start + i * h)) ** (df - 1)
            FOR i IN range(1001)]) END AS p
    FROM angles)
"""

PAIRWISE_TTESTS = f"""
WITH {_TESTS}
SELECT column_name, category_a, category_b, n_a, n_b, df, t, if(p < 1e-9, 0, p) AS p_value
FROM tests WHERE column_name IN {COMPARED_CATEGORIES}
"""

# Skip the integral for pairs with |t| <= 1.6, which cannot be significant at any tested level.
SIGNIFICANCE_SCREEN = f"""
WITH {_TESTS},
least_p AS (
    SELECT column_name, min(p) FILTER (rank_b = 2) AS top_p, min(p) AS any_p
    FROM tests WHERE abs(t) > 1.6 GROUP BY ALL),
sizes AS (
    SELECT column_name, count(category) AS k, k * (k - 1) // 2 AS n_pairs
    FROM (SELECT unnest({list(_ALL_CATEGORIES)}) AS column_name)
    LEFT JOIN ranked USING (column_name) GROUP BY column_name)
SELECT column_name, alpha_percent, k AS n_categories, n_pairs,
       coalesce(top_p <= alpha_percent / 100 / n_pairs, false) AS top_pair_significant,
       coalesce(any_p <= alpha_percent / 100 / n_pairs, false) AS any_pair_significant
FROM (SELECT *, unnest([1, 5, 10]) AS alpha_percent FROM sizes)
LEFT JOIN least_p USING (column_name)
"""

_SECTIONS = {
    "table_profile": TABLE_PROFILE,
    "compare_profiles": COMPARE_PROFILES,
    "unseen_categories": UNSEEN_CATEGORIES,
    "numeric_profile": NUMERIC_PROFILE,
    "extreme_listings": EXTREME_LISTINGS,
    "step_histograms": STEP_HISTOGRAMS,
    "log_histograms": LOG_HISTOGRAMS,
    "paired_histograms": PAIRED_HISTOGRAMS,
    "correlation_matrix": CORRELATION_MATRIX,
    "price_box_stats": PRICE_BOX_STATS,
    "significance_screen": SIGNIFICANCE_SCREEN,
}

EXPLORATION_REPORT = " UNION ALL ".join(
    f"SELECT '{section}' AS section, count(*) AS n_rows FROM ({query})"
    for section, query in _SECTIONS.items()
)
