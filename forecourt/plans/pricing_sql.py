"""What the pricing jobs return, stated in DuckDB SQL. The tests compare the two."""

from forecourt.models.stored_network import NUMERIC_INPUTS
from forecourt.operators.cleaning import CATEGORY_FEATURES
from forecourt.operators.prices import MODELS
from forecourt.plans.preparation_sql import (
    DERIVED_NUMBERS,
    FINITE_PRICE,
    IS_HOLDOUT,
    PARSED_FIELDS,
    build_unpivot_sql,
)


def rounded(price: str) -> str:
    """A price to the nearest 10,000, ties to even."""
    return f"(round_even({price} / 10000, 0) * 10000)"


def _group_medians_sql(listings: str) -> str:
    return f"""
    SELECT model_info, productiondate, count(*) AS n, median(price) AS median_price FROM {listings}
    WHERE model_info IS NOT NULL AND productiondate IS NOT NULL AND isfinite(price) GROUP BY ALL
    """


def _baseline_predictions_sql(training: str, scoring: str) -> str:
    return f"""
    SELECT *, median_price IS NOT NULL AS matched,
           floor(coalesce(median_price, median(median_price) OVER ()) / 1000) * 1000 AS prediction
    FROM {scoring} LEFT JOIN ({_group_medians_sql(training)}) USING (model_info, productiondate)
    """


GROUP_MEDIANS = _group_medians_sql("train_listings")

_HOLDOUT_PREDICTIONS = _baseline_predictions_sql(
    f"(FROM train_listings WHERE NOT {IS_HOLDOUT})",
    f"(FROM train_listings WHERE {IS_HOLDOUT})",
)

BASELINE_HOLDOUT_MAPE = f"""
SELECT count(*) AS n_holdout, count(*) FILTER (NOT matched) AS n_fallback,
       count(miss) AS n_scored, avg(miss) AS mape
FROM (SELECT matched, abs((prediction - price) / nullif({FINITE_PRICE}, 0)) AS miss
      FROM ({_HOLDOUT_PREDICTIONS}))
"""

BASELINE_SUBMISSION = f"""
SELECT sell_id, prediction AS price, coalesce(matched, false) AS matched
FROM submission_template
LEFT JOIN ({_baseline_predictions_sql("train_listings", "test_listings")}) USING (sell_id)
"""


def latest_prices_sql(lines: str) -> str:
    """Each model's latest price per listing."""
    return f"""
    SELECT DISTINCT ON (model_name, sell_id) model_name, sell_id, price
    FROM (SELECT * REPLACE ({FINITE_PRICE} AS price) FROM {lines})
    ORDER BY model_name, sell_id, written_at DESC, price DESC NULLS LAST
    """


def blends_sql(lines: str) -> str:
    """Each listing's current prices and blends, one column each."""
    return f"""
    SELECT *, (trees + dense + text + multimodal) / 4 AS blend_all,
           (dense + text + multimodal) / 3 AS blend_nets,
           ({" + ".join(map(rounded, MODELS))}) / 4 AS blend_all_rounded,
           ({" + ".join(map(rounded, MODELS[1:]))}) / 3 AS blend_nets_rounded
    FROM (PIVOT ({latest_prices_sql(lines)}) ON model_name IN {MODELS} USING max(price))
    """


EXPORT_SUBMISSIONS = f"""
SELECT model_name, sell_id, price, {rounded("price")} AS rounded
FROM (SELECT unnest({list(MODELS)}) AS model_name, sell_id FROM submission_template)
LEFT JOIN ({latest_prices_sql("submitted_prices")}) USING (model_name, sell_id)
"""

BLEND_SUBMISSIONS = f"""
SELECT sell_id, blend_all, blend_nets, blend_all_rounded, blend_nets_rounded
FROM submission_template LEFT JOIN ({blends_sql("submitted_prices")}) USING (sell_id)
"""

SUBMISSION_PACKAGE = f"""
SELECT name || '.csv' AS file_name, line_number, sell_id, price
FROM (
    SELECT row_number() OVER (ORDER BY sell_id) + 1 AS line_number, *,
           {", ".join(f"{rounded(model)} AS {model}_rounded" for model in MODELS)}
    FROM (SELECT sell_id FROM submission_template)
    LEFT JOIN ({blends_sql("submitted_prices")}) USING (sell_id))
UNPIVOT INCLUDE NULLS (price FOR name IN (COLUMNS(* EXCLUDE (line_number, sell_id))))
"""

_LAYER = """
layer_{0} AS (
    SELECT sell_id, to_unit AS unit, {2} AS value
    FROM (FROM layer_{1} UNION ALL SELECT sell_id, 'bias', 1 FROM test_listings)
    JOIN weights ON layer = {0} AND from_unit = unit GROUP BY sell_id, to_unit)
"""

STORED_NETWORK_SCORING = f"""
WITH weights AS (FROM model_weights WHERE model_name = 'price'),
parsed AS (SELECT *, {PARSED_FIELDS}, {DERIVED_NUMBERS} FROM test_listings),
scaling AS (
    SELECT from_unit AS unit, max(weight) FILTER (to_unit = 'centre') AS centre,
           max(weight) FILTER (to_unit = 'spread') AS spread
    FROM weights WHERE layer = 0 GROUP BY ALL),
layer_0 AS (
    SELECT sell_id, unit, coalesce((number - centre) / nullif(spread, 0), 0) AS value
    FROM ({build_unpivot_sql("parsed", NUMERIC_INPUTS, "unit", "{}::DOUBLE AS number", "sell_id,")})
    JOIN scaling USING (unit)
    UNION ALL SELECT sell_id, prefix || '=' || category, 1
    FROM ({build_unpivot_sql("parsed", CATEGORY_FEATURES, "prefix", "{} AS category", "sell_id,")})),
{_LAYER.format(1, 0, "greatest(sum(weight * value), 0)")},
{_LAYER.format(2, 1, "greatest(sum(weight * value), 0)")},
{_LAYER.format(3, 2, "sum(weight * value)")}
SELECT sell_id, coalesce(value, 0) AS prediction, {rounded("prediction")} AS rounded
FROM test_listings LEFT JOIN (FROM layer_3 WHERE unit = 'price') USING (sell_id)
"""
