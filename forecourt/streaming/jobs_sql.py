"""DuckDB reference queries that the tests compare with the streaming jobs' final tables."""

from forecourt.operators.prices import MODELS
from forecourt.plans.descriptions_sql import LINES_CTE, build_word_rank_ctes
from forecourt.plans.evaluation_sql import ERROR_AGGREGATES, LABELS
from forecourt.plans.exploration_sql import TEXT_CELLS
from forecourt.plans.preparation_sql import FINITE_PRICE, PARSED_FIELDS
from forecourt.plans.pricing_sql import (
    GROUP_MEDIANS,
    STORED_NETWORK_SCORING,
    blends_sql,
)

STREAM_LISTING_STORE = f"""
SELECT DISTINCT sell_id, model_info, productiondate, mileage, {FINITE_PRICE} AS price,
       {PARSED_FIELDS}
FROM train_listings WHERE vladelzy IS NOT NULL
"""

STREAM_BASELINE_SCORING = f"""
SELECT sell_id, floor(median_price / 1000) * 1000 AS price, coalesce(n, 0) AS n_comparable
FROM test_listings LEFT JOIN ({GROUP_MEDIANS}) USING (model_info, productiondate)
"""

STREAM_NETWORK_SCORING = STORED_NETWORK_SCORING

STREAM_DESCRIPTION_SEQUENCES = f"""
WITH {LINES_CTE}, {build_word_rank_ctes("lines", fitted_on="sample = 1")}
SELECT sell_id, n_words - n_ids AS n_dropped, ids FROM lines_ids WHERE sample = 0
"""

STREAM_UNSEEN_CATEGORIES = f"""
SELECT column_name, category, count(*) AS n_rows, min(sell_id) AS least_sell_id
FROM ({TEXT_CELLS}) GROUP BY ALL HAVING max(sample) = 0
"""

STREAM_BLEND = f"""
SELECT sell_id, list_count([trees, dense, text, multimodal])::INT AS n_models, blend_all, blend_nets
FROM ({blends_sql(f"(FROM submitted_prices WHERE model_name IN {MODELS})")})
"""

STREAM_ERROR_METRICS = f"""
SELECT model_name, make_timestamp(epoch_us(written_at))::DATE AS day, {ERROR_AGGREGATES}
FROM (SELECT * REPLACE ({FINITE_PRICE} AS price) FROM backtest_prices)
LEFT JOIN ({LABELS}) USING (sell_id) GROUP BY ALL
"""
