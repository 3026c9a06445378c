"""DuckDB reference queries that the tests compare with the output of the evaluation jobs."""

from forecourt.operators.prices import BLEND_COLUMNS, MODELS
from forecourt.plans.evaluation import SEGMENTS
from forecourt.plans.preparation_sql import build_unpivot_sql
from forecourt.plans.pricing_sql import blends_sql, latest_prices_sql, rounded

LABELS = """
SELECT DISTINCT sell_id, price AS label, brand, model_info, productiondate
FROM train_listings WHERE isfinite(price) AND price <> 0
"""

ERROR_AGGREGATES = """
count(price - label) AS n_scored, count(*) - count(price - label) AS n_skipped,
avg(abs((price - label) / label)) AS mape, avg(abs(price - label)) AS mae,
sqrt(avg((price - label) ** 2)) AS rmse
"""

ERROR_METRICS = f"""
WITH latest AS ({latest_prices_sql("backtest_prices")})
SELECT model_name, form, {ERROR_AGGREGATES}
FROM (SELECT *, 'raw' AS form FROM latest
      UNION ALL SELECT * REPLACE ({rounded("price")} AS price), 'rounded' FROM latest)
LEFT JOIN ({LABELS}) USING (sell_id) GROUP BY ALL
"""

_MAPE = "count(*) AS n_scored, avg(abs(({} - label) / label)) AS mape"

BLEND_EVALUATION = f"""
WITH scored AS (
    FROM ({blends_sql("backtest_prices")}) JOIN ({LABELS}) USING (sell_id) WHERE blend_all IS NOT NULL)
{build_unpivot_sql("scored", (*MODELS, *BLEND_COLUMNS), "candidate", _MAPE)}
"""

ERROR_BY_SEGMENT = f"""
WITH scored AS (
    FROM ({latest_prices_sql("backtest_prices")}) JOIN ({LABELS}) USING (sell_id)
    WHERE price IS NOT NULL)
SELECT model_name, column_name, segment, count(*) AS n_scored,
       count(*) FILTER (price > label) AS n_over, avg(abs((price - label) / label)) AS mape
FROM ({build_unpivot_sql("scored", SEGMENTS, "column_name", "{}::VARCHAR AS segment", "*,")})
WHERE segment IS NOT NULL GROUP BY ALL
"""
