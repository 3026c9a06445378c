"""DuckDB reference queries for testing the photo jobs that use only simple arithmetic."""

from forecourt.operators.pictures import FILTER_INPUTS
from forecourt.plans.preparation_sql import ALL_LISTINGS, READABLE_PICTURES

MISSING_PHOTOS = f"""
SELECT DISTINCT sample, sell_id,
       if(sell_id IN (SELECT sell_id FROM photos), 'unreadable', 'absent') AS reason
FROM ({ALL_LISTINGS}) ANTI JOIN ({READABLE_PICTURES}) USING (sell_id)
"""

PHOTO_SIZES = f"""
SELECT height, width, channels, count(*) AS n_photos FROM ({READABLE_PICTURES}) GROUP BY ALL
"""

_CHANNEL_VALUES = f"""
SELECT sell_id, height, width, place // (width * channels) AS y, place // channels % width AS x,
       unnest(if(channels = 1, [0, 1, 2], [place % 3])) AS channel, ('0x' || digits)::INT AS value
FROM (SELECT sell_id, height, width, channels,
             unnest(regexp_extract_all(hex(pixels), '..')) AS digits,
             unnest(range(octet_length(pixels))) AS place
      FROM ({READABLE_PICTURES}))
"""

PHOTO_GRID_FEATURES = f"""
SELECT sell_id, (4 * y // height)::INT AS cell_row, (4 * x // width)::INT AS cell_col,
       (count(*) // 3)::INT AS n_pixels, avg(value) FILTER (channel = 0) AS mean_b,
       avg(value) FILTER (channel = 1) AS mean_g, avg(value) FILTER (channel = 2) AS mean_r
FROM ({_CHANNEL_VALUES}) GROUP BY ALL
"""

_TAPS = list(enumerate(FILTER_INPUTS))

_WINDOW_BYTES = ", ".join(
    f"lead(value, {tap // 9} * 3 * width + {tap % 9}) OVER picture AS byte_{tap}"
    for tap, _ in _TAPS
)
_TAP_WEIGHTS = ", ".join(
    f"coalesce(max(weight) FILTER (from_unit = '{unit}'), 0) AS weight_{tap}"
    for tap, unit in [*_TAPS, ("bias", "bias")]
)
_RESPONSE = " + ".join(f"weight_{tap} * byte_{tap} / 255" for tap, _ in _TAPS)

PHOTO_MODEL_FEATURES = f"""
WITH windows AS (
    SELECT sell_id, {_WINDOW_BYTES} FROM ({_CHANNEL_VALUES})
    WINDOW picture AS (PARTITION BY sell_id ORDER BY y, x, channel)
    QUALIFY channel = 0 AND y < height - 2 AND x < width - 2),
filters AS (
    SELECT to_unit AS feature, {_TAP_WEIGHTS}
    FROM model_weights WHERE model_name = 'photo' AND layer = 1 GROUP BY to_unit)
SELECT sell_id, feature, avg(greatest(weight_bias + {_RESPONSE}, 0)) AS activation
FROM windows, filters GROUP BY ALL
"""
