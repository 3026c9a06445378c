"""DuckDB reference queries that the tests compare with the preparation jobs' output."""

from forecourt.operators.cleaning import CATEGORY_FEATURES, CLEAN_COLUMNS
from forecourt.operators.encoding import NUMERIC_FEATURES
from forecourt.sources.tables import LISTING_COLUMNS


def build_unpivot_sql(
    table: str, columns, name_col: str, value_expr: str, id_cols: str = ""
) -> str:
    """Build SQL that unpivots ``columns``; ``value_expr`` may use ``{}`` for the column name."""
    return " UNION ALL ".join(
        f"SELECT {id_cols} '{name}' AS {name_col}, {value_expr.format(name)} FROM {table}"
        for name in columns
    )


SHUFFLE_KEY = "md5('42:' || sell_id)"
IS_HOLDOUT = f"('0x' || substr({SHUFFLE_KEY}, 1, 8))::BIGINT % 100 < 13"
SPLIT = f"CASE WHEN sample = 0 THEN 'score' WHEN {IS_HOLDOUT} THEN 'holdout' ELSE 'train' END"
FINITE_PRICE = "CASE WHEN isfinite(price) THEN price END"

READABLE_PICTURES = """
SELECT DISTINCT * FROM photos
WHERE height >= 1 AND width >= 1 AND channels IN (1, 3)
  AND octet_length(pixels) = height::HUGEINT * width * channels
"""

ALL_LISTINGS = """
SELECT 1 AS sample, * FROM train_listings UNION ALL BY NAME SELECT 0 AS sample, * FROM test_listings
"""

_POWER_TEXT = "trim(left(enginepower, -4), ' ')"
_DISPLACEMENT = (
    "if(enginedisplacement = 'undefined LTR', '0.0 LTR', enginedisplacement)"
)
_LITRES_TEXT = f"trim(left({_DISPLACEMENT}, -4), ' ')"
_OWNERSHIP_NUMBER_TEMPLATE = (
    "TRY_CAST(regexp_extract_all(vladenie, '[0-9]+')[{}] AS BIGINT)::HUGEINT"
)

PARSED_FIELDS = rf"""
CASE WHEN regexp_full_match({_POWER_TEXT}, '[0-9]{{1,9}}') THEN {_POWER_TEXT}::INT END AS power,
CASE WHEN regexp_full_match({_LITRES_TEXT}, '[0-9]{{1,9}}(\.[0-9]+)?')
     THEN {_LITRES_TEXT}::DOUBLE END AS litres,
TRY_CAST(CASE WHEN vladenie IS NULL THEN 0
              WHEN length(vladenie) - length(replace(vladenie, 'и', '')) = 1
                  THEN 12 * {_OWNERSHIP_NUMBER_TEMPLATE.format(1)} + {_OWNERSHIP_NUMBER_TEMPLATE.format(2)}
              WHEN contains(vladenie, 'мес') THEN {_OWNERSHIP_NUMBER_TEMPLATE.format(1)}
              ELSE 12 * {_OWNERSHIP_NUMBER_TEMPLATE.format(1)} END AS INT) AS months,
(vladenie IS NOT NULL)::INT AS has_ownership,
CASE WHEN regexp_matches(name, ' [0-9]\.[0-9]')
         THEN regexp_split_to_array(name, ' [0-9]\.[0-9]')[1]
     WHEN regexp_matches(name, '[0-9]\.[0-9]') THEN 'no_val'
     ELSE string_split(name, ' AT')[1] END || if(contains(name, '4WD'), ' 4WD', '') AS short_name
"""

DERIVED_NUMBERS = """
CASE WHEN modeldate >= 0 THEN sqrt(modeldate) END AS sqrt_modeldate,
CASE WHEN mileage > -1 THEN ln(1 + mileage::DOUBLE) END AS log_mileage,
CASE WHEN modeldate < 2020 THEN ln(2020 - modeldate::DOUBLE) END AS log_modeldate,
CASE WHEN productiondate > -1 THEN ln(1 + productiondate::DOUBLE) END AS log_productiondate
"""

PARSED_LISTINGS = f"SELECT *, {PARSED_FIELDS} FROM ({ALL_LISTINGS})"

OWNERSHIP_MONTHS = (
    f"SELECT sample, sell_id, months, has_ownership FROM ({PARSED_LISTINGS})"
)
ENGINE_SPECS = f"SELECT sample, sell_id, power, litres FROM ({PARSED_LISTINGS})"
SHORT_NAMES = f"SELECT sample, sell_id, short_name FROM ({PARSED_LISTINGS})"

UNION_TAGGED = f"""
SELECT * REPLACE (
    CASE WHEN mileage = max(mileage) OVER (PARTITION BY sample)
         THEN if(sample = 1, 99999, 100000) ELSE mileage END AS mileage,
    if(sample = 0, 0, {FINITE_PRICE}) AS price)
FROM (SELECT sample, {", ".join(LISTING_COLUMNS)} FROM ({ALL_LISTINGS}))
"""

CLEAN_LISTINGS = f"""
SELECT {", ".join(CLEAN_COLUMNS)}
FROM (SELECT *, {PARSED_FIELDS}, {DERIVED_NUMBERS} FROM ({UNION_TAGGED}))
WHERE vladelzy IS NOT NULL
"""

LISTING_VALIDATION = f"""
SELECT DISTINCT * FROM (
    SELECT sample, sell_id, unnest([
        CASE WHEN vladelzy IS NULL THEN 'no_owners' END,
        CASE WHEN name IS NULL THEN 'no_name' END,
        CASE WHEN description IS NULL THEN 'no_description' END,
        CASE WHEN power IS NULL THEN 'bad_power' END,
        CASE WHEN litres IS NULL THEN 'bad_litres' END,
        CASE WHEN months IS NULL THEN 'bad_ownership' END,
        CASE WHEN coalesce(mileage, -1) < 0 THEN 'bad_mileage' END,
        CASE WHEN coalesce(productiondate, -1) < 0 THEN 'bad_productiondate' END,
        CASE WHEN coalesce(modeldate, -1) NOT BETWEEN 0 AND 2019 THEN 'bad_modeldate' END,
        CASE WHEN sample = 1 AND coalesce({FINITE_PRICE}, 0) <= 0 THEN 'bad_price' END,
        CASE WHEN pixels IS NULL THEN 'no_photo' END]) AS problem
    FROM ({PARSED_LISTINGS}) LEFT JOIN ({READABLE_PICTURES}) USING (sell_id))
WHERE problem IS NOT NULL
"""

_TRANSLITERATION_TEMPLATE = """
translate(
    replace(replace(replace(replace(replace(replace(replace(
        {}, 'ж', 'zh'), 'х', 'kh'), 'ч', 'ch'), 'ш', 'sh'), 'щ', 'sh'), 'ю', 'yu'), 'я', 'ya'),
    'абвгдеёзийклмнопрстуфцыэъь', 'abvgdeezijklmnoprstufzye')
"""


def lower_case(expr: str) -> str:
    """Build SQL for full Unicode lower-casing; DuckDB lacks the dotted I and final sigma rules."""
    cased = r"\p{Lu}\p{Ll}"
    dotted = f"replace({expr}, 'İ', 'i̇')"
    return (
        rf"lower(regexp_replace({dotted}, '([{cased}])Σ([^{cased}]|$)', '\1ς\2', 'g'))"
    )


def _transliterate_column(name: str) -> str:
    return (
        _TRANSLITERATION_TEMPLATE.format(lower_case(f"translate({name}, 'ЪЬ', '__')"))
        + f" AS {name}"
    )


TRANSLITERATE_TEXT = f"""
SELECT sell_id, {", ".join(map(_transliterate_column, ("bodytype", "color", "pts", "description")))}
FROM train_listings
"""

_MEDIAN_FILL_COLUMNS = (
    "mileage",
    "modeldate",
    "numberofdoors",
    "productiondate",
    "price",
)

MEDIAN_FILL = f"""
SELECT sell_id,
       {", ".join(map("coalesce({0}, median({0}::DOUBLE) OVER ()) AS {0}".format, _MEDIAN_FILL_COLUMNS))},
       {" + ".join(f"({name} IS NULL)::INT" for name in _MEDIAN_FILL_COLUMNS)} AS n_missing
FROM (SELECT * REPLACE ({FINITE_PRICE} AS price) FROM train_listings)
"""

OWNED_LISTING_NUMBERS = f"""
SELECT mileage, modeldate, productiondate, months FROM ({PARSED_LISTINGS})
WHERE sample = 1 AND vladelzy IS NOT NULL AND months > 0
"""

FIRST_LISTINGS = f"""
SELECT sell_id, vladenie, months FROM ({PARSED_LISTINGS}) WHERE sample = 1 ORDER BY sell_id LIMIT 3
"""

SAMPLE_LISTINGS = f"""
SELECT sell_id, row_number() OVER (ORDER BY {SHUFFLE_KEY}, sell_id)::INT AS draw,
       price, height, width
FROM (SELECT DISTINCT sell_id, price FROM train_listings)
LEFT JOIN ({READABLE_PICTURES}) USING (sell_id)
QUALIFY draw <= 9
"""

HOLDOUT_SPLIT = f"""
SELECT sell_id, price, if({IS_HOLDOUT}, 'holdout', 'train') AS split FROM train_listings
"""

EXACT_HOLDOUT_SPLIT = f"""
SELECT sell_id, row_number() OVER (ORDER BY {SHUFFLE_KEY}, sell_id) AS place,
       if(place <= (13 * count(*) OVER () + 99) // 100, 'holdout', 'train') AS split
FROM (SELECT DISTINCT sell_id FROM train_listings)
"""

_MOMENTS = "count({0}) AS n, avg({0}) AS mean, stddev_pop({0}) AS stddev"

SCALER_STATISTICS = f"""
WITH clean AS ({CLEAN_LISTINGS})
{build_unpivot_sql("clean", NUMERIC_FEATURES, "feature", _MOMENTS)}
"""

_FITTED_ONE_HOT_LAYOUT = f"""
SELECT (row_number() OVER (ORDER BY column_name, category NULLS FIRST) - 1)::INT AS slot,
       column_name, category, count(*) AS n
FROM ({build_unpivot_sql("fitted", CATEGORY_FEATURES, "column_name", "{} AS category")})
GROUP BY column_name, category
"""

ONE_HOT_LAYOUT = f"WITH fitted AS ({CLEAN_LISTINGS}) {_FITTED_ONE_HOT_LAYOUT}"

LABEL_ENCODE = f"""
WITH clean AS ({CLEAN_LISTINGS}),
cells AS (
    {build_unpivot_sql("clean", CATEGORY_FEATURES, "column_name", "{} AS category", "sample, sell_id,")}),
coded AS (
    SELECT *, if(category IS NULL, -1,
        dense_rank() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INT AS code
    FROM cells)
SELECT sample, sell_id, column_name, code,
       coalesce((code - avg(code) OVER own) / nullif(stddev_pop(code) OVER own, 0), 0) AS scaled
FROM coded WINDOW own AS (PARTITION BY column_name)
"""

_Z_SCORE = """
coalesce(({0} - (SELECT avg({0}) FROM fitted))
         / (SELECT CASE WHEN min({0}) < max({0}) THEN stddev_pop({0}) END FROM fitted), 0) AS z_{0}
"""
_ONE_HOT_INDEX = """
(SELECT slot FROM layout WHERE column_name = '{0}' AND category IS NOT DISTINCT FROM clean.{0})
"""


def _training_sets_sql(fit_condition: str) -> str:
    return f"""
    WITH clean AS (SELECT *, {SPLIT} AS split FROM ({CLEAN_LISTINGS})),
    fitted AS (SELECT * FROM clean WHERE {fit_condition}),
    layout AS ({_FITTED_ONE_HOT_LAYOUT})
    SELECT * REPLACE (list_sort(list_distinct(hot_slots)) AS hot_slots) FROM (
        SELECT split, sell_id, if(sample = 1, price, NULL) AS price,
               {", ".join(map(_Z_SCORE.format, NUMERIC_FEATURES))},
               has_ownership, [{", ".join(map(_ONE_HOT_INDEX.format, CATEGORY_FEATURES))}] AS hot_slots
        FROM clean)
    """


TRAINING_SETS = _training_sets_sql("true")
TRAINING_SETS_TRAIN_FIT = _training_sets_sql("split = 'train'")
