"""DuckDB reference queries that the tests compare with the output of the description jobs."""

from forecourt.plans.preparation_sql import ALL_LISTINGS, SPLIT, lower_case

_WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

# Number the rows in (sample, sell_id) order so that duplicate listings remain distinct.
LINES_CTE = f"""
lines AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY sample, sell_id) AS line, sample, sell_id, vladelzy,
           coalesce(description, '') AS text
    FROM ({ALL_LISTINGS}))
"""


def build_word_rank_ctes(table: str, fitted_on: str = "true") -> str:
    """Build the ``<table>_words``, ``<table>_ranks`` and ``<table>_ids`` CTEs for a text table."""
    return rf"""
    {table}_words AS (
        SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT line, regexp_extract_all(
                  {lower_case("text")}, '(?:''|[^ \t\n[:punct:]])+') AS words FROM {table})),
    {table}_ranks AS (
        SELECT word, count(*) AS n, count(DISTINCT line) AS n_docs,
               row_number() OVER (ORDER BY count(*) DESC, min((line, place))) AS rank
        FROM {table}_words JOIN lines USING (line) WHERE {fitted_on} GROUP BY word),
    {table}_ids AS (
        SELECT line, sample, sell_id, vladelzy, count(word)::INT AS n_words,
               count(*) FILTER (rank < 100000)::INT AS n_ids,
               list_concat(repeat([0], 256),
                           list(rank::INT ORDER BY place) FILTER (rank < 100000))[-256:] AS ids
        FROM lines LEFT JOIN {table}_words USING (line) LEFT JOIN {table}_ranks USING (word)
        GROUP BY line, sample, sell_id, vladelzy)
    """


_NORMALIZED_CTES = rf"""
{LINES_CTE},
normalized AS (
    SELECT line, trim(regexp_replace({lower_case("spaced")}, ' +', ' ', 'g'), ' ') AS normalized
    FROM (SELECT line, regexp_replace(text, '[0-9]|[^\pL\pN_{_WHITE_SPACE}]', ' ', 'g') AS spaced
          FROM lines)),
characters AS (
    SELECT line, unnest(parts) AS c, generate_subscripts(parts, 1) AS place
    FROM (SELECT line, string_split(normalized, '') AS parts FROM normalized)),
squeezed AS (
    SELECT line, string_agg(c, '' ORDER BY place) AS squeezed
    FROM (SELECT * FROM characters WINDOW own AS (PARTITION BY line ORDER BY place)
          QUALIFY (c <> chr(10) AND c = lag(c) OVER own
                   AND (c = lag(c, 2) OVER own OR c = lead(c) OVER own)) IS NOT TRUE)
    GROUP BY line)
"""

NORMALIZE_DESCRIPTIONS = f"""
WITH {_NORMALIZED_CTES}
SELECT sample, sell_id, normalized, coalesce(squeezed, '') AS squeezed
FROM lines JOIN normalized USING (line) LEFT JOIN squeezed USING (line)
"""

_LEMMATIZED_CTES = f"""
{_NORMALIZED_CTES},
pieces AS (
    SELECT line, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT line, regexp_split_to_array(squeezed, '[{_WHITE_SPACE}]') AS parts FROM squeezed)),
kept AS (
    SELECT line, place, word, coalesce(lemma, word) AS lemma
    FROM pieces LEFT JOIN (
        SELECT word, first(lemma ORDER BY choice, lemma) AS lemma FROM lemmas GROUP BY word
    ) USING (word)
    WHERE length(word) >= 3 AND word NOT IN (SELECT word FROM stopwords)),
lemmatized AS (
    SELECT line, sample, sell_id, count(word)::INT AS n_words,
           coalesce(string_agg(word, ' ' ORDER BY place), '') AS kept_text,
           coalesce(string_agg(lemma, ' ' ORDER BY place), '') AS text
    FROM lines LEFT JOIN kept USING (line) GROUP BY line, sample, sell_id),
{build_word_rank_ctes("lemmatized")},
out_of_band AS (
    SELECT word, n, rank, if(rank < 100, 'common', 'rare') AS band
    FROM lemmatized_ranks WHERE rank NOT BETWEEN 100 AND 5000),
spaced AS (
    SELECT line, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT line, regexp_extract_all(text, '[^ ]+') AS parts FROM lemmatized)),
cleaned AS (
    SELECT line, sample, sell_id, count(word)::INT AS n_words,
           coalesce(string_agg(word, ' ' ORDER BY place), '') AS text
    FROM lines LEFT JOIN (FROM spaced ANTI JOIN out_of_band USING (word)) USING (line)
    GROUP BY line, sample, sell_id)
"""

LEMMATIZE_DESCRIPTIONS = f"""
WITH {_LEMMATIZED_CTES} SELECT sample, sell_id, kept_text, text AS lemma_text, n_words FROM lemmatized
"""

OUT_OF_BAND_WORDS = f"WITH {_LEMMATIZED_CTES} SELECT * FROM out_of_band"

CLEAN_CORPUS = f"""
WITH {_LEMMATIZED_CTES} SELECT sample, sell_id, text AS clean_text, n_words FROM cleaned
"""

CLEAN_SEQUENCES = f"""
WITH {_LEMMATIZED_CTES}, {build_word_rank_ctes("cleaned")}
SELECT {SPLIT} AS split, sell_id, n_ids, ids FROM cleaned_ids WHERE vladelzy IS NOT NULL
"""

VOCABULARY = (
    f"WITH {LINES_CTE}, {build_word_rank_ctes('lines')} SELECT * FROM lines_ranks"
)

DESCRIPTION_SEQUENCES = f"""
WITH {LINES_CTE}, {build_word_rank_ctes("lines")} SELECT sample, sell_id, n_ids, ids FROM lines_ids
"""

VOCABULARY_COVERAGE = f"""
WITH {LINES_CTE}, {build_word_rank_ctes("lines")},
caps AS (SELECT sample, unnest([1000, 5000, 100000]) AS cap FROM (SELECT unnest([0, 1]) AS sample)),
per_line AS (
    SELECT sample, cap, line, count(word) AS words, count(*) FILTER (rank < cap) AS kept
    FROM caps LEFT JOIN lines USING (sample)
    LEFT JOIN lines_words USING (line) LEFT JOIN lines_ranks USING (word) GROUP BY ALL)
SELECT sample, cap, sum(words)::BIGINT AS n_words, sum(kept)::BIGINT AS n_kept,
       sum(least(kept, 256))::BIGINT AS n_encoded,
       count(line) FILTER (kept = 0) AS n_empty, count(line) FILTER (kept > 256) AS n_cut
FROM per_line GROUP BY ALL
"""
