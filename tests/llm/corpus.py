"""Helpers for building small test corpora. All text, languages and secrets are synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources.tables import create_small_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
SYLLABLES = {
    "north": ["sk", "ul", "bjo", "rn", "vik", "ha", "og"],
    "south": ["ma", "ri", "po", "sa", "cion", "el", "que"],
    "east": ["жи", "ко", "ва", "ст", "ры", "не", "по"],
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=60, language="south"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(generated_words).capitalize() + "."


def words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def terms(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def items(spark, texts):
    return create_small_df(spark, enumerate(texts), SCHEMAS["benchmark"])


def documents(spark, texts):
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def write_corpus_table(data_dir, name, rows, extra_columns=()):
    """Write tuples to a Parquet corpus table, adding missing ``extra_columns`` as strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in extra_columns:
        if column not in table.column_names:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def assert_jvm_only(plan):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
