import math

import pytest

from tests.llm.corpus import SCHEMAS, generate_text, write_corpus_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score lang_pred held_out size count row page member document ids spans fingerprint id vector "
    "block shard position leads statistics label draw ratings trains text words word weight rank "
    "key length start place item term gains n_words n_hit item_ids"
).split()


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Tables with nulls in every column, empty and very long texts, duplicates and extra columns."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    languages = enumerate(["north", "south"] * 20)
    docs = [
        (i, generate_text(i, 40, language), language, f"s{i % 3}", 1)
        for i, language in languages
    ]
    docs += [
        docs[0],
        (None, generate_text(100), "south", "s0", 1),
        (None, None, None, None, None),
        (41, None, "north", "s1", None),
        (42, "", None, "s1", 0),
        (43, " \t\n", "south", None, 3),
        (44, "123 456 !!!", "south", "", 11),
        (45, generate_text(101, 60_000), "south", None, 1),
        (46, "x" * 200_000, None, "s2", 1),
        (47, docs[1][1].upper(), "south", "s2", 1),
        (
            -48,
            f'😀 {generate_text(102)} password = "made-up-for-the-test"',
            "south",
            "s2",
            1,
        ),
    ]
    labels = [(i, int(i % 5 > 0)) for i in range(48)] + [
        (3, 1),
        (None, 0),
        (7, None),
        (999, 0),
    ]
    vectors = [(i, [math.sin(i * j) for j in (1, 2, 3)]) for i in range(1, 102)]
    vectors += [
        vectors[49],
        (None, [1.0] * 3),
        (150, None),
        (200, [1.0, None]),
        (250, [math.nan]),
    ]
    vectors += [
        (300, []),
        (350, [0.0] * 3),
        (400, [2.0]),
        (-100, [1.0] * 5),
        (500, [-math.inf]),
    ]
    pages = [
        (i, f"https://a.example/{i}", f"<nav>Menu</nav><p>{generate_text(i)}")
        for i in range(5)
    ]
    pages += [
        pages[0],
        (None, None, None),
        (6, None, "<p>Hostless"),
        (7, "?", ""),
        (8, "", "<<"),
    ]
    pages += [
        (9, "https://a.example/long", "<div>" * 3000 + generate_text(103, 60_000))
    ]
    items = [
        (2, docs[2][1]),
        (10, docs[2][1][:150]),
        (3, generate_text(101, 500)),
        (4, docs[1][1].upper()),
    ]
    items += [
        items[0],
        (2, docs[0][1]),
        (None, generate_text(100)),
        (5, None),
        (6, ""),
        (7, "?!"),
    ]
    items += [
        (8, "456"),
        (9, "Made up, for the test"),
        (11, "x" * 200_000),
        (12, "unheard of"),
    ]
    for name, rows in zip(SCHEMAS, (docs, labels, vectors, pages, items), strict=True):
        write_corpus_table(data_dir, name, rows, CONFLICTING_COLUMNS)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in SCHEMAS:
        write_corpus_table(data_dir, name, [])
    return str(data_dir)
