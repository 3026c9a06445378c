"""Statistical randomness tests for strings, implemented with native Spark expressions only.

Each string is interpreted in the narrowest matching encoding. Its symbols are then tested for
uniformity, runs above and below the alphabet's midpoint, and serial correlation.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    regexp_count,
    regexp_like,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from forecourt.llm.expressions import let

_BASE62 = ascii_uppercase + ascii_lowercase + digits
# (name, regex, alphabet) for each encoding. The first match is used.
# Single-case strings with no digits are treated as words and use the mixed-case alphabet.
ENCODINGS = (
    ("hex", "[0-9a-f]+", digits + "abcdef"),
    ("hex", "[0-9A-F]+", digits + "ABCDEF"),
    ("base32", "(?=.*[0-9])[A-Z2-7]+", ascii_uppercase + "234567"),
    ("base32", "(?=.*[0-9])[a-z2-7]+", ascii_lowercase + "234567"),
    ("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    ("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    ("base62", "[A-Za-z0-9]+", _BASE62),
    ("base64", "[A-Za-z0-9+/]+", _BASE62 + "+/"),
    ("base64url", "[A-Za-z0-9_-]+", _BASE62 + "-_"),
)
_CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[+/_-]")

# Approximate minimum chi-squared deviation from randomness per symbol for words, names and paths.
_STRUCTURE_PER_SYMBOL = 1.0
# Noncentrality cap: a deviation this large marks a string as non-random regardless of length.
_AMPLE_STRUCTURE = 64.0


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with the ``encoding``, each test statistic and the combined ``p_value``.

    ``classes`` is the chi-squared statistic over digits, lowercase, uppercase and symbols;
    ``uniformity``, ``runs`` and ``serial`` are z-scores. The null hypothesis is that the string is
    ordinary text: ``p_value`` is the probability that such text of the same length would look at
    least as random. Returns null if no encoding matches. ``token`` needs at least two characters.
    """
    matches = [
        when(token.rlike(rf"\A{pattern}\z"), array(lit(name), lit(alphabet)))
        for name, pattern, alphabet in ENCODINGS
    ]
    return let(
        coalesce(*matches),
        lambda match: when(
            match.isNotNull(), _run_encoding_tests(token, match[0], match[1])
        ),
    )


def benjamini_hochberg(tests: Column, fdr: float) -> Column:
    """Return the tests significant under weighted Benjamini-Hochberg at a false discovery rate.

    ``tests`` must be bound by :func:`let` to an array of structs with ``p_value`` and ``weight``.
    """

    def filter_significant(total_weight: Column) -> Column:
        def adjust(test: Column) -> Column:
            return test["p_value"] * total_weight / test["weight"]

        sorted_p_values = sort_array(transform(tests, adjust))
        max_significant = array_max(
            F.filter(sorted_p_values, lambda p, i: p <= fdr * (i + 1))
        )
        return let(
            max_significant,
            lambda cutoff: F.filter(tests, lambda t: adjust(t) <= cutoff),
        )

    return let(_array_sum(transform(tests, lambda t: t["weight"])), filter_significant)


def _run_encoding_tests(token: Column, encoding: Column, alphabet: Column) -> Column:
    base = F.length(alphabet)
    centred = transform(split(token, ""), lambda c: instr(alphabet, c) - (base + 1) / 2)
    chi_squared, dof = _class_chi_squared(token, alphabet)
    results = let(
        centred,
        lambda values: struct(
            encoding.alias("encoding"),
            chi_squared.alias("classes"),
            _uniformity_z_score(token, alphabet).alias("uniformity"),
            _neighbour_z_score(values, lambda a, b: -signum(a * b)).alias("runs"),
            _neighbour_z_score(
                values, lambda a, b: a * b * 12 / (base * base - 1)
            ).alias("serial"),
        ),
    )

    def add_p_value(tests: Column) -> Column:
        # The runs and serial scores have correlation -3/4, so use only the serial score's residual.
        serial = (tests["serial"] + 0.75 * tests["runs"]) ** 2 / (1 - 0.75**2)
        statistic = (
            tests["classes"] + tests["uniformity"] ** 2 + tests["runs"] ** 2 + serial
        )
        noncentrality = least(
            F.length(token) * _STRUCTURE_PER_SYMBOL, lit(_AMPLE_STRUCTURE)
        )
        return tests.withField(
            "p_value", _noncentral_cdf(statistic, dof + 3, noncentrality)
        )

    return let(results, add_p_value)


def _class_chi_squared(token: Column, alphabet: Column) -> tuple[Column, Column]:
    """Return chi-squared over the alphabet's character classes, and its degrees of freedom."""
    classes = F.filter(
        lit(list(_CHARACTER_CLASSES)), lambda c: regexp_like(alphabet, c)
    )

    def compute_term(pattern: Column) -> Column:
        expected = (
            regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return (regexp_count(token, pattern) - expected) ** 2 / expected

    return _array_sum(transform(classes, compute_term)), size(classes) - 1


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return chi-squared over all symbols as a z-score, using the Wilson-Hilferty transform."""
    length, base = F.length(token), F.length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda c: length - F.length(replace(token, c))
    )
    statistic = _array_sum(transform(counts, lambda n: n**2)) * base / length - length
    return _cube_root_score(statistic / (base - 1), base - 1)


def _neighbour_z_score(values: Column, term_fn) -> Column:
    """Return the z-score of a sum over adjacent pairs. Terms must have mean 0 and variance 1."""
    n_pairs = size(values) - 1
    terms = zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term_fn)
    return _array_sum(terms) / sqrt(n_pairs)


def _noncentral_cdf(statistic: Column, dof: Column, noncentrality: Column) -> Column:
    """Approximate the noncentral chi-squared CDF using Patnaik's method."""
    mean = dof + noncentrality
    z_score = _cube_root_score(statistic / mean, mean**2 / (mean + noncentrality))
    # Page's logistic approximation of the normal CDF.
    return let(z_score, lambda z: 1 / (1 + exp(-1.5976 * z - 0.070566 * z**3)))


def _cube_root_score(ratio: Column, dof: Column) -> Column:
    return let(2 / (9 * dof), lambda v: (cbrt(ratio) - 1 + v) / sqrt(v))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
