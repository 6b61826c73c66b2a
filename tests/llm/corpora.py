"""Small test corpora. All text is synthetic."""

import random
import re

from tests.support import make_df

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=60):
    """Generate sentences of random pseudo-words, up to three sentences per line."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        ends_sentence = i % 12 == 11 or i == num_words - 1
        words.append((word.title() if i % 12 == 0 else word) + "." * ends_sentence)
    return "\n".join(" ".join(words[i : i + 36]) for i in range(0, num_words, 36))


def documents(spark, texts, sources=("web",)):
    """Build a documents DataFrame, using each text's index as its ID unless given as (id, text)."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    records = [
        (doc_id, text, "en", sources[i % len(sources)], len(text or ""))
        for i, (doc_id, text) in enumerate(pairs)
    ]
    return make_df(spark, DOCUMENTS_DDL, records)


# Nulls in every column, blank texts, duplicate rows and IDs, and a very long text.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web", 1),
    (2, None, None, None, None),
    (3, "", "en", "web", 0),
    (4, " \t\r\n", "en", None, 4),
    (None, generate_text(2), "de", "books", 2),
    (5, generate_text(3, 100), "en", "web", 3),
    (5, generate_text(3, 100), "en", "web", 3),
    (5, generate_text(4), None, "", None),
    (6, "Ünï cödé 漢字 \U0001f600 \x00 " + generate_text(5), "fr", "wéb", 5),
    (2**62, generate_text(6, 60_000), "en", "books", 6),
    (None, None, None, None, None),
]

# Column names that the operators use internally but never return.
INTERMEDIATE_COLUMNS = """
    key row data facts found scores views vector raw level features label prediction probability
    draw band weight digest shard pool content metadata
""".split()


def make_edge_case_documents(spark, *result_columns):
    """Build a DataFrame of `EDGE_CASE_ROWS` plus `INTERMEDIATE_COLUMNS` and `result_columns`."""
    extra_columns = (
        f"'mine' AS {name}" for name in (*INTERMEDIATE_COLUMNS, *result_columns)
    )
    return make_df(spark, DOCUMENTS_DDL, EDGE_CASE_ROWS).selectExpr("*", *extra_columns)


def assert_input_preserved(result):
    """Assert that every edge-case row keeps its document columns and `INTERMEDIATE_COLUMNS` values."""
    input_columns = [field.split()[0] for field in DOCUMENTS_DDL.split(", ")]
    actual = [
        tuple(row)
        for row in result.select(*input_columns, *INTERMEDIATE_COLUMNS).collect()
    ]
    expected = [(*row, *["mine"] * len(INTERMEDIATE_COLUMNS)) for row in EDGE_CASE_ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert len(set(result.columns)) == len(result.columns)
