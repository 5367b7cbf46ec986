"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th the ing er an wh sh ou ly ed".split(),
    "de": "sch ein ung keit ü ver lich tz pf ie".split(),
    "fr": "eau é oi ment que elle aux ç ê eux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    "12345 !!!",
    "it's they'LL  we've\n\n  x\u00a0y\u2003z\u0085\x1c end  ",
    "İstanbul ΣΟΦΟΣ e\u0301 \u0301 ǅ 日本語のテキスト 🙂🙂 \x00 \ufeff",
    "tab\tand\r\nbreaks\n\n\nhere",
    "a" * 5_000,
    "long text " * 40_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "guess score kept rows keep_id fingerprint text_sha256 component_id document stretches "
    "partition size words ids start length offset toxic draw count gram normalized _key _salt"
).split()


def generate_text(language, num_words, seed):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark, texts, lang="en", source="web"):
    """Create a documents DataFrame from texts or ``(id, text[, lang[, source]])`` tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    rows = [
        (*row, *(lang, source)[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def collect_doc_ids(df):
    return sorted(
        (row.doc_id for row in df.collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
