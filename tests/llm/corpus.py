"""Small synthetic test corpora and reference implementations of shared text rules."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "ho"],
    "bb": ["bré", "ug", "olf", "ixt", "wyd", "ça"],
}

# Null, empty and blank texts, plus unusual whitespace. Only ASCII whitespace separates words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO",
    "É\xa0é\u2003x\x0by\x0cz\x1c\x85 \U0001f600\0",
]

# Names that operators use for output and temporary columns.
CONFLICTING_COLUMNS = [
    "node",
    "root",
    "size",
    "row",
    "rate",
    "kept",
    "score",
    "host",
    "_mix",
    "_copy",
    "_source",
    "_salt",
    "_language",
    "_listed",
    "key",
    "draw",
    "component_id",
    "n_words",
    "digest",
    "first",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, lang="aa"):
    """Generate a text of ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def documents(spark, texts, lang="aa", source="web"):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMNS])
