"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.builders import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key order kept Score spans size offset words n_words text_hash component stratum cutoffs document position "
    "shingle hash place host rule verdict conversation entry content _key _slices _salt _word _bits a.b"
).split()


def words(count: int, seed) -> list[str]:
    """Generate random words that are unlikely to collide across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def prose(count: int, seed) -> str:
    return " ".join(words(count, seed))


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    tokens, rng = text.split(" "), random.Random(seed)
    for replacement in words(n_edits, f"edit {seed}"):
        tokens[rng.randrange(len(tokens))] = replacement
    return " ".join(tokens)


def document(doc_id, text, lang="en", source="web") -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents(texts, first=0) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, first)]


EDGE_CASE_DOCUMENTS = [
    document(-1, None, None, None),
    document(-2, ""),
    document(-3, " \t\n\v\f\r"),
    document(-4, "Word", source=None),
    document(-5, "É\u00a0é 🚀\x00x \x1c A\u2028b\n\n🚀\x00x \n🚀\x00x ", lang=None),
    document(-6, prose(150_000, "long")),
    document(-7, "z" * 300_000),
    *[document(-8, prose(40, "repeated row"))] * 2,
    document(None, prose(40, "no id")),
    document(None, prose(41, "no id either")),
]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
