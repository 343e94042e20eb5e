"""Helpers for building small test corpora. All texts, addresses and conversations in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "xa": "ka ri to mu ne sha lo",
    "xb": "ein sch ver ung heit üb zw",
    "xc": "да ни ко ве ст пр ом",
}

# Texts with no words or letters, or with unusual whitespace, combining marks and symbols.
EDGE_CASE_TEXTS = [
    *(None, "", " \t\r\n\v\f", "12 345 !?"),
    *("a", "a\x00b\x1cc d e", "ÉCOLE İß 😀 漢字 é", "\n\nx\n\n"),
]

# Names that the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "id",
        "key",
        "count",
        "counts",
        "document",
        "line",
        "site",
        "place",
        "hash",
        "item",
        "size",
        "partition",
    ),
    *(
        "Score",
        "predicted",
        "lang_pred",
        "token_ids",
        "n_tokens",
        "fingerprint",
        "n_lines",
        "contaminated",
        "shard",
    ),
    *(
        "slot",
        "host",
        "rule",
        "block",
        "part",
        "kept",
        "language",
        "label",
        "item_ids",
        "a.b",
        "two words",
    ),
]


def make_prose(seed: int, n_words: int = 120, language: str = "xa") -> str:
    """Generate text from synthetic words, with three sentences per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_corrupted_text(seed: int) -> str:
    """Generate prose corrupted in one of three ways, selected by the seed."""
    words = make_prose(seed, 60 + seed % 90).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def make_near_duplicate(text: str, seed: int) -> str:
    """Return the text with an extra word appended to one line."""
    lines = text.split("\n")
    lines[seed % len(lines)] += f" v{seed}"
    return "\n".join(lines)


def make_documents(rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows, each optionally followed by a language and a source."""
    rows_with_defaults = ((*row, *("xa", "site")[len(row) - 2 :]) for row in rows)
    return make_df(
        DOCUMENT_SCHEMA,
        [(*row, row[1] and len(row[1]) or 0) for row in rows_with_defaults],
    )


def make_numbered_documents(texts: Iterable[str | None]) -> DataFrame:
    return make_documents(enumerate(texts))


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``, plus a map column that cannot be hashed or sorted."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select("*", *extra_columns, create_map(lit(1), lit(2)).alias("notes"))


def assert_extra_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    row = df.first()
    overwritten_lower = {name.lower() for name in overwritten_columns}
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in overwritten_lower
    )
    assert all(row[name] != "extra" for name in overwritten_columns)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
