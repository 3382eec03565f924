"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

_SYLLABLES = "ba de fi go lu mer non pa qui ros sta tur ve wen xi zo ä é".split()
_STOPWORDS = "the of and to a in is that for it".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted fingerprint component_id node root spans leaks ids e n_tokens shard block content payload "
    "original signatures stays repeated count _right_doc_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\r \x0b\x0c",
    "one",
    "two words",
    "  padded   with  runs                                      of spaces ",
    "ÀÉÎ İstanbul STRASSE ΟΔΟΣ e\u0301 \u0301x",
    "漢字だけの文 🎁🎁 𝔘𝔫𝔦 \U0010ffff",
    "nul\0byte\xa0and other\x1cseparators\u0085here",
    "\ufeffmark <s> </s> <unk> <0x41> <|endoftext|> ▁marker▁▁ ",
    "the the the the the the the the",
]


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences in which about a third of the words are English stopwords."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(_STOPWORDS) if rng.random() < 0.33 else synthetic_word

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(num_words)
    ).capitalize()


def replace_words(text: str, num_replacements: int, seed: int = 0) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and very long texts, a duplicate row, and duplicate, null and extreme ids."""
    base_rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1),
                generate_text(2),
                generate_text(3, 60_000),
                "x" * 20_000,
            ]
        )
    )
    duplicate_id_rows = [
        (50, generate_text(4)),
        (50, generate_text(4)),
        (50, generate_text(5)),
    ]
    return [
        *base_rows,
        *duplicate_id_rows,
        (None, generate_text(6)),
        (-7, generate_text(1)),
        (2**63 - 1, "top"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns that expose name collisions."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
