"""Small test corpora. All texts are synthetic, and the malformed ones are intentional."""

import random
import re
import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import table

DOCS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at".split(),
    "bb": "sch ung ich ein keit ber ü ä tz pf".split(),
    "cc": "ción ado que ll ñ os ez ue rr mi".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\x0b\x0c ",
    "one",
    "  Two  spaces,  then\n\n a break \n",
    "it's we'll I'M 'quoted' (bracketed) 1,234.5 a.b,c! done?!",
    "no-break\xa0 em\N{EM SPACE}  wide\N{IDEOGRAPHIC SPACE}\n next\x85 \x1c unit\x1f  end",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a İstanbul ΟΔΟΣ ǅ ß ＡＢＣ",
    "日本語の文章には空白がない。 🙂🙂 привет, мир",
    "nul\x00byte ▁mark ▁▁ <s> </s> <unk> <0x41>",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>.",
    "1234 5678 !!! ...",
    "same text twice",
    "same text twice",
    "x" * 5000,
]

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    score predicted kept lang_pred n_words n_tokens shard position offset sequence_id digest key_0
    row group node word count stratum others _block _place _order_0 a.b
    terms vector part block total item value rank place depth symbol slot root tip
""".split()

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_MAP))


def reference_secret_scan(
    text: str | None, with_lead: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each match of the base secret-scan rules, using ``re``."""
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (rf"""(?ai:{keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span(0 if with_lead else 1))
        for kind, (pattern, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = [
        (7 * i - 20, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)])
    ]
    return [*rows, rows[5], (rows[4][0], "another text"), (None, "no id"), (None, None)]


def make_docs_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return table(spark, schema, rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame, *overwritten_cols: str) -> None:
    row = result.first().asDict()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_cols
    )


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def corrupt_text(text: str, variant: int) -> str:
    """Corrupt text in one of three ways: symbol suffixes, all caps, or pipe-separated words."""
    words = split_words(text)
    return [
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
    ][variant % 3]


def make_labelled_corpus(n_docs: int) -> tuple[list[tuple], list[tuple]]:
    """Return ``(doc_id, text, language)`` rows and their quality labels.

    Every fifth document is corrupted, and the language ``cc`` is rare.
    """
    docs, labels = [], []
    for doc_id in range(n_docs):
        language = "cc" if doc_id % 41 == 1 else ("aa", "bb")[doc_id % 2]
        text = generate_text(doc_id, 80 + doc_id % 90, language)
        is_clean = doc_id % 5 > 0
        docs.append(
            (doc_id, text if is_clean else corrupt_text(text, doc_id // 5), language)
        )
        labels.append((doc_id, int(is_clean)))
    return docs, labels
