"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = "row key id size copy kept score ids n_tokens digest probe block word_0 fingerprint page tree".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  they'LL  we've\n\n\n  I'd 'tis ",
    "trailing spaces   ",
    " leading no-break   em\u0085next \x1c\x1f separators  line",
    "ΟΔΟΣ İstanbul STRASSE straße é ́x ǅ ﬁn Å",
    "日本語のテキスト、空白なし。한국어 текст نص ١٢٣ ½ Ⅷ",
    "👩‍👩‍👧 🇫🇷 \U0010ffff \x00 ﻿�",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345678901234567890 3.14 -1e9 " + "!" * 301 + " " + "=-" * 200,
    "a" * 1001 + " " + "ab" * 333 + " " * 77 + "\n" * 33 + "x" + "a" * 64,
]


def documents(*rows: tuple) -> DataFrame:
    """Create a documents DataFrame from tuples, filling omitted trailing columns with null."""
    return make_df(DOCUMENTS_SCHEMA, *rows)


def documents_from_texts(texts: list[str | None]) -> DataFrame:
    return documents(*enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        }
    )


def generate_prose(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ne ri ho ku me wa le ga fu vi ze",
) -> str:
    """Generate sentences of random pseudo-words."""
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [20, 1, 2])[0] for word in words)


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate random strings from fragments that exercise tokenizer boundary rules."""
    rng = random.Random(seed)
    fragments = [
        *"aeinthsT'.!=01 \n\té 　́日",
        "  ",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def run_duckdb_query(sql: str, data_dir: Path, table_name: str) -> list[tuple]:
    """Run a DuckDB query over one table and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
        return sorted(
            tuple(row.values()) for row in pa.table(connection.sql(sql)).to_pylist()
        )
