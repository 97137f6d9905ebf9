"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

# Covers blank text, unusual whitespace, special tokens and characters changed by normalization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "one two",
    "  leading and trailing  ",
    "It's THEY'LL we'VE 'tis o'clock",
    "tabs\tand\r\nbreaks\n\n\nand \n mixed\n",
    "no\u00a0 break\u2003 em\u0085 next\u3000\nline \u2028 \x1c\x1f end",
    "<|endoftext|> a <|startoftext|>b<|ENDOFTEXT|> \u00a0 <|endoftext|><|endoftext|>",
    "<s> </s> <unk> <0x0A> ▁ marks▁ ▁▁inside",
    "e\u0301 \u0301 \u212b ﬁ İ ΟΔΟΣ ẞ ǅ",
    "日本語のテキスト、そして中文。 한국어 עברית العربية",
    "🙂👩\u200d👩\u200d👧 \U0010fffd \ufeff \ufffd nul\x00 byte",
    "12345 3.14 1,000,000 ١٢٣ ½",
    "aaaaaaa aaaaaaaa abababab " + " " * 37 + "x" + "=" * 41,
]

LONG_TEXTS = [
    "ab" * 60_000,
    " " * 50_000 + "x",
    "語" * 30_000,
    "many short words, again. " * 40_000,
]

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    *(
        "key",
        "place",
        "salt",
        "node",
        "leads",
        "fingerprint",
        "text_hash",
        "redacted",
        "spans",
        "failures",
    ),
    *(
        "measures",
        "kept",
        "score",
        "guess",
        "ids",
        "n_tokens",
        "start",
        "length",
        "findings",
        "a.b",
    ),
)

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*" \n\t\r'.,)sé\u00a0▁\u0301語", "  ", "the", "ing", "7", "<|endoftext|>"]
    )
    | strategies.text(max_size=3),
    max_size=25,
).map("".join)


def generate_prose(
    seed: int,
    num_words: int,
    syllables: str = "ka lo mi ren tu sha ve dor in el pra nu",
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
        ).strip(" .\n")
        + "."
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a documents DataFrame, with ``doc_id`` numbered from 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).coalesce(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
