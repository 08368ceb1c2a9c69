"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

from callsheet.sources.tables import inline_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "nul\x00inside\x00",
    "no break em\u0085next\x1cfile",
    "I'm sure they'll say we've 'd 's''t 'r 'l don't DON'T",
    "trailing   \n\n\nlines \n ",
    "漢字かな交じり文 👩‍👩‍👧 é ٣٤٥ ½",
    "before<|endoftext|> after  <|endoftext|><|endoftext|>!<|endof",
    "1234567890" * 30,
]

# Fragments whose combinations cover every boundary case of the pre-tokenization regex.
FRAGMENTS = [
    *" \n\t'.!<a1é漢  \u0085\x1c\x00́½\U0001e4d0\U00016d43",
    "  ",
    "the",
    "<|endoftext|>",
]
CONTRACTION_SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d", "r", "l"]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(FRAGMENTS + CONTRACTION_SUFFIXES), max_size=14
).map("".join)


def make_fragment_text(seed: int, num_fragments: int) -> str:
    return "".join(
        random.Random(seed).choices(
            [*FRAGMENTS, *CONTRACTION_SUFFIXES, "'", "'", " "], k=num_fragments
        )
    )


def make_random_text(seed: int, num_words: int, alphabet: str = "abcdeéfghij") -> str:
    """Generate ``num_words`` random words. Texts with different seeds have no long passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_repetitive_texts() -> list[str | None]:
    """Build a corpus with exact and near duplicates, shared passages, periodic texts, a long text and edge cases."""
    original = make_random_text(1, 400)
    passage = make_random_text(2, 90)
    rare_passage = make_random_text(3, 80)
    return [
        *[original] * 3,
        *(replace_random_words(original, seed, 3) for seed in range(4)),
        *(
            f"{make_random_text(100 + n, n % 40)} {passage} {make_random_text(500 + n, n % 7 * 9)}"
            for n in range(90)
        ),
        f"{rare_passage} {make_random_text(4, 50)} {rare_passage}",
        passage.replace(" ", "\n\t "),
        "ha " * 900,
        "a" * 3000,
        " ".join([make_random_text(5, 11)] * 9),
        make_random_text(6, 40_000),
        *EDGE_CASE_TEXTS,
    ]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return inline_table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row["doc_id"])
