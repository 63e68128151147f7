"""Small test corpora. All text is synthetic."""

import random

from matinee.llm.tables import SCHEMAS

DOCUMENT_SCHEMA = SCHEMAS["documents"]
TEXT_SCHEMA = "doc_id bigint, text string"

# The operators' intermediate and output column names, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row doc key node group count rank score spans kept shard slot position words lang_pred "
    "n_tokens edits length offset digest payload _slice _row"
).split()


def generate_text(seed, n_words: int = 80, letters: str = "abcdefghijklmnop") -> str:
    """Generate random sentences in which about a third of the words come from a small stopword list."""
    rng = random.Random(seed)
    stopwords = [letters[i : i + 2] for i in range(8)]
    words = [
        (
            rng.choice(stopwords)
            if rng.random() < 1 / 3
            else "".join(rng.choices(letters, k=rng.randint(3, 11)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def apply_random_edits(text: str, n_edits: int, seed) -> str:
    """Apply `n_edits` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[pos : pos + n_removed] = [f"x{rng.randrange(10**9)}x"] * n_added
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "x" * 5000,
    "a a a a a\n\na a a a a\n \n \na a a a a\r\n",
    "İstanbul ΟΔΟΣ straße 東京タワー 😀😀 é   no break   \x00 \x1f <|endoftext|>  it's   ",
    "#*$%&|<> 12345 !!! ???",
    generate_text("long", 30_000),
]


def edge_case_rows() -> list[tuple]:
    """Return document rows covering nulls in every column, edge-case texts, a duplicate row and an ID with two texts."""
    rows = [
        (doc_id, text, "aa", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (2**62, generate_text("repeated"), "aa", "web", 5)
    return rows + [
        (None, None, None, None, None),
        (None, generate_text("anonymous"), None, None, 0),
        (-5, generate_text("one"), "bb", None, 0),
        (-5, generate_text("other"), "bb", None, 0),
        duplicate_row,
        duplicate_row,
    ]
