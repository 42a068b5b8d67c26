"""Small test corpora. All texts here are synthetic."""

import random

from fieldlens.runtime import create_local_df

SYLLABLES = "ka lo mi ren sto vu è ña bür ti sha wo pe dri nu za".split()

# Texts with no words, unusual whitespace, control characters or non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\v\f\r \n",
    "x",
    "one word still\x1c\x85",
    "nul\0 \0 bytes\0\0",
    "Съешь же ещё этих мягких французских булок",
    "日本語のテキスト 😀👍🏽 é",
    "line one\r\nline one\r\n\r\nLINE ONE\n",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "slots matches found so_far source _0 document attempts words batch kept n_tokens n_words group label component"
    " spans bucket a.b back`tick"
).split()


def random_words(count: int, seed: int) -> list[str]:
    """Generate ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), n_replacements),
        random_words(n_replacements, -seed - 1 << 20),
    ):
        words[index] = word
    return " ".join(words)


def create_docs_from_texts(spark, texts):
    """Create a DataFrame of ``texts`` with document IDs starting at 0."""
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(spark, rows):
    """Create a DataFrame of ``(doc_id, text)`` rows in three partitions."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(docs.doc_id.cast("string").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
