"""Synthetic documents and edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key n count size line lines place places site weight number sketch bucket head start "
    "spans ids guess matches signatures recipe times new prefix position _key_hash _block "
    "decoded draw own so_far crowd need delta tile rank leaf digest kind"
).split()


def generate_text(
    seed, n_words: int, syllables: str = "ka lo mi ru te sa no vi pe du"
) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "is"])
        return "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) + rng.choice(
            ["", "", "", "", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed, n_changes: int) -> str:
    """Return the text with `n_changes` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, blanks, a very long text, duplicate rows and IDs."""
    duplicate_row = (7, generate_text("repeated", 60))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "12 + 34 = 46 \0"),
        (5, generate_text("long", 40_000)),
        (6, "Ünïcödé 漢字かな 😀😀 ǅ İ " * 20),
        duplicate_row,
        duplicate_row,
        (8, generate_text("first of id", 50)),
        (8, generate_text("second of id", 50)),
        (None, generate_text("no id", 50)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def documents(spark, rows, add_conflicting_columns: bool = True):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding conflicting columns by default."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    docs = spark.createDataFrame(padded_rows, SCHEMA)
    return (
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))
        if add_conflicting_columns
        else docs
    )


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
