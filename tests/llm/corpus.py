"""Synthetic text data for the tests."""

import random

from pyspark.sql.functions import lit

# Names of the operators' output and temporary columns, used to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "predicted",
        "n_tokens",
        "n_words",
        "lang_pred",
        "leaks",
        "secrets",
        "ids",
        "component_id",
        "depleted",
    ),
    *(
        "_result",
        "_id",
        "_salt",
        "_verdict",
        "_toxicity",
        "_leaks",
        "_original",
        "key",
        "seed",
        "label",
        "draw",
    ),
    *(
        "document",
        "host",
        "lines",
        "group",
        "root",
        "fingerprint",
        "part",
        "pair",
        "chosen",
        "with.dot",
    ),
)


def words(n, seed, letters="abcdefghiklmnoprstuvw"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]


def generate_text(n, seed, **kwargs):
    return " ".join(words(n, seed, **kwargs))


def generate_edge_case_texts(n, seed=0):
    """Generate short strings from characters that commonly trigger tokenization bugs."""
    parts = [
        *"  \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000",
        *"aab1é×ßж中📱\u0301\u0663.,'|<-\0",
    ]
    parts += ["'s", "'ll", "<|endoftext|>"]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(n)]


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(result, input_df, replaced=()):
    preserved = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert result.columns[: len(input_df.columns)] == input_df.columns
    assert {
        value
        for row in result.select(*(f"`{name}`" for name in preserved)).collect()
        for value in row
    } == {"mine"}


LONG_TEXT = generate_text(400_000, "long")
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, generate_text(60, "twice")),
    (5, generate_text(60, "twice")),
    (6, generate_text(60, "twice")),
    (None, generate_text(70, "no id")),
    (-7, "Ünï中📱 \0 x\r\ny"),
    (8, "z" * 100_000),
    (9, LONG_TEXT),
]
