"""Small invented tables for the tests of the training-data operators."""

import random

DOCS = "doc_id long, text string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))


def odd_documents() -> list[tuple]:
    """Null, empty and blank texts, a null id, a repeated row, ties, a long text and near copies;
    the column ``n_words`` clashes with a result column."""
    text = prose(1, 200)
    near = text.split()
    near[50] = "edited"
    return [
        (1, text, "a", "x"), (2, text, "a", None), (3, " ".join(near), "b", "x"), (4, prose(2, 200), None, "x"), (5, None, "a", "x"),
        (6, "", "a", "x"), (7, " \n\t ", "b", "x"), (8, prose(3, 20_000), "a", "x"), (8, prose(3, 20_000), "a", "x"), (None, text, "a", "x"), (9, "Two words", "a", "x"), (10, "two WORDS", "b", "x"),
    ]
