"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tests.support import records

_SYLLABLES = "an ber co da el fi gu ha in jo ka lu mé no or pi qu ra sü ti".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two THREE",
    "  two  spaces\tand\ttabs \n\n a blank line\r\nand an end \n",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ Straße no break wide　space ▁mark \u0085 next",
    "漢字かな交じり文には空白がありません。" * 3,
    "emoji 🙂👩‍👩‍👧 nul\x00byte <|endoftext|> it's we'll 12345 #*$%&|<>",
    "same " * 40,
    "x" * 3000,
]


def random_word(rng: random.Random) -> str:
    """Generate a word of one to four syllables, so that short words recur often."""
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def prose(seed: int, words: int = 120, per_line: int = 30) -> str:
    """Generate lines of random words that compress about as well as real prose."""
    rng = random.Random(seed)
    tokens = [random_word(rng) for _ in range(words)]
    return "\n".join(
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"{random_word(rng)}{seed}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return (id, text) rows with unusual and very long texts, duplicate rows and ids, and null ids."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(7001, 40_000, 500)], first_id))
    duplicate_row = (first_id - 1, prose(7002))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id - 1, prose(7003)),
        (None, prose(7004)),
        (None, None),
    ]


def make_documents_df(spark, rows: list[tuple], **constants):
    """Build a DataFrame of (id, text) rows plus constant columns, coalesced to three partitions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array([value] * len(rows), pa.string())
            for name, value in constants.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_by_id(df, id_col: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ``id_col``."""
    return {row[id_col]: row for row in records(df)}


def physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df) -> bool:
    """Return whether the physical plan is free of Python, pandas and Arrow UDFs."""
    return not any(
        name in physical_plan(df) for name in ("EvalPython", "InPandas", "InArrow")
    )
