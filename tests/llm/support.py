"""Small test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pyarrow.parquet as pq
from hypothesis import HealthCheck, settings

DOCUMENT_SCHEMA = "doc_id long, text string"

# Generate the same examples on every run, regardless of machine load.
MANY_EXAMPLES = settings(
    max_examples=300,
    derandomize=True,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)

# Null and empty texts, unusual whitespace, and characters of every UTF-8 byte length.
EDGE_CASE_TEXTS = [None, "", " ", "\t\n\x0b\x0c\r ", "one", " Two  words\n"]
EDGE_CASE_TEXTS += ["a\x00b \x1cc\u00a0d\u2003e", "é漢😀 " * 3, "12 !?"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(spark, texts: Sequence[str | None]):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def read_table_rows(tables, name: str) -> list[dict]:
    return pq.read_table(f"{tables.folder}/{name}.parquet").to_pylist()


def index_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def mark_repeated_windows(
    sequences: Sequence[Sequence], width: int
) -> list[list[bool]]:
    """Return a mask per sequence, flagging items covered by a window that occurs more than once in the corpus."""
    counts = Counter(
        items[start : start + width]
        for items in sequences
        for start in range(len(items) - width + 1)
    )
    masks = [[False] * len(items) for items in sequences]
    for items, mask in zip(sequences, masks):
        for start in range(len(items) - width + 1):
            if counts[items[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
    return masks


def find_marked_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]
