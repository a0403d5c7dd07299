"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c\n",
    "one",
    "One two",
    "one TWO",
    "É é İ ß 日本語 😀 a b c\x1fd\x85e",
    "nul\x00inside a word\x00",
    "x" * 5000,
    "echo " * 300,
    "a b\r\nA B\n a b \n\na b\na b",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def ngrams(tokens: list[str], n: int) -> list[tuple]:
    return list(zip(*(tokens[offset:] for offset in range(n))))


class RandomTextGenerator:
    """Generate reproducible random text from a small vocabulary."""

    def __init__(self, seed: int = 0, vocabulary: int = 2000):
        self.random = random.Random(seed)
        letters = "abcdefghijklmnoé"
        self.vocabulary = [
            "".join(self.random.choices(letters, k=self.random.randint(2, 11)))
            for _ in range(vocabulary)
        ]

    def prose(self, n_words: int) -> str:
        return " ".join(self.random.choices(self.vocabulary, k=n_words))

    def edited(self, text: str, n_edits: int) -> str:
        tokens = text.split(" ")
        for index in self.random.sample(range(len(tokens)), n_edits):
            tokens[index] = self.random.choice(self.vocabulary)
        return " ".join(tokens)


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None, **columns
) -> DataFrame:
    """Create a multi-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by ``doc_id``, as tuples or, for a single column, bare values."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]
