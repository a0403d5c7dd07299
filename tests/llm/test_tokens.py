import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tillbook.llm.jobs import read_table
from tillbook.llm.tokens import count_tokens

TEXT_FRAGMENTS = [*" " * 6, *"\n\t\r\x0b\x1c\x85 ᠎ 　''!.1²٣é日😀́\U0001e4d0"]
TEXT_FRAGMENTS += [
    "s",
    "t",
    "re",
    "ll",
    "the",
    "Word",
    "42",
    "<|endoftext|>",
    "<|",
    "|>",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def reference_token_counts(tokenizer_path, texts):
    texts = [text or "" for text in texts]
    if tokenizer_path.endswith(".model"):
        return [
            *map(len, SentencePieceProcessor(model_file=tokenizer_path).encode(texts))
        ]
    return [
        *map(
            len,
            Tokenizer.from_file(tokenizer_path).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(8000)
    ]
    texts += [*EDGE_CASE_TEXTS, "😀" * 40_000]
    result_df = count_tokens(
        create_documents_df(spark, texts), tokenizer_path, sample_bytes=20_000
    )
    byte_counts = [len((text or "").encode()) for text in texts]
    assert collect_by_id(result_df, "n_bytes", "n_tokens") == list(
        zip(byte_counts, reference_token_counts(tokenizer_path, texts))
    )


@pytest.mark.parametrize("sample_bytes", [0, 10**7])
def test_lookup_table_preserves_counts_without_shuffle(
    spark, sample_data, sample_bytes
):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    result_df = count_tokens(
        read_table(spark, sample_data / "sf0.01"), tokenizer_path, sample_bytes
    )
    texts, counts = zip(*collect_by_id(result_df, "text", "n_tokens"))
    assert list(counts) == reference_token_counts(tokenizer_path, texts)
    assert "Exchange" not in get_physical_plan(result_df)
