from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    ascii_lower,
    collect_by_id,
    create_documents_df,
)
from tillbook.llm.lines import drop_frequent_lines


def brute_force_line_dedup(texts, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    documents = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in documents for key in {*map(normalize, lines)} if key
    )
    deduplicated = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for lines in documents
    ]
    return [
        ("\n".join(new), len(old), len(old) - len(new))
        for old, new in zip(documents, deduplicated)
    ]


def test_matches_brute_force(spark):
    generator = RandomTextGenerator()
    line_pool = [generator.prose(3) for _ in range(60)] + ["", " ", "É", "é"]
    formatters = [str, str.upper, " {}\t\r".format]
    choice = generator.random.choice
    texts = [
        "\n".join(choice(formatters)(choice(line_pool)) for _ in range(6))
        for _ in range(40)
    ]
    texts += EDGE_CASE_TEXTS
    result = drop_frequent_lines(create_documents_df(spark, texts), min_documents=4)
    assert collect_by_id(
        result, "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts, 4)


def test_duplicate_lines_and_rows_count_once_per_document(spark):
    docs = create_documents_df(
        spark, ["menu\nmenu\nmenu", "menu", "menu"], ids=[1, 2, 2]
    )
    assert collect_by_id(drop_frequent_lines(docs, min_documents=3), "n_dropped") == [
        0,
        0,
        0,
    ]


def test_preserves_line_order_in_large_document(spark):
    long_text = "\n".join(f"line {i}\nfooter" for i in range(60_000))
    result = drop_frequent_lines(
        create_documents_df(spark, [long_text, "Footer"]), min_documents=2
    )
    result = result.filter("text NOT LIKE '%footer%'")
    assert collect_by_id(
        result, "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup([long_text, "Footer"], 2)
