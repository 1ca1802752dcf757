"""Dataset fixtures for comparing each corpus query with its brute-force reference."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_rows,
    replace_random_words,
    generate_text,
    write_documents,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    long_text = generate_text(1, 30_000)
    passage = generate_text(2, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
        long_text,
        replace_random_words(long_text, 3, 40),
        *(
            f"{generate_text(seed, 60)}\n{passage}\n{generate_text(-seed, 5)}"
            for seed in range(10, 16)
        ),
    ]
    ids = [(-1) ** n * n * 2**40 for n in range(len(texts))]
    rows = document_rows(zip(ids, texts))
    rows += [(7, generate_text(4, 200), None, None, None)]
    return write_documents(tmp_path_factory.mktemp("odd corpus"), rows)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["small_data", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the generated, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", 3)
