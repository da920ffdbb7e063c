"""A folder of corpus tables with odd rows. Every text, chat turn and URL in it is made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import generate_fuzz_texts, generate_prose

ITEMS = [
    generate_prose(30, 901),
    generate_prose(12, 902),
    "Ha, THE ha!",
    "",
    None,
    "?!",
]
URLS = [
    None,
    "",
    "example.net/en/",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net",
    "http://badexample.net/en/",
    "x://É.org/fr/?a://b.net/",
    "https://example.com/de",
    "https://a.example.com/de/\n",
    "://net/",
    "http://org#/fr/",
]
TURNS = [
    (1, 1, "assistant", "</s>\\[INST]"),
    (1, 0, "user", None),
    (1, 1, "assistant", "</s>\\[INST]"),
    (1, None, "assistant", "late 😀"),
    (1, 1, None, "<s>"),
    (2, -5000, "<|says|>", "\\"),
    (2, 9000, "assistant", ""),
]


def _build_tables() -> dict[str, pa.Table]:
    contaminated = [
        f"{generate_prose(60, 1)} {ITEMS[0].upper()} {generate_prose(9, 2)}",
        ITEMS[1],
        " ".join(ITEMS[0].split()[3:12]),
    ]
    texts = [
        *generate_fuzz_texts(120),
        *contaminated,
        *contaminated,
        *(generate_prose(70, seed) for seed in range(60)),
    ]
    texts += ["one line\n" * 40, generate_prose(9000, 5)]
    ids = list(range(len(texts)))
    docs = {
        "doc_id": ids,
        "text": texts,
        "lang": [None, "en"] * (len(ids) // 2),
        "source": ["web"] * len(ids),
    }
    return {
        "documents": pa.table({**docs, "n_chars": [len(text or "") for text in texts]}),
        "labels": pa.table(
            {
                "doc_id": ids[120:180],
                "quality": [1, 1, None] * 20,
                "toxic": [0, None, 0] * 20,
            }
        ),
        "benchmark": pa.table({"item_id": [10, 9, 100, 3, 4, 5], "text": ITEMS}),
        "pages": pa.table(
            {
                "page_id": ids[: len(URLS)],
                "url": URLS,
                "html": generate_fuzz_texts(len(URLS)),
            }
        ),
        "conversations": pa.table(
            dict(zip(("conv_id", "turn", "role", "text"), zip(*TURNS)))
        ),
    }


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-corpus")
    for name, table in _build_tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name, table in _build_tables().items():
        pq.write_table(table[:0], folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory):
    folder = tmp_path_factory.mktemp("null-corpus")
    for name, table in _build_tables().items():
        pq.write_table(
            pa.Table.from_pylist([{}, {}], table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(params=["sample_folder", "odd_corpus"])
def corpus(request):
    """Parametrize over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
