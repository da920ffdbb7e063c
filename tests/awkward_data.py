"""Small tables full of odd rows. Every word, comment and chat turn here is made up for the tests."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TOXIC_WORDS = ["zab", "zabu", "zabo", "zarbo", "grồk", "grok", "vux", "đzq", "idiot"]
CLEAN_WORDS = ["lam", "tờ", "nia", "bé", "soh", "milu", "ya", "o"]

# Edge-case fragments for cleaning, tokenising, escaping and CSV quoting.
FRAGMENTS = [
    *" " * 6,
    *"\t\n\r\x0b\x1c\x1f\x85\xa0\N{EN QUAD}\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}",
    *"<<>>&\"',\\.*!#0",
    *"\N{COMBINING GRAVE ACCENT}\N{COMBINING DOT BELOW}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *"\N{ANGRY FACE}\N{ZERO WIDTH JOINER}\N{MATHEMATICAL BOLD SMALL Z}\N{FULLWIDTH LATIN CAPITAL LETTER Z}İßĐü",
    *["zab", "ZAB", "z.a.b", "zabbb", "zabb", "záb", "z", "a", "b", "aaa", "vux"],
    *[
        "http://",
        "HTTPS://x",
        "httpsss://x",
        "www.",
        "<br>",
        "<a b>",
        "<>",
        "&amp;",
        "\r\n",
        "***",
        "NA",
        "null",
    ],
    "gro\N{COMBINING CIRCUMFLEX ACCENT}\N{COMBINING GRAVE ACCENT}k",
    "\N{MATHEMATICAL BOLD SMALL Z}" * 3,
]

START = datetime(2025, 3, 3, 22, 0, tzinfo=timezone.utc)
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def generate_fuzz_texts(count: int, seed: int = 0) -> list[str | None]:
    """Return null, empty and blank text, followed by ``count`` random strings built from ``FRAGMENTS``."""
    rng = random.Random(seed)
    return [
        None,
        "",
        " \t ",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)),
    ]


def generate_malformed_csvs(count: int, seed: int = 0) -> list[str]:
    """Generate malformed CSV content from random cells, quotes and line breaks, with or without a header."""
    rng = random.Random(seed)
    headers = [
        "free_text,label_id\n",
        "label_id,free_text,free_text\r\n",
        '\N{BYTE ORDER MARK}\n"free_text",label_id,x\n',
        "",
    ]
    cells = [
        "a",
        ",0\n",
        ",1\r\n",
        ",2\n",
        "\n",
        "\r",
        ",",
        '""',
        '"b,\r\n"',
        '"c""d"',
        "\\",
        " ",
        "-0",
        "07",
        '"',
    ]
    return [
        rng.choice(headers) + "".join(rng.choices(cells, k=rng.randint(0, 7)))
        for _ in range(count)
    ]


def write_tables(folder: Path) -> None:
    """Write all query input tables to ``folder`` as Parquet."""
    rng = random.Random(7)
    comments = _generate_comments(rng)
    tables = {
        "labelled_comments": (
            "comment_id int64, split string, free_text string, label_id int32",
            comments,
        ),
        "chat_messages": (
            "message_id int64, session_id int64, sent_at moment, received_at moment, text string",
            _generate_messages(rng),
        ),
        "split_files": (
            "file_id int64, delivery_id int64, split string, written_at moment, csv_text string",
            _generate_split_files(rng),
        ),
        "outside_scores": (
            "comment_id int64, scorer string, score double",
            _scores(rng, comments),
        ),
        "hard_cases": (
            "case_id int64, text string, label int32, note string, tier string",
            _generate_hard_cases(rng),
        ),
        "lexicon_terms": ("term string, list_name string", _generate_terms()),
        "documents": (
            "doc_id int64, text string",
            [(doc_id, _text(rng, doc_id % 3 == 0)) for doc_id in range(60)],
        ),
        "labels": (
            "doc_id int64, toxic int32",
            [
                (doc_id, rng.choice([int(doc_id % 3 == 0)] * 5 + [None, 7]))
                for doc_id in range(20, 70)
            ],
        ),
        "pages": (
            "page_id int64, html string",
            list(enumerate(generate_fuzz_texts(60, seed=3))),
        ),
        "moderator_decisions": (
            "decision_id int64, message_id int64, decided_at moment, upheld bool",
            _generate_decisions(rng),
        ),
    }
    for name, (columns, rows) in tables.items():
        fields = (column.split() for column in columns.split(", "))
        schema = pa.schema(
            [
                (column, _TIMESTAMP_TYPE if dtype == "moment" else dtype)
                for column, dtype in fields
            ]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")


def _text(rng: random.Random, is_toxic: bool) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(generate_fuzz_texts(12, rng.randrange(1000)))
    words = rng.choices(CLEAN_WORDS, k=rng.randint(0, 4))
    if is_toxic != (rng.random() < 0.1):
        words += rng.choices(TOXIC_WORDS, k=rng.randint(1, 3))
    return " ".join(rng.sample(words, len(words)))


def _generate_comments(rng: random.Random) -> list[tuple]:
    splits = (
        ["train"] * 12
        + ["dev", "valid", "validation", "test", "test"] * 2
        + ["Train", "", "a/b=đ 1%"]
    )
    label_ids = rng.choices([0] * 14 + [1, 2] * 3 + [None, 3, -1], k=500)
    comments = [
        (rng.choice(splits), _text(rng, bool(label)), label) for label in label_ids
    ]
    return [(3 * i - 40, *comment) for i, comment in enumerate(comments)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    texts = [_text(rng, rng.random() < 0.4) for _ in range(300)] + generate_fuzz_texts(
        200, seed=1
    )
    texts += ["zab lam " * 400, "".join(rng.choices("abz", k=3000)), "<" * 500 + " zab"]
    texts += [
        "lam Z a\tb! lam",
        "z a b b b zab",
        "g r ồ k\N{ANGRY FACE}",
        "o z a b",
        "z ab",
    ]
    rows = []
    for message_id, text in enumerate(texts):
        received_at = START + timedelta(minutes=5 * rng.randrange(60))
        sent_at = rng.choice(
            [
                None,
                *(
                    received_at - timedelta(seconds=lag)
                    for lag in (0, 0, 0, 1, 600, 200_000)
                ),
            ]
        )
        session_id = rng.choice([None, 1, 1, 1, 2, 3, rng.randrange(50)])
        rows.append((message_id, session_id, sent_at, received_at, text))
    rows += rng.choices(rows, k=30) + [rows[5]] * 250
    return rng.sample(rows, len(rows))


def _generate_split_files(rng: random.Random) -> list[tuple]:
    contents = [
        None,
        "",
        "\n\r\n",
        "free_text,label_id",
        "text,label_id\na,0",
        "free_text\na",
        *generate_malformed_csvs(150),
    ]
    for _ in range(30):
        content = io.StringIO()
        labels = rng.choices([0] * 9 + [1, 2], k=rng.randint(1, 12))
        records = [(_text(rng, label > 0), label) for label in labels]
        csv.writer(content).writerows([("free_text", "label_id"), *records])
        contents.append(content.getvalue())
    splits = ["train", "train", "dev", "valid", "validation", "test", "Train"]
    return [
        (
            file_id,
            rng.randrange(6),
            rng.choice(splits),
            START + timedelta(hours=rng.randrange(3)),
            content,
        )
        for file_id, content in enumerate(contents)
    ]


def _scores(rng: random.Random, comments: list[tuple]) -> list[tuple]:
    rows = [(10**9, "orphan", 0.5)]
    for comment_id, split, _, label_id in comments:
        base_score = min(1.0, 0.7 * rng.random() + 0.4 * bool(label_id))
        scores = {
            "incumbent": base_score,
            "twin": base_score**2,
            "coarse": round(base_score, 1),
            "flat": 0.5,
        }
        scores["inverse"] = 1 - base_score
        scores["patchy"] = rng.choice([None, float("nan"), -0.0, 0.0, base_score])
        if split == "test":
            scores["test_only"] = base_score
        if label_id == 0 and split != "test":
            scores["clean_only"] = base_score
        rows += [(comment_id, scorer, score) for scorer, score in scores.items()]
    return rows + rng.choices(rows, k=200)


def _generate_hard_cases(rng: random.Random) -> list[tuple]:
    notes = [None, "dots", "Dots ", " DOTS", "dots\t", "plain"]
    tiers = ["must_pass", "watch", "stress", "Must_pass"]
    labels = rng.choices([0, 0, 1, 1, None, 5], k=120)
    return [
        (case_id, _text(rng, label == 1), label, rng.choice(notes), rng.choice(tiers))
        for case_id, label in enumerate(labels)
    ]


def _generate_decisions(rng: random.Random) -> list[tuple]:
    timestamps = [START + timedelta(hours=hours) for hours in (1, 2)]
    outcomes = [True, False, None]
    rows = [
        (i, rng.randrange(540), rng.choice(timestamps), rng.choice(outcomes))
        for i in range(700)
    ]
    return rows + rng.choices(rows, k=50)


def _generate_terms() -> list[tuple]:
    term_lists = {
        "active": ["zab", "zab", "grồk", "", "VUX", "vux ", "zab vux"],
        "proposed": ["zab", "vux", "zabu", "zabo", "grok", "đzq", "lam", "unused", ""],
        "fallback": ["ZABBB", "zab", "grồk vux", ""],
    }
    return [(term, name) for name, terms in term_lists.items() for term in terms]
