"""Small test corpora. All texts, addresses and numbers are synthetic."""

import os
import random
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CORPORA = ("sample", "odd", "empty")

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "words",
    "size",
    "count",
    "shard",
    "document",
    "row",
    "kept",
    "_range",
    "lot",
    "file",
    "ids",
    "a.b",
)


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]
    return " ".join(
        word + rng.choice([""] * 12 + [".", ",", ".\n"]) for word in words
    ).strip()


def build_edge_case_documents() -> list[tuple]:
    """Build (doc_id, text, source) rows with nulls, duplicate IDs and texts, ties, and empty and very long texts."""
    base_text = prose(1, 300)
    shared_passage = prose(2, 90)
    texts = [
        base_text,
        base_text.replace(" ", " \t\r\n\x0b\x0c", 7),
        base_text.replace(" ", "\u00a0", 1),
        f" {base_text} ",
        base_text + " and two more",
        base_text.upper(),
        f"{prose(3, 60)} {shared_passage} {prose(4, 60)}",
        f"{prose(5, 60)} {shared_passage}\n{prose(6, 200)} {shared_passage}",
        None,
        "",
        " \n ",
        "x",
        "𠮷 a\u0301 \0 <|endoftext|> it's\n\n  終わり。次 \x1c \u2003 z",
        prose(7, 30_000),
        "a" * 40_000 + " @ " + "1 " * 20_000 + "." * 20_000,
        "buy now " * 80,
        "same line here\n" * 3 + " \n \n" + prose(8, 80),
        " | ".join(prose(9, 80).split()),
        f"{prose(10, 60)} 𠮷 ann@mail.example.org 10.0.0.1 4111 1111 1111 1111, +1 (202) 555-0100",
        *(prose(seed, 70) for seed in range(20, 50)),
    ]
    rows = [
        (3 * i - 6, text, ("web", "Web", "é", None, "")[i % 5])
        for i, text in enumerate(texts)
    ]
    duplicate_id_rows = [rows[0], rows[20], (rows[21][0], prose(11, 70), "web")]
    return [
        *rows,
        *duplicate_id_rows,
        (None, prose(12, 70), None),
        (2**40, base_text, "web"),
    ]


def write_documents(
    corpus_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> Path:
    """Write the `documents` and `labels` tables, adding `CLASHING_COLUMNS` to `documents`."""
    corpus_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column_name in CLASHING_COLUMNS:
        table = table.append_column(
            column_name, pa.array(["clash"] * len(table), pa.string())
        )
    table = table.append_column(
        "tags", pa.array([{"k": 1}] * len(table), pa.map_(pa.string(), pa.int64()))
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(table, corpus_dir / "labels.parquet")
    return corpus_dir


def stored_rows(corpus_dir: str) -> list[tuple]:
    """Read all (doc_id, text, source) rows, replacing null text with an empty string."""
    rows = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    ).to_pylist()
    return [(row["doc_id"], row["text"] or "", row["source"]) for row in rows]


def texts_by_id(corpus_dir: str) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null document ID, ordered by ID."""
    return dict(
        sorted(row[:2] for row in stored_rows(corpus_dir) if row[0] is not None)
    )


def tokenize_texts(
    texts: Iterable[str], eos_id: int, tokenizer_file: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Tokenize each text without chunking and append the end-of-sequence token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def map_concurrently[Result](
    inputs: dict, func: Callable[..., Result]
) -> dict[str, Result]:
    """Apply `func` to all input values concurrently, since jobs this small spend most of their time waiting."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        return dict(zip(inputs, pool.map(func, inputs.values())))
