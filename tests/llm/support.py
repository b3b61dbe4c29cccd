"""Helpers for building small test corpora. All texts here are synthetic."""

import os
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tablemend.sources.literals import create_literal_df
from tests.support.plans import get_physical_plan

DOCUMENT_SCHEMA = pa.schema(
    dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    )
)
LABEL_SCHEMA = pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()))

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
SYLLABLES = "ba ke lo mi nu ra se ti vo wa fen gor hil jus pel dam".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "Two words",
    "it's we'll THEY'RE 'd ''s don't'",
    "a  b   c\n\n\nd \n e f  g 　",
    "ÄÖÜ straße İstanbul ΟΔΟΣ é J̌ ǅ",
    "日本語のテキスト、🙂🙂 𝒳 ٣٤ ½ \x00\x1c\x85",
    "x<|endoftext|><|endoftext|>  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>'s <|endoftext",
    "line\nline\n\n \n \nline\r\nLine\nline",
    "a" * 3001 + " " + "ab" * 700 + "-" * 999 + " " * 500 + "0" * 777,
]


def vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def prose(seed, words=200, lang="en"):
    """Generate sentences in which about 30% of the words are the language's stop words."""
    rng = random.Random(seed)
    stop_words = COMMON_WORDS[lang]
    weights = [1 / rank for rank in range(1, len(stop_words) + 1)]

    def generate_word():
        if rng.random() < 0.3:
            return rng.choices(stop_words, weights)[0]
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, words - offset))).capitalize()
        + "."
        for offset in range(0, words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(seed, words=200):
    """Generate low-quality text by corrupting prose in one of four ways, chosen by ``seed``."""
    clean_words = prose(seed, words).split()
    return [
        " ".join(word.upper() + "!!" for word in clean_words),
        " ".join(word + "$$$" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:4] for _ in range(words // 4)),
    ][seed % 4]


def abusive(seed, abuse=tuple(f"zrok{suffix}" for suffix in SYLLABLES)):
    """Generate prose with four toxic words, by default synthetic ones that share a stem."""
    rng = random.Random(seed)
    words = prose(seed).split()
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(abuse)
    return " ".join(words)


def generate_fuzz_texts(count, seed=0):
    """Generate random texts from fragments that tokenizers treat specially."""
    fragments = [
        *" \n\t'.,!-<|>aeisStTdml019é́ß中🙂  \x1c",
        *[
            "  ",
            "'s",
            "'re",
            "'ll",
            "the",
            " The",
            "ing",
            "aaaa",
            "....",
            "<|endoftext|>",
        ],
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(count)]


def documents(spark, texts):
    return create_literal_df(spark, enumerate(texts), "doc_id long, text string")


def add_placeholder_columns(rows, column_names):
    """Add a literal column for each space-separated name, using the name as its value."""
    return rows.withColumns({name: lit(name) for name in column_names.split()})


def collect_ordered_by_id(rows, column, id_column="doc_id"):
    """Collect the values of one column, ordered by ``id_column``."""
    return [
        row[1]
        for row in sorted(rows.select(id_column, column).collect(), key=lambda r: r[0])
    ]


def write_corpus(folder, texts, labels=(), langs=None):
    """Write texts (ids from 0) and (id, quality, toxic) labels as Parquet and return the folder."""
    langs = langs or ["en"] * len(texts)
    rows = [
        dict(
            doc_id=doc_id,
            text=text,
            lang=lang,
            source=None,
            n_chars=text and len(text) or None,
        )
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]
    label_rows = [dict(zip(LABEL_SCHEMA.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABEL_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


def read_texts_by_id(folder):
    """Read a dataset's documents as a mapping from ``doc_id`` to text."""
    table = pq.read_table(Path(folder) / "documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def label_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        (neighbor_min := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(neighbor_min, labels)
    return labels.tolist()


def python_operators(rows):
    return [
        name
        for _, name in get_physical_plan(rows)
        if re.match(r"\w*(Python|Pandas|Arrow)", name)
    ]
