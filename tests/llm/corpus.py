"""Small test corpora. All texts are synthetic."""

import random
from itertools import product

import pyarrow as pa

from tests.helpers import make_df

_WORDS = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "ré", "stu", "ven", "bar", "ßo"], repeat=3)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and  double   spaces \n\n trailing  ",
    "it's  they'll\n'tis 3.14 1,000,000 ...!?",
    "no\xa0break \xa0 \u2003 em\u3000 \x85\nspace \x1c \x00 nul",
    "İSTANBUL ΟΔΟΣ e\u0301 \u0301x 日本語のテキスト 👩\u200d👩\u200d👧 \ufeff \ufffd",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|endof",
    "x" * 3000,
    "ab " * 700,
    "line\nline\n \nline\r\nline",
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "text_hash label score fingerprint leader component count word words position shingle tile size item "
    "n_words kept rule shard key digest first payload host document _salt _origin _right_doc_id"
).split()


def generate_text(seed, num_words):
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def make_df_with_clashing_columns(spark, rows, **columns):
    """Build a multi-partition DataFrame with extra columns whose names collide with intermediate columns."""
    schema = pa.schema(
        columns | dict.fromkeys([*CLASHING_COLUMNS, "odd.name"], pa.string())
    )
    return make_df(
        spark, schema, (dict(zip(columns, row)) | {"score": "own"} for row in rows)
    ).repartition(3)


def make_documents_df(spark, rows):
    return make_df_with_clashing_columns(
        spark, rows, doc_id=pa.int64(), text=pa.string()
    )


def make_labels_df(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, duplicate rows and ids, null ids and int64 limits."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_text(1, 30_000)),
        *[(101, generate_text(2, 60))] * 2,
        (101, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, None),
        (-(2**63), generate_text(5, 60)),
        (2**63 - 1, generate_text(5, 60)),
    ]
