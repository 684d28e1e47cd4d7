"""Small synthetic corpora for the tests."""

import random
import re
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orderlake.llm.tokenizing import tokenizer_path

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "doc_key",
    "text_key",
    "rank",
    "start",
    "length",
    "offset",
    "count",
    "kept",
    "score",
    "report",
    "n_tokens",
    "n_words",
    "leaks",
    "line_no",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "a",
    "123 456",
    "It's  two spaces,   then three ",
    "naïve café\u00a0 x\u2003 y",
    "日本語のテキスト。 另一个 句子\u3000 end",
    "😀 emoji 👩\u200d👩\u200d👧 e\u0301 \u0301x",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c",
    "ΟΔΟΣ İstanbul STRASSE ǅ",
    "nul\x00byte \x1c sep\x85 next\u2028 line",
    "a" * 3001,
    "=" * 500 + " " * 70 + "\n" * 9,
]


def frame(spark, rows, partitions=3, clashing=False):
    """Build a ``doc_id, text`` DataFrame. ``clashing`` adds columns whose names collide with the operators' own."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return (
        docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))
        if clashing
        else docs
    )


def make_edge_case_rows(texts):
    """Assign IDs to the texts, then add a duplicate row, a duplicate ID with different text, and null-ID rows."""
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (0, texts[-2]), (None, texts[-1]), (None, None)]


def read_sample_rows(data_dir, scale="sf0.001"):
    table = pq.read_table(data_dir / scale / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def random_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def loaded(kind, name):
    return kind(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return (
        loaded(Tokenizer.from_str, name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def as_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
