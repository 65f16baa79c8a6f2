"""Helpers for building small test corpora. All text generated here is synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row doc tag spans count score shard slot fingerprint route block n_words token_ids keep "
    "perplexity set root order part depth _lane _lanes"
).split()


def make_documents_df(spark, rows, clashing=True):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows.

    If ``clashing`` is true, add dummy columns whose names collide with the operators' columns.
    """
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS if clashing else (),
        pa.array(["x"] * len(rows), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def read_sample_documents(data_dir, table_name="documents"):
    """Read ``(id, text)`` pairs from a sample table."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def generate_text(seed, n_words, vocab_size=500):
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    words = [f"w{n}" for n in range(vocab_size)]
    return " ".join(random.Random(seed).choices(words, weights, k=n_words))


def with_edge_case_rows(rows):
    """Add null and blank texts, null and duplicate IDs, a duplicate row and unusual whitespace."""
    (first_id, first_text, *_), (_, second_text, *_) = rows[:2]
    return [
        *rows,
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "Ünï\u00a0cöde \U0001f600 ÉCOLE école\x1c\x00 A a"),
        (-9005, "one"),
        (None, second_text),
        (None, None),
        (first_id, first_text),
        (first_id, second_text),
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub(r"[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def sort_rows(rows):
    """Return rows as tuples in a deterministic order, even if they contain nulls or lists."""
    return sorted(map(tuple, rows), key=repr)


def find_component_ids(items, has_edge):
    """Return the minimum non-null ID in the connected component of each ``(id, value)`` item."""
    components = [{index} for index in range(len(items))]
    for i, (_, left) in enumerate(items):
        for j, (_, right) in enumerate(items[:i]):
            if components[i] is not components[j] and has_edge(left, right):
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    member_ids = (
        [items[i][0] for i in component if items[i][0] is not None]
        for component in components
    )
    return [min(ids, default=None) for ids in member_ids]
