"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "İ ß ǅ\x1cé́ 🙂\x00 終わり",
    "12 34 !!",
    "<|endoftext|> it's",
]
# Column names that the operators also use internally.
CLASHING_COLUMNS = (
    "bucket block component count fingerprint key language length n_tokens owner part position range rank row score "
    "selected shard size spans start weight word words"
).split()


def generate_text(seed, n_words, syllables="ka lo mi ren tas ul vo bri sem dag"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_clashing_columns(spark, table):
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with the ``CLASHING_COLUMNS`` added."""
    return with_clashing_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(DOCUMENT_SCHEMA.names, r)) for r in rows], DOCUMENT_SCHEMA
        ),
    )


def stored(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def records(df):
    return df.toArrow().to_pylist()


def find_connected_components(ids, edges):
    """Return the smallest non-null ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = {row: {row} for row in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return [
        min(
            (ids[row] for row in components[node] if ids[row] is not None), default=None
        )
        for node in range(len(ids))
    ]
