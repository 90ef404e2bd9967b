"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ["sk", "vik", "jor", "ath", "ulf", "rn", "eld", "gry"],
    "south": ["ma", "lo", "ña", "ci", "pe", "du", "bé", "zo"],
    "east": ["да", "ко", "ми", "ря", "сту", "же", "вл", "ны"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "123 4.5 !!!",
    " ÉCOLE école İ ß ﬁ e\u0301\u00a0x\u2028y\x1c z \U0001f5b1 中文 ▁\0 ",
    "it's  a\n\n<|endoftext|>  <s> b,c. \n d\r\n\te  ",
]

# Names that collide with the operators' helper columns or need special handling in Spark.
CONFLICTING_COLUMNS = (
    "_0 _1 a.b bucket chances component content digest dropped duplicate_id features group_rows id"
    " is_known line Lines _lines lot node owner prediction probability revision runs runs_id shard"
).split()


def generate_text(rng, num_words, language="north"):
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_rows(first_id=9000):
    """Return edge-case and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 60_000), "x" * 30_000]
    dup_text = generate_text(rng, 70)
    dup_id_rows = [
        (-5, dup_text),
        (-5, dup_text),
        (2**62, generate_text(rng, 60)),
        (2**62, generate_text(rng, 65)),
    ]
    return [*enumerate(texts, first_id), *dup_id_rows, (None, dup_text), (None, None)]


def documents(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def collect_and_check_passthrough(df, *columns):
    """Assert that the conflicting columns are unchanged and return ``columns`` as sorted tuples."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=repr)


def reference_connected_components(nodes, edges):
    """Compute connected components by propagating the minimum label."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
