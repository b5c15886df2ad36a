"""Helpers for building small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import random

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
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na".split(),
    "bb": "sch ber gen lich ung der zw ö ei".split(),
    "cc": "при вет мир да не ско ль ный".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two Words",
    "  leading and   inner and trailing  ",
    "12345 67.89 !!!",
    "nul\x00inside\x00\x00",
    "no break line\x85next\x1cfile　wide",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ Straße é Å",
    "漢字とかな、😀🧑‍🚀 𝒳 \U00010400 � ▁ ▁▁x",
    "it's we'll I'D 'quoted' <s> </s> <unk> <0x41>",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "line\r\nline\r\n\r\nline\nline\n",
]


def generate_text(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def make_document_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows]
    with_lengths = [(*row, None if row[1] is None else len(row[1])) for row in padded]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in with_lengths], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def write_data_folder(folder, rows):
    pq.write_table(make_document_table(rows), folder / "documents.parquet")
    return str(folder)


def read_rows(folder, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def min_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component. ``edges`` are index pairs into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
