"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi nu ta re si po ne ku".split(),
    "bb": "sch tz ung ö ä ber ich pf ge ß".split(),
    "cc": "жа ло ми ну та ре ск ий ов ще".split(),
}

# Names of the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "id key label digest size score bits fingerprint root node member first position group row serial term entry "
    "block bit host vector length lang_pred pieces terms"
).split()

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


# Null, empty, blank, non-ASCII and very long texts; a null key; a duplicate row; and a duplicate key with different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "İstanbul ǅ e\u0301 漢字 😀\u00a0\u2003x\x00y"),
    (9005, prose(9005, 40_000)),
    (None, prose(9006)),
    (-9007, prose(9007)),
    (-9007, prose(9007)),
    (2**62, prose(9008)),
    (2**62, prose(9009)),
]


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Create a DataFrame from (key, text) rows, with extra columns to expose name collisions."""
    table = pa.table(
        [[key for key, _ in rows], [text for _, text in rows]],
        schema=pa.schema(list(DOCUMENTS_SCHEMA)[:2]),
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(2))


def write_corpus(directory: Path, rows, labels) -> str:
    """Write (key, text, language) rows and (key, quality) labels as Parquet and return the corpus directory."""
    doc_rows = [
        (key, text, lang, "made up", text and len(text) or 0)
        for key, text, lang in rows
    ]
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row, strict=True)) for row in doc_rows],
        DOCUMENTS_SCHEMA,
    )
    pq.write_table(docs, directory / "documents.parquet")
    label_rows = [{"doc_id": key, "quality": quality} for key, quality in labels]
    pq.write_table(
        pa.Table.from_pylist(
            label_rows, pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
        ),
        directory / "labels.parquet",
    )
    return str(directory)


def stored_rows(directory, table_name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic, null-safe order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
