"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sort_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int"
SYLLABLES = {
    "north": "sk ald vor ny hjem str og bjø rn".split(),
    "south": "ca mi lla que do ri zo ña te".split(),
    "east": "ко ва ли ну тра ше зи мо да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\none\n\none\none \n",
    "12345 --- 678",
    "no\u00a0break and\u2028separators\u0085stay \x1c inside",
    "𝛼𝛽 ÉTÉ İstanbul e\u0301 \x00 漢字 <|endoftext|> it's  two  spaces , !",
    "x" * 30_000,
]


def generate_text(seed: int, n_words: int = 80, language: str = "north") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    sentences = []
    while n_words > 0:
        count = min(n_words, rng.randint(4, 12))
        lengths = (rng.randint(1, 4) for _ in range(count))
        words = (
            "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
        )
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= count
    return "".join(sentences).strip()


def junk(seed: int, n_words: int = 80) -> str:
    """Generate low-quality text with menu separators, symbol noise or all caps."""
    text = generate_text(seed, n_words)
    variants = (
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
    )
    return variants[seed % 3]


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def make_labelled_corpus(
    spark: SparkSession, count: int = 240
) -> tuple[DataFrame, DataFrame]:
    """Create documents and labels, both with edge cases. Every fourth document is low quality."""
    texts = [junk(n) if n % 4 == 0 else generate_text(n) for n in range(count)]
    rows = [
        *enumerate(texts),
        (None, generate_text(-1)),
        (count, None),
        (count + 1, ""),
        (1, texts[1]),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(count + 2)] + [
        (None, 1),
        (2, None),
        (3, 1),
    ]
    return make_df(spark, "documents", rows), make_df(spark, LABELS_SCHEMA, labels)


def reference_components(ids: list, edges: list[tuple]) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_corpus_rows(sql: str, data_dir: Path) -> list[tuple]:
    """Run a DuckDB query on the sample corpus tables and return the rows as sorted tuples."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return sort_rows(connection.sql(sql).fetchall())
