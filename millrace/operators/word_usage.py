"""Top documents per word, computed with a custom combiner that has no built-in Spark equivalent."""

import sys
from collections import Counter
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from millrace.operators.map_reduce import Row, map_reduce

# Per-word accumulator: occurrences, document count and top documents as sorted (-count, doc_id).
Usage = tuple[int, int, list[tuple[int, int]]]

# Pickle the map, combine and finalize functions by value so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_word_usage(documents: DataFrame, top_n: int = 3) -> DataFrame:
    """Compute ``occurrences``, ``mean_per_document`` and ``top_documents`` for each word.

    Text is split on single spaces. ``top_documents`` holds the comma-separated IDs of the
    ``top_n`` documents that use the word most, with ties broken by smallest ID. Document IDs must
    be unique and non-null.
    """

    def combine(a: Usage, b: Usage) -> Usage:
        return a[0] + b[0], a[1] + b[1], sorted(a[2] + b[2])[:top_n]

    result_schema = "occurrences long, mean_per_document double, top_documents string"
    texts = documents.select("doc_id", "text")
    return map_reduce(
        texts, _map_word_usage, combine, _finalize_usage, "word string", result_schema
    )


def _map_word_usage(document: Row) -> Iterator[tuple[str, Usage]]:
    doc_id = document["doc_id"]
    text = document["text"]
    counts = Counter(() if text is None else text.split(" "))
    return ((word, (count, 1, [(-count, doc_id)])) for word, count in counts.items())


def _finalize_usage(usage: Usage) -> tuple[int, float, str]:
    occurrences, document_count, top_documents = usage
    return (
        occurrences,
        occurrences / document_count,
        ",".join(str(doc_id) for _, doc_id in top_documents),
    )
