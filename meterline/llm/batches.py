"""Read the rows of an Arrow batch a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

MOST_CHARS = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], text_column: str = "text",
           most_chars: int = MOST_CHARS) -> Iterator[dict[str, list]]:
    """The batches' columns as lists, cut so that one slice holds about
    ``most_chars`` of text; a single longer text is a slice of its own."""
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        texts = columns[text_column].to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= most_chars or i + 1 == len(texts):
                yield {name: texts[start:i + 1] if name == text_column
                       else column.slice(start, i + 1 - start).to_pylist()
                       for name, column in columns.items()}
                start, size = i + 1, 0
