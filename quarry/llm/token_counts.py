"""Attribute the tokens of whole documents to their sections, for budgets and mixture weights.

Every document is encoded once, as a model will see it.  Counting each section alone would be wrong,
since tokens cross the edges.  Sections and tokens are both sorted spans of the same bytes, so one
binary search joins them.  The rule for a token that crosses an edge: it counts for the section that
holds its first byte.  So every token counts once, and the sections of a document add up to its total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.vocabulary import byte_encoder
from quarry.session import ship_package


def section_ends(text: str, separator: str) -> np.ndarray:
    """The byte at which each section ends; the separator belongs to the section before it."""
    sizes = [len(part.encode()) for part in text.split(separator)]
    ends = np.cumsum(np.array(sizes) + len(separator.encode()))
    ends[-1] -= len(separator.encode())
    return ends


def count_section_tokens(docs: DataFrame, ranks: bytes, separator: str = "\n") -> DataFrame:
    """``doc_id, n_tokens, n_sections, section_tokens`` for every row of ``docs`` (``doc_id, text``).

    Sections are what ``separator`` divides; ``section_tokens`` lists their tokens in order.  A null or
    empty text has one empty section and no tokens.  Repeated rows are counted each for itself, other
    columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks)
        for batch in batches:
            totals, sections = [], []
            for text in batch.column("text").to_pylist():
                _, ends = encoder.encode(text or "")
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                edges = section_ends(text or "", separator)
                totals.append(len(ends))
                sections.append(np.diff(np.searchsorted(starts, edges, "left"), prepend=0).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(totals, pa.int64()),
                    pa.array([len(s) for s in sections], pa.int64()),
                    pa.array(sections, pa.list_(pa.int32())),
                ],
                ["doc_id", "n_tokens", "n_sections", "section_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_tokens long, n_sections long, section_tokens array<int>"
    )
