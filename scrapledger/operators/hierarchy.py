"""Resolve each code's root and depth within its code list.

Parent links never cross code lists, and each list belongs to one document, which is one input
row. Each list is therefore traversed within its partition, in linear time and without a shuffle
per level.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scrapledger.operators.codelists import lists

_SCHEMA = (
    "doc_id bigint, codelist_id string, code string, parent_code string, "
    "root_code string, depth int"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def code_hierarchy(structures: DataFrame) -> DataFrame:
    """Return one row per document, code list and code, with its parent, root and depth.

    Root and depth are null for codes in or below a cycle. A code whose parent is missing from the
    list is a root. For duplicate codes, the first occurrence is kept.
    """
    schema = StructType.fromDDL(_SCHEMA)
    row_type = to_arrow_type(schema)

    def traverse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (codelist["doc_id"], codelist["codelist_id"], *node)
                for codelist in batch.to_pylist()
                for node in _traverse_hierarchy(codelist["id"], codelist["parent"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    parent_links = lists(structures).select(
        "doc_id", "codelist_id", "codes.id", "codes.parent"
    )
    return parent_links.mapInArrow(traverse_batches, schema)


def _traverse_hierarchy(
    codes: Sequence[str], parents: Sequence[str]
) -> Iterator[tuple]:
    """Yield (code, parent, root, depth) for one code list, depth-first from the roots."""
    parent_by_code: dict[str, str | None] = {}
    for code, parent in zip(codes, parents, strict=True):
        parent_by_code.setdefault(code, parent or None)

    children = defaultdict(list)
    for code, parent in parent_by_code.items():
        children[parent].append(code)

    stack = [
        (code, code, 0)
        for code, parent in parent_by_code.items()
        if parent not in parent_by_code
    ]
    while stack:
        code, root, depth = stack.pop()
        yield code, parent_by_code.pop(code), root, depth
        stack.extend((child, root, depth + 1) for child in children.get(code, ()))

    for unreachable_code, parent in parent_by_code.items():
        yield unreachable_code, parent, None, None
