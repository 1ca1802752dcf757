"""Parse XML structure documents into nested columns.

Spark's XML functions need each element's exact path, and either fail the job on a malformed
document or return a partial result. Here, components and code lists can appear at any depth and a
truncated document must yield nothing, so documents are parsed with expat in Arrow batches. This
module only extracts elements into arrays; ``operators.codelists`` selects which ones are used.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Elements that can reference a code list, in parse order.
COMPONENT_KINDS = ("Dimension", "TimeDimension", "Attribute")

_SCHEMA = """
    doc_id bigint,
    dataflow string,
    components array<struct<id: string, codelist_id: string>>,
    lists array<struct<
        id: string,
        codes: array<struct<
            id: string, parent: string, names: array<struct<lang: string, text: string>>
        >>
    >>
"""
_LANG = "{http://www.w3.org/XML/1998/namespace}lang"
_DOCUMENTS_PER_ARROW_BATCH = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_structures(docs: DataFrame, with_lists: bool = True) -> DataFrame:
    """Return one row per document with its ``components`` and ``lists``, both in parse order.

    Both arrays are empty for a null or malformed body. A missing id or text becomes ''.
    ``with_lists=False`` leaves ``lists`` empty, saving most of the work if only components are needed.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCUMENTS_PER_ARROW_BATCH):
                documents = batch.slice(start, _DOCUMENTS_PER_ARROW_BATCH).to_pylist()
                for document in documents:
                    root = _parse_without_namespaces(document.pop("body"))
                    document["components"] = _parse_components(root)
                    document["lists"] = _parse_code_lists(root) if with_lists else []
                yield pa.RecordBatch.from_pylist(documents, arrow_schema)

    return docs.select("doc_id", "dataflow", "body").mapInArrow(parse_batches, schema)


def _parse_without_namespaces(body: str | None) -> ElementTree.Element:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return ElementTree.Element("unreadable")
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def _parse_components(root: ElementTree.Element) -> list[tuple]:
    elements = (element for kind in COMPONENT_KINDS for element in root.iter(kind))
    return [
        (_id(element), _id(element.find(".//Enumeration/Ref"))) for element in elements
    ]


def _parse_code_lists(root: ElementTree.Element) -> list[tuple]:
    return [
        (_id(code_list), list(map(_parse_code, code_list.iter("Code"))))
        for code_list in root.iter("Codelist")
    ]


def _parse_code(code: ElementTree.Element) -> tuple:
    names = [(name.get(_LANG), name.text or "") for name in code.findall("Name")]
    return _id(code), _id(code.find("Parent/Ref")), names


def _id(element: ElementTree.Element | None) -> str:
    return "" if element is None else element.get("id", "")
