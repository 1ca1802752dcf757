"""Naive Python reference implementations of the CSV and XML rules, to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

EXPORT_WIDTHS = {"totals": 19, "detail": 21}


def parse_csv_records(body: str) -> list[list[str]]:
    csv.field_size_limit(2**30)
    return [record for record in csv.reader(io.StringIO(body, newline="")) if record]


def closes_its_quotes(body: str) -> bool:
    """Check that all quotes are closed; an unterminated field would absorb the sentinel line."""
    return parse_csv_records(body + "\nlast")[-1] == ["last"]


def parse_finite_decimal(text: str | None) -> list[float]:
    """Parse a finite decimal into a single-element list, or return an empty list if invalid."""
    is_decimal = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    )
    return [float(text)] if is_decimal and math.isfinite(float(text)) else []


def is_blank(body: str | None) -> bool:
    return not (body or "").strip(" \t\n\v\f\r")


def status_of(file: dict) -> str:
    if file["body"] is None or (file["http_status"] or 0) >= 400:
        return "fetch_failed"
    if is_blank(file["body"]):
        return "blank"
    if not closes_its_quotes(file["body"]):
        return "malformed"
    header, *records = parse_csv_records(file["body"])
    if file["route"] == "api" and len(set(header)) < len(header):
        return "malformed"
    n_columns = (
        len(header) if file["route"] == "api" else EXPORT_WIDTHS[file["dataset"]]
    )
    return (
        "good" if all(len(record) == n_columns for record in records) else "malformed"
    )


def parse_records_for_audit(file: dict) -> list[list[str]] | None:
    """Parse all records, even malformed ones, if the body is non-blank with HTTP status 200 or null."""
    if is_blank(file["body"]) or file["http_status"] not in (200, None):
        return None
    return parse_csv_records(file["body"])


def filter_good_files(files: list[dict], route: str) -> list[dict]:
    return [
        file for file in files if file["route"] == route and status_of(file) == "good"
    ]


def current_files(files: list[dict], route: str) -> list[dict]:
    sorted_files = sorted(
        filter_good_files(files, route),
        key=lambda file: (file["pulled_at"], file["file_id"]),
    )
    return list(
        {(file["dataset"], file["feed"]): file for file in sorted_files}.values()
    )


def assemble_uploads(bulk_files: list[dict], blocks: list[dict]) -> list[dict]:
    """Reassemble bulk uploads into landed files; the body is None if any block is missing."""
    bodies = {(block["file_id"], block["block_no"]): block["body"] for block in blocks}
    files = []
    for file in bulk_files:
        file_blocks = [
            bodies.get((file["file_id"], block_no))
            for block_no in range(file["n_blocks"])
        ]
        body = None if None in file_blocks else "".join(file_blocks)
        files.append(
            {
                **file,
                "origin": "bulk",
                "route": "api",
                "http_status": None,
                "body": body,
            }
        )
    return files


def parse_named_records(file: dict, columns: list[str] | None = None) -> list[dict]:
    """Parse a valid file into dicts keyed by ``columns`` or its header; empty fields are None."""
    header, *records = parse_csv_records(file["body"])
    return [
        {
            name: field or None
            for name, field in zip(columns or header, record, strict=True)
        }
        for record in records
    ]


class StructureDocument:
    """A DOM-based parser for a structure document."""

    def __init__(self, row: dict):
        self.doc_id = row["doc_id"]
        self.dataflow = row["dataflow"]
        try:
            self._dom = minidom.parseString(row["body"] or "")
        except ExpatError:
            self._dom = minidom.parseString("<nothing/>")

    def components(self) -> dict[str, str]:
        pairs = [
            (element.getAttribute("id"), _first_ref(element, "Enumeration"))
            for tag in ("Dimension", "TimeDimension", "Attribute")
            for element in _descendants(self._dom, tag)
        ]
        return dict(filter(all, pairs))

    def entries(self) -> list[tuple[str, str, str | None, list[tuple[str, str]]]]:
        """Return (list, code, parent, names) from each list's last definition, skipping empty IDs."""
        code_lists = {
            element.getAttribute("id"): element
            for element in _descendants(self._dom, "Codelist")
        }
        return [
            (
                list_id,
                code.getAttribute("id"),
                _first_ref(code, "Parent"),
                _parse_names(code),
            )
            for list_id, element in code_lists.items()
            for code in _descendants(element, "Code")
            if list_id and code.getAttribute("id")
        ]

    def labelled_codes(self) -> list[tuple[str, str, str]]:
        codes = [
            (list_id, code, resolve_label(names, "en")[0])
            for list_id, code, _, names in self.entries()
        ]
        return list(filter(all, codes))


def resolve_label(names: list[tuple[str, str]], lang: str) -> tuple[str | None, bool]:
    """Return the label for ``lang`` and whether a fallback was used."""
    matching_texts = [text for tag, text in names if tag == lang]
    if matching_texts:
        return matching_texts[0] or None, False
    fallback_texts = [text for _, text in names if text]
    return (fallback_texts[0], True) if fallback_texts else (None, False)


def get_code_list_owners(
    documents: list[StructureDocument],
) -> dict[str, tuple[int, str]]:
    references = [
        (doc.doc_id, *ref) for doc in documents for ref in doc.components().items()
    ]
    return {
        list_id: (doc_id, name)
        for doc_id, name, list_id in sorted(references, reverse=True)
    }


def get_loaded_codes(
    documents: list[StructureDocument],
) -> list[tuple[str, str, str, str]]:
    owners = get_code_list_owners(documents)
    return [
        (list_id, owners[list_id][1], code, label)
        for doc in documents
        for list_id, code, label in doc.labelled_codes()
        if list_id in owners and owners[list_id][0] == doc.doc_id
    ]


def _descendants(node, local_name: str) -> list:
    return node.getElementsByTagNameNS("*", local_name)


def _first_ref(element, parent_tag: str) -> str | None:
    refs = [
        ref
        for ref in _descendants(element, "Ref")
        if ref.parentNode.localName == parent_tag
    ]
    return (refs[0].getAttribute("id") or None) if refs else None


def _parse_names(code) -> list[tuple[str, str]]:
    return [
        (
            child.getAttribute("xml:lang"),
            "".join(text.data for text in child.childNodes),
        )
        for child in code.childNodes
        if child.localName == "Name"
    ]
