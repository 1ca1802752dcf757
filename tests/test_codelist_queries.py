"""Tests for the XML structure document queries, using a DOM traversal as the reference."""

from collections import Counter, defaultdict

import pytest

from scrapledger.queries import codelists, ingest
from tests import brute_force as plain
from tests.builders import (
    LOAD_TIME,
    code_xml,
    list_xml,
    read_rows,
    structure_doc,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture
def documents(data_dir):
    return [
        plain.StructureDocument(row) for row in read_rows(data_dir, "structure_docs")
    ]


def test_dsd_components(spark, data_dir, documents):
    expected = [
        (doc.doc_id, doc.dataflow, *component)
        for doc in documents
        for component in doc.components().items()
    ]
    assert_same_rows(codelists.dsd_components(spark, data_dir), expected)


def test_dsd_codes(spark, data_dir, documents):
    expected = [
        (doc.doc_id, doc.dataflow, *code)
        for doc in documents
        for code in doc.labelled_codes()
    ]
    assert_same_rows(codelists.dsd_codes(spark, data_dir), expected)


def test_preferred_label(spark, data_dir, documents):
    expected = [
        (doc.doc_id, list_id, code, lang, *plain.resolve_label(names, lang))
        for doc in documents
        for list_id, code, _, names in doc.entries()
        for lang in ("en", "de", "fr")
    ]
    assert_same_rows(codelists.preferred_label(spark, data_dir), expected)


def test_codelist_load(spark, data_dir, documents):
    expected = [(*code, LOAD_TIME) for code in plain.get_loaded_codes(documents)]
    assert_same_rows(codelists.codelist_load(spark, data_dir), expected)


def test_codelist_conflicts(spark, data_dir, documents):
    labels_by_code = defaultdict(set)
    for doc in documents:
        for list_id, code, label in doc.labelled_codes():
            labels_by_code[list_id, code].add((doc.doc_id, label))
    expected = []
    for key, doc_labels in labels_by_code.items():
        label_counts = Counter(label for _, label in doc_labels)
        if len(label_counts) > 1:
            most_common = max(sorted(label_counts), key=label_counts.get)
            expected.append(
                (
                    *key,
                    len(label_counts),
                    len(dict(doc_labels)),
                    min(doc_labels)[1],
                    most_common,
                )
            )
    assert_same_rows(codelists.codelist_conflicts(spark, data_dir), expected)


def test_code_hierarchy(spark, data_dir, documents):
    expected = []
    for doc in documents:
        parents = {
            (list_id, code): parent
            for list_id, code, parent, _ in reversed(doc.entries())
        }
        for (list_id, code), parent in parents.items():
            path = [code]
            while (list_id, parents[list_id, path[-1]]) in parents and len(path) <= len(
                parents
            ):
                path.append(parents[list_id, path[-1]])
            root_and_depth = (
                (path[-1], len(path) - 1) if len(path) <= len(parents) else (None, None)
            )
            expected.append((doc.doc_id, list_id, code, parent, *root_and_depth))
    assert_same_rows(codelists.code_hierarchy(spark, data_dir), expected)


def test_code_hierarchy_has_no_depth_limit(spark, tmp_path):
    chain = [code_xml(f"c{n}", parent=f"c{n - 1}") for n in range(5000)]
    data_dir = write_tables(
        tmp_path, structure_docs=[structure_doc(1, list_xml("L", *chain))]
    )
    result = codelists.code_hierarchy(spark, data_dir).select(
        "code", "root_code", "depth"
    )
    assert_same_rows(result, [(f"c{n}", "c0", n) for n in range(5000)])


def test_malicious_documents_are_skipped_without_error(spark, tmp_path):
    # Synthetic inputs: an entity expansion bomb, an external entity (XXE), a NUL character
    # and an unknown encoding.
    def make_xml_with_entities(entities, label):
        body = structure_doc(0, list_xml("L", code_xml("A", label)))["body"]
        return f"<!DOCTYPE s:Root [{entities}]>{body}"

    entity_bomb = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10))
    bodies = [
        make_xml_with_entities(f'<!ENTITY e0 "ha">{entity_bomb}', "&e10;"),
        make_xml_with_entities(
            f'<!ENTITY outside SYSTEM "file://{__file__}">', "&outside;"
        ),
        make_xml_with_entities("", "\0"),
        '<?xml version="1.0" encoding="no-such"?>' + make_xml_with_entities("", "Fine"),
    ]
    docs = [structure_doc(n) | {"body": body} for n, body in enumerate(bodies)]
    codes = codelists.dsd_codes(spark, write_tables(tmp_path, structure_docs=docs))
    assert_same_rows(codes.select("doc_id", "label"), [(3, "Fine")])


def test_load_guards(spark, data_dir, documents):
    files = read_rows(data_dir, "landed_files")
    loaded_list_ids = {list_id for list_id, *_ in plain.get_loaded_codes(documents)}
    blank_file_ids = [
        file["file_id"] for file in files if plain.status_of(file) == "blank"
    ]
    stub_doc_ids = [doc.doc_id for doc in documents if not doc.components()]
    owners = plain.get_code_list_owners(documents)
    empty_list_ids = owners.keys() - loaded_list_ids
    expected = [
        *[
            ("blank_payload", file_id, None, None, "error")
            for file_id in blank_file_ids
        ],
        *[("no_components", None, doc_id, None, "error") for doc_id in stub_doc_ids],
        *[
            ("empty_codelist", None, owners[list_id][0], list_id, "warning")
            for list_id in empty_list_ids
        ],
        *([] if loaded_list_ids else [("no_code_rows", None, None, None, "error")]),
    ]
    assert_same_rows(ingest.load_guards(spark, data_dir), expected)
