"""Input tables full of edge cases: nulls, duplicates, near matches and malformed files.

All data here, including the deliberately corrupted text, is synthetic test data.
"""

from __future__ import annotations

import csv
import io
import re
from itertools import product
from random import Random

from scrapledger.datasets import DATASETS, DETAIL, TOTALS, Dataset
from tests.builders import (
    component_xml,
    country,
    day,
    landed_file,
    list_xml,
    observation,
    structure_doc,
    uploaded,
)

GEOS = ["AA", "BB", "CC", "DD", "EE", "ÄÄ", "UNION", "BLOC", "aa", " BB", "ää", "ZZ"]
YEARS = ["2015", "2017", "2018", "2019", "2020", "2021"]
EDGE_CASE_PERIODS = [
    None,
    "",
    "2020-Q1",
    " 2020",
    "2020\n",
    "20200",
    "202",
    "٢٠٢٠",
    "+202",
    "1999",
]
RATES = [
    "60.4",
    "70",
    "75.4",
    "84.25",
    "84.9",
    "85",
    "85.0",
    "88",
    "90",
    "95",
    "100",
    "100.1",
]
TONNES = ["0.1", "0.2", "0.3", "2.5", "5", "5.0", "85", "100"]
INVALID_VALUES = [
    None,
    "",
    " ",
    "\t",
    ":",
    "1,5",
    "NaN",
    "Infinity",
    "1d",
    "1e999",
    "0x10",
    "1_0",
]
EDGE_CASE_NUMBERS = [
    " 84.1 ",
    "841E-1",
    "+.5",
    "5.",
    "0",
    "-2.5",
    "5\n",
    "\t5",
    "1e-3",
    "1.2.3",
]
FLAGS = ["e", "i", "u", "p", "b", "eu", "E", "", " ", "\t"]
TIMESTAMPS = [
    "28/04/26 11:00:00",
    "29/02/24 23:59:59",
    "31/12/99 00:00:00",
    "30/03/25 02:30:00",
]
OUT_OF_RANGE_TIMESTAMPS = ["29/02/25 10:00:00", "28/04/26 24:00:00"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "1/4/26 11:00:00",
    "28/04/2026 11:00:00",
    *OUT_OF_RANGE_TIMESTAMPS,
]
EDGE_CASE_TEXTS = [
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "back\\slash\\",
    "NA",
    "Žürich 🚗",
    '"',
]

# Covers a deep hierarchy, a missing parent, a self-reference, and a path into a cycle.
_PARENTS = {
    **{
        "TOTAL": None,
        "EXP": "TOTAL",
        "W1": "TOTAL",
        "W2": "W1",
        "W3": "W1",
        "D0": "W2",
    },
    **{f"D{depth + 1}": f"D{depth}" for depth in range(14)},
    **{"W4": "missing", "S": "S", "S1": "S", "C1": "C2", "C2": "C3", "C3": "C1"},
    **{"T1": "C2", "T2": "T1"},
}

_SERIES = {
    TOTALS: [
        ("RCY_REU", "PC"),
        ("RCV_REU", "PC"),
        ("GEN", "NR"),
        ("GEN", "T"),
        ("RCY_REU", "T"),
    ],
    DETAIL: [("GEN", "T"), ("DSP", "T"), ("RCV", "T"), ("RCY", "T")],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate all input tables, keyed by name. The output is deterministic for a given seed."""
    rng = Random(seed)
    tables = {}
    for dataset, n_rows in ((TOTALS, 500), (DETAIL, 1800)):
        api_rows = [_random_observation(rng, dataset) for _ in range(n_rows)]
        extra_rows = [_random_observation(rng, dataset) for _ in range(n_rows // 5)]
        export_rows = [
            _add_random_labels(rng, row)
            for row in rng.sample(api_rows, n_rows * 4 // 5) + extra_rows
        ]
        tables[f"{dataset.name}_api"] = api_rows + rng.choices(api_rows, k=n_rows // 10)
        tables[f"{dataset.name}_export"] = export_rows + rng.choices(
            export_rows, k=n_rows // 10
        )
    tables |= {
        "totals_pulls": _random_pulls(rng),
        "landed_files": [_random_landed_file(rng, file_id) for file_id in range(160)],
        "structure_docs": [
            _random_structure_doc(rng, n) for n in rng.sample(range(99), 30)
        ],
        "code_lists": _make_code_lists(),
        "countries": _make_countries(),
        "anomaly_notes": _random_notes(rng),
        "quoted_figures": [_random_claim(rng, claim_id) for claim_id in range(300)],
        "waste_tree": list(_PARENTS.items()),
        "detail_nested": [
            _random_observation(rng, DETAIL)
            | {"waste": rng.choice([*_PARENTS, "unlisted"])}
            for _ in range(1500)
        ],
        "anomaly_reviews": [
            (
                code,
                int(year),
                rng.choice(["stockpiling", "Double_Counting", "unclear", None]),
            )
            for code, year in product(("AA", "XB", "QQ"), YEARS)
        ],
    }
    return tables | _random_uploads(rng, tables["landed_files"])


def _random_uploads(rng: Random, landed_files: list[dict]) -> dict[str, list]:
    """Generate uploads with randomly split, duplicate or missing blocks; some copy landed files."""
    files, blocks = [], []
    for file in [
        *landed_files[:40],
        *(_random_landed_file(rng, file_id) for file_id in range(40, 200)),
    ]:
        if file["route"] == "api" and file["body"] is not None:
            split_offsets = rng.choices(
                range(len(file["body"]) + 1), k=rng.choice([0, 3, 60, 600])
            )
            file, file_blocks = uploaded(file, split_offsets)
            files.append(file)
            extra_block = {**file_blocks[0], "block_no": len(file_blocks), "body": '"'}
            blocks += _choose_with_edge_cases(
                rng,
                [
                    file_blocks,
                    file_blocks + file_blocks[:2],
                    [*file_blocks, extra_block],
                ],
                [file_blocks[1:]],
            )
    rng.shuffle(blocks)
    return {"bulk_files": files, "bulk_blocks": blocks}


def _choose_with_edge_cases(
    rng: Random, typical: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)


def _random_observation(rng: Random, dataset: Dataset) -> dict:
    operation, unit = _choose_with_edge_cases(
        rng, _SERIES[dataset], [(None, "T"), ("gen", "T"), ("GEN", None)]
    )
    value = _choose_with_edge_cases(
        rng, RATES if unit == "PC" else TONNES, INVALID_VALUES + EDGE_CASE_NUMBERS, 0.2
    )
    return observation(
        rng.choice(GEOS),
        _choose_with_edge_cases(rng, YEARS, EDGE_CASE_PERIODS),
        value,
        operation,
        unit,
        freq=_choose_with_edge_cases(rng, ["A"], [None, ""], 0.04),
        waste=_choose_with_edge_cases(
            rng, ["TOTAL", "EXP", "W1", "W2", "W3", "W4"], [None, "exp", ""]
        ),
        obs_flag=_choose_with_edge_cases(rng, [None], FLAGS, 0.3),
        conf_status=_choose_with_edge_cases(rng, [None], ["C", ""]),
        dataflow=_choose_with_edge_cases(rng, ["FLOW(1.0)"], [None, "FLOW(1.1)"]),
        last_update=_choose_with_edge_cases(rng, TIMESTAMPS, INVALID_TIMESTAMPS),
        source_uri=_choose_with_edge_cases(rng, ["landing/a.csv"], [None, ""]),
        loaded_at=_choose_with_edge_cases(rng, [day(0)], [None]),
    )


def _add_random_labels(rng: Random, row: dict) -> dict:
    labels = {}
    for coded_col in DETAIL.coded:
        code_list_label = row[coded_col.source] and f"{row[coded_col.source]}!"
        labels[coded_col.export_label] = _choose_with_edge_cases(
            rng, [code_list_label], [None, *EDGE_CASE_TEXTS]
        )
    return {
        **row,
        **labels,
        "structure_id": _choose_with_edge_cases(
            rng, ["FLOW(1.0)"], [None, "FLOW(2.0)"]
        ),
    }


def _random_pulls(rng: Random) -> list[dict]:
    rows = []
    for geo in [*GEOS[1:], "NEW"]:
        base_rows = [
            {**_random_observation(rng, TOTALS), "geo": geo} for _ in range(25)
        ]
        for pulled_on in rng.sample([1, 9.99, 20, 31, 40, 55], rng.randint(1, 5)):
            for row in rng.choices(base_rows, k=40):
                loaded_on = pulled_on + _choose_with_edge_cases(
                    rng, [0], [1, 1.001, 25, 60], 0.3
                )
                value = _choose_with_edge_cases(rng, [row["obs_value"]], [None, *RATES])
                timestamps = {"pulled_at": day(pulled_on), "loaded_at": day(loaded_on)}
                rows.append({**row, **timestamps, "obs_value": value})
    invalid_year_row = observation(
        "CC", "2020-Q1", 1, pulled_at=day(70), loaded_at=day(70)
    )
    return [*rows, invalid_year_row]


def _random_landed_file(rng: Random, file_id: int) -> dict:
    route = rng.choice(["api", "export"])
    dataset = rng.choice(DATASETS)
    if route == "api":
        column_map = dict(zip(dataset.api_header, dataset.api_columns, strict=True))
        header = _choose_with_edge_cases(
            rng,
            [list(column_map)],
            [rng.sample(list(column_map), len(column_map) - 1)],
            0.3,
        )
        header = header + _choose_with_edge_cases(
            rng, [[]], [["NOTE"], ["", 'a,"b"'], ["X", "X"], ["Geo"]], 0.3
        )
    else:
        column_map = dict(
            zip(dataset.export_header, dataset.export_columns, strict=True)
        )
        header = list(column_map)
    rows = [
        _add_random_labels(rng, _random_observation(rng, dataset))
        for _ in range(rng.randrange(12))
    ]

    buffer = io.StringIO()
    quoting = _choose_with_edge_cases(rng, [csv.QUOTE_MINIMAL], [csv.QUOTE_ALL], 0.3)
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])
    )
    writer.writerow(header if route == "api" else rng.choice([header, ["whatever"]]))
    writer.writerows(
        [row.get(column_map.get(name), "remark") for name in header] for row in rows
    )
    body = buffer.getvalue()
    non_csv_bodies = [None, "", " \t\r\n", "<html>\n<p>closed</p>\n"]
    corrupt_bodies = [*non_csv_bodies, body[:-9], body + 'a,"open\n\nb', body + " "]
    return landed_file(
        file_id,
        _choose_with_edge_cases(
            rng, [body, body.rstrip("\r\n"), "\r\n" + body], corrupt_bodies, 0.3
        ),
        on=rng.choice([0, 1, 2.5]),
        feed=f"feed{rng.randrange(8)}",
        route=route,
        dataset=dataset.name,
        landed_at=day(rng.uniform(3, 9)),
        http_status=_choose_with_edge_cases(
            rng, [200, None], [204, 399, 400, 503], 0.15
        ),
    )


def _random_structure_doc(rng: Random, doc_id: int) -> dict:
    list_ids = [f"L{n}" for n in range(25)] + ["", "007"]
    code_ids = [*"ABCDEF", "", "007", "7"]

    def random_name_xml() -> str:
        lang = rng.choice(["", "en", "de", "fr", "EN", "en-GB"])
        lang_attr = lang and f' xml:lang="{lang}"'
        text = rng.choice(
            ["", " ", "One", "one", " Two ", "R&amp;D &#233;", "<![CDATA[<a>]]>b"]
        )
        return f"<c:Name{lang_attr}>{text}</c:Name>"

    def random_code_xml() -> str:
        parent_ref = f'<s:Parent><Ref id="{rng.choice(code_ids)}"/></s:Parent>'
        parent = _choose_with_edge_cases(rng, ["", parent_ref], ["<s:Parent/>"])
        names = "".join(random_name_xml() for _ in range(rng.randrange(4)))
        return f'<s:Code id="{rng.choice(code_ids)}">{names}{parent}</s:Code>'

    doc_list_ids = rng.choices(list_ids, k=6)
    doc_list_ids.append(doc_list_ids[0])
    code_lists = [
        list_xml(list_id, *[random_code_xml() for _ in range(rng.randrange(9))])
        for list_id in doc_list_ids
    ]
    components = [
        component_xml(
            rng.choice(["geo", "GEO", "unit", "waste", "flag", ""]),
            _choose_with_edge_cases(rng, doc_list_ids, list_ids),
            rng.choice(["Dimension", "TimeDimension", "Attribute", "Measure"]),
        )
        for _ in range(rng.randrange(7))
    ]
    doc = structure_doc(
        doc_id, *code_lists, "<s:Deep><s:Deeper>", *components, "</s:Deeper></s:Deep>"
    )
    body = doc["body"]
    with_other_prefix = re.sub(r"(</?|xmlns:)s\b", r"\1other", body)
    with_declaration = f'<?xml version="1.0" encoding="ISO-8859-1"?>{body}'
    corrupt_bodies = [None, "", body[:-3], body + "<x/>"]
    return {
        **doc,
        "body": _choose_with_edge_cases(
            rng, [body, with_other_prefix, with_declaration], corrupt_bodies, 0.2
        ),
    }


def _make_code_lists() -> list[tuple]:
    codes_by_list = {
        "WST_OPER": ["GEN", "DSP", "RCV", "RCY_REU", "RCV_REU", "T"],
        "WASTE": ["TOTAL", "EXP", "W1", "W2", "W3", "RCY", "007", "7"],
        "UNIT": ["T", "PC"],
        "OBS_FLAG": ["e", "i", "u"],
    }
    rows = [
        (list_id, "a", code, f"{code}!", day(0))
        for list_id in codes_by_list
        for code in codes_by_list[list_id]
    ]
    conflicting_labels = [
        ("WASTE", "a", "W1", "w1!", day(0)),
        ("UNIT", "a", "PC", "PC! ", day(0)),
    ]
    return [*rows, *rows[:3], ("UNIT", "b", "T", "T!", day(1)), *conflicting_labels]


def _make_countries() -> list[dict]:
    aggregate_fields = {"iso_code": None, "is_member": None, "is_aggregate": True}
    return [
        country("AA", 'Ålder, "Old"'),
        country("BB", "Twin", iso_code="XB"),
        country("CC", "Twin", iso_code="XB", is_member=False),
        country("DD", "NA", iso_code=None),
        country("EE", "\U0001f697 land"),
        country("ÄÄ", "\N{FULLWIDTH LATIN CAPITAL LETTER A} land"),
        country("Aa", "Never reports"),
        country("UNION", **aggregate_fields),
        country("BLOC", **aggregate_fields),
    ]


def _random_notes(rng: Random) -> list[tuple]:
    keys = product(("AA", "BB", "XB", "EE", "UNION"), (2016, 2018, 2021))
    return [
        (code, year, rng.choice(EDGE_CASE_TEXTS))
        for code, year in [*keys, ("AA", -1), ("AA", 2**62)]
    ]


def _random_claim(rng: Random, claim_id: int) -> tuple:
    return (
        claim_id,
        _choose_with_edge_cases(rng, GEOS, [None, "QQ"]),
        _choose_with_edge_cases(rng, list(map(int, YEARS)), [None, 1900]),
        _choose_with_edge_cases(
            rng, ["recycling_rate", "recovery_rate"], [None, "Recycling_Rate"]
        ),
        _choose_with_edge_cases(
            rng, list(map(float, RATES)), [None, float("nan"), 84.1]
        ),
    )
