"""Helpers for building small input tables from dict rows. All content is synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scrapledger.datasets import TOTALS
from scrapledger.sources.inputs import SCHEMAS

LOAD_TIME = datetime(2026, 4, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-08-01 00:00 UTC."""
    return datetime(2025, 8, 1, tzinfo=UTC) + timedelta(days=offset)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table given a flat DDL schema or input table name; missing fields are null."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(arrow_schema)))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def observation(geo, year, value, operation="RCY_REU", unit="PC", **others) -> dict:
    """Build a Bronze row, by default a recycling rate."""
    time_period, obs_value = (
        None if field is None else str(field) for field in (year, value)
    )
    row = {"freq": "A", "wst_oper": operation, "unit": unit, "geo": geo}
    return {**row, "time_period": time_period, "obs_value": obs_value, **others}


def pulled(geo, year, value, on: float, loaded: float | None = None, **others) -> dict:
    """Build a row pulled on day ``on`` and loaded on day ``loaded`` (by default the same day)."""
    timestamps = {
        "pulled_at": day(on),
        "loaded_at": day(on if loaded is None else loaded),
    }
    return observation(geo, year, value, **timestamps, **others)


def country(geo: str, name: str | None = None, **others) -> dict:
    """Build a row of the country table."""
    row = {"geo": geo, "iso_code": geo, "country_name": name or f"Land {geo}"}
    return {**row, "is_member": True, "is_aggregate": False, **others}


def api_csv(*rows: tuple) -> str:
    """Build a totals CSV with the standard API header from (geo, year, recycling rate) tuples."""
    records = [f"FLOW,,A,RCY_REU,PC,{geo},{year},{rate},," for geo, year, rate in rows]
    return "\n".join([",".join(TOTALS.api_header), *records, ""])


def landed_file(
    file_id: int, body: str | None, on: float = 0, feed="north", **others
) -> dict:
    """Build a landed file row, by default a totals file from the API."""
    return {
        "file_id": file_id,
        "route": "api",
        "dataset": "totals",
        "feed": feed,
        "source_uri": f"landing/{file_id}.csv",
        "pulled_at": day(on),
        "landed_at": day(on),
        "http_status": 200,
        "body": body,
        **others,
    }


def uploaded(file: dict, cuts: Iterable[int]) -> tuple[dict, list[dict]]:
    """Convert a :func:`landed_file` to a bulk file and blocks split at character offsets ``cuts``."""
    bodies = [
        file["body"][start:end] for start, end in pairwise([0, *sorted(cuts), None])
    ]
    blocks = [
        {**file, "block_no": block_no, "body": body}
        for block_no, body in enumerate(bodies)
    ]
    return {**file, "n_blocks": len(blocks)}, blocks


def code_xml(code: str, label: str = "Label", parent: str | None = None) -> str:
    """Build a Code element with an English name."""
    parent_ref = "" if parent is None else f'<s:Parent><Ref id="{parent}"/></s:Parent>'
    return f'<s:Code id="{code}"><c:Name xml:lang="en">{label}</c:Name>{parent_ref}</s:Code>'


def list_xml(codelist_id: str, *codes: str) -> str:
    """Build a Codelist element containing the given Code elements."""
    return f'<s:Codelist id="{codelist_id}">{"".join(codes)}</s:Codelist>'


def component_xml(component_id: str, codelist_id: str, tag: str = "Dimension") -> str:
    """Build a component element that references a code list."""
    list_ref = (
        f'<s:Local><s:Enumeration><Ref id="{codelist_id}"/></s:Enumeration></s:Local>'
    )
    return f'<s:{tag} id="{component_id}">{list_ref}</s:{tag}>'


def structure_doc(doc_id: int, *elements: str) -> dict:
    """Build a structure document row containing the given code lists and components."""
    body = f'<s:Root xmlns:s="urn:test:s" xmlns:c="urn:test:c">{"".join(elements)}</s:Root>'
    return {
        "doc_id": doc_id,
        "dataflow": f"F{doc_id}",
        "fetched_at": day(0),
        "body": body,
    }
