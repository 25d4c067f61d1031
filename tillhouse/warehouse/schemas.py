"""Schemas for all warehouse tables. The first column of each layer table is its primary key."""

from tillhouse.model import (
    DATE,
    DIMENSION_KEYS,
    DIMENSIONS,
    FIELD_TYPES,
    FIELDS,
    LOOKUP_KEYS,
    LOOKUPS,
    MEASURE_TYPES,
    TIME,
    Dimension,
)
from tillhouse.operators.cleaning import REASONS_TYPE

SALE_SCHEMA = {
    "sale_id": "bigint",
    "invoice_id": "string",
    **dict.fromkeys(LOOKUP_KEYS, "bigint"),
    **MEASURE_TYPES,
    "sale_date": "date",
    "sale_time": "string",
    "is_transferred": "boolean",
}

FACT_SCHEMA = {
    "sale_id": "bigint",
    "invoice_id": "string",
    **dict.fromkeys(DIMENSION_KEYS, "bigint"),
    **MEASURE_TYPES,
}

LOAD_HISTORY_SCHEMA = {
    "load_id": "bigint",
    "dag_id": "string",
    "task_id": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "status": "string",
    "row_count": "bigint",
    "error_message": "string",
}

LOAD_STATUS_SCHEMA = {
    "load_status_id": "bigint",
    "load_id": "bigint",
    "status_time": "timestamp_ntz",
    "status": "string",
    "message": "string",
}

_ATTRIBUTE_TYPES = {
    DATE: {
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "string",
    },
    TIME: {"hour": "int", "minute": "int", "second": "int"},
}


def _build_dimension_schema(dimension: Dimension) -> dict[str, str]:
    column_types = (FIELD_TYPES[field] for field in dimension.fields)
    return {
        dimension.key: "bigint",
        **dict(zip(dimension.columns, column_types, strict=True)),
        **_ATTRIBUTE_TYPES.get(dimension, {}),
    }


# Sales and fact rows record the load that wrote them. Sales rows also record their source file and
# the load that marked them as transferred. These columns are null for rows migrated from elsewhere.
LINEAGE_SCHEMA = {
    "load_id": "bigint",
    "file_name": "string",
    "transferred_by": "bigint",
}

LAYER_SCHEMAS = {
    "nds": {
        "nds_sales": SALE_SCHEMA | LINEAGE_SCHEMA,
        **{f"nds_{lookup.name}": _build_dimension_schema(lookup) for lookup in LOOKUPS},
    },
    "dds": {
        "fact_sales": FACT_SCHEMA | {"load_id": "bigint"},
        **{
            f"dim_{dimension.name}": _build_dimension_schema(dimension)
            for dimension in DIMENSIONS
        },
    },
    "audit": {"load_history": LOAD_HISTORY_SCHEMA, "load_status": LOAD_STATUS_SCHEMA},
}

# Operational metadata written by the jobs. These tables have no surrogate key and are created on first use.
LEDGER_SCHEMAS = {
    "deliveries": {
        "load_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "status": "string",
        "byte_count": "bigint",
        "row_count": "bigint",
        "kept": "boolean",
        "error_message": "string",
    },
    "loaded_files": {
        "load_id": "bigint",
        "file_name": "string",
        "record_count": "bigint",
        "valid_count": "bigint",
        "rows_offered": "bigint",
    },
    "quarantine": {
        "load_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        **dict.fromkeys(FIELDS, "string"),
        "reasons": REASONS_TYPE,
    },
    "transferred_sales": {"sale_id": "bigint", "transferred_by": "bigint"},
}

TABLE_SCHEMAS = {
    name: schema for layer in LAYER_SCHEMAS.values() for name, schema in layer.items()
} | LEDGER_SCHEMAS
