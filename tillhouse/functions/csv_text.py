"""Parse CSV text whose columns are only known from its header.

Spark's CSV reader applies one schema to all files by position and doesn't expose a record's field
count. Each feed file has its own column layout, so lines are split into arrays instead.
"""

# The byte-order mark, and its mojibake form after being decoded as Latin-1 and re-encoded.
BOM = "\ufeff"
MOJIBAKE_BOM = "ï»¿"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields. A quoted field may contain commas and doubled quotes."""
    quoted_pattern = '"(?:[^"]++|"")*+"'
    fields = f"regexp_extract_all(concat({line}, ','), '({quoted_pattern}|[^,]*+),')"
    unquoted = """if(length(field) > 1 AND startswith(field, '"') AND endswith(field, '"'),
        replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""if(contains({line}, '"'),
        transform({fields}, field -> {unquoted}), split({line}, ',', -1))"""


def record_count(body: str) -> str:
    """Count the non-blank lines after the header."""
    text = rf"regexp_replace({body}, r'\A(?:{BOM}|{MOJIBAKE_BOM})', '')"
    non_blank_count = rf"regexp_count({text}, r'(?md)^(?! *+\r?$).')"
    return f"CAST(greatest({non_blank_count} - 1, 0) AS bigint)"
