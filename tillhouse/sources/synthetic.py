"""Generate a spec-compliant synthetic feed of any size for load testing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.formulas import derived_measures
from tillhouse.sources.feed_csv import format_as_feed

# Values listed in the feed specification for each categorical field.
CATEGORY_VALUES = {
    "branch": ("A", "B", "C"),
    "city": ("Yangon", "Naypyitaw", "Mandalay"),
    "customer_type": ("Member", "Normal"),
    "gender": ("Male", "Female"),
    "product_line": (
        "Health and beauty",
        "Electronic accessories",
        "Home and lifestyle",
        "Sports and travel",
        "Food and beverages",
        "Fashion accessories",
    ),
    "payment": ("Ewallet", "Cash", "Credit card"),
}


def generate_feed(
    spark: SparkSession,
    row_count: int,
    seed: int = 0,
    rows_per_file: int = 1000,
    start_date: str = "2019-02-01",
    num_days: int = 88,
) -> DataFrame:
    """Generate feed rows with independently sampled fields. Invoice IDs are random and may collide.

    Values are hashed from the seed and row number, so the output is deterministic regardless of
    partitioning or task retries.
    """

    def random_int_expr(salt: str, low: int, high: int) -> str:
        return f"int({low} + pmod(xxhash64({seed}, '{salt}', id), {high - low + 1}))"

    invoice_parts = (
        random_int_expr("till", 1, 999),
        random_int_expr("roll", 10, 99),
        random_int_expr("slip", 1000, 9999),
    )
    minute_of_day = random_int_expr("time", 6 * 60, 23 * 60 + 55)
    generated_df = spark.range(row_count).selectExpr(
        f"format_string('generated_%09d.csv', id DIV {rows_per_file}) AS file_name",
        f"id % {rows_per_file} + 1 AS line_no",
        f"to_timestamp_ntz(date_add(DATE '{start_date}', {num_days})) AS landed_at",
        f"format_string('%03d-%d-%d', {', '.join(invoice_parts)}) AS invoice_id",
        *(
            f"element_at(array{values}, {random_int_expr(field, 1, len(values))}) AS {field}"
            for field, values in CATEGORY_VALUES.items()
        ),
        f"CAST({random_int_expr('price', 1000, 10000)} * 0.01 AS decimal(10,2)) AS unit_price",
        f"{random_int_expr('quantity', 1, 10)} AS quantity",
        f"CAST({random_int_expr('rating', 40, 100)} * 0.1 AS decimal(3,1)) AS rating",
        f"date_add(DATE '{start_date}', {random_int_expr('date', 0, num_days - 1)}) AS sale_date",
        f"format_string('%02d:%02d:00', {minute_of_day} DIV 60, {minute_of_day} % 60) AS sale_time",
    )
    measure_exprs = derived_measures("unit_price", "quantity")
    sales_df = generated_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in measure_exprs.items())
    )
    return format_as_feed(sales_df, "file_name", "line_no", "landed_at")
