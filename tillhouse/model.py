"""Sales data model: fields, storage types, length limits and dimensions."""

from dataclasses import dataclass

# Maps each sale field to its feed file header, in feed column order.
HEADERS = {
    "invoice_id": "Invoice ID",
    "branch": "Branch",
    "city": "City",
    "customer_type": "Customer type",
    "gender": "Gender",
    "product_line": "Product line",
    "unit_price": "Unit price",
    "quantity": "Quantity",
    "tax_5_percent": "Tax 5%",
    "total": "Total",
    "sale_date": "Date",
    "sale_time": "Time",
    "payment": "Payment",
    "cost_of_goods_sold": "cogs",
    "gross_margin_percentage": "gross margin percentage",
    "gross_income": "gross income",
    "rating": "Rating",
}

# Storage type of each numeric field.
MEASURE_TYPES = {
    "unit_price": "decimal(10,2)",
    "quantity": "int",
    "tax_5_percent": "decimal(10,2)",
    "total": "decimal(10,2)",
    "cost_of_goods_sold": "decimal(10,2)",
    "gross_margin_percentage": "decimal(5,2)",
    "gross_income": "decimal(10,2)",
    "rating": "decimal(3,1)",
}

# Maximum length of each text field in code points, excluding trailing spaces.
MAX_TEXT_LENGTHS = {
    "invoice_id": 20,
    "branch": 10,
    "city": 50,
    "customer_type": 10,
    "gender": 10,
    "product_line": 50,
    "payment": 20,
}

FIELDS = tuple(HEADERS)
MEASURES = tuple(MEASURE_TYPES)
FIELD_TYPES = dict.fromkeys(FIELDS, "string") | MEASURE_TYPES | {"sale_date": "date"}

# The columns that identify a feed row. Sorting by them gives the arrival order.
ARRIVAL_ORDER = ("file_name", "line_no")

# Categorical fields to encode, and numeric features for clustering and PCA.
CATEGORIES = tuple(field for field in MAX_TEXT_LENGTHS if field != "invoice_id")
FEATURES = tuple(field for field in MEASURES if field != "gross_margin_percentage")


@dataclass(frozen=True)
class Dimension:
    """Sale fields normalized into a separate table and referenced by a surrogate key.

    `fields` are their names in a sale record and `columns` their names in the dimension table.
    """

    name: str
    fields: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.name}_id"


BRANCH = Dimension("branch", ("branch",), ("branch_name",))
CITY = Dimension("city", ("city",), ("city_name",))
CUSTOMER = Dimension(
    "customer", ("customer_type", "gender"), ("customer_type", "gender")
)
PRODUCT_LINE = Dimension("product_line", ("product_line",), ("product_line_name",))
PAYMENT = Dimension("payment", ("payment",), ("payment_type",))
DATE = Dimension("date", ("sale_date",), ("sale_date",))
TIME = Dimension("time", ("sale_time",), ("sale_time",))

# The normalized store keeps date and time on the sale row; the star schema makes them dimensions.
LOOKUPS = (BRANCH, CITY, CUSTOMER, PRODUCT_LINE, PAYMENT)
DIMENSIONS = (*LOOKUPS, DATE, TIME)

LOOKUP_KEYS = tuple(lookup.key for lookup in LOOKUPS)
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
