"""Declared schemas of the raw input tables and a reader for them.

Reading with a declared schema (instead of inferring it) keeps every job's
input types fixed, lets the Parquet reader prune columns, and makes a file
with a drifted schema fail loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw online-retail invoice lines, CamelCase as delivered.
    "retail_lines": _schema(("InvoiceNo", _S), ("StockCode", _S), ("Description", _S), ("Quantity", _I),
                            ("InvoiceDate", _TS), ("UnitPrice", _D), ("CustomerID", _L), ("Country", _S)),
    # Monthly order files of the web shop; every value is text.
    "order_lines": _schema(("order_id", _S), ("product", _S), ("quantity_ordered", _S), ("price_each", _S),
                           ("order_date", _S), ("purchase_address", _S), ("source_file", _S)),
    # Shop members with the spend regression features and label.
    "member_spend": _schema(("email", _S), ("address", _S), ("avatar", _S), ("avg_session_length", _D),
                            ("time_on_app", _D), ("time_on_website", _D), ("length_of_membership", _D),
                            ("yearly_amount_spent", _D)),
    # County house sales register.
    "house_sales": _schema(("id", _L), ("date", _S), ("price", _L), ("bedrooms", _I), ("bathrooms", _D),
                           ("sqft_living", _I), ("sqft_lot", _I), ("floors", _D), ("waterfront", _S),
                           ("view", _S), ("condition", _S), ("grade", _I), ("yr_built", _I), ("zipcode", _I),
                           ("lat", _D), ("long", _D)),
    # Plant wholesaler sales fact.
    "plant_sales": _schema(("Sale_id", _L), ("Date_Time", _TS), ("Product_id", _S), ("Product_Type", _S),
                           ("Account_id", _S), ("country", _S), ("quantity", _I), ("Sales_USD", _D),
                           ("COGS", _D)),
    # Music download store invoice lines.
    "music_orders": _schema(("invoice_line_id", _L), ("invoice_id", _L), ("invoice_date", _TS),
                            ("customer_id", _L), ("city", _S), ("country", _S), ("genre", _S),
                            ("track_name", _S), ("unit_price", _D), ("quantity", _I)),
    # Hospital visits.
    "hospital_visits": _schema(("visit_id", _L), ("visit_time", _TS), ("department", _S), ("gender", _S),
                               ("age", _I), ("wait_time_min", _I), ("surgery_duration_min", _I),
                               ("satisfaction_score", _D)),
    # Yearly country indicators.
    "country_indicators": _schema(("country", _S), ("iso_code", _S), ("year", _I), ("population", _L),
                                  ("gdp_usd", _D), ("co2_kt", _D), ("co2_per_capita_t", _D)),
    # Emissions by source, kilotonnes.
    "fuel_emissions": _schema(("country", _S), ("iso_code", _S), ("year", _I), ("coal", _D), ("oil", _D),
                              ("gas", _D), ("cement", _D), ("flaring", _D), ("other", _D)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
