"""Explicit schemas for all data the tracker reads or writes. No job uses schema inference.

Stored column names are Portuguese: ``produto`` is the product, ``valor`` the price, ``data``
the date and ``hora`` the time of day. Times are local wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        [*inherited, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


LAKE_RECORD = schema_of(site=TEXT, link=TEXT, data=TEXT, hora=TEXT, valor=TEXT)
LAKE_FIELDS = LAKE_RECORD.fieldNames()
LAKE_LINE = schema_of(file_name=TEXT, line_no=LONG, raw_line=TEXT)
REJECTED_LINE = schema_of(source_file=TEXT, raw_line=TEXT, reason=TEXT, copies=LONG)
QUARANTINED_LINE = schema_of(
    lake=TEXT, file_name=TEXT, line_no=LONG, raw_line=TEXT, reason=TEXT
)
UNRECOVERED_FRAGMENT = schema_of(
    file_name=TEXT, line_no=LONG, piece_no=IntegerType(), piece=TEXT, reason=TEXT
)
LAKE_FILE = schema_of(path=TEXT, length=LONG, modified=LONG)
COMPACTED_RECORD = schema_of(LAKE_RECORD, obs_month=TEXT, copies=LONG)

OBSERVATION = schema_of(schema_of(id=LONG), LAKE_RECORD)
OBSERVATION_KEY = ["link", "data", "hora"]
REJECTED_OBSERVATION = schema_of(OBSERVATION, reason=TEXT)
TYPED_OBSERVATION = schema_of(
    id=LONG, site=TEXT, link=TEXT, observed_at=TIMESTAMP_NTZ, valor=DecimalType(18, 2)
)
CORRECTION = schema_of(id=LONG, capture_id=LONG, old_valor=TEXT, new_valor=TEXT)

PAGE_CAPTURE = schema_of(capture_id=LONG, url=TEXT, html=TEXT, fetched_at=TIMESTAMP_NTZ)
WATCHLIST = schema_of(url=TEXT)
REDIRECT_HOP = schema_of(from_url=TEXT, to_url=TEXT, seen_at=TIMESTAMP_NTZ)
PRODUCT_RULE = schema_of(priority=LONG, pattern=TEXT, produto=TEXT)

# Price aggregates: the observation count, plus the sum, minimum and maximum in cents.
PRICE_TOTALS = {"n_obs": LONG, "total": LONG, "low": LONG, "high": LONG}
LINK_SUMMARY = schema_of(
    link=TEXT,
    **PRICE_TOTALS,
    first_id=LONG,
    last=schema_of(id=LONG, cents=LONG, data=TEXT, hora=TEXT),
    last_id=LONG,
)

_STATISTICS = {"min_valor": DOUBLE, "avg_valor": DOUBLE, "max_valor": DOUBLE}
SNAPSHOT = schema_of(
    id=LONG, produto=TEXT, ultimo_valor=DOUBLE, data_hora=TEXT, **_STATISTICS
)
HISTORY = schema_of(
    id=LONG, produto=TEXT, valor_atual=DOUBLE, data_hora=TEXT, **_STATISTICS
)
