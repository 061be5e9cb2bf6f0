"""Explicit schemas for all data read from files."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DoubleType()
TIME = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_document_schema(salary: DataType = MONEY) -> StructType:
    """Build the schema of a posting as returned by the search service."""
    return build_struct(
        id=TEXT,
        title=TEXT,
        company=build_struct(display_name=TEXT),
        location=build_struct(display_name=TEXT),
        salary_min=salary,
        salary_max=salary,
        description=TEXT,
        created=TEXT,
        category=build_struct(label=TEXT),
        redirect_url=TEXT,
    )


DOCUMENT_SCHEMA = build_document_schema()

# One request to the search service and its response.
PAGE_SCHEMA = build_struct(
    loaded_at=TIME, term=TEXT, page=IntegerType(), status=TEXT, body=TEXT
)

# A capture is one observation of a posting in one run. Used by the raw table and the load buffer.
CAPTURE_SCHEMA = build_struct(
    posting_id=TEXT,
    title=TEXT,
    company=TEXT,
    location=TEXT,
    salary_min=MONEY,
    salary_max=MONEY,
    description=TEXT,
    created=TEXT,
    category=TEXT,
    redirect_url=TEXT,
    loaded_at=TIME,
)

# One SCD Type 2 version of a posting, valid in [dbt_valid_from, dbt_valid_to). The column names
# follow dbt's for compatibility with existing snapshot tables.
VERSION_SCHEMA = build_struct(
    dbt_scd_id=TEXT,
    posting_id=TEXT,
    title=TEXT,
    company=TEXT,
    location=TEXT,
    salary_max=MONEY,
    salary_min=MONEY,
    description=TEXT,
    created=TIME,
    category=TEXT,
    redirect_url=TEXT,
    loaded_at=TIME,
    dbt_updated_at=TIME,
    dbt_valid_from=TIME,
    dbt_valid_to=TIME,
)

# A point-in-time lookup of a posting.
LOOKUP_SCHEMA = build_struct(lookup_id=LongType(), posting_id=TEXT, as_of=TIME)

ENTRY_SCHEMA = build_struct(entry_id=LongType(), title=TEXT, company=TEXT)

CAPTURE_COLUMNS = CAPTURE_SCHEMA.fieldNames()
VERSION_COLUMNS = VERSION_SCHEMA.fieldNames()

# Columns of a typed posting. Unlike in a capture, salary_max comes first, so always match by name.
POSTING_COLUMNS = [name for name in VERSION_COLUMNS if name in CAPTURE_COLUMNS]

# A change in one of these columns starts a new version.
TRACKED_COLUMNS = ["salary_min", "salary_max", "description"]
