"""Table schemas, checked readers and sinks."""

from quill.sources.tables import (
    CREDIT_SCHEMA,
    PRODUCT_SCHEMA,
    RATING_VECTOR_SCHEMA,
    REVIEW_SCHEMA,
    check_schema,
    nan_to_null,
    read_credit,
    read_products,
    read_rating_vectors,
    read_reviews,
    read_reviews_csv,
    table_path,
)

__all__ = [
    "CREDIT_SCHEMA",
    "PRODUCT_SCHEMA",
    "RATING_VECTOR_SCHEMA",
    "REVIEW_SCHEMA",
    "check_schema",
    "nan_to_null",
    "read_credit",
    "read_products",
    "read_rating_vectors",
    "read_reviews",
    "read_reviews_csv",
    "table_path",
]
