"""Parse JSON contact records into typed columns."""

from functools import partial

from pyspark.sql import Column, DataFrame

from spokehouse.functions.json_values import extract_integer, spelled_text_at
from spokehouse.operators.documents import extract_typed_columns


def contact_fields() -> dict[str, Column]:
    """Map contact fields to expressions over the ``document`` and ``spellings`` variant columns."""
    extract_text = partial(spelled_text_at, "document", "spellings")
    return {
        "id": extract_integer("document", "id"),
        "email": extract_text("email"),
        "first_name": extract_text("first_name"),
        "ip_address": extract_text("ip_address"),
        "language": extract_text("language"),
        "city": extract_text("city"),
        "street": extract_text("street"),
        "street_number": extract_integer("document", "street_number"),
        "phone_number": extract_text("phone"),
    }


def contacts(documents: DataFrame) -> DataFrame:
    """Return one typed row per contact document. Missing or uncastable values become null."""
    return extract_typed_columns(documents, contact_fields())
