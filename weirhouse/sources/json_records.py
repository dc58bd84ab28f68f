"""Parse JSON responses: single documents with a known schema, and arrays of flat records with an unknown schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.text import STRICT_JSON_OPTIONS, is_json
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup


def with_parsed_json(
    responses: DataFrame, schema: str, wanted: str = "status = 200"
) -> DataFrame:
    """Add ``document``, the ``body`` parsed as the Spark type ``schema``, for rows matching the predicate ``wanted``.

    The document is null unless the body is exactly one complete JSON value. Keys missing from the schema are ignored,
    and a field with an unexpected type is null.
    """
    # Spark stops parsing after the first value and tries to recover from errors. The envelope exposes trailing text,
    # and the rare body flagged as corrupt is parsed again to distinguish a type mismatch from malformed JSON.
    envelope = """concat('{"items":[', body, ',null]}')"""
    parse_expr = f"from_json(IF({wanted}, {envelope}, NULL), 'items array<{schema}>, misfit string', {STRICT_JSON_OPTIONS})"
    is_complete = (
        f"size(parsed.items) = 2 AND (parsed.misfit IS NULL OR {is_json('body')})"
    )
    return with_columns_evaluated_once(responses, parsed=parse_expr).selectExpr(
        "* EXCEPT (parsed)",
        f"IF({is_complete}, get(parsed.items, 0), NULL) AS document",
    )


def json_string(variant: str) -> str:
    """Return SQL that extracts a ``variant`` field as a string, or null if it is not a JSON string."""
    return f"IF(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def json_number(variant: str) -> str:
    """Return SQL that extracts a ``variant`` field as a double, or null if it is not a JSON number."""
    return f"IF(schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({variant} AS DOUBLE), NULL)"


def records(responses: DataFrame) -> DataFrame:
    """Explode each status-200 ``body`` that is a JSON array of objects into one row per object.

    Adds ``record_no``, the 1-based position within the body, and ``record``, a map of keys to string values.
    """
    return (
        with_parsed_json(responses.filter("status = 200"), "array<map<string, string>>")
        .selectExpr(
            "* EXCEPT (body, document)",
            "posexplode(IF(forall(document, item -> item IS NOT NULL), document, NULL)) AS (record_no, record)",
        )
        .withColumn("record_no", F.col("record_no") + 1)
    )


def dataset_fields(records_df: DataFrame) -> DataFrame:
    """Return the distinct record keys of each ``dataset``, one row per ``field_name``."""
    return records_df.select(
        "dataset", F.explode(F.map_keys("record")).alias("field_name")
    ).distinct()


def record_fields(responses: DataFrame) -> DataFrame:
    """Unpivot to one row per record and dataset field; ``field_value`` is null if the record lacks the key."""
    records_df = records(responses)
    fields_df = join_lookup(
        records_df, broadcast_if_small(dataset_fields(records_df)), ["dataset"]
    )
    field_value = F.try_element_at("record", "field_name").alias("field_value")
    return fields_df.select(
        "dataset", "response_id", "record_no", "field_name", field_value
    )
