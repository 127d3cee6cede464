"""Declared schemas of the event export, the live feed and the config tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ATTRIBUTE_VALUE = StructType(
    [
        StructField("string_value", StringType()),
        StructField("int_value", LongType()),
    ]
)

ATTRIBUTE = StructType(
    [
        StructField("key", StringType()),
        StructField("value", ATTRIBUTE_VALUE),
    ]
)

# An attribute bag: repeated (key, value) records, kept in stored order.
ATTRIBUTE_BAG = ArrayType(ATTRIBUTE)

EVENT_SCHEMA = StructType(
    [
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("event_params", ATTRIBUTE_BAG),
        StructField("user_pseudo_id", StringType()),
        StructField("user_id", StringType()),
        StructField("platform", StringType()),
        StructField("is_active_user", BooleanType()),
        StructField("device", StructType([StructField("operating_system", StringType())])),
        StructField(
            "traffic_source",
            StructType(
                [
                    StructField("source", StringType()),
                    StructField("medium", StringType()),
                    StructField("name", StringType()),
                ]
            ),
        ),
        StructField(
            "session_traffic_source_last_click",
            StructType(
                [
                    StructField(
                        "manual_campaign",
                        StructType(
                            [
                                StructField("source", StringType()),
                                StructField("medium", StringType()),
                                StructField("campaign_name", StringType()),
                                StructField("content", StringType()),
                                StructField("term", StringType()),
                            ]
                        ),
                    )
                ]
            ),
        ),
        StructField("user_properties", ATTRIBUTE_BAG),
    ]
)

EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)

LIVE_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("ingest_ts", TimestampType()),
        StructField("micro_batch", LongType()),
        *EVENT_SCHEMA.fields,
    ]
)

KPI_RULES_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("rule_name", StringType()),
        StructField("rule_kind", StringType()),
        StructField("event_name_like", StringType()),
        StructField("page_title_like", StringType()),
        StructField("page_view_only", BooleanType()),
        StructField("metric_suffix", StringType()),
    ]
)

AUTO_EVENT_NAMES_SCHEMA = StructType(
    [
        StructField("event_name", StringType()),
        StructField("description", StringType()),
    ]
)


def _strip_nullability(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_strip_nullability(dtype.elementType))
    return dtype


def schema_problems(actual: StructType, declared: StructType) -> list[str]:
    """Columns of ``declared`` that ``actual`` lacks or types differently.

    Extra columns in ``actual`` are allowed; nullability is ignored.
    """
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(found[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return problems
