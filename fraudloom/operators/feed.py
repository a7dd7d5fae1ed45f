"""Parsing and validation of JSON messages from the live feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom import schemas

REQUIRED_FIELDS = ("transaction_id", "user_id", "timestamp")
NUMBER_FIELDS = ("amount", *schemas.COORDINATE_COLUMNS)
PAYLOAD_FIELDS = (
    *REQUIRED_FIELDS,
    *NUMBER_FIELDS,
    *schemas.MERCHANT_COLUMNS,
    *schemas.LOCATION_COLUMNS,
)

# Read every field as a string first, so that one malformed value does not invalidate the whole message.
PAYLOAD_SCHEMA = ", ".join(f"`{name}` string" for name in PAYLOAD_FIELDS)
FEED_TRANSACTION = (*schemas.PAYMENT_COLUMNS, "message_id", "received_at")

_ENVELOPE_SCHEMA = f"items array<struct<{PAYLOAD_SCHEMA}, seal string>>, damage string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(\.\d+)? *\z"
# Matches a serialized JSON object, array, boolean or number.
_NON_STRING_PATTERN = r"\A([\[{]|(true|false|[\d.eE+-]+|\"?-?Infinity\"?)\z)"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into transaction columns and a rejection ``reason``, which is null for valid messages."""
    fields = F.col("_fields")
    parsed = _with_payload_fields(messages).withColumns(
        {
            **{name: fields[name] for name in PAYLOAD_FIELDS},
            **{name: _as_string(name, fields[name]) for name in REQUIRED_FIELDS},
            **{name: _as_number(name, fields[name]) for name in NUMBER_FIELDS},
            "transaction_timestamp": _as_timestamp(fields["timestamp"]),
        }
    )
    rejection_reason = F.coalesce(
        F.when(F.coalesce("payload", F.lit("")) == "", "empty payload"),
        F.when(fields.isNull(), "not one JSON object"),
        *(F.when(F.col(name).isNull(), f"missing {name}") for name in REQUIRED_FIELDS),
        F.when(F.col("transaction_timestamp").isNull(), "invalid timestamp"),
    )
    return parsed.select(*FEED_TRANSACTION, "payload", rejection_reason.alias("reason"))


def _with_payload_fields(messages: DataFrame) -> DataFrame:
    """Parse the payload into ``_fields``, which is null unless the payload is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped between two
    sentinels, which it cannot forge because they contain its own hash. The parser also skips malformed fields, but
    reports this in the corrupt record column.
    """
    checksum = F.col("_seal")
    envelope = F.col("_envelope")
    sentinel = F.concat(F.lit('{"seal":"'), checksum, F.lit('"}'))
    envelope_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "payload",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    header, body, trailer = (F.get(envelope["items"], index) for index in range(3))
    is_valid = (
        envelope["damage"].isNull()
        & (header["seal"] == checksum)
        & (trailer["seal"] == checksum)
    )
    return (
        messages.withColumn("_seal", F.md5("payload"))
        .withColumn(
            "_envelope", F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON)
        )
        .withColumn("_fields", F.when(is_valid, body))
    )


def _is_json_string(name: str) -> Column:
    """Return whether a field is a JSON string. This reparses the payload, so use it only when the type is ambiguous."""
    return (
        F.schema_of_variant(F.from_json("payload", f"`{name}` variant")[name])
        == "STRING"
    )


def _as_string(name: str, raw_value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null. For example, "7" is a valid id but the number 7 is not."""
    return F.when(~raw_value.rlike(_NON_STRING_PATTERN), raw_value).when(
        _is_json_string(name), raw_value
    )


def _as_number(name: str, raw_value: Column) -> Column:
    """Cast a finite JSON number or a plain decimal string to double. Return null for anything else."""
    number = raw_value.try_cast("double")
    return F.when(raw_value.isNull() | raw_value.rlike(_DECIMAL_PATTERN), number).when(
        ~_is_json_string(name) & (F.abs(number) < float("inf")), number
    )


def _as_timestamp(raw_value: Column) -> Column:
    return F.when(
        raw_value.rlike(_TIMESTAMP_PATTERN), raw_value.try_cast("timestamp_ntz")
    )
