"""Schemas and business constants for transaction data.

Field names follow the wire format: ``montant`` is the amount in euros before tax,
``montant_ttc`` the amount with tax, ``methode_paiement`` the payment method and ``statut`` the
status. ``ds`` is the date of the daily batch that a row belongs to.
"""

from decimal import Decimal

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Documented valid values for transaction fields.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
STATUSES = (SUCCESS, FAILED)
PAYMENT_METHODS = ("Carte Bancaire", "PayPal", "Virement")
MIN_AMOUNT = 10
MAX_AMOUNT = 500

# Tax multiplier, and the thresholds in euros above which a payment is flagged.
TAX_FACTOR = Decimal("1.20")
HIGH_VALUE_THRESHOLD = 300
ANOMALY_THRESHOLD = 400


def build_schema(*base: StructField, **fields: DataType) -> StructType:
    """Build a schema of nullable fields from ``base``, adding or overriding with ``fields``."""
    field_types = {field.name: field.dataType for field in base} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


TRANSACTION_SCHEMA = build_schema(
    id_transaction=StringType(),
    user_id=IntegerType(),
    montant=DoubleType(),
    methode_paiement=StringType(),
    statut=StringType(),
    event_timestamp=StringType(),
)
FIELDS = tuple(TRANSACTION_SCHEMA.names)

# Tables store user IDs as 64-bit integers, whereas producers are limited to 32 bits.
STORED_TRANSACTION_SCHEMA = build_schema(*TRANSACTION_SCHEMA, user_id=LongType())

RAW_SCHEMA = build_schema(
    ds=DateType(), **{field.name: field.dataType for field in STORED_TRANSACTION_SCHEMA}
)
CLEAN_SCHEMA = build_schema(
    *RAW_SCHEMA,
    montant_ttc=DoubleType(),
    is_high_value=BooleanType(),
    processed_at=StringType()
)
LANDED_SCHEMA = build_schema(
    *STORED_TRANSACTION_SCHEMA, processing_timestamp=TimestampType()
)

MESSAGE_SCHEMA = build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    broker_timestamp=TimestampType(),
)
EXTRACT_FILE_SCHEMA = build_schema(
    file_path=StringType(), file_text=StringType(), modified_at=TimestampType()
)
SCHEDULED_RUN_SCHEMA = build_schema(
    run_id=StringType(),
    try_number=LongType(),
    ds=DateType(),
    run_state=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
)
