"""Shared fragments for the DuckDB reference SQL that defines each query's expected output."""

FIELDS = "id_transaction, user_id, montant, methode_paiement, statut, event_timestamp"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def _with_parsed_columns(relation: str) -> str:
    """Build a subquery that adds a decimal ``amount`` (null if missing) and ``event_time``."""
    return rf"""(
        SELECT *,
            TRY_CAST(CAST(montant AS VARCHAR) AS DECIMAL(28, 6)) AS amount,
            CASE WHEN event_timestamp NOT LIKE '0000%' AND regexp_full_match(event_timestamp,
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
            THEN TRY_CAST(event_timestamp AS TIMESTAMP) END AS event_time
        FROM {relation})"""


def as_json(text: str, json_type: str) -> str:
    return f"CASE WHEN try(json_type({text})) = '{json_type}' THEN CAST({text} AS JSON) END"


DECODED_FIELDS = """
    body ->> 'id_transaction' AS id_transaction,
    CASE WHEN json_type(body, 'user_id') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(body ->> 'user_id' AS INTEGER) END AS user_id,
    CASE WHEN json_type(body, 'montant') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(body ->> 'montant' AS DOUBLE) END AS montant,
    body ->> 'methode_paiement' AS methode_paiement,
    body ->> 'statut' AS statut,
    body ->> 'event_timestamp' AS event_timestamp"""

RAW = _with_parsed_columns("raw_transactions")

LANDED = _with_parsed_columns(f"""(
    SELECT * REPLACE ({to_utc("processing_timestamp")} AS processing_timestamp)
    FROM landed_transactions)""")

MESSAGES = _with_parsed_columns(f"""(
    SELECT *, {DECODED_FIELDS}
    FROM (
        SELECT * REPLACE ({to_utc("broker_timestamp")} AS broker_timestamp),
            {as_json("try(decode(msg_value))", "OBJECT")} AS body
        FROM topic_messages))""")

FILES = rf"""(
    SELECT file_path, {to_utc("modified_at")} AS modified_at,
        TRY_CAST(regexp_extract(file_path, '(^|/)raw_transactions_(\d{{4}}-\d\d-\d\d)\.json$', 2)
            AS DATE) AS ds,
        json_extract({as_json("file_text", "ARRAY")}, '$[*]') AS elements
    FROM raw_files)"""

FILE_RECORDS = _with_parsed_columns(
    f"""(
    SELECT file_path, ds, {DECODED_FIELDS}
    FROM (
        SELECT *, {as_json("element", "OBJECT")} AS body
        FROM (SELECT file_path, ds, unnest(elements) AS element FROM {FILES} WHERE ds NOTNULL)))"""
)


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build an exact division expression, rounded half to even and returned as a double."""
    dividend = f"CAST(abs({numerator}) * 1000000 AS HUGEINT) * {10**scale}"
    divisor = f"(CAST(nullif({denominator}, 0) AS HUGEINT) * 1000000)"
    half_up = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    tie_rounds_down = f"2 * {dividend} % (4 * {divisor}) = {divisor}"
    return f"(sign({numerator}) * ({half_up} - CAST({tie_rounds_down} AS INTEGER)) / {10**scale})"


def percent_where(condition: str, scale: int = 2) -> str:
    return f"coalesce({divide_half_even(f'100 * {count_where(condition)}', 'count(*)', scale)}, 0)"


def total(amount_expr: str = "amount") -> str:
    return f"CAST(coalesce(sum({amount_expr}), 0) AS DOUBLE)"


def revenue(amount_expr: str = "amount") -> str:
    return divide_half_even(f"coalesce(sum({amount_expr}), 0)", "1", 2)


NAN_AS_NULL = "if(isnan(montant), NULL, montant)"
AMOUNT_WITH_TAX = "round_even(amount * 1.2, 2)"
INVALID_STATUS = "(statut IS NULL OR statut NOT IN ('SUCCESS', 'FAILED'))"
VIOLATED_RULE_COUNT = f"""(
    CAST(count(*) < 10 AS INTEGER) + CAST(count(amount) < count(*) AS INTEGER)
    + CAST(bool_or({INVALID_STATUS}) AS INTEGER))"""

_MEAN_AMOUNT = divide_half_even("sum(amount)", "count(amount)", 2)
_IS_SUCCESS = "statut = 'SUCCESS'"


def figures(condition: str = "true", method_expr: str = "methode_paiement") -> str:
    methods_by_frequency = f"""list_sort([
        {{'rows': -CAST(entry.value AS BIGINT), 'name': entry.key}}
        FOR entry IN map_entries(histogram({method_expr}))])"""
    return f"""
        CASE WHEN {condition} THEN {revenue()} END AS total_revenue,
        CASE WHEN {condition} THEN {_MEAN_AMOUNT} END AS avg_montant,
        CASE WHEN {condition} THEN {percent_where(_IS_SUCCESS, 1)} END AS success_rate_pct,
        CASE WHEN {condition} THEN {methods_by_frequency}[1].name END AS top_payment_method"""


KPIS = f"count(*) AS total_transactions, {figures()}"

# An empty payment method reads back from CSV as null.
GATED_METRICS = figures(f"{VIOLATED_RULE_COUNT} = 0", "nullif(methode_paiement, '')")

REPORT = f"""
    count(*) AS total_rows,
    {percent_where("amount IS NULL")} AS null_pct,
    {count_where("amount > 400")} AS anomaly_count,
    {percent_where("amount > 400")} AS anomaly_rate_pct,
    {percent_where(_IS_SUCCESS)} AS success_rate_pct,
    {_MEAN_AMOUNT} AS avg_montant"""


def routing_branch(min_rows: int = 20, max_anomaly_pct: int = 20) -> str:
    return f"""CASE WHEN total_rows >= {min_rows} AND anomaly_rate_pct < {max_anomaly_pct}
        THEN 'load_to_warehouse' ELSE 'trigger_alert' END"""


def route_batches(batch_key: str, relation: str) -> str:
    """Build a subquery with each batch's quality metrics, routing branch and alert severity."""
    return f"""(
        SELECT *, {routing_branch()} AS branch_taken,
            CASE WHEN total_rows < 10 THEN 'HIGH'
                WHEN branch_taken = 'trigger_alert' THEN 'MEDIUM' END AS severity
        FROM (SELECT {batch_key}, {REPORT} FROM {relation} GROUP BY 1))"""
