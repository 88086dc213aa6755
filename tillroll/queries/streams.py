"""Streaming jobs that process all available data in the topic or drop folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.messages import decode_messages
from tillroll.queries import sql
from tillroll.schema import FIELDS, TRANSACTION_SCHEMA, build_schema
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import file_stream, landed_transactions, message_stream
from tillroll.sources.topics import FolderTopic
from tillroll.streaming import customers, feeds, hourly, triage
from tillroll.streaming.closed_hours import publish_closed_hours
from tillroll.streaming.file_arrivals import load_arriving_files
from tillroll.streaming.hot_users import track_hot_users
from tillroll.streaming.ingest import OFFSET_COLUMNS, LandingZone, ingest

TRANSACTION_WITH_CHANNEL = build_schema(*TRANSACTION_SCHEMA, canal=StringType())


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and timestamp each message, append it to a new landed table and return the table."""
    root = create_scratch_folder(spark, "ingest")
    return ingest(
        message_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint"
    )


STREAM_INGEST_SQL = f"SELECT {sql.FIELDS} FROM {sql.MESSAGES}"


def stream_ingest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, reset the table and checkpoint, then replay the topic with the new ``canal`` field."""
    landing_zone = LandingZone(spark, create_scratch_folder(spark, "rebuild"))
    messages = message_stream(spark, data_dir)
    landing_zone.ingest(messages)
    landing_zone.reset()
    return landing_zone.ingest(messages, TRANSACTION_WITH_CHANNEL)


STREAM_INGEST_REBUILD_SQL = (
    f"SELECT {sql.FIELDS}, body ->> 'canal' AS canal FROM {sql.MESSAGES}"
)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages and return the dead-letter table of malformed or incomplete ones."""
    tables = triage.divert_dead_letters(
        message_stream(spark, data_dir), create_scratch_folder(spark, "dead-letters")
    )
    return tables.set_aside.select(
        *OFFSET_COLUMNS, "reason", "missing_fields", "payload_bytes"
    )


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT msg_partition, msg_offset,
        CASE WHEN size = 0 THEN 'EMPTY' WHEN body IS NULL THEN 'MALFORMED'
            ELSE 'INCOMPLETE' END AS reason,
        CASE WHEN body NOTNULL THEN absent END AS missing_fields, size AS payload_bytes
    FROM (
        SELECT *, CAST(coalesce(octet_length(msg_value), 0) AS INTEGER) AS size,
            concat_ws(',', if(id_transaction IS NULL, 'id_transaction', NULL),
                if(user_id IS NULL, 'user_id', NULL), if(amount IS NULL, 'montant', NULL),
                if(methode_paiement IS NULL, 'methode_paiement', NULL),
                if(statut IS NULL, 'statut', NULL),
                if(event_timestamp IS NULL, 'event_timestamp', NULL)) AS absent
        FROM {sql.MESSAGES})
    WHERE absent <> ''
"""


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and ingest recoverable dead letters, and return the result for every dead letter."""
    root = create_scratch_folder(spark, "repairs")
    recovered, unrecovered = triage.recover_dead_letters(
        message_stream(spark, data_dir), root
    )
    return recovered.union(unrecovered).select(
        *OFFSET_COLUMNS, *FIELDS, "repairs", "recovered"
    )


_IS_INCOMPLETE = " OR ".join(
    [*[f"{name} IS NULL" for name in FIELDS], "isnan(montant)"]
)
_IS_RENAMED = " OR ".join(
    f"NOT json_exists(object, '{name}') AND json_exists(object, '{name.upper()}')"
    for name in FIELDS
)
_RENAMED = ", ".join(
    f"'{name}', json_extract(object, if(json_exists(object, '{name}'), '{name}', '{name.upper()}'))"
    for name in FIELDS
)

DEAD_LETTER_REPAIR_SQL = rf"""
    WITH dead AS (
        SELECT msg_partition, msg_offset, body,
            {sql.as_json("try(decode(msg_value))", "ARRAY")} AS list
        FROM {sql.MESSAGES} WHERE {_IS_INCOMPLETE}
    ), unwrapped AS (
        SELECT msg_partition, msg_offset,
            json_array_length(list) = 1 AND json_type(list, '$[0]') = 'OBJECT' AS is_unwrapped,
            CASE WHEN is_unwrapped THEN json_extract(list, '$[0]') ELSE body END AS object
        FROM dead
    ), renamed AS (
        SELECT *, {_IS_RENAMED} AS is_renamed, json_object({_RENAMED}) AS body FROM unwrapped
    ), decoded AS (
        SELECT *, {sql.DECODED_FIELDS},
            TRY_CAST(regexp_extract(json_extract(body, 'user_id'), '^"(-?\d+)"$', 1) AS INTEGER)
                AS quoted_user,
            TRY_CAST(replace(regexp_extract(json_extract(body, 'montant'),
                '^"(-?\d+([.,]\d\d?)?)"$', 1), ',', '.') AS DOUBLE) AS quoted_amount
        FROM renamed
    ), unquoted AS (
        SELECT * REPLACE (
            coalesce(user_id, quoted_user) AS user_id, coalesce(montant, quoted_amount) AS montant)
        FROM decoded
    )
    SELECT msg_partition, msg_offset, {sql.FIELDS},
        nullif(concat_ws(',', if(is_unwrapped, 'UNWRAP', NULL), if(is_renamed, 'RENAME', NULL),
            if(coalesce(quoted_user, quoted_amount) NOTNULL, 'UNQUOTE', NULL)), '') AS repairs,
        NOT ({_IS_INCOMPLETE}) AS recovered
    FROM unquoted
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on-time messages and return those with a late, future or missing event time."""
    tables = triage.divert_untimely(
        message_stream(spark, data_dir), create_scratch_folder(spark, "late-events")
    )
    columns = [
        *OFFSET_COLUMNS,
        "id_transaction",
        "event_time",
        "delay_micros",
        "verdict",
    ]
    return tables.set_aside.select(columns)


STREAM_LATE_EVENTS_SQL = f"""
    SELECT msg_partition, msg_offset, id_transaction, event_time,
        epoch_us(broker_timestamp) - epoch_us(event_time) AS delay_micros,
        CASE WHEN event_time IS NULL THEN 'NO_TIME' WHEN delay_micros > 3600000000 THEN 'LATE'
            WHEN delay_micros < -300000000 THEN 'AHEAD' END AS verdict
    FROM {sql.MESSAGES} WHERE verdict NOTNULL
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried and replayed records on ingest, keeping corrections."""
    root = create_scratch_folder(spark, "dedup")
    tables = triage.land_first_copies(message_stream(spark, data_dir), root)
    return tables.landed.drop("processing_timestamp")


STREAM_DEDUP_SQL = (
    f"SELECT DISTINCT {sql.FIELDS} FROM {sql.MESSAGES} WHERE id_transaction NOTNULL"
)


def stream_high_value_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish enriched high-value transactions to a second topic and return them decoded."""
    root = create_scratch_folder(spark, "high-value")
    topic = FolderTopic(f"{root}/topic")
    feeds.republish_high_value_transactions(
        message_stream(spark, data_dir), topic, f"{root}/checkpoint"
    )
    key_text = F.col("msg_key").cast("string").alias("key_text")
    return decode_messages(topic.read(spark), feeds.REVIEW_SCHEMA, [key_text])


STREAM_HIGH_VALUE_FEED_SQL = f"""
    SELECT CAST(user_id AS VARCHAR) AS key_text, {sql.FIELDS},
        CAST({sql.AMOUNT_WITH_TAX} AS DOUBLE) AS montant_ttc, amount > 400 AS is_anomaly
    FROM {sql.MESSAGES} WHERE amount > 300
"""


def stream_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed payments above three times the customer's historical average."""
    return feeds.flag_anomalies_against_history(
        message_stream(spark, data_dir),
        landed_transactions(spark, data_dir),
        create_scratch_folder(spark, "history-anomalies"),
    )


STREAM_HISTORY_ANOMALIES_SQL = f"""
    WITH history AS (
        SELECT user_id, count(*) AS history_count, sum(amount) AS paid
        FROM {sql.LANDED} WHERE statut = 'SUCCESS' AND amount > 0 GROUP BY user_id
    )
    SELECT msg_partition, msg_offset, id_transaction, message.user_id, montant, history_count,
        paid / history_count AS history_mean
    FROM {sql.MESSAGES} AS message JOIN history ON message.user_id = history.user_id
    WHERE history_count >= 5 AND amount * history_count > 3 * paid
"""


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid extract file once on arrival and return the audit log of all files."""
    return load_arriving_files(
        file_stream(spark, data_dir), create_scratch_folder(spark, "files")
    ).ledger


STREAM_FILE_ARRIVALS_SQL = f"""
    WITH loaded AS (
        SELECT file_path, count(*) AS records, count(*) - count(amount) AS missing
        FROM {sql.FILE_RECORDS} GROUP BY file_path
    )
    SELECT file_path, ds,
        CASE WHEN ds IS NULL THEN 'STRAY' WHEN elements IS NULL THEN 'UNREADABLE'
            WHEN len(elements) = 0 THEN 'EMPTY' ELSE 'LOADED' END AS outcome,
        coalesce(records, 0) AS record_count, coalesce(missing, 0) AS missing_amounts
    FROM {sql.FILES} LEFT JOIN loaded USING (file_path)
"""


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the load-or-alert decision for each arrival hour."""
    root = create_scratch_folder(spark, "hourly-routing")
    return hourly.route_hourly(message_stream(spark, data_dir), root).drop("reason")


STREAM_QUALITY_ROUTING_SQL = f"""
    SELECT * FROM {sql.route_batches("date_trunc('hour', broker_timestamp) AS hour_start", sql.MESSAGES)}
"""


def stream_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per event-time hour, updating them as late messages arrive."""
    root = create_scratch_folder(spark, "hourly-kpis")
    return hourly.track_hourly_kpis(message_stream(spark, data_dir), root)


STREAM_HOURLY_KPIS_SQL = f"""
    SELECT date_trunc('hour', event_time) AS hour_start, {sql.KPIS}
    FROM {sql.MESSAGES} WHERE event_time NOTNULL GROUP BY 1
"""


def stream_bounded_lateness_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize hourly KPIs after one hour of allowed lateness, and count dropped messages."""
    root = create_scratch_folder(spark, "closed-hours")
    return publish_closed_hours(message_stream(spark, data_dir), root)


STREAM_BOUNDED_LATENESS_KPIS_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN event_time IS NULL THEN 'NO_TIME'
            WHEN event_time > broker_timestamp + INTERVAL 5 MINUTES THEN 'AHEAD'
            WHEN broker_timestamp >= date_trunc('hour', event_time) + INTERVAL 2 HOURS THEN 'LATE'
            END AS verdict,
            date_trunc('hour', if(verdict IS NULL, event_time, broker_timestamp)) AS hour_start
        FROM {sql.MESSAGES}
    ), counted AS (
        SELECT hour_start, {sql.KPIS} FROM judged WHERE verdict IS NULL GROUP BY 1
    ), dropped AS (
        SELECT hour_start, count(*) FILTER (verdict = 'LATE') AS dropped_late,
            count(*) FILTER (verdict = 'AHEAD') AS dropped_ahead,
            count(*) FILTER (verdict = 'NO_TIME') AS dropped_no_time
        FROM judged GROUP BY 1
    )
    SELECT hour_start, coalesce(total_transactions, 0) AS total_transactions,
        coalesce(total_revenue, 0) AS total_revenue, avg_montant,
        coalesce(success_rate_pct, 0) AS success_rate_pct, top_payment_method,
        dropped_late, dropped_ahead, dropped_no_time, CAST(0 AS BIGINT) AS dropped_overtaken,
        hour_start + INTERVAL 130 MINUTES <= (SELECT max(broker_timestamp) FROM judged) AS is_final
    FROM dropped LEFT JOIN counted USING (hour_start)
"""


def stream_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows where a payment method's failure rate is at least 50%."""
    root = create_scratch_folder(spark, "failure-spikes")
    return hourly.detect_failure_spikes(message_stream(spark, data_dir), root)


STREAM_FAILURE_SPIKES_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start,
        methode_paiement, count(*) AS attempts, count(*) FILTER (statut = 'FAILED') AS failed,
        failed / attempts AS failure_share
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.MESSAGES})
    WHERE event_time NOTNULL AND methode_paiement NOTNULL
    GROUP BY 1, 2 HAVING attempts >= 5 AND 2 * failed >= attempts
"""


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current state: running totals and latest payment."""
    return customers.track_users(
        message_stream(spark, data_dir), create_scratch_folder(spark, "users")
    )


_ACTIVITY = "count(*) AS attempts, count(*) FILTER (statut = 'FAILED') AS failed"
_PAID = sql.total("if(statut = 'SUCCESS', amount, NULL)")
_LATEST_FIRST = "ORDER BY broker_timestamp DESC, msg_partition DESC, msg_offset DESC"

STREAM_USER_STATE_SQL = f"""
    SELECT user_id, {_ACTIVITY}, count(*) FILTER (amount > 300) AS high_value_count,
        {_PAID} AS paid_total, max(broker_timestamp) AS last_seen,
        first(id_transaction {_LATEST_FIRST}) AS last_id,
        first(statut {_LATEST_FIRST}) AS last_statut
    FROM {sql.MESSAGES} WHERE user_id NOTNULL GROUP BY user_id
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's payments with a 30-minute inactivity gap."""
    root = create_scratch_folder(spark, "sessions")
    return customers.track_sessions(message_stream(spark, data_dir), root)


STREAM_USER_SESSIONS_SQL = f"""
    WITH payments AS (FROM {sql.MESSAGES} WHERE user_id NOTNULL AND event_time NOTNULL),
    starts AS (
        SELECT user_id, event_time FROM payments
        QUALIFY coalesce(event_time - INTERVAL 30 MINUTES
            > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time), true)
    )
    SELECT user_id, starts.event_time AS session_start, max(payments.event_time) AS session_end,
        {_ACTIVITY}, {_PAID} AS paid_total
    FROM payments ASOF JOIN starts USING (user_id, event_time) GROUP BY 1, 2
"""


def stream_retry_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match failed payments to successful retries to distinguish recovered from lost revenue."""
    root = create_scratch_folder(spark, "retries")
    return customers.track_retries(message_stream(spark, data_dir), root)


STREAM_RETRY_MATCHING_SQL = f"""
    WITH attempts AS (
        FROM {sql.MESSAGES}
        WHERE id_transaction NOTNULL AND user_id NOTNULL AND event_time NOTNULL AND amount NOTNULL
    )
    SELECT failure.msg_partition, failure.msg_offset, failure.id_transaction, failure.user_id,
        failure.montant, failure.event_time AS failed_at,
        retry.id_transaction AS retry_id, retry.event_time AS retry_at
    FROM (FROM attempts WHERE statut = 'FAILED') AS failure
    LEFT JOIN (FROM attempts WHERE statut = 'SUCCESS') AS retry
        ON retry.user_id = failure.user_id AND retry.amount = failure.amount
        AND retry.id_transaction <> failure.id_transaction
        AND retry.event_time > failure.event_time
        AND retry.event_time <= failure.event_time + INTERVAL 10 MINUTES
    QUALIFY row_number() OVER (
        PARTITION BY failure.msg_partition, failure.msg_offset ORDER BY retry_at, retry_id) = 1
"""


def stream_approx_hot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy hitters (users who send at least 1% of messages) in bounded memory."""
    return track_hot_users(
        message_stream(spark, data_dir), create_scratch_folder(spark, "hot-users")
    )
