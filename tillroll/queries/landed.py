"""Maintenance and analysis queries for the append-only landed table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import latency, versions
from tillroll.operators.repairs import standardise
from tillroll.plans.landed import compact, deduplicate, upsert_messages
from tillroll.plans.running_kpis import daily_kpis, refresh_daily_kpis
from tillroll.queries import sql
from tillroll.session import create_scratch_folder
from tillroll.sources.inputs import landed_transactions, topic_messages
from tillroll.sources.tables import Table

# Processing-time cutoffs for the first two of the three incremental refreshes.
REFRESH_CUTOFFS = (datetime(2026, 6, 18, tzinfo=UTC), datetime(2026, 7, 4, tzinfo=UTC))


def landed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest row per transaction id, quarantining rows with a null id."""
    root = create_scratch_folder(spark, "dedup")
    current = Table(spark, f"{root}/current")
    deduplicate(
        landed_transactions(spark, data_dir),
        current,
        Table(spark, f"{root}/without_id"),
    )
    return current.read()


LANDED_DEDUP_SQL = f"""
    SELECT {sql.FIELDS}, processing_timestamp, count(*) OVER same_id AS copies
    FROM {sql.LANDED} WHERE id_transaction NOTNULL
    WINDOW same_id AS (PARTITION BY id_transaction)
    QUALIFY row_number() OVER (same_id ORDER BY processing_timestamp DESC, user_id DESC,
        montant DESC, methode_paiement DESC, statut DESC, event_timestamp DESC) = 1
"""


def landed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's new, replayed and corrected transactions into a table keyed by id."""
    current = Table(spark, create_scratch_folder(spark, "upsert"))
    current.replace(versions.latest_rows(landed_transactions(spark, data_dir)))
    upsert_messages(topic_messages(spark, data_dir), current)
    return current.read()


LANDED_UPSERT_SQL = f"""
    WITH old AS (SELECT {sql.FIELDS} FROM ({LANDED_DEDUP_SQL})), new AS (
        SELECT {sql.FIELDS} FROM {sql.MESSAGES} WHERE id_transaction NOTNULL
        QUALIFY row_number() OVER (PARTITION BY id_transaction
            ORDER BY broker_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
    ), changed AS (FROM new EXCEPT FROM old)
    SELECT *, 'UNCHANGED' AS merge_action FROM old ANTI JOIN changed USING (id_transaction)
    UNION ALL
    SELECT *, if(id_transaction IN (SELECT id_transaction FROM old), 'UPDATED', 'INSERTED')
    FROM changed
"""


def landed_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed table into large files partitioned by event date and read it back."""
    compacted = Table(spark, create_scratch_folder(spark, "compaction"), "event_date")
    compact(landed_transactions(spark, data_dir), compacted)
    return compacted.read()


LANDED_COMPACTION_SQL = f"""
    SELECT {sql.FIELDS}, processing_timestamp, CAST(event_time AS DATE) AS event_date
    FROM {sql.LANDED}
"""


def incremental_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily KPI table from the landed rows in three incremental refreshes."""
    kpis = daily_kpis(spark, create_scratch_folder(spark, "daily-kpis"))
    for cutoff in (*REFRESH_CUTOFFS, None):
        refresh_daily_kpis(landed_transactions(spark, data_dir), kpis, cutoff)
    return kpis.read()


INCREMENTAL_KPI_REFRESH_SQL = f"""
    SELECT CAST(event_time AS DATE) AS ds, {sql.KPIS},
        max(CASE WHEN processing_timestamp < '2026-06-18' THEN 1
            WHEN processing_timestamp < '2026-07-04' THEN 2 ELSE 3 END) AS last_increment
    FROM {sql.LANDED} GROUP BY 1
"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each transaction's status and amount."""
    history = Table(spark, create_scratch_folder(spark, "history"))
    history.replace(versions.transaction_history(landed_transactions(spark, data_dir)))
    return history.read()


TRANSACTION_HISTORY_SQL = f"""
    WITH states AS (
        SELECT id_transaction, statut, amount, processing_timestamp AS valid_from
        FROM {sql.LANDED} WHERE id_transaction NOTNULL
        QUALIFY row_number() OVER (
            PARTITION BY id_transaction, valid_from ORDER BY statut DESC, amount DESC) = 1
    ), changes AS (
        FROM states
        QUALIFY (statut, amount) IS DISTINCT FROM
            lag((statut, amount)) OVER (PARTITION BY id_transaction ORDER BY valid_from)
    )
    SELECT id_transaction, CAST(row_number() OVER in_order AS INTEGER) AS version_number, statut,
        CAST(amount AS DOUBLE) AS montant, valid_from, lead(valid_from) OVER in_order AS valid_to
    FROM changes WINDOW in_order AS (PARTITION BY id_transaction ORDER BY valid_from)
"""


def transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily corrections to previously landed transactions and their revenue impact."""
    landed = landed_transactions(spark, data_dir)
    messages = topic_messages(spark, data_dir)
    return versions.daily_corrections(landed, messages)


TRANSACTION_CORRECTIONS_SQL = f"""
    WITH states AS (
        SELECT *, coalesce(amount, 0) AS revenue, if(statut = 'SUCCESS', revenue, 0) AS paid
        FROM (
            SELECT id_transaction, statut, amount, processing_timestamp AS landed FROM {sql.LANDED}
            UNION ALL SELECT id_transaction, statut, amount, broker_timestamp FROM {sql.MESSAGES})
        WHERE id_transaction NOTNULL
        QUALIFY row_number() OVER (
            PARTITION BY id_transaction, landed ORDER BY statut DESC, amount DESC) = 1
    )
    SELECT CAST(new.landed AS DATE) AS correction_date, count(*) AS corrections,
        count(DISTINCT new.id_transaction) AS corrected_ids,
        count(*) FILTER (new.statut IS DISTINCT FROM old.statut) AS status_changes,
        count(*) FILTER (new.amount IS DISTINCT FROM old.amount) AS amount_changes,
        {sql.revenue("new.revenue - old.revenue")} AS revenue_change,
        {sql.revenue("new.paid - old.paid")} AS paid_change
    FROM states AS new ASOF JOIN states AS old
        ON new.id_transaction = old.id_transaction AND new.landed > old.landed
    WHERE (new.statut, new.amount) IS DISTINCT FROM (old.statut, old.amount) GROUP BY 1
"""


def standardise_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the landed rows in canonical form, recording which fields changed."""
    standardised = Table(spark, create_scratch_folder(spark, "standardised"))
    standardised.replace(standardise(landed_transactions(spark, data_dir)))
    return standardised.read()


def _normalise_spelling(column: str, canonical_values: str) -> str:
    translate_args = (
        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(160), 'abcdefghijklmnopqrstuvwxyz '"
    )
    normalised = f"trim(translate({column}, {translate_args}), ' ')"
    return f"coalesce([one FOR one IN {canonical_values} IF lower(one) = {normalised}][1], {column})"


STANDARDISE_TRANSACTIONS_SQL = rf"""
    SELECT id AS id_transaction, user_id, {sql.NAN_AS_NULL} AS montant, method AS methode_paiement,
        status AS statut, event_timestamp, processing_timestamp,
        coalesce(event_time, other_time) AS event_time,
        nullif(concat_ws(',', if(id <> id_transaction, 'ID', NULL),
            if(isnan(montant), 'AMOUNT', NULL), if(method <> methode_paiement, 'METHOD', NULL),
            if(status <> statut, 'STATUS', NULL),
            if(other_time NOTNULL, 'TIME', NULL)), '') AS changes
    FROM (
        SELECT *,
            if(lower(id_transaction) SIMILAR TO '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}',
                lower(id_transaction), id_transaction) AS id,
            {_normalise_spelling("methode_paiement", "['Carte Bancaire', 'PayPal', 'Virement']")} AS method,
            {_normalise_spelling("statut", "['SUCCESS', 'FAILED']")} AS status,
            CASE WHEN event_timestamp SIMILAR TO '\d{{13}}'
                THEN epoch_ms(CAST(event_timestamp AS BIGINT))
                WHEN event_timestamp SIMILAR TO '\d\d/\d\d/\d{{4}} \d\d:\d\d'
                THEN try_strptime(event_timestamp, '%d/%m/%Y %H:%M') END AS other_time
        FROM {sql.LANDED})
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion latency statistics, from event time to processing time."""
    return latency.ingest_latency(landed_transactions(spark, data_dir))


INGEST_LATENCY_SQL = f"""
    SELECT CAST(processing_timestamp AS DATE) AS landing_date, count(*) AS row_count,
        list(delay ORDER BY delay)[(50 * row_count + 99) // 100] AS p50_micros,
        list(delay ORDER BY delay)[(95 * row_count + 99) // 100] AS p95_micros,
        list(delay ORDER BY delay)[(99 * row_count + 99) // 100] AS p99_micros,
        max(delay) AS max_micros, count(*) FILTER (delay > 3600000000) AS over_hour_rows,
        count(*) FILTER (delay < 0) AS clock_ahead_rows
    FROM (
        SELECT *, epoch_us(processing_timestamp) - epoch_us(event_time) AS delay FROM {sql.LANDED})
    WHERE delay NOTNULL GROUP BY 1
"""


def consumer_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingestion gaps of over an hour during which a backlog of payments built up."""
    return latency.consumer_stalls(landed_transactions(spark, data_dir))


CONSUMER_STALLS_SQL = f"""
    WITH landed AS {sql.LANDED}, silences AS (
        SELECT lag(processing_timestamp) OVER (ORDER BY processing_timestamp) AS stopped_at,
            processing_timestamp AS resumed_at
        FROM landed QUALIFY resumed_at > stopped_at + INTERVAL 1 HOUR
    )
    SELECT stopped_at, resumed_at, count(*) AS backlog_rows
    FROM silences
    JOIN landed ON processing_timestamp >= resumed_at
    WHERE event_time > stopped_at AND event_time < resumed_at - INTERVAL 1 HOUR GROUP BY 1, 2
"""
