"""DuckDB statements for the expected output of each streaming query once all input is processed."""

from hushmark.queries import corpus_sql, evaluation_sql, models_sql
from hushmark.queries import dataset_sql as sql

MODERATE_STREAM = f"""
WITH {sql.MODERATED}
SELECT message_id, session_id, received_at, coalesce(text, '') AS text, display, p_toxic, flagged FROM moderated"""

STREAM_HOURLY_FLAG_RATES = f"""
WITH {sql.MODERATED}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, {sql.flag_counts("n_messages")}
FROM moderated WHERE sent_at IS NOT NULL GROUP BY hour_start"""

STREAM_SESSION_STATUS = f"""
WITH {sql.MODERATED}
SELECT session_id, count(*) AS n_messages, count(*) FILTER (flagged) AS n_flagged, max(p_toxic) AS max_p_toxic,
    last(message_id ORDER BY received_at, message_id) FILTER (flagged) AS last_flagged_id,
    max(received_at) FILTER (flagged) AS last_flagged_at
FROM moderated WHERE session_id IS NOT NULL GROUP BY session_id"""

STREAM_ABUSE_BURSTS = f"""
WITH {sql.MODERATED},
kept AS (
    SELECT session_id, sent_at,
        epoch_us(sent_at) - epoch_us(lag(sent_at) OVER (PARTITION BY session_id ORDER BY sent_at)) AS pause
    FROM moderated WHERE flagged AND session_id IS NOT NULL AND sent_at IS NOT NULL)
SELECT session_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_flagged
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY session_id ORDER BY sent_at) AS run FROM kept)
GROUP BY session_id, run HAVING count(*) >= 3"""

STREAM_MODEL_UPDATE = models_sql.NGRAM_LOG_ODDS

STREAM_FILE_REFRESH = f"""
WITH {corpus_sql.FILE_CTES}
SELECT delivery_id, split, record_no, file_id, text, label FROM loaded
WHERE file_id IN (
    SELECT last(file_id ORDER BY written_at, file_id) FROM verdicts WHERE status = 'ok' GROUP BY delivery_id, split)"""

STREAM_SCORER_METRICS = evaluation_sql.CLASS_METRICS
