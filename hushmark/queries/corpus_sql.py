"""DuckDB statements for the corpus and delivery queries."""

from hushmark.queries import dataset_sql as sql

# Tokenize each CSV file into quoted fields, delimiters and unquoted text.
# Running counts of the delimiters assign the record and field numbers.
FILE_CTES = rf"""
pieces AS (
    SELECT file_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS i FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(csv_text, '^\x{{FEFF}}', ''), '"(?:[^"]|"")*"|\r\n|[^",\r\n]+|[",\r\n]') AS cut
        FROM split_files)),
in_lines AS (
    SELECT *, piece IN (chr(10), chr(13) || chr(10)) AS is_break,
        sum(is_break::INT) OVER (PARTITION BY file_id ORDER BY i) AS line
    FROM pieces QUALIFY NOT is_break),
fields AS (
    SELECT file_id, record_no, field_no, coalesce(string_agg(piece, '' ORDER BY i) FILTER (piece <> ','), '') AS raw,
        contains(raw, '"') AND (raw = '"' OR count(*) FILTER (piece <> ',') > 1) AS is_stray,
        if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS field
    FROM (
        SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
            sum((piece = ',')::INT) OVER (PARTITION BY file_id, line ORDER BY i) AS field_no
        FROM in_lines)
    GROUP BY file_id, record_no, field_no),
layouts AS (
    SELECT file_id, bool_or(is_stray) OR max(field_no) > max(field_no) FILTER (record_no = 0) AS malformed,
        min(field_no) FILTER (record_no = 0 AND field = 'free_text') AS text_at,
        min(field_no) FILTER (record_no = 0 AND field = 'label_id') AS label_at
    FROM fields GROUP BY file_id),
records AS (
    SELECT file_id, record_no, nullif(min(field) FILTER (field_no = text_at), '') AS free_text,
        try_cast(min(field) FILTER (field_no = label_at AND regexp_full_match(field, '-?[0-9]+')) AS INT) AS label_id
    FROM fields JOIN layouts USING (file_id) WHERE record_no > 0 AND NOT malformed GROUP BY file_id, record_no),
verdicts AS (
    SELECT file_id, delivery_id, written_at, {sql.STANDARD_SPLIT} AS split,
        coalesce(n, 0) AS n_records, coalesce(n - n_good, 0) AS n_bad_labels,
        CASE WHEN split NOT IN ('train', 'dev', 'valid', 'validation', 'test') THEN 'unknown_split'
            WHEN malformed IS NULL THEN 'no_header'
            WHEN malformed THEN 'malformed'
            WHEN text_at IS NULL THEN 'missing_text_column'
            WHEN label_at IS NULL THEN 'missing_label_column'
            WHEN n IS NULL THEN 'no_rows'
            WHEN n > n_good THEN 'bad_labels'
            ELSE 'ok' END AS status
    FROM split_files LEFT JOIN layouts USING (file_id) LEFT JOIN (
        SELECT file_id, count(*) AS n, count(*) FILTER (label_id IN (0, 1, 2)) AS n_good FROM records GROUP BY file_id
    ) USING (file_id)),
loaded AS (
    SELECT file_id, record_no, delivery_id, split, free_text, label_id, coalesce(free_text, '') AS text,
        (label_id > 0)::INT AS label
    FROM records JOIN verdicts USING (file_id) WHERE status = 'ok')"""

_CLASS_COUNTS = (
    "count(*) FILTER (label = 0) AS n_clean, count(*) FILTER (label = 1) AS n_toxic"
)
_BALANCED = "coalesce(toxic_ratio BETWEEN 0.13 AND 0.22, false) AS balanced"

CANONICAL_CORPUS = (
    f"WITH {sql.CORPUS} SELECT comment_id, split, text, label_id, label FROM corpus"
)

VALIDATE_CORPUS = f"""
SELECT split, split IN ('train', 'dev', 'test') AS official, count(comment_id) AS n_rows,
    count(comment_id) - count(free_text) AS n_null_text, count(comment_id) - count(label_id) AS n_null_labels,
    count(*) FILTER (label_id NOT IN (0, 1, 2)) AS n_out_of_range,
    coalesce(list_sort(list(DISTINCT label_id) FILTER (label_id NOT IN (0, 1, 2))), []) AS unexpected_labels,
    split IN ('train', 'dev', 'test') AND n_rows > 0 AND n_null_labels + n_out_of_range = 0 AS valid
FROM (SELECT * REPLACE ({sql.STANDARD_SPLIT} AS split) FROM labelled_comments)
FULL JOIN {sql.OFFICIAL_SPLITS} USING (split)
GROUP BY split"""

EXPORT_SPLITS = f"""
SELECT comment_id, {sql.STANDARD_SPLIT} AS split, coalesce(free_text, '') AS free_text, label_id
FROM labelled_comments"""

PROFILE_CORPUS = f"""
WITH {sql.CORPUS}
SELECT split, count(label) AS n_rows, {_CLASS_COUNTS}, avg(label) AS toxic_ratio, avg(1 - label) AS clean_ratio, {_BALANCED}
FROM {sql.OFFICIAL_SPLITS} LEFT JOIN corpus USING (split) GROUP BY split"""

PREVIEW_SPLITS = f"""
WITH {sql.CORPUS}
SELECT split, (row_number() OVER (PARTITION BY split ORDER BY comment_id))::INT AS place,
    comment_id, free_text, label_id, text, label
FROM corpus QUALIFY place <= 3"""

LENGTH_STATS = f"""
WITH {sql.CORPUS}
SELECT label, measure, count(*) AS n, avg(size) AS mean_len, stddev_samp(size) AS std_len, min(size) AS min_len,
    quantile_cont(size, 0.25) AS p25, quantile_cont(size, 0.5) AS p50, quantile_cont(size, 0.75) AS p75,
    max(size) AS max_len
FROM (
    SELECT label, unnest(['chars', 'tokens']) AS measure, unnest([length(text), len({sql.tokens("text")})]) AS size
    FROM train)
GROUP BY label, measure"""

TOP_NGRAMS_BY_CLASS = f"""
WITH {sql.CORPUS}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, ngram))::INT AS place,
    ngram, count(*) AS term_count, count(DISTINCT comment_id) AS doc_count
FROM {sql.ngrams("train", sql.tokens(sql.STAGES["lower"]))}
GROUP BY label, ngram HAVING doc_count >= 5 QUALIFY place <= 20"""

READ_SPLIT_FILES = f"WITH {FILE_CTES} SELECT * FROM records"

VALIDATE_SPLIT_FILES = f"WITH {FILE_CTES} SELECT file_id, split, status, n_records, n_bad_labels FROM verdicts"

INGEST_SPLIT_FILES = f"WITH {FILE_CTES} SELECT * FROM loaded"

LOAD_SPLIT_FOLDERS = f"""
WITH {FILE_CTES},
latest AS (
    SELECT * FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY delivery_id, split ORDER BY written_at DESC, file_id DESC) = 1),
slots AS (
    SELECT delivery_id, split, file_id, coalesce(status, 'missing_file') AS found,
        bool_and(found = 'ok') OVER (PARTITION BY delivery_id) AS is_loaded
    FROM (SELECT DISTINCT delivery_id, unnest(['train', 'dev', 'test']) AS split FROM split_files)
    LEFT JOIN latest USING (delivery_id, split))
SELECT delivery_id, split, found AS status, is_loaded AS loaded, count(record_no) AS n_records,
    count(*) FILTER (label_id > 0) AS n_toxic, coalesce(sum(length(free_text)), 0)::BIGINT AS n_chars
FROM slots LEFT JOIN records ON is_loaded AND slots.file_id = records.file_id GROUP BY ALL"""

FILE_BALANCE_GATE = f"""
WITH {FILE_CTES}
SELECT file_id, delivery_id, split, {_CLASS_COUNTS}, n_toxic / count(*) AS toxic_ratio, {_BALANCED}
FROM loaded GROUP BY file_id, delivery_id, split"""

LOAD_LARGE_CORPUS = """
WITH renamed AS (SELECT * REPLACE (if(split IN ('validation', 'valid'), 'dev', split) AS split) FROM labelled_comments)
SELECT split, row_number() OVER (PARTITION BY split ORDER BY comment_id) AS record_no, comment_id,
    coalesce(free_text, '') AS text, label_id, (label_id > 0)::INT AS label
FROM renamed WHERE split IN ('train', 'dev', 'test') AND label_id IN (0, 1, 2)"""
