"""DuckDB reference queries that the tests use to verify the output of the Spark fraud jobs."""

from millrace.fraud.schema import CATEGORICAL, FIELDS, NUMERIC
from millrace.sources.sql import event_time, messages, year_month

_FIELD_LIST = ", ".join(FIELDS)
_AS_JSON = f"to_json(struct_pack({_FIELD_LIST}))::VARCHAR"
_RISK_LEVEL = """
    CASE WHEN fraud_score >= 0.8 THEN 'HIGH' WHEN fraud_score >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END"""
_REASON = "printf('Fraud score %.3f', fraud_score)"
_NEAREST_MILLISECOND = "make_timestamptz((epoch_us(happened_at) + 500) // 1000 * 1000)"

_FINITE = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name, dtype in FIELDS.items()
    if dtype == "double"
)
_CELLS = ", ".join(
    f"{{field: '{name}', number: {'NULL' if dtype == 'string' else name}::DOUBLE, "
    f"text: {name}::VARCHAR, is_text: {dtype == 'string'}}}"
    for name, dtype in FIELDS.items()
)
_FIELD_TYPES = ", ".join(
    f"('{name}', {dtype == 'string'})" for name, dtype in FIELDS.items()
)
_OPERAND = "value|-?[0-9]+(?:[.][0-9]+)?|''[^'']*''|\"[^\"]*\""
_COMPARISON = ">=|<=|==|>|<"

# The scoring and rule CTEs require a `records` CTE with a unique `id`. They define `cells`
# (unpivoted fields), `parts` (per-feature model terms), `hits` (rule matches) and `judged`
# (records with their score and violated rules).
_SCORING_CTES = f"""
    cells AS (SELECT id, unnest([{_CELLS}], recursive := true) FROM records),
    parts AS (
        SELECT id, feature, feature_no, weight, center,
            CASE WHEN spread = 0 THEN 1 ELSE spread END AS divisor,
            CASE WHEN feature IN {NUMERIC} THEN coalesce(number, center)
                WHEN text IS NULL THEN len(coalesce(categories, []))
                ELSE coalesce(list_position(categories, text) - 1, len(coalesce(categories, [])))
            END AS input,
            (input - center) / divisor AS scaled
        FROM cells JOIN fraud_model ON feature = field
        WHERE feature IN {NUMERIC + CATEGORICAL}
    ),
    intercept AS (
        SELECT coalesce(sum(weight), 0) AS z FROM fraud_model WHERE feature = 'intercept'
    ),
    scored AS (
        SELECT records.*, 1 / (1 + exp(-((FROM intercept) + coalesce(z, 0)))) AS fraud_score
        FROM records LEFT JOIN (
            SELECT id, sum(weight * scaled ORDER BY feature_no) AS z FROM parts GROUP BY id
        ) USING (id)
    )"""

_RULE_CTES = f"""
    comparisons AS (
        SELECT rule_id, feature, tokens[i] AS a, tokens[i + 1] AS sign, tokens[i + 2] AS b,
            CASE WHEN a = 'value' THEN is_text ELSE a[1] IN ('''', '"') END AS a_is_text,
            CASE WHEN b = 'value' THEN is_text ELSE b[1] IN ('''', '"') END AS b_is_text
        FROM (
            SELECT *, regexp_extract_all(condition, '{_OPERAND}|{_COMPARISON}') AS tokens,
                unnest(range(1, len(tokens), 2)) AS i
            FROM fraud_rules JOIN (VALUES {_FIELD_TYPES}) kinds(feature, is_text) USING (feature)
            WHERE regexp_full_match(
                condition, ' *(?:{_OPERAND})(?: *(?:{_COMPARISON}) *(?:{_OPERAND}))+ *'
            )
        )
    ),
    outcomes AS (
        SELECT id, rule_id, number, CASE WHEN is_text THEN text END AS text, sign,
            CASE WHEN a = 'value' THEN cells.text ELSE a[2:-2] END AS left_text,
            CASE WHEN b = 'value' THEN cells.text ELSE b[2:-2] END AS right_text,
            CASE WHEN a = 'value' THEN number ELSE try_cast(a AS DOUBLE) END AS left_number,
            CASE WHEN b = 'value' THEN number ELSE try_cast(b AS DOUBLE) END AS right_number,
            CASE WHEN a_is_text != b_is_text THEN '!'
                WHEN IF(a_is_text, left_text < right_text, left_number < right_number) THEN '<'
                WHEN IF(a_is_text, left_text > right_text, left_number > right_number) THEN '>'
                ELSE '='
            END AS relation
        FROM cells JOIN comparisons ON feature = field
        WHERE cells.text IS NOT NULL
    ),
    hits AS (
        SELECT id, rule_id, rule_no, feature, coalesce(note, '') AS note, number, text
        FROM outcomes JOIN fraud_rules USING (rule_id)
        GROUP BY ALL
        HAVING bool_and(contains(sign, relation))
    ),
    judged AS (
        SELECT scored.*, (fraud_score > 0.5)::INTEGER AS prediction,
            coalesce(ids, []) AS rule_ids, coalesce(notes, []) AS rule_notes,
            to_json(rule_ids)::VARCHAR AS violated_rules,
            len(rule_ids)::INTEGER AS violated_rule_count
        FROM scored LEFT JOIN (
            SELECT id, list(rule_id ORDER BY rule_no, rule_id) AS ids,
                list(note ORDER BY rule_no, rule_id) AS notes
            FROM hits GROUP BY id
        ) USING (id)
    )"""

_MESSAGES_CTE = f"""
    messages AS (
        SELECT *, {" OR ".join(f"{name} IS NOT NULL" for name in FIELDS)} AS readable
        FROM ({messages("fraud_messages", FIELDS)})
    )"""

LIVE = f"""
    WITH {_MESSAGES_CTE},
    records AS (
        SELECT *, {event_time("event_time")} AS happened_at, coalesce(source_id, 'SRC') AS feed,
            concat_ws('_', floor(epoch(happened_at))::BIGINT, feed, shard, log_offset) AS id
        FROM messages WHERE readable
    ), {_SCORING_CTES}, {_RULE_CTES}"""

HISTORY = f"""
    WITH RECURSIVE records AS (
        SELECT *, txn_id AS id, {event_time("event_time")} AS happened_at
        FROM (SELECT DISTINCT * REPLACE ({_FINITE}) FROM fraud_transactions)
    ), {_SCORING_CTES}, {_RULE_CTES}"""

TABLE_SIZES = """
    sizes(table_name, n_rows, n_messages) AS (
        SELECT unnest(['raw', 'predictions', 'features']), count(*), count(*) FROM records
        UNION ALL SELECT 'rules_log', count(*), count(DISTINCT id) FROM hits
        UNION ALL SELECT 'alerts', count(*), count(*) FROM scored WHERE fraud_score > 0.8
    )"""

RAW_ROWS = f"""
    SELECT id AS transaction_id, feed AS source_id, {_NEAREST_MILLISECOND} AS event_time,
        payload AS raw_payload, received_at
    FROM records"""

PUBLISHED_MESSAGES = f"""{HISTORY}
    SELECT txn_id, source_id, {_AS_JSON} AS payload,
        {" + ".join(f"({name} IS NULL)::INTEGER" for name in FIELDS)} AS n_null
    FROM records"""

PARSED_MESSAGES = f"""WITH {_MESSAGES_CTE}
    SELECT shard, log_offset, received_at, {_FIELD_LIST} FROM messages"""

DEAD_LETTERS = f"""WITH {_MESSAGES_CTE}
    SELECT shard, log_offset, received_at, payload,
        CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN NOT is_object THEN 'not_object' ELSE 'no_fields' END AS reason
    FROM messages WHERE NOT readable"""

FIELD_QUALITY = f"""{LIVE}
    SELECT feed AS source_id, field, count(*) AS n_messages,
        count(*) FILTER (absent) AS n_absent,
        count(*) FILTER (text IS NULL AND NOT absent) AS n_invalid,
        avg((text IS NULL)::INTEGER) AS missing_share
    FROM (
        SELECT feed, field, text,
            coalesce(json_type(members[list_position({list(FIELDS)}, field)]), 'NULL') = 'NULL'
                AS absent
        FROM cells JOIN records USING (id)
    )
    GROUP BY ALL"""

PREDICTIONS = f"""{LIVE}
    SELECT id AS transaction_id, prediction, fraud_score, 'v1' AS model_version, violated_rules,
        violated_rule_count
    FROM judged"""

SIZES_AROUND_RESET = f"""{LIVE}, {TABLE_SIZES}
    SELECT phase, table_name, IF(phase = 'reset', 0, n_rows) AS n_rows
    FROM (SELECT *, unnest(['loaded', 'reset', 'reloaded']) AS phase FROM sizes)"""

SIZES_AROUND_PURGE = f"""{LIVE}, {TABLE_SIZES},
    expired AS (
        SELECT id FROM records
        WHERE happened_at < (SELECT max(received_at) FROM messages) - INTERVAL 48 HOURS
    )
    SELECT *, n_before - n_deleted AS n_after
    FROM (
        SELECT table_name, n_rows AS n_before,
            CASE WHEN table_name IN ('raw', 'predictions') THEN (SELECT count(*) FROM expired)
                WHEN table_name = 'rules_log'
                    THEN (SELECT count(*) FROM hits JOIN expired USING (id))
                ELSE 0 END AS n_deleted
        FROM sizes
    )"""

RULES_LOG = f"""{LIVE}
    SELECT id AS transaction_id, rule_id, feature, number AS value, text AS value_text, note
    FROM hits"""

FEATURE_STORE = f"""{LIVE}
    SELECT id AS transaction_id, {_AS_JSON} AS features, inputs, scaled
    FROM records JOIN (
        SELECT id, list(input ORDER BY feature_no, feature) AS inputs,
            list(scaled ORDER BY feature_no, feature) AS scaled
        FROM parts GROUP BY id
    ) USING (id)"""

ALERTS = f"""{LIVE}
    SELECT id AS transaction_id, fraud_score, 'HIGH' AS alert_level, {_REASON} AS reason
    FROM scored WHERE fraud_score > 0.8"""

ANALYTICS_MIRROR = f"""{LIVE}
    SELECT id AS transaction_id, prediction, fraud_score, violated_rule_count, feed AS source_id,
        {_NEAREST_MILLISECOND} AS event_time, date_trunc('second', received_at) AS processed_at,
        {year_month("received_at")} AS yyyymm
    FROM judged"""

HISTORY_PREDICTIONS = f"""{HISTORY}
    SELECT txn_id, {year_month("received_at")} AS yyyymm, prediction, fraud_score, violated_rules,
        violated_rule_count
    FROM judged"""

MINUTE_TREND = f"""{LIVE}
    SELECT date_trunc('minute', happened_at) AS minute, count(*) AS n_events,
        count(*) FILTER (fraud_score > 0.5) AS n_fraud, max(fraud_score) AS max_fraud_score
    FROM scored
    WHERE date_trunc('minute', received_at)
        <= date_trunc('minute', happened_at) + INTERVAL 10 MINUTES
    GROUP BY ALL"""

DEDUPLICATED_EVENTS = f"""{LIVE}
    SELECT shard, log_offset, received_at, source_id,
        count(*) OVER (PARTITION BY payload) AS n_copies
    FROM records
    QUALIFY row_number() OVER (PARTITION BY payload ORDER BY received_at, shard, log_offset) = 1"""

_PROFILE = """
    user_id, count(*) OVER (PARTITION BY user_id) AS total_transactions,
    count(*) FILTER (fraud_score > 0.5) OVER (PARTITION BY user_id) AS fraud_attempts"""

LIVE_USER_PROFILES = f"""{HISTORY}
    SELECT {_PROFILE}, txn_id AS last_txn_id, fraud_score AS last_fraud_score
    FROM scored WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY date_trunc('second', happened_at) DESC, txn_id DESC) = 1"""

USER_PROFILES = f"""{HISTORY}
    SELECT {_PROFILE}, fraud_score AS last_fraud_score, received_at AS updated_at
    FROM scored WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, txn_id DESC) = 1"""

DAILY_STATISTICS = f"""{HISTORY}
    SELECT happened_at::DATE AS stat_date, count(*) AS total_transactions,
        count(*) FILTER (fraud_score > 0.5) AS fraud_transactions,
        avg(fraud_score) AS avg_fraud_score, max(fraud_score) AS max_fraud_score
    FROM scored GROUP BY ALL"""

DEVICE_ACTIVITY = f"""{HISTORY}
    SELECT device_id, coalesce(event_type, 'unknown') AS event_type, count(*) AS n_events,
        count(*) FILTER (fraud_score > 0.5) AS n_fraud, count(DISTINCT user_id) AS n_users,
        max(fraud_score) AS max_fraud_score, min(received_at) AS first_seen,
        max(received_at) AS last_seen
    FROM scored WHERE device_id IS NOT NULL GROUP BY ALL"""

DEVICE_RINGS = f"""{HISTORY},
    uses AS (FROM records WHERE user_id IS NOT NULL AND device_id IS NOT NULL),
    pairs AS (SELECT DISTINCT user_id, device_id FROM uses),
    reach(user_id, other) AS (
        SELECT DISTINCT user_id, user_id FROM pairs
        UNION
        SELECT reach.user_id, b.user_id
        FROM reach JOIN pairs a ON a.user_id = other JOIN pairs b USING (device_id)
    ),
    members AS (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id)
    SELECT user_id, ring_id, n_users, n_devices, n_fraud
    FROM members JOIN (
        SELECT ring_id, count(DISTINCT user_id) AS n_users, count(DISTINCT device_id) AS n_devices,
            count(*) FILTER (fraud_bool = 1) AS n_fraud
        FROM uses JOIN members USING (user_id) GROUP BY ring_id
    ) USING (ring_id)"""

CATEGORY_CODES = f"""{HISTORY}
    SELECT feature, category,
        (row_number() OVER (PARTITION BY feature ORDER BY first_seen) - 1)::INTEGER AS code,
        n_transactions
    FROM (
        SELECT field AS feature, coalesce(text, 'None') AS category, count(*) AS n_transactions,
            min((received_at, txn_id)) AS first_seen
        FROM cells JOIN records USING (id) WHERE field IN {CATEGORICAL} GROUP BY ALL
    )"""

_IMPUTATION_CTE = f"""
    filled AS (
        SELECT id, field, number, coalesce(avg(number) OVER (PARTITION BY field), 0) AS center,
            coalesce(number, center) AS value
        FROM cells WHERE field IN {NUMERIC}
    )"""

MEAN_IMPUTED = f"""{HISTORY}, {_IMPUTATION_CTE}
    SELECT id AS txn_id,
        {", ".join(f"max(value) FILTER (field = '{name}') AS {name}" for name in NUMERIC)},
        (count(*) - count(number))::INTEGER AS n_imputed
    FROM filled GROUP BY id"""

SCALER = f"""{HISTORY}, {_IMPUTATION_CTE}
    SELECT feature, n_present, center, spread,
        coalesce((lowest - center) / spread, 0) AS min_scaled,
        coalesce((highest - center) / spread, 0) AS max_scaled
    FROM (
        SELECT field AS feature, count(number) AS n_present, coalesce(max(center), 0) AS center,
            IF(min(number) < max(number), stddev_pop(value), 1) AS spread,
            min(value) AS lowest, max(value) AS highest
        FROM (SELECT unnest({list(NUMERIC)}) AS field) LEFT JOIN filled USING (field)
        GROUP BY field
    )"""

BATCH_FITTED_SCORES = f"""{LIVE},
    batched AS (
        SELECT id, field, number, date_trunc('hour', received_at) AS batch_start,
            min((received_at, shard, log_offset))
                OVER (PARTITION BY batch_start, field, coalesce(text, 'None')) AS first_seen
        FROM cells JOIN records USING (id)
    ),
    refitted AS (
        SELECT id, batch_start, field AS feature,
            IF(field IN {CATEGORICAL},
                dense_rank() OVER (PARTITION BY batch_start, field ORDER BY first_seen) - 1,
                coalesce(number, avg(number) OVER (PARTITION BY batch_start, field), 0)) AS input
        FROM batched
    )
    SELECT shard, log_offset, batch_start, batch_score, fraud_score AS frozen_score,
        (batch_score > 0.5) != (fraud_score > 0.5) AS flipped
    FROM scored JOIN (
        SELECT id, batch_start,
            1 / (1 + exp(-((FROM intercept) + sum(weight * (refitted.input - center) / divisor))))
                AS batch_score
        FROM refitted JOIN parts USING (id, feature) GROUP BY id, batch_start
    ) USING (id)"""

_NUMERIC_STATS = """
    SELECT field AS feature, avg(number) AS mean, avg((number IS NULL)::INTEGER) AS missing,
        IF(min(number) = max(number), 0, stddev_pop(number)) AS std
    FROM cells GROUP BY field"""

FEATURE_DRIFT = f"""
    SELECT feature, history.mean AS history_mean, history.std AS history_std,
        live.mean AS live_mean,
        history.missing AS history_missing, live.missing AS live_missing,
        (live.mean - history.mean) / nullif(history.std, 0) AS shift
    FROM (SELECT unnest({list(NUMERIC)}) AS feature)
    LEFT JOIN ({HISTORY} {_NUMERIC_STATS}) history USING (feature)
    LEFT JOIN ({LIVE} {_NUMERIC_STATS}) live USING (feature)"""

THRESHOLD_REPORT = f"""{HISTORY},
    labelled AS (
        SELECT fraud_score, fraud_bool = 1 AS is_fraud,
            rank() OVER (ORDER BY fraud_score) + (count(*) OVER (PARTITION BY fraud_score) - 1) / 2
                AS mid_rank
        FROM scored WHERE fraud_bool IN (0, 1)
    ),
    confusion AS (
        SELECT threshold_pct::INTEGER AS threshold_pct,
            count(*) FILTER (is_fraud AND fraud_score > threshold_pct / 100) AS tp,
            count(*) FILTER (NOT is_fraud AND fraud_score > threshold_pct / 100) AS fp,
            count(*) FILTER (is_fraud) - tp AS fn, count(*) FILTER (NOT is_fraud) - fp AS tn,
            sum(mid_rank) FILTER (is_fraud) AS rank_sum
        FROM range(5, 100, 5) cuts(threshold_pct) LEFT JOIN labelled ON true
        GROUP BY cuts.threshold_pct
    )
    SELECT threshold_pct, tp, fp, fn, tn, tp / nullif(tp + fp, 0) AS precision,
        tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
        (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM confusion"""

RULE_VALIDATION = f"""{LIVE}
    SELECT rule_id,
        CASE WHEN feature NOT IN {tuple(FIELDS)} THEN 'unknown_feature'
            WHEN rule_id NOT IN (SELECT rule_id FROM comparisons) THEN 'bad_condition'
            WHEN rule_id IN (SELECT rule_id FROM comparisons WHERE a_is_text != b_is_text)
                THEN 'type_mismatch'
            ELSE 'ok' END AS status,
        (SELECT count(*) FROM hits WHERE hits.rule_id = fraud_rules.rule_id) AS n_hits
    FROM fraud_rules"""

RULE_PRECISION = f"""{HISTORY}
    SELECT rule_id, count(id) AS n_hits, count(*) FILTER (fraud_bool = 1) AS n_fraud,
        count(*) FILTER (fraud_bool = 1 AND fraud_score <= 0.5) AS n_beyond_model,
        n_fraud / nullif(n_hits, 0) AS precision,
        n_fraud / (SELECT nullif(count(*), 0) FROM records WHERE fraud_bool = 1) AS recall
    FROM fraud_rules
    LEFT JOIN (FROM hits JOIN scored USING (id) WHERE fraud_bool IN (0, 1)) USING (rule_id)
    GROUP BY rule_id"""

_NEWEST_FIRST = "row_number() OVER (ORDER BY received_at DESC, txn_id DESC)::INTEGER"
_KPIS = """
    count(*) AS n_transactions, count(*) FILTER (fraud_score > 0.5) AS n_fraud,
        100 * n_fraud / greatest(n_transactions, 1) AS fraud_rate_pct,
        avg(fraud_score) AS avg_fraud_score, max(received_at) AS as_of,
        count(*) FILTER (fraud_score > 0.5 AND received_at > newest - INTERVAL 5 MINUTES)
            AS fraud_last_5min"""

KPIS = f"{HISTORY} SELECT {_KPIS} FROM (SELECT *, max(received_at) OVER () AS newest FROM scored)"

LATEST_KPIS = f"""{HISTORY}
    SELECT {_KPIS}
    FROM (
        SELECT *, max(received_at) OVER () AS newest FROM scored QUALIFY {_NEWEST_FIRST} <= 500
    )"""

SCORE_HISTOGRAM = f"""{HISTORY}
    SELECT bin, prediction, bin / 30 AS bin_low, (bin + 1) / 30 AS bin_high,
        count(*) AS n_transactions
    FROM (
        SELECT least(floor(30 * fraud_score), 29)::INTEGER AS bin,
            (fraud_score > 0.5)::INTEGER AS prediction
        FROM scored
    )
    GROUP BY bin, prediction"""

FLAGS_PER_MINUTE = f"""{HISTORY}
    SELECT date_trunc('minute', received_at) AS minute, count(*) AS n_transactions,
        count(*) FILTER (fraud_score > 0.5) AS n_fraud
    FROM scored GROUP BY ALL"""

RISK_TIERS = f"""{HISTORY}
    SELECT *, n_transactions / sum(n_transactions) OVER (PARTITION BY source_id) AS share
    FROM (
        SELECT coalesce(source_id, 'SRC') AS source_id, {_RISK_LEVEL} AS risk_level,
            count(*) AS n_transactions, avg(fraud_score) AS avg_fraud_score
        FROM scored GROUP BY ALL
    )"""

TOP_RULES = f"""{HISTORY}
    SELECT rule_id, row_number() OVER (ORDER BY count(*) DESC, rule_id)::INTEGER AS rank, feature,
        note, count(*) AS n_hits
    FROM hits GROUP BY rule_id, feature, note QUALIFY rank <= 10"""

RECENT_TRANSACTIONS = f"""{HISTORY}
    SELECT txn_id, {_NEWEST_FIRST} AS rank,
        strftime(received_at, '%Y-%m-%d %H:%M:%S') AS processed_text, fraud_score,
        {_RISK_LEVEL} AS risk_level, IF(fraud_score > 0.5, 'FRAUD', 'SAFE') AS status, violated_rule_count
    FROM judged QUALIFY rank <= 30"""

RECENT_ALERTS = f"""{HISTORY}
    SELECT txn_id, {_NEWEST_FIRST} AS rank, received_at AS created_at, fraud_score,
        'HIGH' AS alert_level, {_REASON} AS reason
    FROM scored WHERE fraud_score > 0.8 QUALIFY rank <= 10"""

LATEST_ALERT_FIELDS = f"""{HISTORY}
    SELECT txn_id, field, number AS value, CASE WHEN is_text THEN text END AS value_text,
        coalesce((
            SELECT list(rule_id ORDER BY rule_no, rule_id) FROM hits
            WHERE hits.id = cells.id AND feature = field
        ), []) AS rule_ids,
        fraud_score
    FROM cells JOIN (FROM scored WHERE fraud_score > 0.8 QUALIFY {_NEWEST_FIRST} = 1) USING (id)"""

CASE_RECORDS = f"""{HISTORY}
    SELECT txn_id, fraud_score, prediction, {_RISK_LEVEL} AS risk_level, rule_ids, rule_notes,
        {_AS_JSON} AS features
    FROM judged"""

TOP_FEATURES = f"""{HISTORY}
    SELECT txn_id,
        row_number() OVER (
            PARTITION BY id ORDER BY weight * scaled DESC, feature_no, feature
        )::INTEGER
            AS rank,
        feature, weight * scaled AS contribution, fraud_score
    FROM parts JOIN scored USING (id) WHERE fraud_score > 0.5 QUALIFY rank <= 3"""

STORED_CASES = f"""{LIVE},
    wanted AS (
        SELECT min_by(id, (happened_at, shard, log_offset)) AS id FROM scored
        UNION
        SELECT max_by(id, (happened_at, shard, log_offset)) FROM scored WHERE fraud_score > 0.8
    ),
    violated AS (
        SELECT id, feature AS field, list(rule_id ORDER BY rule_id) AS ids,
            list(note ORDER BY rule_id) AS notes
        FROM hits GROUP BY ALL
    )
    SELECT id AS transaction_id, field, number AS value,
        CASE WHEN is_text THEN text END AS value_text, coalesce(ids, []) AS rule_ids,
        coalesce(notes, []) AS rule_notes, fraud_score, prediction, {_RISK_LEVEL} AS risk_level,
        violated_rule_count
    FROM wanted JOIN cells USING (id) JOIN judged USING (id) LEFT JOIN violated USING (id, field)"""
