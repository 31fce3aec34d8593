"""DuckDB reference queries that the tests use to validate the Spark review jobs."""

from millrace.reviews.keywords import COMPLAINT, PRAISE
from millrace.reviews.schema import ASPECTS, FIELDS
from millrace.sources.sql import messages

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

_HAS_TEXT = f"NOT regexp_full_match(review, '{WHITESPACE_PATTERN}*')"
_SENTIMENT_EXPRESSIONS = f"""
    regexp_matches(lower(review), '{"|".join(PRAISE)}') AS praises,
    regexp_matches(lower(review), '{"|".join(COMPLAINT)}') AS complains,
    CASE WHEN praises AND NOT complains THEN 'positive'
        WHEN complains AND NOT praises THEN 'negative' ELSE 'neutral' END AS sentiment"""

_RESULTS_CTE = f"""
    WITH results AS (
        SELECT *, unnest({list(ASPECTS)}) AS aspect
        FROM (SELECT *, {_SENTIMENT_EXPRESSIONS} FROM ({messages("review_messages", FIELDS)}) WHERE {_HAS_TEXT})
    )"""

KEYWORD_RESULTS = f"""{_RESULTS_CTE}
    SELECT shard, log_offset, aspect, review, sentiment,
        CASE WHEN praises != complains THEN 0.8 WHEN praises THEN 0.55 ELSE 0.5 END::FLOAT
            AS confidence,
        'keywords-v1' AS model_id
    FROM results"""

MINUTE_TREND = f"""{_RESULTS_CTE}
    SELECT date_trunc('minute', received_at) AS minute, sentiment, count(*) AS n_results
    FROM results GROUP BY ALL"""

_TOTALS = """
    SELECT sentiment, count(aspect) AS n_results, sum(count(aspect)) OVER ()::BIGINT AS n_total,
        n_results / nullif(n_total, 0) AS share
    FROM (VALUES ('positive'), ('negative'), ('neutral')) kinds(sentiment)
    LEFT JOIN counted USING (sentiment)
    GROUP BY sentiment"""

SENTIMENT_TOTALS = f"{_RESULTS_CTE}, counted AS (FROM results) {_TOTALS}"

LATEST_TOTALS = f"""{_RESULTS_CTE},
    counted AS (
        FROM results ORDER BY received_at DESC, shard DESC, log_offset DESC, aspect LIMIT 2000
    ) {_TOTALS}"""

SENTIMENT_BY_ASPECT = f"""{_RESULTS_CTE}
    SELECT aspect, sentiment, count(*) AS n_results FROM results GROUP BY ALL"""

RECENT_RESULTS = f"""{_RESULTS_CTE}
    SELECT shard, log_offset, aspect,
        row_number() OVER (ORDER BY received_at DESC, shard DESC, log_offset DESC, aspect)::INTEGER
            AS rank,
        review, sentiment, received_at
    FROM results QUALIFY rank <= 30"""

TRAINING_SET = f"""
    SELECT review_id, aspect, review,
        CASE WHEN mark IN (1, 2) THEN 'positive' WHEN mark = -1 THEN 'negative' ELSE 'neutral' END
            AS label
    FROM (
        SELECT review_id, review, unnest({list(ASPECTS)}) AS aspect,
            unnest([{", ".join(aspect.lower() for aspect in ASPECTS)}]) AS mark
        FROM (SELECT DISTINCT * FROM labelled_reviews WHERE review != '')
    )"""

KEYWORD_SCORES = f"""
    WITH pairs AS (
        SELECT unnest([aspect, 'ALL']) AS aspect, label, sentiment
        FROM (SELECT *, {_SENTIMENT_EXPRESSIONS} FROM ({TRAINING_SET}) WHERE {_HAS_TEXT})
    ),
    per_kind AS (
        SELECT aspect, count(*) AS n, count(*) FILTER (label = kind AND sentiment = kind) AS hits,
            count(*) FILTER (label = kind) + count(*) FILTER (sentiment = kind) AS mentions
        FROM (SELECT *, unnest(['positive', 'negative', 'neutral']) AS kind FROM pairs)
        GROUP BY aspect, kind
    )
    SELECT aspect, n, sum(hits) / n AS accuracy,
        avg(IF(mentions = 0, 0, 2 * hits / mentions)) AS f1_macro
    FROM per_kind GROUP BY aspect, n"""

ACTIVE_MODEL = """
    SELECT model_id, path, created_at, count(*) OVER () AS n_active
    FROM model_registry WHERE is_active
    ORDER BY created_at DESC NULLS LAST, model_id DESC LIMIT 1"""

PROMOTION = f"""
    SELECT candidate.model_id AS candidate_id,
        CASE WHEN isfinite(candidate.f1_macro) THEN candidate.f1_macro END AS new_f1,
        active.model_id AS previous_id,
        CASE WHEN isfinite(old.f1_macro) THEN old.f1_macro ELSE 0 END AS old_f1,
        coalesce(new_f1 > old_f1, false) AS promoted,
        IF(promoted, candidate_id, previous_id) AS active_id,
        IF(promoted, 1, coalesce(active.n_active, 0)) AS n_active
    FROM (FROM model_metrics ORDER BY model_id DESC LIMIT 1) candidate
    LEFT JOIN ({ACTIVE_MODEL}) active ON true
    LEFT JOIN model_metrics old ON old.model_id = active.model_id"""

REGISTRY_OVERVIEW = """
    SELECT model_id,
        row_number() OVER (ORDER BY r.created_at DESC NULLS FIRST, model_id DESC)::INTEGER AS rank,
        path, is_active, coalesce(accuracy, 0) AS accuracy, coalesce(f1_macro, 0) AS f1_macro,
        r.created_at
    FROM model_registry r LEFT JOIN model_metrics USING (model_id)"""
