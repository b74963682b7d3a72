"""DuckDB SQL equivalents of the text preprocessing jobs, run against the source tables."""

from basketry.plans.purchases_sql import CUSTOMER_ORDERS

STAR_SCORE = (
    "TRY_CAST(nullif(regexp_extract(review_score, '^ *([1-5]) *$', 1), '') AS INT)"
)

_WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

TEXT_REVIEWS = f"""
SELECT review_id, order_id, review_text, score AS review_score, score - 1 AS label,
       customer_unique_id
FROM (
    SELECT DISTINCT review_id, order_id, {STAR_SCORE} AS score,
           regexp_replace(review_comment_message, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')
               AS review_text
    FROM order_reviews
) LEFT JOIN ({CUSTOMER_ORDERS}) USING (order_id)
WHERE review_text <> ''
"""
