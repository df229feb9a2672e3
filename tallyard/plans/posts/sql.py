"""Independent DuckDB SQL reference queries for the post jobs."""

CLEAN_POST_COLUMNS = """
make_timestamp(CASE WHEN created_utc >= -62135596800 AND created_utc < 253402300800
                    THEN round(created_utc * 1e6)::BIGINT END) AS created_at,
replace(selftext, chr(10), '') AS body, coalesce(lower(link_flair_text), 'none') AS flair,
channel, post_id, lower(title) AS title
"""

POST_REFRESH = f"SELECT DISTINCT {CLEAN_POST_COLUMNS} FROM feed_posts WHERE listing IN ('top', 'hot')"

LATEST_POSTS = f"""
SELECT {CLEAN_POST_COLUMNS},
       min(fetched_at) OVER (PARTITION BY post_id) AS first_fetched_at, fetched_at AS last_fetched_at
FROM feed_posts WHERE listing IN ('top', 'hot', 'new')
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, channel, listing, feed_rank) = 1
"""

_JUDGED = f"""
FROM ({POST_REFRESH})
WHERE flair IN ('not the a-hole', 'everyone sucks', 'no a-holes here', 'asshole')
"""

VERDICT_POSTS_EXTRACT = (
    f"SELECT created_at, body, flair, title {_JUDGED} AND channel = 'VerdictPorch'"
)

VERDICT_DOWNSAMPLE = f"""
WITH posts AS (SELECT post_id, flair {_JUDGED}),
classes AS (
    SELECT flair, row_number() OVER largest AS place, lead(count(*)) OVER largest AS next_count
    FROM posts GROUP BY flair WINDOW largest AS (ORDER BY count(*) DESC, flair)
)
SELECT post_id, flair FROM posts JOIN classes USING (flair)
QUALIFY place > 1 OR next_count IS NULL
     OR row_number() OVER (PARTITION BY flair ORDER BY post_id) <= round_even(1.5 * next_count, 0)
"""

LETTER_COUNTS = """
SELECT letter, coalesce(sum(
           length(selftext) - length(replace(replace(selftext, letter, ''), upper(letter), ''))
       ), 0)::BIGINT AS occurrences
FROM (SELECT chr(code::INT) AS letter FROM range(97, 123) t(code)) LEFT JOIN feed_posts ON true
GROUP BY letter
"""


def _ranked_words_sql(documents: str, n: int) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, min((post_id, place)), word)::INT AS word_rank,
           word, count(*) AS occurrences, count(DISTINCT doc) AS n_docs
    FROM (
        SELECT post_id, doc, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS doc FROM ({documents}))
    )
    GROUP BY word QUALIFY word_rank <= {n}
    """


_BODY_WORDS = rf"""
SELECT post_id, string_split(lower(regexp_replace(body, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ') AS words
FROM ({POST_REFRESH})
"""

TOP_WORDS = (
    f"SELECT word_rank, word, occurrences FROM ({_ranked_words_sql(_BODY_WORDS, 3000)})"
)

_TOKENS = rf"""
SELECT post_id, regexp_extract_all(lower(title || ' ' || body), '(?:[^ \t\n[:punct:]]|'')+') AS words
{_JUDGED}
"""

POST_VOCABULARY = f"""
SELECT word_rank AS token_id, word AS token, occurrences, n_docs FROM ({_ranked_words_sql(_TOKENS, 2999)})
"""
