"""DuckDB reference SQL for the expected results of the keyword queries."""

from linemill.plans.common_sql import TOKENS

_LINE_WORDS = f"""{TOKENS},
line_words AS (SELECT DISTINCT line_id, word FROM tokens WHERE word <> ''),
word_lines AS (SELECT word, count(*) AS lines FROM line_words GROUP BY word),
all_lines AS (SELECT count(DISTINCT line_id) AS lines FROM line_words)"""

TOKEN_COUNTS = f"""
WITH {TOKENS}
SELECT word, count(*) AS n FROM tokens GROUP BY word
"""

TOKEN_COUNTS_BY_HALF_YEAR = f"""
WITH {TOKENS}
SELECT word,
    count(*) FILTER (delivered_on < DATE '2023-08-01') AS n_earlier,
    count(*) FILTER (delivered_on >= DATE '2023-08-01') AS n_later,
    count(*) AS n
FROM tokens GROUP BY word
"""

TOP_TOKENS_BY_DELIVERY = f"""
WITH {TOKENS}
SELECT delivered_on,
    row_number() OVER (PARTITION BY delivered_on ORDER BY count(*) DESC, word)::INTEGER AS place,
    word,
    count(*) AS n
FROM tokens WHERE word <> '' GROUP BY delivered_on, word
QUALIFY place <= 20
"""

TOKEN_FILE_INDEX = f"""
WITH {TOKENS}
SELECT word, count(*) AS n, count(DISTINCT line_id) AS n_lines,
    list_sort(list(DISTINCT file_name)) AS file_names
FROM tokens WHERE word <> '' GROUP BY word
"""

TOKEN_PAIR_COUNTS = f"""
WITH {_LINE_WORDS},
counted AS (SELECT * FROM line_words JOIN word_lines USING (word))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n,
    count(*)::DOUBLE * (SELECT lines FROM all_lines) / (a.lines::DOUBLE * b.lines) AS lift
FROM counted a JOIN counted b ON a.line_id = b.line_id AND a.word < b.word
GROUP BY a.word, b.word, a.lines, b.lines
HAVING count(*) >= 2
"""

FREQUENT_TOKEN_SETS = f"""
WITH RECURSIVE {_LINE_WORDS},
needed AS (SELECT greatest(10, (lines + 199) // 200) AS lines FROM all_lines),
holders AS (
    SELECT line_id, [word] AS items, lines AS n
    FROM line_words JOIN word_lines USING (word)
    WHERE lines >= (SELECT lines FROM needed)
    UNION ALL
    SELECT line_id, list_append(items, word), count(*) OVER (PARTITION BY items, word) AS together
    FROM holders JOIN line_words USING (line_id)
    WHERE word > items[-1]
    QUALIFY together >= (SELECT lines FROM needed)
)
SELECT DISTINCT array_to_string(items, ',') AS words, len(items)::INTEGER AS n_words, n FROM holders
"""
