"""DuckDB CTEs and SQL fragments shared by the SQL versions of several queries."""

STRIP_SQL = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

EVENTS_SQL = """
events AS (SELECT DISTINCT * FROM route_events),
attempts AS (SELECT * FROM events WHERE route IN ('success', 'original', 'failure'))"""

CURRENT_PAGES_SQL = """
current_pages AS (
    SELECT * FROM page_texts WHERE document_id IS NOT NULL AND page_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY document_id, page_no ORDER BY finished_at DESC, text_id DESC) = 1)"""

LOOKUPS_SQL = r"""
lookups AS (
    SELECT file_name, rtrim(split_part(line, '=', 1), ' ' || chr(9)) AS lookup_key,
           if(contains(line, '='), ltrim(substr(line, strpos(line, '=') + 1), ' ' || chr(9)), '') AS lookup_value,
           line_no::INT AS line_no
    FROM (SELECT file_name, ltrim(unnest(lines), ' ' || chr(9)) AS line, unnest(range(1, len(lines) + 1)) AS line_no
          FROM (SELECT file_name, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM lookup_files))
    WHERE line <> '' AND left(line, 1) NOT IN ('#', '!')
    QUALIFY row_number() OVER (PARTITION BY file_name, lookup_key ORDER BY line_no DESC) = 1)"""

INSTALLED_PROFILES_SQL = """
installed_files AS (
    SELECT json ->> 'name' AS lang, TRY_CAST(json -> 'n_words' AS BIGINT[]) AS n_words,
           TRY_CAST(json -> 'freq' AS MAP(VARCHAR, BIGINT)) AS counts
    FROM (SELECT file_name, TRY_CAST(body AS JSON) AS json FROM profile_files)
    WHERE json_type(json, '$.name') = 'VARCHAR' AND len(n_words) = 3 AND list_min(n_words) > 0 AND counts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY file_name) = 1),
installed AS (
    SELECT lang, gram, length(gram)::INT AS n, freq, n_words[length(gram)] AS total
    FROM (SELECT lang, n_words, unnest(map_keys(counts)) AS gram, unnest(map_values(counts)) AS freq
          FROM installed_files)
    WHERE freq > 0 AND length(gram) BETWEEN 1 AND 3)"""


def grams_sql(texts_sql: str) -> str:
    """Build SQL that counts character n-grams (`id`, `gram`, `freq`) from a query returning `id` and `text`."""
    return rf"""
    SELECT id, substr(padded, start, n) AS gram, count(*) AS freq
    FROM (SELECT id, padded, unnest(range(1, length(padded) + 1)) AS start
          FROM (SELECT id, ' ' || unnest(regexp_extract_all(text, '[\p{{L}}\p{{M}}]+')) || ' ' AS padded
                FROM ({texts_sql}))),
         range(1, 4) AS lengths(n)
    WHERE start + n - 1 <= length(padded) AND gram <> ' '
    GROUP BY ALL"""


def trained_sql(samples_sql: str) -> str:
    """Build SQL that trains pruned language profiles from a query returning `lang` and `text`."""
    return f"""
    SELECT id AS lang, gram, length(gram)::INT AS n, freq,
           (sum(freq) OVER (PARTITION BY id, length(gram)))::BIGINT AS total
    FROM ({grams_sql(f"SELECT lang AS id, text FROM ({samples_sql}) WHERE lang IS NOT NULL")})
    QUALIFY freq * 10000 > sum(freq) FILTER (length(gram) = 1) OVER (PARTITION BY id)"""


def scores_sql(texts_sql: str, profiles_table: str) -> str:
    """Build SQL that scores texts against the language profiles in `profiles_table`.

    `texts_sql` must return `id` and `text`. The output columns are `id`, `lang`, `score`, `prob` and `position`.
    """
    return f"""
    SELECT id, lang, score, odds / sum(odds) OVER (PARTITION BY id) AS prob,
           (row_number() OVER (PARTITION BY id ORDER BY score DESC, lang))::INT AS position
    FROM (SELECT *, exp((score - max(score) OVER (PARTITION BY id)) / 1e6) AS odds
          FROM (SELECT id, lang, sum(g.freq * round(1e6 * ln(1 + p.freq / p.total / 5e-5))::BIGINT)::BIGINT AS score
                FROM ({grams_sql(texts_sql)}) g JOIN {profiles_table} p USING (gram) GROUP BY ALL))"""


def detected_sql(texts_sql: str) -> str:
    """Build SQL that detects languages (`id`, `detected`, `prob`, `top_lang`) using the `installed` profiles."""
    return f"""
    SELECT id, arg_min(iso3, position) AS detected, arg_min(prob, position) FILTER (iso3 IS NOT NULL) AS prob,
           arg_min(lang, position) AS top_lang
    FROM ({scores_sql(texts_sql, "installed")}) LEFT JOIN (SELECT * FROM language_codes WHERE supported) ON lang = iso1
    WHERE prob >= 0.1 GROUP BY id"""


ARCHIVE_TEXTS_SQL = "SELECT DISTINCT text_id AS id, text FROM page_texts"
ARCHIVE_LANGUAGES_SQL = f"{INSTALLED_PROFILES_SQL},\narchive_languages AS ({detected_sql(ARCHIVE_TEXTS_SQL)})"
