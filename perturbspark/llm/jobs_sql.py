"""DuckDB reference queries, used by the tests to validate the corpus job columns that have exact expected values."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

BASE_RULE_COUNTS_SQL = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
            [line FOR line IN string_split(coalesce(text, ''), chr(10))
                IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    repeated AS (
        SELECT doc_id, unnest(list(start)) AS start
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
                unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run
            FROM split)
        GROUP BY doc_id, run HAVING count(*) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

MIX_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
            [3, 1, 2][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
        FROM sized GROUP BY source),
    levels(level) AS (
        SELECT 0::DOUBLE
        UNION
        SELECT sum(if(level * weight > 2 * source_size, -0.5, 1.5) * source_size)::DOUBLE
            / sum(weight) FILTER (level * weight <= 2 * source_size)
        FROM levels, sources GROUP BY level)
    SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

PAGE_RECORDS_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
            if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""
