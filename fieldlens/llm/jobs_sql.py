"""Brute-force DuckDB reference queries for the corpus jobs that produce exact results."""

from fieldlens.llm.quality import INSULTS

QUALITY_ASSESSMENT_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest([{{start: i, phrase: words[i:i + 7]}} FOR i IN range(1, len(words) - 6)], max_depth := 2)
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed
        OR n_symbols > 0.1::DOUBLE * n_words
        OR word_chars NOT BETWEEN 3 * n_words AND 12 * n_words
        OR len(regexp_extract_all(body, '\p{{Lu}}')) > 0.5 * word_chars
        OR len(regexp_extract_all(body, '[^\p{{L}}\p{{M}}\x20\x09-\x0D]')) > 0.4::DOUBLE * word_chars
        OR len(list_distinct(lines)) < 0.7::DOUBLE * len(lines)
            AND length(array_to_string(list_distinct(lines), '')) < 0.8::DOUBLE * length(array_to_string(lines, ''))
        OR len(list_distinct(words)) < sqrt(n_words)
        OR len([word FOR word IN regexp_extract_all(lower(body), '\p{{L}}+') IF word IN {INSULTS}])
            > greatest(1, 0.005::DOUBLE * n_words)
    ) AS kept
FROM split LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT own.doc_id AS a, other.doc_id AS b, count(*) AS shared
          FROM shingles AS own JOIN shingles AS other USING (shingle) GROUP BY ALL)
    JOIN sizes AS own ON own.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (own.n + other.n - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, sha1(payload) AS digits,
        min(page_id) OVER (PARTITION BY payload) AS first_page
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + five_bits]
         FOR five_bits IN [('0x' || substr(digits, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5) & 31 FOR i IN range(32)]
        ], ''
    ) AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to,
    coalesce(url, 'about:blank') AS url
FROM payloads"""

FILTER_ORDER_AUDIT_SQL = r"""
WITH judged AS (
    SELECT coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM documents
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters
    FROM letters AS a, letters AS b, letters AS c, letters AS d, letters AS e
    WHERE len(list_distinct(filters)) = 5
),
fates AS (
    SELECT part, filters, step::INT AS step, filters[step] AS letter, fails, is_good, is_toxic,
        coalesce(list_position([contains(fails, name) FOR name IN filters], true), 6) AS leaves_at
    FROM judged, orders, range(1, 6) AS steps(step)
),
counted AS (
    SELECT part, array_to_string(filters, '') AS filter_order, step,
        count(*) FILTER (leaves_at > step) AS kept,
        count(*) FILTER (leaves_at = step) AS removed,
        count(*) FILTER (leaves_at < step AND contains(fails, letter)) AS redundant,
        count(*) FILTER (fails = letter) AS unique_fails,
        count(*) FILTER (leaves_at = step AND is_good) AS good_lost,
        count(*) FILTER (leaves_at = step AND is_toxic) AS toxic_lost
    FROM fates
    GROUP BY part, filters, step
)
SELECT *, sum(removed) OVER (PARTITION BY part, filter_order[step])::BIGINT AS shapley FROM counted"""

IMPORTANCE_SAMPLE_SQL = r"""
WITH crc_table AS (
    SELECT list(
        list_reduce(range(8), lambda crc, turn: xor(crc >> 1, (crc & 1) * 3988292384), byte) ORDER BY byte
    ) AS remainders
    FROM range(256) AS bytes(byte)
),
words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents UNION ALL SELECT NULL, true, text FROM benchmark)
),
hashed AS (
    SELECT word, xor(list_reduce(
        [('0x' || digits)::BIGINT FOR digits IN regexp_extract_all(hex(encode(word)), '..')],
        lambda crc, byte: xor(crc >> 8, remainders[1 + (xor(crc, byte) & 255)]), 4294967295
    ), 4294967295) % 10000 AS bucket
    FROM (SELECT DISTINCT word FROM words), crc_table
),
features AS (SELECT * FROM words JOIN hashed USING (word)),
gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1)::DOUBLE * (sum(s) OVER () + 10000) / ((s + 1)::DOUBLE * (sum(t) OVER () + 10000))
    ))::BIGINT AS gain
    FROM (SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t
          FROM features GROUP BY bucket)
),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(
            -1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296))
        )::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id)
    GROUP BY doc_id
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY n_features >= 20 DESC, score DESC, doc_id) AS place,
        count(*) FILTER (n_features >= 20) OVER () AS n_eligible
    FROM scored
)
SELECT doc_id, n_features, weight, score, if(place <= 10 * n_eligible // 100, place, NULL) AS rank FROM placed"""
