"""DuckDB reference queries for song splitting, term extraction and TF-IDF weights."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

_SONGS_CTE = rf"""
WITH pieces AS (
    SELECT file_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT file_id, string_split_regex(replace(file_text, chr(13) || chr(10), chr(10)), 'Песня [0-9]+\n') AS parts
        FROM track_files
    )
),
songs AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INTEGER AS song_no,
        regexp_replace(piece, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS song_text,
        len(regexp_extract_all(piece, '[^{_WHITESPACE_CHARS}]+')) AS words_before
    FROM pieces
    WHERE regexp_matches(piece, '[^{_WHITESPACE_CHARS}]')
),
tokens AS (
    SELECT file_id, song_no, unnest(forms) AS form, generate_subscripts(forms, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(song_text), '[\p{{L}}_]{{2,}}') AS forms FROM songs)
),
terms AS (
    SELECT file_id, song_no, place, coalesce(lemma, form) AS term
    FROM tokens LEFT JOIN (SELECT form, arg_min(lemma, entry_no) AS lemma FROM lexicon GROUP BY form) USING (form)
    WHERE form NOT IN (SELECT form FROM lexicon WHERE stop_list <> '')
        AND length(term) >= 3
        AND term NOT IN (SELECT form FROM lexicon WHERE stop_list = 'ru')
)"""

SONGS = f"{_SONGS_CTE} SELECT file_id, song_no, song_text FROM songs"

CLEAN_LYRICS = f"""{_SONGS_CTE}
SELECT file_id, song_no, string_agg(term, ' ' ORDER BY place) AS clean_text, words_before, count(*) AS words_after
FROM terms JOIN songs USING (file_id, song_no)
GROUP BY ALL"""

CORPUS_STATS = f"""{_SONGS_CTE},
with_context AS (FROM terms QUALIFY count(*) OVER (PARTITION BY file_id, song_no) > 1)
SELECT
    (SELECT count(*) FROM songs) AS n_songs,
    count(DISTINCT (file_id, song_no)) AS n_kept_songs,
    (SELECT coalesce(sum(words_before), 0)::BIGINT FROM songs) AS words_before,
    count(*) AS words_after,
    count(DISTINCT term) AS n_terms,
    (SELECT count(*) FROM (SELECT term FROM with_context GROUP BY term HAVING count(*) > 1)) AS vocabulary_size
FROM terms"""

TFIDF_WEIGHTS = f"""{_SONGS_CTE},
vocabulary AS (
    SELECT term, count(DISTINCT (file_id, song_no)) AS n_songs,
        1 + ln((SELECT 1 + count(DISTINCT (file_id, song_no)) FROM terms) / (1 + n_songs)) AS idf
    FROM terms
    GROUP BY term
    ORDER BY count(*) DESC, term
    LIMIT 50
)
SELECT file_id, song_no, term, count(*) AS term_count,
    count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY file_id, song_no)) AS weight
FROM terms JOIN vocabulary USING (term)
GROUP BY file_id, song_no, term, idf"""

TOP_TERMS = f"""
SELECT row_number() OVER (ORDER BY round(sum(weight), 9) DESC, term)::INTEGER AS rank, term, count(*) AS n_songs,
    sum(weight) AS score
FROM ({TFIDF_WEIGHTS})
GROUP BY term
QUALIFY rank <= 10"""

GUESSED_LEMMAS = f"""{_SONGS_CTE},
words AS (SELECT form AS word, count(*) AS n FROM tokens WHERE form NOT IN (SELECT form FROM lexicon) GROUP BY form),
rules AS (
    SELECT form, len([size FOR size IN range(1, length(form) + 1) IF form[:size] = lemma[:size]]) AS shared,
        length(form) - shared AS cut, lemma[shared + 1:] AS added
    FROM (SELECT form, arg_min(lemma, entry_no) AS lemma FROM lexicon GROUP BY form)
),
backing AS (
    SELECT right(form, size) AS ending, cut, added, count(*) AS support
    FROM (SELECT *, unnest(range(greatest(cut, 1), length(form) + 1)) AS size FROM rules)
    GROUP BY ALL
    UNION ALL SELECT '', 0, '', 0
)
SELECT word, n, left(word, length(word) - cut) || added AS lemma, ending, support
FROM (SELECT *, right(word, unnest(range(length(word)))) AS ending FROM words) JOIN backing USING (ending)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY length(ending) DESC, support DESC, lemma) = 1"""
