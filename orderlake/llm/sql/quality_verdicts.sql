WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
        unnest(list_transform(range(1, len(words) - 1), lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS phrase
    FROM texts
), repeats AS (
    SELECT row_no, count(DISTINCT word_no) AS n_repeat_words
    FROM (
        SELECT row_no, unnest([place, place + 1, place + 2]) AS word_no
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
    ) GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        length(regexp_replace(body, '[\pL\pM\x20\x09-\x0D]', '', 'g')) AS n_non_letters,
        length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals,
        len(list_distinct(list_transform(regexp_extract_all(lower(body), '\pL+'), lambda word: nullif(regexp_extract(
            word,
            '^(asshole|bastard|bitch|clown|cretin|disgusting|dumbass|idiot|imbecile|jerk|loser|moron|pathetic|scum|stupid|trash|worthless)s?$',
            1), '')))) AS n_insults
    FROM texts LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > n_lines OR word_chars > 12 * n_words
        OR 2 * n_words > word_chars OR 10 * n_non_letters > 4 * word_chars OR 10 * n_capitals > 6 * word_chars
        OR n_insults >= 2) AS kept
FROM counts
