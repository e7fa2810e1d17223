WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT
        doc_id,
        start,
        word = lag(word) OVER in_order AS is_doubled,
        list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
),
repeated AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
),
measured AS (
    SELECT
        doc_id,
        length(body) AS n_chars,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(
            list_sum([length(line) FOR line IN lines])
                - list_sum([length(line) FOR line IN list_distinct(lines)]),
            0
        ) AS dup_line_chars,
        (SELECT count(DISTINCT place) FROM repeated WHERE doc_id = texts.doc_id) AS n_repeat_words,
        (SELECT count(*) FROM windows WHERE doc_id = texts.doc_id AND is_doubled) AS n_doubled,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM texts
),
judged AS (
    SELECT *, [
        if(n_words < 10, 'too_few_words', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_passages', NULL),
        if(100 * dup_line_chars > 30 * n_chars, 'repeated_lines', NULL),
        if(100 * n_symbols > 25 * n_words, 'many_symbols', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'odd_word_length', NULL),
        if(2 * n_letters < word_chars, 'few_letters', NULL),
        if(2 * n_capitals > n_letters, 'shouting', NULL),
        if(100 * n_doubled > 35 * n_words, 'stuttering', NULL)
    ] AS failures
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_count(failures[1:2]) > 0 AS base_failed,
    list_count(failures) = 0 AS kept,
    list_sum([if(rule IS NULL, 0, 1 << (place - 1)) FOR rule, place IN failures])::BIGINT
        AS failure_bits,
    coalesce(array_to_string(failures, ','), '') AS failed_rules,
    2 AS policy_version
FROM judged
