WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM positions WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS repeated
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 25 * n_words OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS pages, count_if(failed) AS failures FROM measured WHERE source IS NOT NULL GROUP BY source
), moments AS (
    SELECT avg(failures / pages) AS mean, var_pop(failures / pages) AS variance, avg(1 / pages) AS chance FROM hosts
), prior AS (
    SELECT mean, (variance / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS weight
    FROM moments
), rates AS (
    SELECT source, (failures + mean * weight) / (pages + weight) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, failed, host_failure_rate
FROM measured LEFT JOIN rates USING (source)
