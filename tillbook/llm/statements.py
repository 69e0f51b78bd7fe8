"""Independent DuckDB reference implementations of selected queries, for tests and audits. Not run by any job."""

ARCHIVED_PAGES = """
    WITH records AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
        FROM pages
    )
    SELECT page_id, payload_bytes,
           -- Five hex digits are four of base32.
           array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex_digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31)
           ]), '') AS payload_digest,
           CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(response, page_id) AS refers_to
    FROM records
"""

EXACT_COPIES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM texts
    WINDOW copies AS (PARTITION BY text)
"""

NEAR_COPY_COMPONENTS = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
        WINDOW along AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 2, 1)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    overlapping AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT a, b
        FROM overlapping JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
        WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
    ),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
