-- Reconciliation summary per request, from raw lines (DuckDB).
WITH distinct_lines AS (
    SELECT file_id, line_no, min(raw) AS raw, min(loaded_at) AS loaded_at
    FROM extract_lines GROUP BY file_id, line_no
),
file_encoding AS (
    SELECT file_id, bool_and(try(decode(raw)) IS NOT NULL) AS utf8, min(line_no) AS first_line_no
    FROM distinct_lines GROUP BY file_id
),
decoded AS (
    SELECT d.file_id, d.line_no,
           CASE WHEN e.utf8 THEN try(decode(d.raw)) ELSE array_to_string(list_transform(range(0, octet_length(d.raw)), lambda i: chr(('0x' || substr(hex(d.raw), (2 * i + 1)::INT, 2))::INT)), '') END AS text0,
           e.utf8, d.line_no = e.first_line_no AS is_first
    FROM distinct_lines d JOIN file_encoding e USING (file_id)
),
lines AS (
    SELECT file_id, line_no,
           regexp_replace(CASE WHEN utf8 AND is_first THEN regexp_replace(text0, '^\x{FEFF}', '') ELSE text0 END,
                          '\r$', '') AS line
    FROM decoded
),
sides AS (
    SELECT request_id, 'left' AS side, left_file_id AS file_id, delimiter, exclude_columns, canonicalize,
           lookup, max_probe_rows, scope
    FROM reconcile_requests
    UNION ALL
    SELECT request_id, 'right', right_file_id, delimiter, exclude_columns, canonicalize,
           lookup, max_probe_rows, scope
    FROM reconcile_requests WHERE right_file_id IS NOT NULL
),
data_rows AS (
    SELECT s.request_id, s.side, l.line_no, string_split(regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), s.delimiter) AS fields
    FROM sides s JOIN lines l USING (file_id)
    WHERE regexp_replace(l.line, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> ''
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, side ORDER BY line_no) - 1 AS pos FROM data_rows
),
scan AS (
    SELECT request_id, side, count(*) AS n, max(len(fields)) AS max_fields, arg_min(len(fields), pos) AS w
    FROM numbered GROUP BY request_id, side
),
side_facts AS (
    SELECT s.*, coalesce(c.n, 0) AS n, coalesce(c.w, 0) AS w, coalesce(c.max_fields <= c.w, true) AS ok,
           list_filter(range(0, coalesce(c.w, 0)),
                       lambda i: NOT list_contains(coalesce(s.exclude_columns, []::INT[]), i::INT)) AS keep
    FROM sides s LEFT JOIN scan c USING (request_id, side)
),
trimmed AS (
    SELECT n.request_id, n.side, n.pos, f.delimiter, f.canonicalize,
           list_transform(f.keep, lambda i: regexp_replace(n.fields[i + 1], '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS cells
    FROM numbered n JOIN side_facts f USING (request_id, side)
    WHERE f.ok
),
prepared AS (
    SELECT request_id, side, pos, delimiter,
           CASE WHEN canonicalize THEN list_transform(cells, lambda c:
                regexp_replace(translate(c, ', ' || chr(160), '.'), '[^A-Za-z0-9\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}.,;:_()/\-]', '.', 'g'))
                ELSE cells END AS cells
    FROM trimmed
),
fingerprinted AS (
    SELECT *, md5(array_to_string(list_transform(cells, lambda c: coalesce(c, 'None')), '|')) AS fingerprint,
           CASE WHEN len(cells) = 0 THEN ''
                ELSE list_reduce(list_transform(cells, lambda c: coalesce(c, '')), lambda a, b: a || delimiter || b)
           END AS content
    FROM prepared
),
info AS (
    SELECT r.request_id, r.right_file_id, r.lookup, r.max_probe_rows, r.scope,
           l.n AS n1, rr.n AS n2, len(l.keep) AS w1, len(rr.keep) AS w2, l.ok AS ok1, rr.ok AS ok2,
           CASE WHEN r.right_file_id IS NULL THEN 'no_right'
                WHEN NOT l.ok OR NOT rr.ok THEN 'error'
                WHEN len(l.keep) <> len(rr.keep) THEN 'width_mismatch'
                ELSE 'compared' END AS status,
           least(l.n, rr.n) AS m,
           CASE WHEN r.scope = 'all' THEN l.n ELSE least(l.n, rr.n) END AS m_left
    FROM reconcile_requests r
    LEFT JOIN side_facts l ON l.request_id = r.request_id AND l.side = 'left'
    LEFT JOIN side_facts rr ON rr.request_id = r.request_id AND rr.side = 'right'
),
thresholds AS (
    SELECT *, CASE WHEN NOT lookup THEN 0
                   WHEN max_probe_rows IS NULL THEN m_left
                   ELSE least(m_left, greatest(max_probe_rows, 0)) END AS k
    FROM info
),
probe AS (
    SELECT DISTINCT f.request_id, f.fingerprint FROM fingerprinted f JOIN thresholds t USING (request_id)
    WHERE f.side = 'left' AND f.pos < t.k AND t.status = 'compared'
),
right_set AS (
    SELECT DISTINCT request_id, fingerprint FROM fingerprinted WHERE side = 'right'
),
statuses AS (
    SELECT f.request_id, f.side, f.pos, f.content,
           CASE WHEN f.side = 'left' THEN
                CASE WHEN NOT t.lookup THEN CASE WHEN f.pos < t.m_left THEN 'unchecked' ELSE 'surplus' END
                     WHEN f.pos < t.k THEN CASE WHEN rs.fingerprint IS NOT NULL THEN 'found' ELSE 'missing' END
                     WHEN f.pos < t.m_left THEN 'over_cap' ELSE 'surplus' END
           ELSE
                CASE WHEN NOT t.lookup THEN CASE WHEN f.pos < t.m THEN 'unchecked' ELSE 'surplus' END
                     WHEN p.fingerprint IS NOT NULL THEN 'found' ELSE 'missing' END
           END AS status,
           CASE WHEN f.side = 'left' THEN f.pos >= t.m_left ELSE f.pos >= t.m END AS is_surplus
    FROM fingerprinted f JOIN thresholds t USING (request_id)
    LEFT JOIN right_set rs ON f.side = 'left' AND rs.request_id = f.request_id AND rs.fingerprint = f.fingerprint
    LEFT JOIN probe p ON f.side = 'right' AND p.request_id = f.request_id AND p.fingerprint = f.fingerprint
    WHERE t.status = 'compared'
),
distinct_counts AS (
    SELECT request_id, count(DISTINCT fingerprint) FILTER (WHERE side = 'left') AS d1,
           count(DISTINCT fingerprint) FILTER (WHERE side = 'right') AS d2
    FROM fingerprinted GROUP BY request_id
),
status_counts AS (
    SELECT request_id,
           count(*) FILTER (WHERE side = 'left' AND status = 'found') AS n_found,
           count(*) FILTER (WHERE side = 'left' AND status = 'missing') AS n_missing,
           count(*) FILTER (WHERE side = 'left' AND status = 'over_cap') AS n_over_cap,
           count(*) FILTER (WHERE side = 'left' AND status = 'surplus') AS n_surplus_left,
           count(*) FILTER (WHERE side = 'right' AND status = 'found') AS n_right_found,
           count(*) FILTER (WHERE side = 'right' AND is_surplus) AS n_right_surplus
    FROM statuses GROUP BY request_id
)
SELECT t.request_id, t.status, t.w1::INT AS w1, t.w2::INT AS w2,
       t.n1::BIGINT AS n1, t.n2::BIGINT AS n2,
       CASE WHEN t.ok1 THEN coalesce(d.d1, 0) END::BIGINT AS d1,
       CASE WHEN t.ok2 THEN coalesce(d.d2, 0) END::BIGINT AS d2,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_found, 0) END::BIGINT AS n_found,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_missing, 0) END::BIGINT AS n_missing,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_over_cap, 0) END::BIGINT AS n_over_cap,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_surplus_left, 0) END::BIGINT AS n_surplus_left,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_right_found, 0) END::BIGINT AS n_right_found,
       CASE WHEN t.status = 'compared' THEN coalesce(s.n_right_surplus, 0) END::BIGINT AS n_right_surplus,
       CASE WHEN t.status <> 'compared' THEN NULL
            WHEN greatest(t.n1, t.n2) = 0 THEN 100.0
            ELSE coalesce(s.n_found, 0)::DOUBLE / greatest(t.n1, t.n2) * 100.0 END AS similarity
FROM thresholds t LEFT JOIN distinct_counts d USING (request_id) LEFT JOIN status_counts s USING (request_id)
